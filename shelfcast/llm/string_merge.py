"""Front coding and LCP-aware merging of sorted runs of byte strings.

Front coding compresses runs for the shuffle, and the merge reuses their longest common prefix (LCP) lengths.
See Bingmann, Sanders and Schimek (2020), "Communication-Efficient String Sorting".
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# (string, LCP length with the previous string, payload)
Entry = tuple[bytes, int, Any]


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(one), len(other))
    diff_bits = int.from_bytes(one[known:end], "big") ^ int.from_bytes(
        other[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Front-code sorted strings, returning each one's LCP length with its predecessor and its remaining bytes."""
    lcp_lengths = [
        common_prefix(previous, string)
        for previous, string in zip([b"", *strings], strings)
    ]
    return lcp_lengths, [
        string[length:] for string, length in zip(strings, lcp_lengths)
    ]


def front_decode(
    shared: Iterable[int], tails: Iterable[bytes], payloads: Iterable[Any]
) -> Iterator[Entry]:
    """Lazily decode a front-coded run."""
    string = b""
    for length, tail, payload in zip(shared, tails, payloads):
        string = string[:length] + tail
        yield string, length, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, yielding each entry with its LCP length against the previous output.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. Along the path of the last
    output string, these LCPs are all relative to that string, as is the LCP of the next entry in its run. The entry
    with the longer LCP therefore sorts first without reading any bytes. Ties are compared after the known prefix.
    """
    if not runs:
        return
    heads = [next(run, None) for run in runs]
    losers: list[tuple[int, int] | None] = [None] * len(runs)

    def sift_up(run: int) -> tuple[int, int] | None:
        node = (run + len(runs)) // 2
        lcp = heads[run][1] if heads[run] else -1
        while node:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp >= 0:
                key = heads[run][0]
                other_key = heads[other_run][0]
                pair_lcp = common_prefix(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = other_run, pair_lcp
            node //= 2
        return run, lcp

    winner, lcp = [sift_up(run) for run in range(len(runs))][-1]
    while lcp >= 0:
        string, _, payload = heads[winner]
        yield string, lcp, payload
        heads[winner] = next(runs[winner], None)
        winner, lcp = sift_up(winner)
