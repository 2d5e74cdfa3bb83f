"""Deterministic random draws generated by hashing a seed and a key.

Unlike ``rand``, they are independent of partitioning and row order, so a retried task produces the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIFORM_RESOLUTION = 2**52


def draw_integer(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Draw an integer uniformly from 0 to ``upper_bound - 1``. Draws with different salts are independent."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), F.lit(upper_bound))


def draw_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw uniformly from the open interval (0, 1)."""
    return (
        draw_integer(_UNIFORM_RESOLUTION, seed, salt, *key_cols) + 0.5
    ) / _UNIFORM_RESOLUTION


def draw_normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(draw_uniform(seed, f"{salt} radius", *key_cols)))
    return radius * F.cos(2 * math.pi * draw_uniform(seed, f"{salt} angle", *key_cols))
