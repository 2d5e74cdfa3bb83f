"""The form in which a task holds many demand series at once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def positions_within_series(lengths: np.ndarray) -> np.ndarray:
    """Number the elements of sequences laid end to end, from 0 within each: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


class SeriesBatch(NamedTuple):
    """Whole series of several products, laid end to end and each in date order.

    ``product_ids`` and ``lengths`` have one entry per product, ``days`` (since 1970) and ``sales`` one per row.
    """

    product_ids: pa.Array
    lengths: np.ndarray
    days: np.ndarray
    sales: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The index of each product's first row."""
        return self.lengths.cumsum() - self.lengths

    @property
    def lasts(self) -> np.ndarray:
        """The index of each product's last row."""
        return self.lengths.cumsum() - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of each row's product."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(
        self, products: np.ndarray, lengths: np.ndarray | None = None
    ) -> "SeriesBatch":
        """Pick products by index, with all their rows or with the given number of earliest ones."""
        lengths = self.lengths[products] if lengths is None else lengths
        rows = np.repeat(self.starts[products], lengths) + positions_within_series(
            lengths
        )
        return SeriesBatch(
            self.product_ids.take(products), lengths, self.days[rows], self.sales[rows]
        )
