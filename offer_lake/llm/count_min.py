"""Count-min sketches: upper bounds for the counts of hashes, small enough to send to every task."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Every hash is counted in one cell of each row; the lowest of them bounds its count.
ROWS = 4
#: Cells of the largest sketch, one byte each.  With more hashes the bounds only get looser.
LARGEST = 1 << 26
#: Counts stop here: whether a hash occurs never, once or more often is all that is asked.
TOP = 2
_BLOCK = 1 << 16


class CountMin:
    """Counts that are never too low, up to ``TOP``."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(ROWS, -1)

    def places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        step = hashes >> np.uint64(32) | np.uint64(1)
        for row in range(ROWS):
            yield hashes + np.uint64(row) * step & np.uint64(self.cells.shape[1] - 1)

    def add(self, hashes: np.ndarray) -> None:
        for row, places in zip(self.cells, self.places(hashes)):
            found, counts = np.unique(places, return_counts=True)
            row[found] = np.minimum(row[found] + counts, TOP)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduce([row[places] for row, places in zip(self.cells, self.places(hashes))])


def count_hashes(hashes: DataFrame, expected: int) -> CountMin:
    """Sketch of the unsigned 64-bit hashes that the binary column ``hashes`` holds one after another.

    Its size follows ``expected``, the number of hashes, up to ``LARGEST``.
    Every task counts its own rows and passes on the filled blocks of its
    sketch, which are added up block by block.
    """
    width = min(LARGEST // ROWS, 1 << max(14, (2 * expected).bit_length()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = CountMin(np.zeros(ROWS * width, np.uint8))
        for batch in batches:
            sketch.add(np.frombuffer(b"".join(batch["hashes"]), "<u8"))
        blocks = sketch.cells.reshape(-1, _BLOCK)
        for block in np.flatnonzero(blocks.any(axis=1)):
            yield pd.DataFrame({"block": [block], "cells": [zlib.compress(blocks[block].tobytes(), 1)]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"], batch["cells"]):
                counts = np.frombuffer(zlib.decompress(cells), np.uint8)
                total[block] = np.minimum(total[block] + counts, TOP) if block in total else counts
        for block, counts in total.items():
            yield pd.DataFrame({"block": [block], "cells": [zlib.compress(counts.tobytes(), 1)]})

    schema = "block long, cells binary"
    cells = np.zeros((ROWS * width // _BLOCK, _BLOCK), np.uint8)
    for row in hashes.mapInPandas(count, schema).repartition("block").mapInPandas(add_up, schema).toLocalIterator():
        cells[row.block] = np.frombuffer(zlib.decompress(row.cells), np.uint8)
    return CountMin(cells)
