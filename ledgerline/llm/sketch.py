"""A count-min sketch of 64-bit hashes, small enough to send to every task.

Each hash adds one to a cell in each of several rows. The smallest of its cells
is never below its true count. Of the counts, only whether they reach a given
number is kept: one bit for each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import mix

#: Cells that are summed up together.
BLOCK = 1 << 16
#: Rows of the sketch.
DEPTH = 4


class Reached:
    """Tells which hashes may have been counted at least as often as asked. It never misses one that was."""

    def __init__(self, width: int, bits: np.ndarray):
        self.width, self.bits = width, bits

    @staticmethod
    def cells(hashes: np.ndarray, width: int) -> list[np.ndarray]:
        """The cell of each hash in each row, all rows on end."""
        salts = mix(np.arange(1, DEPTH + 1, dtype=np.uint64))
        return [(mix(hashes.view(np.uint64) ^ s) & np.uint64(width - 1)).astype(np.int64) + i * width for i, s in enumerate(salts)]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), bool)
        for at in self.cells(np.ascontiguousarray(hashes, np.int64), self.width):
            out &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        return out


def counted(hashes: DataFrame, least: int, expected: int, most_width: int = 1 << 26) -> Reached:
    """Sketch the only column of ``hashes``, 64-bit integers, for counts of at least ``least``, up to 255.

    ``expected`` is about how many different hashes there are; it sets the
    number of cells in a row. ``most_width`` bounds that, so that the sketch
    takes 32 MB at most. With more hashes it rules out fewer of them, but its
    answers stay right. Tasks send on only the cells that they touched.
    """
    width = min(most_width, 1 << max(16, (2 * expected).bit_length()))

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            at, n = np.unique(np.concatenate([c for h in held for c in Reached.cells(h, width)]), return_counts=True)
            starts = np.flatnonzero(np.diff(at // BLOCK, prepend=-1))
            ends = np.append(starts[1:], len(at))
            cells, counts = (at % BLOCK).astype(np.uint16), np.minimum(n, 255).astype(np.uint8)
            parts = [(cells[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array((at[starts] // BLOCK).astype(np.int32)), pa.array([p[0] for p in parts], pa.binary()), pa.array([p[1] for p in parts], pa.binary())], ["block", "cells", "counts"])

        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            size += len(held[-1])
            if size >= 1 << 21:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())], ["block", "bits"])
        for batch in batches:
            for number, cells, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != block:
                    if block is not None:
                        yield done()
                    block, total = number, np.zeros(BLOCK, np.int64)
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
        if block is not None:
            yield done()

    parts = hashes.mapInArrow(touched, "block int, cells binary, counts binary").repartition("block").sortWithinPartitions("block")
    bits = np.zeros(DEPTH * width // 8, np.uint8)
    for block, part in parts.mapInArrow(summed, "block int, bits binary").toLocalIterator():
        bits[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return Reached(width, bits)
