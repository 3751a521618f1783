"""Corpus-wide counts of hashed words and word pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct keys a task holds before it hands its counts on.
HELD_KEYS = 2_000_000


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_keys(texts: DataFrame, keys_of: Callable[[str | None], np.ndarray]) -> DataFrame:
    """(``key``, ``n``): how often each 64-bit key occurs in the column ``text``.

    ``keys_of`` gives the keys of one text. Tasks add up their own counts in
    bounded memory before anything is shuffled, so frequent keys cost one row
    per task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        fresh: list[np.ndarray] = []
        waiting = 0

        def settle() -> None:
            nonlocal fresh, held, waiting
            if fresh:
                held = [_merged([*held, np.unique(np.concatenate(fresh), return_counts=True)])]
                fresh, waiting = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            for keys, n in held:
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(n[part])], ["key", "n"])

        for batch in batches:
            for text in batch.column("text"):
                fresh.append(keys_of(text.as_py()))
                waiting += len(fresh[-1])
                if waiting > HELD_KEYS:
                    settle()
                    if len(held[0][0]) > HELD_KEYS:
                        yield from rows()
                        held = []
        settle()
        yield from rows()

    return texts.select("text").mapInArrow(work, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class SortedTable:
    """Values by 64-bit key in sorted arrays."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = [v[order] for v in values]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``keys``, and which of them are there."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys
