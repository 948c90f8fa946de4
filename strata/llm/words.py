"""Word-level work inside tasks: each distinct word is handled once per worker.

A corpus repeats its words, so per-word results are kept in a table that lives
as long as the worker.  Words are cut at blanks, tabs and line ends.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def split_words(text: str | None) -> list[str]:
    """The words of a text; empty strings stand between neighbouring separators."""
    if not text:
        return []
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def strings(values: Iterable[str | None]) -> pd.Series:
    """A column of plain Python strings, which always becomes one Arrow array."""
    return pd.Series(list(values), dtype=object)


class WordTable(dict):
    """Results by word, filled in bulk by ``compute`` and emptied when it outgrows ``limit`` bytes."""

    SLOT = 100  # bytes that an entry takes besides its word and result

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 30_000_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.held = 0

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that every word of ``texts`` has its result."""
        if self.held > self.limit:
            self.clear()
            self.held = 0
        missing = [word for word in set().union(*texts) if word not in self]
        if missing:
            found = list(self.compute(missing))
            self.update(zip(missing, found))
            self.held += sum(map(getsizeof, missing)) + sum(map(getsizeof, found)) + self.SLOT * len(missing)


class LazyTable(dict):
    """Results by word, each computed when it is first looked up; ``trim`` empties a table beyond ``limit``."""

    def __init__(self, compute: Callable[[str], object], limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: str) -> object:
        found = self[word] = self.compute(word)
        return found

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def text_ranges(texts: pa.Array, size: int = 250_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of an Arrow array whose texts take about ``size`` bytes; one long text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(int(np.searchsorted(ends, before + size)), start) + 1
        yield start, min(stop, len(texts))
        start = stop


def return_freed_memory() -> None:
    """Hand memory of earlier tasks back to the system.

    Spark keeps Python workers for the next stages, and the C library keeps what they freed, so
    without this a worker would hold as much as its largest task needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Rows of Arrow batches in slices of bounded size, with their texts."""
    return_freed_memory()
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        for start, stop in text_ranges(texts):
            yield batch.slice(start, stop - start), texts[start:stop].to_pylist()


def by_slices(batches: Iterable[pa.Array], result: pa.DataType, work: Callable[[list[str | None]], pa.Array]) -> Iterator[pa.Array]:
    """Results for Arrow arrays of texts, of which only a slice at a time becomes Python strings."""
    return_freed_memory()
    for texts in batches:
        done = [work(texts[start:stop].to_pylist()) for start, stop in text_ranges(texts)]
        yield pa.concat_arrays(done) if done else pa.array([], result)


def struct_of(result: pa.StructType, columns: Iterable) -> pa.StructArray:
    """A struct array of the given type, from its fields' values."""
    return pa.StructArray.from_arrays([pa.array(c, field.type) for c, field in zip(columns, result)], fields=list(result))
