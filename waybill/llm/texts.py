"""Batches of texts as NumPy arrays, for the steps that run inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A task works on about this much text at a time. A longer text is a chunk of its own.
CHUNK_BYTES = 2**21


def split_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a task's memory follows bytes rather than rows."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1
            )
            end = max(int(fitting), start + 1)
            yield batch.slice(start, end - start)
            start = end
        # Arrow would keep what it has freed, though the worker's next task may need none of it.
        pa.default_memory_pool().release_unused()
    _trim_heap()


def _trim_heap() -> None:
    """Give back what NumPy and the models of earlier tasks have freed, which glibc would keep."""
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(ctypes.c_size_t(0))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], ddl: str
) -> Callable[[Column], Column]:
    """A column function that gives ``compute`` one chunk of texts at a time."""

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield compute(chunk["text"])

    return arrow_udf(by_chunk, ddl)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that part them."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two offsets, as a binary column."""
    bounds = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of every run, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two offsets; the last offset is the end of ``values``."""
    sums = np.zeros(
        len(offsets) - 1, {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, int)
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values: the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * 3 + hashes[step:])
        covered += step
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, numbered through the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` holds the words from ``offsets[t]`` and
    the bytes from ``byte_offsets[t]``, each up to the next text's.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordSpans:
        """Find the runs of anything but ASCII white space."""
        data, byte_offsets = text_bytes(texts)
        solid = ~is_space(data)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = solid[:-1] & solid[1:]
        joined[byte_offsets] = False
        starts = np.flatnonzero(solid & ~joined[:-1])
        ends = np.flatnonzero(solid & ~joined[1:]) + 1
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def values(self) -> pa.Array:
        """The words themselves, as a binary column."""
        return to_binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, which reads it eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        lanes = (lengths + 7) >> 3
        skipped = run_indices(0, lanes) << 3
        left = (np.repeat(lengths, lanes) - skipped).astype(np.uint64)
        surplus_bits = (8 - np.minimum(left, 8)) << 3
        content = (
            eight_bytes_at[np.repeat(self.starts, lanes) + skipped] << surplus_bits
        )
        return run_sums(
            mix64(content + left * 0x9E3779B97F4A7C15), lengths_to_offsets(lanes)
        )
