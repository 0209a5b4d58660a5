"""Texts of an Arrow batch as arrays of word codes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Batches are worked on in slices of bounded
size, so memory in a task does not depend on how many long texts meet in one
batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


@dataclass
class Words:
    """Words of several texts: text ``k`` has ``vocab[codes[starts[k]:starts[k + 1]]]``."""

    codes: np.ndarray
    vocab: pa.Array
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        return pd.util.hash_array(self.vocab.to_numpy(zero_copy_only=False), categorize=False) if len(self.vocab) else np.empty(0, "u8")


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def from_lists(lists: pa.Array, keep_empty: bool = False) -> Words:
    """Word codes from a list<string> array."""
    flat, ends = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype("i8")
    if not keep_empty:
        full = pc.not_equal(flat, "")
        counts = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype("i8")
        flat, ends = flat.filter(full), counts[ends]
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, ends)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none.  ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    return from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive word hashes."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, "u8")
    for k in range(width):
        total = mixed(total + hashes[k : k + n] + np.uint64(0x9E3779B97F4A7C15))
    return total


def hash_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of the hash space, by the high bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype("i4")


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: bytes that hardly vary then compress to almost nothing."""
    return np.ascontiguousarray(values).view("u1").reshape(-1, values.itemsize).T.tobytes()


def from_planes(blobs: list[bytes], dtype: str) -> np.ndarray:
    """The values of blobs made by ``planes``, one after another."""
    width = np.dtype(dtype).itemsize
    rows = [np.frombuffer(b, "u1").reshape(width, -1).T for b in blobs]
    return np.concatenate([np.empty((0, width), "u1"), *rows]).view(dtype).ravel()


def low48(hashes: np.ndarray) -> bytes:
    """The low 6 bytes of each hash; within a part these tell its one or two million hashes apart."""
    return hashes.astype("<u8").view("u1").reshape(-1, 8)[:, :6].tobytes()


def from_low48(blob: bytes, part: int) -> np.ndarray:
    """Hashes sent as ``low48``, with their part in the two high bytes."""
    out = np.zeros((len(blob) // 6, 8), "u1")
    out[:, :6] = np.frombuffer(blob, "u1").reshape(-1, 6)
    return out.view("<u8").ravel() | np.uint64((part & 0xFFFF) << 48)
