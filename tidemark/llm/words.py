"""Words of whole texts as numbers, in blocks that keep a task's memory bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

KNOWN_WORDS = 400_000
BLOCK_BYTES = 4_000_000


class Codes(dict):
    """A 63-bit code for each word, remembered for as long as the table stays small."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxh3_64_intdigest(word) >> 1
        return code


_CODES = Codes()


def split(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split() if text else []


def codes(words: list[bytes]) -> np.ndarray:
    if len(_CODES) > KNOWN_WORDS:
        _CODES.clear()
    return np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))


def blocks(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Arrow batches cut into runs of rows with about ``size`` bytes of text, each with its texts as bytes."""
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()
            start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a code over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def runs(word_codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of n neighbouring words; a shorter text is one run; no words, no run."""
    size = len(word_codes)
    if not size:
        return word_codes
    n = min(n, size)
    total = word_codes[: size - n + 1].copy()
    for k in range(1, n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word_codes[k: size - n + 1 + k]
    return mixed(total)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the different words of some texts, the place among them of each word in turn, and each text's number of words."""
    lower = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(lower)
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.binary_length(lower).to_numpy(zero_copy_only=False) == 0
    if empty.any():  # such a text is split into one word without letters
        words, sizes = words.filter(pc.greater(pc.binary_length(words), 0)), np.where(empty, 0, sizes)
    found = words.dictionary_encode()
    different = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    own = np.fromiter(map(xxh3_64_intdigest, different), np.uint64, len(different)) >> np.uint64(1)
    return own, found.indices.to_numpy(), sizes
