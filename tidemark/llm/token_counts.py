"""Token counts of whole texts, without keeping any token.

Each Arrow batch is cut into pieces, and the pieces are encoded in groups of about equal size in bytes, so
a task holds the tokens of one group at most, however many or long its texts are.  Words that come up again
keep the length they had.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
#: Memory for the lengths of words seen before, at about 100 bytes a word besides its letters.
KNOWN_BYTES = 100_000_000
#: White space with the word after it.  Tokenizers don't count the four ASCII separators as white space.
_WORD = regex.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Places where every token ends: before white space that follows something else, and between a letter, a
#: digit and a mark of any script.
_BEFORE_SPACE = regex.compile(r"(?<=\S)(?=[ \n])")
_BETWEEN_KINDS = regex.compile(r"(?<=\p{L})(?=[\p{N}\p{P}\p{S}])|(?<=\p{N})(?=[\p{L}\p{P}\p{S}])")


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content; it travels with the tasks, so only the caller needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _special_strings(content: str) -> list[str] | None:
    """The strings that no cut may divide; None if texts of this tokenizer can't be cut at all.

    Cuts are safe for byte-level tokenizers that split texts by the usual pattern and neither change texts
    beforehand nor mark their start.
    """
    import json

    parts = json.loads(content)
    before, added = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not parts.get("normalizer"))
    free = not any(a["single_word"] or a["lstrip"] or a["rstrip"] or _WORD.fullmatch(a["content"]) is None for a in added)
    return [a["content"] for a in added] if plain and free else None


def _next_cut(text: str, start: int, special: list[str]) -> int:
    """The first safe place to cut at or after ``start``, or the end of the text."""
    for places in (_BEFORE_SPACE, _BETWEEN_KINDS):
        # Text without spaces is common in some scripts: after one piece's length, cut between kinds instead.
        end = min(start + PIECE_CHARS, len(text)) if places is _BEFORE_SPACE else len(text)
        for found in places.finditer(text, start, end):
            at = found.start()
            if all(text.find(s, max(at - len(s) + 1, 0), at + len(s) - 1) < 0 for s in special):
                return at
    return len(text)


def pieces(text: str, special: list[str] | None, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters whose token counts add up to that of the whole."""
    start = 0
    while special is not None and len(text) - start > size:
        end = _next_cut(text, start + size, special)
        yield text[start:end]
        start = end
    yield text[start:]


def _groups(texts: pa.Array, special: list[str] | None) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts in groups of about GROUP_BYTES, with the row that each belongs to."""
    rows, group, held = [], [], 0
    for row, text in enumerate(texts):  # one text at a time as a Python string
        for piece in pieces(text.as_py() or "", special):
            rows.append(row)
            group.append(piece)
            held += len(piece) if piece.isascii() else len(piece.encode())
            if held >= GROUP_BYTES:
                yield rows, group
                rows, group, held = [], [], 0
    if group:
        yield rows, group


class _Lengths(dict):
    """The number of tokens of each word seen so far."""

    def __init__(self, content: str):
        self.encode, self.held = _tokenizer(content).encode_batch_fast, 0

    def of(self, words: list[list[str]]) -> list[int]:
        """The number of tokens of each list of words; words not seen before are encoded in one batch."""
        new = list(set().union(*words).difference(self))
        self.update(zip(new, map(len, self.encode(new, add_special_tokens=False))))
        self.held += sum(map(len, new)) + 100 * len(new)
        lengths = [sum(map(self.__getitem__, part)) for part in words]
        if self.held > KNOWN_BYTES:
            self.clear()
            self.held = 0
        return lengths


@lru_cache(maxsize=2)
def _lengths(content: str) -> _Lengths:
    return _Lengths(content)


def count_tokens(content: str, texts: pa.Array) -> np.ndarray:
    """The number of tokens of each text."""
    counts, special = np.zeros(len(texts), np.int64), _special_strings(content)
    for rows, group in _groups(texts, special):
        words = [[piece] if special is None else _WORD.findall(piece) for piece in group]
        np.add.at(counts, rows, _lengths(content).of(words))
    return counts


def counter(content: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens, as the ``tokenizers`` library encodes whole texts.

    No begin or end tokens are added.  A special string inside a text counts as the one token it stands for.
    Null and empty texts have none.
    """

    @F.arrow_udf("bigint")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(count_tokens(content, batch))

    return count


def token_counts(docs: DataFrame, content: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``content`` is a tokenizer file's content.  Null texts count as empty, with 0 bytes and tokens.  Repeated
    rows are counted each, other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                          counter(content)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
