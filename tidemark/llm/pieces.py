"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE_WORDS = 300_000
ROWS = 500
#: Spaces with the word they mark, spaces before a line end, or a line end.
MARKED_WORD = re.compile(r" *[^ \n]+| +|\n")


def read_model(path: str) -> bytes:
    """A model file's content; it travels with the tasks, so only the caller needs the file."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_separable(model: bytes) -> None:
    """Raise ValueError unless every piece ends before the next white-space marker or line end.

    Only then does encoding word by word give the ids of encoding the whole text.
    """
    sp = _processor(model)
    if sp.encode("\n") != sp.encode("") + sp.encode("\n")[:2] or sp.decode(sp.encode(" a")) != " a":
        raise ValueError("the model must keep white space and line ends as pieces of their own")
    crossing = [p for p in map(sp.id_to_piece, range(sp.get_piece_size())) if re.search("[^▁]▁|\n", p)]
    if crossing:
        raise ValueError(f"pieces cross word marks: {crossing[:3]}")


class _Words(dict):
    """Ids of each distinct marked word as int32 bytes, filled as words turn up."""

    def __init__(self, model: bytes):
        self.sp = _processor(model)
        self.lead = len(self.sp.encode("\n"))

    def __missing__(self, word: str) -> bytes:
        # The line end in front keeps the processor from marking the word a second time.
        ids = self[word] = np.array(self.sp.encode("\n" + word)[self.lead:], np.int32).tobytes()
        return ids


@lru_cache(maxsize=2)
def _words(model: bytes) -> _Words:
    return _Words(model)


def encode_texts(model: bytes, texts: list[str | None]) -> pa.Array:
    """The ids of each text, looked up by distinct word and joined by position."""
    table, rows, ends = _words(model), [], [0]
    for text in texts:
        if len(table) > TABLE_WORDS:
            table.clear()
        marked = " " + text.replace("▁", " ") if text else ""
        rows.append(b"".join(map(table.__getitem__, MARKED_WORD.findall(marked))))
        ends.append(ends[-1] + len(rows[-1]) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encoder(model: bytes) -> Callable[[Column], Column]:
    """A function from a text column to its ids, as the library encodes the whole text.

    No begin or end ids.  Null and empty texts give an empty list.
    """
    check_separable(model)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [encode_texts(model, batch.slice(i, ROWS).to_pylist()) for i in range(0, len(batch), ROWS)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A function from a column of ids to text; null and empty lists give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sp = _processor(model)
        for batch in ids:
            values, ends = batch.values.to_numpy(), batch.offsets.to_pylist()
            yield pa.array([sp.decode(values[start:end].tolist()) if valid and end > start else ""
                            for start, end, valid in zip(ends, ends[1:], batch.is_valid().to_pylist())], pa.string())

    return decode
