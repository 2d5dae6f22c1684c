"""Repeated passages: bytes covered by a long string that also starts earlier in the corpus.

A string of 100 bytes has 73 substrings of 28 bytes.  The one with the smallest hash is its anchor, so
equal strings have equal anchors at equal places, wherever they stand.  Neighbouring strings mostly
share their anchor and travel together as one region.  Strings are therefore compared only within the
rows of one anchor, and only documents that share an anchor with anything take part.

The regions of an anchor are matched through run-length compressed Burrows-Wheeler indexes: the matching
statistics of later regions against earlier ones say where 100 or more bytes occur again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.run_index import RunIndex
from tidemark.llm.words import blocks, mixed

LENGTH, ANCHOR = 100, 28
PIECE_BYTES = 1_000_000
CACHED = 1 << 14
COMPARED_ROWS = 10_000
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_FACTORS = mixed(np.arange(1000, 1016, dtype=np.uint64)) | np.uint64(1)


def rolling(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of each substring of ``length`` bytes, put together from hashes of doubling lengths."""
    power, own = 1, _BYTES[text]
    total, done = None, 0
    for level, factor in enumerate(_FACTORS):
        if length & power:
            part = own[done: len(text) - length + 1 + done]
            total = part.copy() if total is None else total * _FACTORS[-1 - level] + part
            done += power
        if power * 2 > length:
            break
        own = own[:-power] * factor + own[power:]
        power *= 2
    return mixed(total)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size:])


def _pieces(docs: list[int], texts: list[bytes | None]) -> list[tuple[int, int, bytes]]:
    """(document, offset, bytes) in corpus order.  Long texts are cut so that every string lies in one piece."""
    step = PIECE_BYTES - LENGTH + 1
    return sorted((d, at, t[at: at + PIECE_BYTES]) for d, t in zip(docs, texts) if t and d is not None
                  for at in range(0, max(1, len(t) - LENGTH + 1), step))


def regions(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: piece number, first string's start, number of strings, anchor."""
    sizes = np.array([len(p[2]) for p in pieces], np.int64)
    text = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    if not len(sizes) or sizes.max() < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    anchors, place = np.empty(len(text) - ANCHOR + 1, np.uint64), np.empty(len(text) - LENGTH + 1, np.int64)
    low = np.uint64(0xFFFFFFFF)
    for at in range(0, len(place), CACHED):  # so few strings at a time that their hashes stay in the processor's cache
        own = rolling(text[at: at + CACHED + LENGTH - 1], ANCHOR)
        anchors[at: at + len(own)] = own
        order = (own & ~low) | np.arange(at, at + len(own), dtype=np.uint64)  # equal hashes: the first one
        place[at: at + CACHED] = sliding_min(order, LENGTH - ANCHOR + 1) & low
    begins = np.cumsum(sizes) - sizes
    stops = begins + np.maximum(sizes - LENGTH + 1, 0)  # after the last string of each piece
    new = np.zeros(len(text) + 1, bool)
    new[1: len(place)] = place[1:] != place[:-1]
    new[begins] = new[stops] = True
    first = np.flatnonzero(new)
    which = np.searchsorted(begins, first, "right") - 1
    count = np.diff(first, append=len(text))
    used = first < stops[which]
    which, first, count = which[used], first[used], count[used]
    return which, first - begins[which], count, anchors[place[first]]


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with a document that has them, one row per block of texts.

    Every document of an anchor that the block repeats gets a row of its own, which is certain and goes to
    any task, so that frequent anchors are spread out.
    """
    for rows, texts in blocks(batches, size=PIECE_BYTES):
        pieces = _pieces(rows.column(0).to_pylist(), texts)
        which, _, _, anchor = regions(pieces)
        doc = np.array([p[0] for p in pieces], np.int64)[which]
        found, first, group, n = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        sure = np.flatnonzero(n[group] > 1)
        own = np.concatenate([doc[first], doc[sure]])
        to = np.concatenate([found, mixed(doc[sure].view(np.uint64))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(to.view(np.int64)), pa.array(np.concatenate([found, anchor[sure]]).view(np.int64)), pa.array(own),
             pa.array(np.arange(len(own)) >= len(found))], names=["to", "anchor", "id", "certain"])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents and anchors of all anchors that occur more than once."""
    if found := list(batches):
        anchor, doc, certain = (np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in found]) for i in (1, 2, 3))
        single = ~certain
        _, group, n = np.unique(anchor[single], return_inverse=True, return_counts=True)
        certain[np.flatnonzero(single)[n[group] > 1]] = True
        yield pa.RecordBatch.from_arrays([pa.array(doc[certain]), pa.array(anchor[certain])], names=["id", "anchor"])


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions whose anchor (third column: a text's list of them) is shared, by anchor.  One equal to an earlier region of the same block is repeated for certain: no bytes."""
    for rows, texts in blocks(batches, size=PIECE_BYTES):
        pieces = _pieces(rows.column(0).to_pylist(), texts)
        found = regions(pieces)
        shared = rows.column(2)
        holder = np.repeat(rows.column(0).to_numpy(), pc.list_value_length(shared).to_numpy(zero_copy_only=False))
        # A document and its anchor as one number, to look up all of them together.
        wanted = mixed(holder.view(np.uint64)) ^ shared.flatten().to_numpy().view(np.uint64)
        docs, offsets = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
        use = np.isin(mixed(docs.view(np.uint64))[found[0]] ^ found[3], wanted)
        which, start, count, anchor = (a[use] for a in found)
        size, doc, at = count + LENGTH - 1, docs[which], offsets[which] + start
        texts = [pieces[k][2][low:high] for k, low, high in zip(which.tolist(), start.tolist(), (start + size).tolist())]
        seen: dict[bytes, int] = {}
        first = np.fromiter(map(seen.setdefault, texts, range(len(texts))), np.int64, len(texts))
        again = (doc[first] != doc) | (at[first] != at)
        to = np.where(again, mixed(mixed(doc.view(np.uint64)) ^ at.view(np.uint64)), anchor)  # those go to any task
        yield pa.RecordBatch.from_arrays(
            [pa.array(to.view(np.int64)), pa.array(doc), pa.array(at), pa.array(size), pa.array(np.array(texts, object), pa.binary(), mask=again)],
            names=["anchor", "id", "start", "size", "bytes"])


def _marked(anchors: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    """For each start in each region, whether its string occurs in an earlier region of the anchor.

    Regions stand in corpus order within their anchor.  Odd ones are matched with the one before, then odd
    pairs with the pair before, and so on: after the last round, each has met all regions before it.
    """
    anchor_start = np.maximum.accumulate(np.where(np.diff(anchors, prepend=anchors[0] ^ 1) != 0, np.arange(len(anchors)), 0))
    number = np.arange(len(anchors)) - anchor_start
    marks = [np.zeros(len(t) - LENGTH + 1, bool) for t in texts]
    useful = np.ones(len(texts), bool)  # has a string that no earlier region had
    for level in range(int(number.max()).bit_length()):
        later = (number >> level & 1).astype(bool)
        group = anchor_start + (number >> level + 1 << level + 1)
        ask, earlier = np.flatnonzero(later & useful), np.flatnonzero(~later & useful)
        earlier = earlier[np.isin(group[earlier], group[ask])]
        if not len(ask):
            continue
        index = RunIndex([texts[i] for i in earlier], group[earlier])
        for i, lengths in zip(ask.tolist(), index.matching_statistics([texts[i] for i in ask], group[ask], LENGTH)):
            marks[i] |= lengths[: len(marks[i])] >= LENGTH
            useful[i] = not marks[i].all()
    return marks


def _later(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings that start earlier in another place: document, start, end."""
    anchors, docs, starts = (rows.column(name).to_numpy() for name in ("anchor", "id", "start"))
    texts = rows.column("bytes").to_pylist()
    first: dict[bytes, int] = {}
    distinct, copies = [], []
    for i in np.lexsort((starts, docs, anchors)).tolist():
        if (same := first.setdefault(texts[i], i)) == i:
            distinct.append(i)
        elif docs[same] != docs[i] or starts[same] != starts[i]:
            copies.append(i)
    marks = _marked(anchors[distinct], [texts[i] for i in distinct])
    gap = np.zeros(1, bool)
    edge = np.diff(np.concatenate([gap, *(m for own in marks for m in (own, gap))]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    offset = np.cumsum([0, *(len(m) + 1 for m in marks)])
    which = np.searchsorted(offset, begin, "right") - 1
    own = np.array(distinct)[which]
    sizes = np.array([len(texts[i]) for i in copies], np.int64)
    return (np.append(docs[own], docs[copies]), np.append(starts[own] + begin - offset[which], starts[copies]),
            np.append(starts[own] + end - offset[which] + LENGTH - 1, starts[copies] + sizes))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, from rows sorted by anchor; whole anchors are compared a few megabytes at a time."""
    names = ["id", "start", "end"]
    held: list[pa.RecordBatch] = []

    def compare(rows: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in _later(rows)], names=names)

    for batch in batches:
        sure = batch.filter(pc.is_null(batch.column("bytes")))
        yield pa.RecordBatch.from_arrays([sure.column("id"), sure.column("start"), pc.add(sure.column("start"), sure.column("size"))], names=names)
        rest = batch.filter(pc.is_valid(batch.column("bytes")))
        while len(rest):
            part, rest = rest.slice(0, 10_000), rest.slice(10_000)
            anchors = part.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            whole = last or (held and held[-1].column("anchor")[-1].as_py() != anchors[0])
            if whole and sum(map(len, held)) + last >= COMPARED_ROWS:
                yield compare(pa.Table.from_batches([*held, part.slice(0, last)]))
                held, part = [], part.slice(last)
            held.append(part)
    if held:
        yield compare(pa.Table.from_batches(held))


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        merged: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in own):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        digest, at = sha256(), 0
        for start, end in [*merged, [len(text), 0]]:
            digest.update(text[at:start])
            at = end
        out.append({"removed": sum(e - s for s, e in merged), "spans": merged, "digest": digest.hexdigest()})
    return pa.array(out, pa.struct([("removed", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("digest", pa.string())]))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and spans ([start, end) in bytes).

    A byte goes if some string of 100 bytes that covers it also starts earlier: in a document with a
    smaller id, or further up in the same one.  Strings are judged on the texts as given and never cross
    documents.  Null texts are empty.  Ids are the documents' keys; rows that repeat one with its text are
    one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sharing = (texts.mapInArrow(_anchored, "to long, anchor long, id long, certain boolean").repartition("to")
               .mapInArrow(_sharing, "id long, anchor long").groupBy("id").agg(F.collect_list("anchor").alias("anchors")))
    # Both joins of the texts are by id, so Spark shuffles the texts once and reads them twice.
    found = (texts.join(sharing, "id").mapInArrow(_regions, "anchor long, id long, start long, size long, bytes binary")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared, "id long, start long, end long"))
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = F.arrow_udf(_kept, "struct<removed:long,spans:array<array<long>>,digest:string>")
    cut = texts.join(spans, "id").select("id", kept("text", "spans").alias("k")).select("id", "k.*").dropDuplicates(["id"])
    whole = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    found_spans = F.coalesce("spans", F.array().cast("array<array<long>>"))
    return whole.join(cut, "id", "left").select(
        F.col("id").alias("doc_id"), "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.size(found_spans).cast("long").alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"),
        found_spans.alias("spans"))
