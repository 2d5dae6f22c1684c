"""Document quality: random-indexing word vectors, pooled per document, scored by a small neural network."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import hash_sample, staged
from tidemark.llm.words import blocks, codes, mixed

SLOTS, DIMENSIONS = 1 << 13, 32
FIT_ROWS = 30_000
HIDDEN = 32
#: Runs of letters and digits, and runs of other signs, so that "word!!" counts as "word" and "!!".
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+")


def _slots(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every token of all texts, and each text's number of tokens."""
    found = [codes(TOKEN.findall(t)) if t else codes([]) for t in texts]
    return (np.concatenate(found) & np.uint64(SLOTS - 1)).astype(np.int64), np.array([len(f) for f in found])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up, for each token's slot, the index vectors of its neighbours: two places with a sign each."""
    index = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64))
    total = np.zeros(SLOTS * DIMENSIONS)
    for _, texts in blocks(batches):
        slots, sizes = _slots(texts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        same = text[1:] == text[:-1]
        for word, near in ((slots[1:][same], slots[:-1][same]), (slots[:-1][same], slots[1:][same])):
            for k in (0, 20):
                drawn = index >> np.uint64(k)
                place, sign = (drawn >> np.uint64(1)) % np.uint64(DIMENSIONS), 2.0 * (drawn & np.uint64(1)) - 1
                total += np.bincount(word * DIMENSIONS + place.astype(np.int64)[near], sign[near], len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "value"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A unit vector for each token slot, from the neighbours it has in all texts (id, text)."""
    cells = texts.mapInArrow(_contexts, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vectors = np.zeros(SLOTS * DIMENSIONS)
    vectors[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(vectors: np.ndarray):
    """The mean and the spread of a document's word vectors; zeros without tokens."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            slots, sizes = _slots(texts)
            out, has = np.zeros((len(sizes), 2 * DIMENSIONS), np.float32), sizes > 0
            if len(slots):
                starts = (np.cumsum(sizes) - sizes)[has]
                own = vectors[slots]
                n = sizes[has][:, None]
                mean = np.add.reduceat(own, starts) / n
                spread = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean * mean, 0))
                out[has] = np.hstack([mean, spread])
            ends = np.arange(len(sizes) + 1, dtype=np.int32) * 2 * DIMENSIONS
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(out.reshape(-1)))],
                                             names=["id", "pooled"])

    return each


def _logits(m: dict, x: np.ndarray) -> np.ndarray:
    return np.tanh((x - m["mean"]) / m["scale"] @ m["a"] + m["a0"]) @ m["b"] + m["b0"]


def fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> dict:
    """A two-layer network for the chance of label 1, with its temperature set on a fifth of the rows.

    Without both labels there is nothing to learn, and every score is the share of label 1 (0.5 without rows).
    """
    draw = np.random.default_rng(5)
    m = {"mean": x.mean(0) if len(x) else 0.0, "scale": x.std(0) + 1e-3 if len(x) else 1.0,
         "a": draw.standard_normal((x.shape[1], HIDDEN)) / 8, "a0": np.zeros(HIDDEN), "b": np.zeros(HIDDEN), "b0": np.zeros(1)}
    share = (y.sum() + 1) / (len(y) + 2)
    m["b0"] += np.log(share / (1 - share))
    m["temperature"] = 1.0
    if len(np.unique(y)) < 2:
        return m
    order = draw.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5:]
    names = ("a", "a0", "b", "b0")
    moments, step = {k: [np.zeros_like(m[k]), np.zeros_like(m[k])] for k in names}, 0
    for _ in range(rounds):
        draw.shuffle(fit)
        for at in range(0, len(fit), 256):
            rows = fit[at: at + 256]
            z = (x[rows] - m["mean"]) / m["scale"]
            h = np.tanh(z @ m["a"] + m["a0"])
            d = (1 / (1 + np.exp(-(h @ m["b"] + m["b0"]))) - y[rows]) / len(rows)
            back = d[:, None] * m["b"] * (1 - h * h)
            step += 1
            for k, g in zip(names, (z.T @ back + 1e-4 * m["a"], back.sum(0), h.T @ d, d.sum(keepdims=True))):
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                m[k] -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = _logits(m, x[held])
        tries = np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean() for t in tries]
        m["temperature"] = float(tries[int(np.argmin(loss))])
    return m


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score (chance of quality 1) and predicted (1 from 0.5).

    ``labels`` has doc_id and quality (0, 1 or null: no label), and ``training`` says which of its rows may
    be learned from.  Word vectors come from all texts and see no label.  The network is fitted to
    about ``FIT_ROWS`` labelled rows, chosen by a hash of their ids.  Null and empty texts pool to zeros
    and are scored like others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pooled = staged(texts.mapInArrow(_pooled(word_vectors(texts)), "id long, pooled array<float>"), "pooled")
    known = labels.where(training & F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), "quality")
    sample = pooled.join(hash_sample(known, "id", FIT_ROWS), "id").orderBy(F.xxhash64("id"), "id", "quality").toArrow()
    x = np.array(sample.column("pooled").to_pylist(), float).reshape(-1, 2 * DIMENSIONS)
    model = fit_network(x, sample.column("quality").to_numpy().astype(float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)
            score = 1 / (1 + np.exp(-np.clip(_logits(model, x) / model["temperature"], -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return pooled.mapInArrow(scored, "doc_id long, score double, predicted int")
