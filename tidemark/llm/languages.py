"""Language of documents, from word labels of a linear-chain conditional random field.

Every word of a text gets the chances of each language by the forward-backward method, so texts that
switch languages are told apart part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.perplexity import frequent_words
from tidemark.llm.tables import hash_sample, staged, unused_names
from tidemark.llm.words import blocks, codes, split

FEATURES = 1 << 15
LEXICON_WORDS = 50_000
FIT_TEXTS = 500
KNOWN_WORDS = 300_000
#: Words times languages scored at once.
CELLS = 2_000_000


def word_features(word: bytes) -> list[int]:
    """Numbers of a word's beginnings, endings and runs of three letters."""
    w = b"<" + word.decode("utf-8", "replace").lower().encode() + b">"
    return [crc32(p) % FEATURES for p in (b"^" + w[:2], b"^" + w[:4], b"$" + w[-2:], b"$" + w[-4:],
                                          *(w[i: i + 3] for i in range(len(w) - 2)))]


class Emissions(dict):
    """A number for each distinct word, and by number its score per language and whether it has letters."""

    def __init__(self, model: dict):
        self.model, self.new = model, []
        self.scores = np.zeros((0, len(model["languages"])), np.float32)
        self.letters = np.zeros(0, bool)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def score_new(self) -> None:
        if self.new:
            self.scores = np.concatenate([self.scores, score_words(self.model, self.new)])
            self.letters = np.concatenate([self.letters, [any(map(str.isalpha, w.decode("utf-8", "replace"))) for w in self.new]])
            self.new = []


def lexicon_scores(model: dict, words: list[bytes]) -> np.ndarray:
    table, scores = model["lexicon"]
    out = np.zeros((len(words), len(model["languages"])), np.float32)
    if len(table):
        own = codes(words)
        at = np.minimum(np.searchsorted(table, own), len(table) - 1)
        found = table[at] == own
        out[found] = scores[at[found]]
    return out


def score_words(model: dict, words: list[bytes]) -> np.ndarray:
    features = [word_features(w) for w in words]
    starts = np.cumsum([0, *map(len, features[:-1])])
    return (np.add.reduceat(model["weights"][np.concatenate(features)], starts)
            + model["trust"] * lexicon_scores(model, words)).astype(np.float32)


def forward_backward(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     switches: np.ndarray | None = None) -> np.ndarray:
    """Chances of each label at each word.  Text i has ``lengths[i]`` words from ``starts[i]`` on; longest first.

    Adds the expected number of steps from each label to each other to ``switches``, if given.
    """
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward, falling = np.empty_like(local), -lengths
    before = np.ones((len(lengths), scores.shape[1]), np.float32)
    longest = int(lengths.max(initial=0))
    for t in range(longest):
        at = starts[: np.searchsorted(falling, -t, "left")] + t
        now = local[at] * (before[: len(at)] @ step if t else 1)
        forward[at] = before = now / now.sum(1, keepdims=True)
    after = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest - 1, -1, -1):
        at = starts[: np.searchsorted(falling, -t, "left")] + t
        own = after[: len(at)]
        next_ = (own * local[at]) @ step.T
        if switches is not None and t:
            before, now = forward[at - 1], own * local[at]
            switches += before.T @ (now / (before @ step * now).sum(1, keepdims=True)) * step
        forward[at] *= own
        after[: len(at)] = next_ / next_.sum(1, keepdims=True)
    return forward / forward.sum(1, keepdims=True)


def fit(texts: list[tuple[str, bytes]], languages: list[str], lexicon: tuple[np.ndarray, np.ndarray], rounds: int = 300) -> dict:
    """Learn feature weights and transitions from texts of known language.

    Training lines switch language at random: each joins stretches of 3 to 40 words from random texts, so
    that the transitions are learned from words whose language is known.
    """
    k = len(languages)
    model = {"languages": languages, "lexicon": lexicon, "trust": 0.5, "weights": np.zeros((FEATURES, k), np.float32),
             "transitions": (np.eye(k) * 2).astype(np.float32)}
    by_language = [[w for w in (split(t) for name, t in texts if name == own) if w] for own in languages]
    able = [i for i, t in enumerate(by_language) if t]
    if len(able) < 2:
        return model
    draw = np.random.default_rng(3)
    squares = {"weights": np.full((FEATURES, k), 1e-4, np.float32), "transitions": np.full((k, k), 1e-4, np.float32)}
    width, lines = 64, 48
    for step in range(rounds):
        words, truth = [], []
        for _ in range(lines):
            line, labels = [], []
            while len(line) < width:
                own = able[draw.integers(len(able))]
                text = by_language[own][draw.integers(len(by_language[own]))]
                size, at = draw.integers(3, 41), draw.integers(len(text))
                line += text[at: at + size]
                labels += [own] * len(text[at: at + size])
            words += line[:width]
            truth += labels[:width]
        distinct = list(dict.fromkeys(words))
        place = dict(zip(distinct, range(len(distinct))))
        rows, truth = np.array([place[w] for w in words]), np.array(truth)
        scores = score_words(model, distinct)[rows]
        switches = np.zeros((k, k), np.float32)
        chances = forward_backward(scores, np.arange(lines) * width, np.full(lines, width), model["transitions"], switches)
        wrong = chances.copy()
        wrong[np.arange(len(truth)), truth] -= 1
        by_word = np.zeros((len(distinct), k), np.float32)
        np.add.at(by_word, rows, wrong)
        features = [word_features(w) for w in distinct]
        grads = {"weights": np.zeros((FEATURES, k), np.float32), "transitions": np.zeros((k, k), np.float32)}
        np.add.at(grads["weights"], np.concatenate(features), np.repeat(by_word, [len(f) for f in features], 0))
        actual = truth.reshape(lines, width)
        np.add.at(switches, (actual[:, :-1], actual[:, 1:]), -1)
        grads["transitions"] = switches
        for name, g in grads.items():
            squares[name] += g * g
            model[name] -= 0.3 * g / np.sqrt(squares[name])
    return model


def _counted(languages: list[str]):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            own = np.array([languages.index(x) for x in rows.column(0).to_pylist()])
            for k in np.unique(own):
                words, n = np.unique(np.concatenate([codes(split(texts[i])) for i in np.flatnonzero(own == k)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), k)), pa.array(words.view(np.int64)), pa.array(n)],
                                                 names=["language", "word", "n"])

    return each


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict:
    """Fit a model to documents of known language; rows without one are passed over.

    The lexicon counts the words of every row and keeps the ``LEXICON_WORDS`` most frequent ones; feature
    weights are fitted to about ``FIT_TEXTS`` whole texts per language, chosen by a hash of their ids.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    languages = [r[0] for r in known.select("lang").distinct().orderBy("lang").collect()]
    counts = staged(known.select("lang", "text").mapInArrow(_counted(languages), "language long, word long, n long")
                    .groupBy("language", "word").agg(F.sum("n").alias("n")), "words")
    table, _, _ = frequent_words(counts.groupBy("word").agg(F.sum("n").alias("n")), LEXICON_WORDS)
    sizes = dict(counts.groupBy("language").agg(F.sum("n")).collect())
    held = np.full((len(table), len(languages)), 0.5)
    least = counts.sparkSession.createDataFrame(pa.table({"word": table.view(np.int64)}))
    own = counts.join(F.broadcast(least), "word").toArrow()
    held[np.searchsorted(table, own.column("word").to_numpy().view(np.uint64)), own.column("language").to_numpy()] += own.column("n").to_numpy()
    logs = np.log(held / np.array([sizes.get(i, 0) + 1 for i in range(len(languages))]))
    logs = (logs - logs.mean(1, keepdims=True)).astype(np.float32) if len(languages) else logs
    texts = []
    for name in languages:
        rows = hash_sample(known.where(F.col("lang") == name), "id", FIT_TEXTS).orderBy(F.xxhash64("id"), "id")
        texts += [(name, bytes(t or b"")) for (t,) in rows.select(F.col("text").cast("binary")).collect()]
    return fit(texts, languages, (table, logs))


def _labelled(model: dict):
    def texts_labelled(emissions: Emissions, numbers: list[np.ndarray]) -> np.ndarray:
        """Words with letters per text and language, as expected by the model."""
        emissions.score_new()
        lengths = np.array([len(n) for n in numbers])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([numbers[i] for i in order])
        starts = np.cumsum(lengths[order]) - lengths[order]
        full = lengths[order] > 0
        out = np.zeros((len(numbers), len(model["languages"])))
        if full.any():
            chances = forward_backward(emissions.scores[flat], starts[full], lengths[order][full], model["transitions"])
            chances *= emissions.letters[flat][:, None]
            out[order[full]] = np.add.reduceat(chances, starts[full])
        return out

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model["languages"]
        emissions = Emissions(model)
        for batch in batches:
            parts, numbers, held = [], [], 0
            for _, texts in blocks([batch]):
                for text in texts:
                    words = split(text)
                    numbers.append(np.fromiter(map(emissions.__getitem__, words), np.int64, len(words)))
                    held += len(numbers[-1])
                if held * max(1, len(languages)) > CELLS:
                    parts.append(texts_labelled(emissions, numbers))
                    numbers, held = [], 0
                    if len(emissions) > KNOWN_WORDS:
                        emissions = Emissions(model)
            if numbers:
                parts.append(texts_labelled(emissions, numbers))
            if len(emissions) > KNOWN_WORDS:
                emissions = Emissions(model)
            if parts:
                words = np.concatenate(parts)
                total = words.sum(1)
                some = total > 0
                best = words.argmax(1) if len(languages) else np.zeros(len(words), int)
                score = np.where(some, words.max(1, initial=0) / np.maximum(total, 1e-9), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([languages[b] if s else "und" for b, s in zip(best, some)], pa.string()),
                     pa.array(np.minimum(score, 1.0)), pa.array(list(words), pa.list_(pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "words"])

    return each


def document_languages(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, lang_pred, score and words.

    ``words`` holds the expected number of words in each of the model's languages, in their order;
    ``lang_pred`` is the language with most of them and ``score`` its share.  A text that is null or has
    no letters is ``und`` with score 0.  Words without letters link their neighbours but don't count.
    """
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _labelled(model), "doc_id long, lang_pred string, score double, words array<double>")


def keep_told(docs: DataFrame, model: dict, least: float = 0.3, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The input rows whose language can be told, with all their columns and a missing language filled in.

    Texts without letters go, and so do those in which no language has the share ``least`` of the words.
    """
    own, lang = unused_names(docs, "_id", "_told")
    told = (document_languages(docs, model, id_col, text_col).where((F.col("lang_pred") != "und") & (F.col("score") >= least))
            .select(F.col("doc_id").alias(own), F.col("lang_pred").alias(lang)).dropDuplicates([own]))
    return docs.join(told, docs[id_col] == told[own]).withColumn(lang_col, F.coalesce(lang_col, lang)).drop(own, lang)
