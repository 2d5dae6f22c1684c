"""Language-model scores of whole documents, beside those of smoothed word counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import gru
from tidemark.llm.tables import hash_sample, staged
from tidemark.llm.words import blocks, codes, distinct_words, split

END_TOKEN = b"\n"  # no word has white space
END_WORD = codes([END_TOKEN])
LOOKUP_WORDS = 400_000
VOCABULARY = 2_000
FIRST_TEXTS = 3_000
TRAIN_WORDS = 4_000_000
WORDS_PER_WEIGHT = 2
PIECE = 4_096
RATE = 0.005


def _tokens(text: bytes | None) -> np.ndarray:
    return np.concatenate([codes(split(text)), END_WORD])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _ in blocks(batches):
        words, which, _ = distinct_words(rows.column(1))
        n = np.append(np.bincount(which, minlength=len(words)), len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END_WORD).view(np.int64)), pa.array(n)], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all texts (id, text): word (its code), n."""
    return texts.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Codes, in order, and counts of the words above the lowest count at which at most ``most`` remain."""
    by_count = np.array(counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect(), np.int64).reshape(-1, 2)
    fit = by_count[np.cumsum(by_count[:, 1]) <= most]
    least = int(fit[-1, 0]) if len(fit) else np.iinfo(np.int64).max
    found = counts.where(F.col("n") >= least).toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("n").to_numpy()[order], least


def _find(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place in a sorted table, or -1."""
    if not len(table):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, at, -1)


def _numbers(places: np.ndarray, numbering: np.ndarray) -> np.ndarray:
    return np.where(places >= 0, numbering[np.maximum(places, 0)], gru.OTHER)


def _numbered(text: bytes | None, table: np.ndarray, numbering: np.ndarray) -> np.ndarray:
    words = _tokens(text)
    number = _numbers(_find(table, words), numbering) if len(table) else np.zeros(len(words), np.int64)
    number[-1] = gru.END
    return number


def _placed(texts: pa.Array, table: np.ndarray, numbering: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the table, or inverted code, and number of each token of all texts, and where each text's tokens begin.

    Each different word is looked up once.
    """
    words, which, sizes = distinct_words(texts)
    words = np.append(words, END_WORD)
    at = _find(table, words)
    number = _numbers(at, numbering) if len(numbering) else np.zeros(len(words), np.int64)
    number[-1] = gru.END
    ends = np.cumsum(sizes + 1) - 1
    token = np.full(len(which) + len(sizes), len(words) - 1)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = which
    return np.where(at >= 0, at, ~words.view(np.int64))[token], number.astype(np.int32)[token], ends - sizes


def _more(model: dict, texts: list[np.ndarray], words: int) -> dict[str, np.ndarray]:
    """The model after these texts; many words run in wider streams, with longer steps, which take less time a word."""
    width = min(max(words // 4_000, gru.STREAMS), 16 * gru.STREAMS)
    return gru.train(texts, 0, 1, RATE * (width / gru.STREAMS) ** 0.5, model, width=width)


def _trained(table: np.ndarray, numbering: np.ndarray, model: dict):
    """Each task goes on learning from its own texts and returns its weights in pieces, with its number of words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts, held, total = model, [], 0, 0
        for rows, _ in blocks(batches):
            _, number, starts = _placed(rows.column(1), table, numbering)
            for text in np.split(number, starts[1:]):
                texts.append(text)
                held += len(texts[-1])
                if held >= TRAIN_WORDS:
                    own, texts, held, total = _more(own, texts, held), [], 0, total + held
        if texts:
            own, total = _more(own, texts, held), total + held
        if total:
            flat = np.concatenate([w.ravel() for w in own.values()])
            pieces = [flat[at: at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([total] * len(pieces), pa.int64()),
                                              pa.array(pieces, pa.binary())], names=["piece", "words", "weights"])

    return each


def _mean(pieces: pa.Table) -> pa.Table:
    """One piece of the weights, averaged over the tasks by their numbers of words."""
    words = pieces.column("words").to_numpy()
    weights = np.stack([np.frombuffer(w, np.float32) for w in pieces.column("weights").to_pylist()])
    mean = (words / words.sum() @ weights).astype(np.float32)
    return pa.table({"piece": pieces.column("piece")[:1], "weights": pa.array([mean.tobytes()], pa.binary())})


def train_on_all(texts: DataFrame, table: np.ndarray, numbering: np.ndarray, model: dict) -> dict[str, np.ndarray]:
    """The model after one round over all texts (id, text), each task learning from its own."""
    trained = texts.mapInArrow(_trained(table, numbering, model), "piece int, words long, weights binary")
    rows = trained.groupBy("piece").applyInArrow(_mean, "piece int, weights binary").collect()
    if not rows:
        return model
    flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows, key=lambda r: r.piece)])
    parts = np.split(flat, np.cumsum([w.size for w in model.values()])[:-1])
    return {k: part.reshape(w.shape) for (k, w), part in zip(model.items(), parts)}


def _scored(table: np.ndarray, n: np.ndarray, numbering: np.ndarray, model: dict):
    logs = np.log10(n + 0.5)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng()
        for batch in batches:
            texts, rest, sums = [], [], []
            for rows, _ in blocks([batch]):
                at, number, starts = _placed(rows.column(1), table, numbering)
                known, other = at >= 0, number == gru.OTHER
                log = np.where(known, logs[np.maximum(at, 0)], 0) if len(logs) else np.zeros(len(at))
                texts += np.split(number, starts[1:])
                rest += np.split(~at[~known], np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))[:-1])
                sums.append([np.diff(starts, append=len(at)), *(np.add.reduceat(c, starts, dtype=float) for c in (known, log, other, log * other))])
            if texts:
                columns = [pa.array(c) for c in np.concatenate(sums, axis=1).astype(float)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(draw.integers(1 << 62, size=len(texts))), *columns,
                     pa.array(gru.log_likelihoods(model, texts) / np.log(10)), pa.array(rest, pa.list_(pa.int64()))],
                    names=["id", "row", "tokens", "known", "logs", "others", "other_logs", "sequence", "rest"])

    return each


def language_model_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10).

    Tokens are lower-case words and one end per text; null and empty texts are just an end.
    ``training`` says which rows may be learned from.  ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1)))
    over tokens, from counts over all training rows.  ``score`` is the recurrent model's: it predicts the
    most frequent words and "another word" in sequence, and another word has its share of that by the same
    smoothed counts.  The number of words it predicts grows with the square root of the training tokens.
    The weights start from about ``FIRST_TEXTS`` texts; then every task learns from all its training texts,
    and the tasks' weights are averaged.

    The counts of up to ``LOOKUP_WORDS`` frequent words travel with the tasks.  All rarer words are
    joined with the count table, so memory doesn't depend on the number of words.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = docs.where(training).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = staged(word_counts(learned), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table, n, least = frequent_words(counts, LOOKUP_WORDS)

    numbering = np.zeros(len(table), np.int64)
    size = VOCABULARY + 2 * int(total**0.5)
    top = [i for i in np.lexsort((table, -n)) if table[i] != END_WORD[0]][:size]
    numbering[top] = np.arange(2, len(top) + 2)
    first = hash_sample(learned, "id", FIRST_TEXTS).orderBy(F.xxhash64("id"), "id").select(F.col("text").cast("binary")).collect()
    model = gru.train([_numbered(text, table, numbering) for (text,) in first], len(top) + 2)
    # A task sends back its weights, so each gets at least WORDS_PER_WEIGHT words for every weight it sends.
    tasks = int(total) // (WORDS_PER_WEIGHT * sum(w.size for w in model.values()))
    model = train_on_all(learned.coalesce(max(tasks, 1)), table, numbering, model)

    schema = ("id long, row long, tokens double, known double, logs double, others double, other_logs double, "
              "sequence double, rest array<long>")
    scored = staged(texts.mapInArrow(_scored(table, n, numbering, model), schema), "scores")
    # Texts often share their rare words, which come from copies: each row counts its own words first.
    rare = scored.select("row", F.explode("rest").alias("word"))
    rare = (rare.join(counts.where(F.col("n") < least), "word", "left").groupBy("row")
            .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    inside = int(n[top].sum()) + int(n[table == END_WORD[0]].sum())
    others, other_words = total - inside, distinct - len(top) - 1
    zero = F.lit(0.0)
    return scored.join(rare, "row", "left").select(
        F.col("id").alias("doc_id"), F.col("tokens").cast("long").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", zero)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("sequence") + F.col("other_logs") + F.coalesce("more_logs", zero)
         - F.col("others") * float(np.log10(max(others, 0) + 0.5 * (max(other_words, 0) + 1)))).alias("score"))
