"""Ranked search finds what scoring every document for every query finds."""

import math
import random
import re

import pytest

from tidemark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def plain_search(docs, queries, top):
    """Every document scored for every query, without any bound."""
    words = [(i, split(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(split(text))
    held = {t: sum(t in w for _, w in words) for terms in asked.values() for t in terms}
    out = []
    for q, terms in asked.items():
        scored = []
        for doc, w in words:
            m = 10 + 90 * len(w) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * w.count(t) // (1000 * w.count(t) + 8 * m))
                        for t in terms if t in w)
            if score > 0:
                scored.append((-score, doc))
        out += [(q, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def frames(spark, docs, queries):
    # The further columns bear the names of results, made up for the test.
    return (spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int"),
            spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, rank string"))


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("bucket_terms", [50, 2_000_000])
def test_equals_plain_search(spark, monkeypatch, bucket_terms):
    monkeypatch.setattr(ranked_search, "BUCKET_TERMS", bucket_terms)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(vocabulary, common, k=draw.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # copies tie and rank by id
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 20])))) for i in range(40)] + [(99, docs[7][1])]
    assert found(ranked_search.best_documents(*frames(spark, docs, queries), top=10)) == plain_search(docs, queries, 10)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "Äb-ÄB äb"), (4, "one_two One"), (5, "one " * 50_000 + "rare"), (6, "one two"), (6, "one two"), (7, "...")]
    queries = [(1, "ÄB"), (2, None), (3, "ONE"), (3, "two"), (4, "!?"), (5, "rare"), (6, "absent")]
    assert found(ranked_search.best_documents(*frames(spark, docs, queries), top=3)) == plain_search(docs, queries, 3)


def test_queries_in_several_rounds(spark, monkeypatch):
    docs = [(i, f"word{i % 7} and word{i % 3}") for i in range(50)]
    queries = [(i, f"word{i}") for i in range(9)]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 3)
    assert found(ranked_search.best_documents(*frames(spark, docs, queries), top=4)) == plain_search(docs, queries, 4)


def test_empty_tables(spark):
    docs, queries = frames(spark, [(1, "a b")], [(1, "a")])
    assert ranked_search.best_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.limit(0)).count() == 0
