"""Text jobs on small rows: plain versions, round trips, and odd input.  All texts are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (chat, components, exact_copies, gru, languages, leaks, licenses, near_copies, perplexity, pieces,
                          quality, repeats, words)

DOCS = "doc_id long, text string, lang string, source string, digest string, id string, n long, _keep string"
WORDS = [a + b for a in "ka lo mi ru te so".split() for b in "nar pel dit fo gus hem".split()]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    return {0: base, 1: base.replace(" ", "\n\t", 3), 2: " ".join(edited), 3: None, 4: "", 5: " \n ", 6: "one", 7: "one",
            8: prose(2, 30_000), 9: prose(3, 80) + " " + base[:400], 10: "Été " * 40, 11: "😀 12 !", 12: base + " " + base}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beside doc_id and text have names that the jobs use themselves."""
    rows = [(i, t, "en" if i % 2 else "fr", "s", "x", "x", 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies(spark, docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    rows = exact_copies.mark_copies(docs.union(docs.where("doc_id = 2"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text, own = next((t, g) for t, g in groups.items() if r.doc_id in g)
        size = len(own) + (r.doc_id == 2)
        assert (r.keep_id, r.group_size, r.kept) == (own[0], size, r.doc_id == own[0])
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_copies.drop_copies(docs.union(docs.where("doc_id = 2")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in groups.values())


def test_near_copies(docs, texts):
    found = {r.doc_id: r for r in near_copies.near_copy_groups(docs, 4).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [1, 2, 7, 12]
    assert found[2].component_id == found[1].component_id == 0 and found[7].component_id == 6
    assert [found[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.components(links).collect()} == {1}


def test_edited_test_items_are_found(spark, docs):
    item = prose(50, 40)
    edited = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    more = spark.createDataFrame([(100, prose(51, 90) + " " + edited + ". " + prose(52, 90)), (101, item.upper()), (102, prose(53, 200))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(54, 40))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.leaked_items(docs.select("doc_id", "text").union(more), items).collect()}
    assert set(found) == {(100, 1), (101, 1)}
    assert (found[100, 1].first_word, found[100, 1].last_word) == (90, 129) and found[101, 1].similarity == 1
    assert leaks.leaked_items(docs, items.limit(0)).count() == 0


def test_alignment_against_a_plain_table():
    draw = np.random.default_rng(1)
    for _ in range(30):
        a, b = draw.integers(0, 4, 12), draw.integers(0, 4, 17)
        h = np.zeros((13, 18), int)
        for i in range(12):
            for j in range(17):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert leaks.best_alignment(a, b)[0] == h.max()


def test_reply_trees_choose_the_best_branch_and_read_back(spark):
    rows = [("t", 1, None, "user", "hi <|im_end|>", 0.0), ("t", 2, 1, "assistant", "<\\|low", 0.1), ("t", 3, 1, "assistant", "a\n<|b", 0.9),
            ("t", 4, 3, None, None, 0.9), ("loop", 1, 2, "user", "x", 1.0), ("loop", 2, 1, "user", "y", 1.0), ("one", 1, None, "user", "", None)]
    made = chat.format_trees(spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double"))
    back = {r.tree: r for r in made.select("tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"),
                                           chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert set(back) == {"t", "one"} and back["t"].leaf == 4 and back["t"].learned == "a\n<|b"
    assert [tuple(t) for t in back["t"].turns] == [("user", "hi <|im_end|>"), ("assistant", "a\n<|b"), ("", "")]


def test_quality_of_shouting(spark):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(240)] + [(900, None), (901, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(0, None)], "doc_id long, quality int")
    found = quality.quality_scores(texts, labels, F.col("doc_id") < 160).collect()
    assert len(found) == 242 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in found if 160 <= r.doc_id < 900]) > 0.95
    assert {r.score for r in quality.quality_scores(texts, labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_languages_of_switching_text(spark):
    known = {"aa": "baru deno gipa lomu".split(), "bb": "xeth quov zych wrix".split()}

    def line(seed, name, n=50):
        draw = random.Random(seed)
        return " ".join(draw.choice(known[name]) + draw.choice(known[name]) for _ in range(n))

    rows = [(i, line(i, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(60)]
    model = languages.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, line(91, "aa")), (2, line(92, "aa", 30) + " " + line(93, "bb", 10)), (3, None), (4, "12 !?"), (5, "")]
    found = {r.doc_id: r for r in languages.document_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "aa", "und", "und", "und"]
    assert np.allclose(found[2].words, [30, 10], atol=1)


def test_forward_backward_against_all_paths():
    draw = np.random.default_rng(2)
    scores, steps = draw.standard_normal((4, 3)), draw.standard_normal((3, 3))
    want, total = np.zeros((4, 3)), 0
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        total += p
        for i, k in enumerate(path):
            want[i, k] += p
    assert np.allclose(languages.forward_backward(scores, np.array([0]), np.array([4]), steps), want / total, atol=1e-5)


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        own = (t or "").encode()
        gone = bytearray(len(own))
        for at in range(len(own) - 99):
            if own[at: at + 100] in seen:
                gone[at: at + 100] = b"\1" * 100
            seen.add(own[at: at + 100])
        kept = bytes(b for b, g in zip(own, gone) if not g)
        want[i] = (len(own), sum(gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.repeated_spans(docs).collect()}
    assert found == want and want[12][1] > 0


def test_repeated_passages_shuffle_texts_once(spark, docs):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        found = repeats.repeated_spans(docs)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(setting, before)
    assert sum("ReusedExchange" in line and "text#" in line for line in plan.splitlines()) == 1


def test_license_notices(spark, docs):
    wrapped = dict(licenses.NOTICES)["MIT"].replace("persons to whom", "people to whom")
    more = spark.createDataFrame([(1, "kanar.\nReleased under the MIT license\nlopel"), (2, "mipel\n\n" + wrapped + "\n\nsofo"), (3, "license")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(more.union(docs.select("doc_id", "text"))).collect()}
    assert found == {(1, "MIT"), (2, "MIT")}


def test_license_notices_inside_longer_lines(spark):
    rows = [(1, "Copyright 2020 Example Ltd. All rights reserved."), (2, "The tool is small and fast. Released under the MIT License."),
            (3, "# Licensed under the Apache\n# License, Version 2.0. Parts are released under the MIT License, others not."),
            (4, "This file is subject to the terms and conditions of the house.")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "reserved"), (2, "MIT"), (3, "Apache-2.0"), (3, "MIT")]


def test_license_notices_name_the_right_license(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    rows = [(1, header.format("General Public", 2)), (2, header.format("Affero General Public", 3)), (3, header.format("Lesser General Public", 3)),
            (4, header.format("General Public", 3)), (5, licenses.BSD_OPENING), (6, licenses.BSD_OPENING + licenses.BSD_CONDITIONS)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "GPL-2.0"), (2, "AGPL-3.0"), (3, "LGPL-3.0"), (4, "GPL-3.0"),
                                                            (5, "BSD-2-Clause"), (5, "BSD-3-Clause"), (6, "BSD-2-Clause")]


def test_license_notices_compare_each_place_once(docs):
    plan = licenses.license_notices(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("zip_with(") == 1 and plan.count("aggregate(") == 2


def test_language_model_is_a_distribution_and_carries_state():
    model = gru.train([np.array([2, 3, 4, 5, 1] * 10)] * 30, 8, rounds=80)
    start = [gru.log_likelihoods(model, [np.array([w])])[0] for w in range(8)]
    assert abs(np.exp(start).sum() - 1) < 1e-4
    texts = [np.array([2, 3, 4, 5, 1]), np.array([5, 3, 2, 4, 1]), np.array([1])]
    wide, narrow = gru.log_likelihoods(model, texts), gru.log_likelihoods(model, texts, together=1, window_words=1)
    assert np.allclose(wide, narrow, atol=1e-4) and wide[0] > wide[1]


def test_a_word_costs_little_in_a_large_vocabulary():
    start = gru.counted_model(np.ones(10_000))
    learned = gru.train([np.array([2, 3, 4, 5, 1] * 200)], 0, 1, start=start)
    for name, most in (("x", 5), ("v", 1), ("w", 1)):
        changed = (learned[name] != start[name]).reshape(len(start[name]), -1).any(axis=1)
        assert 0 < changed.sum() <= most
    choices = sum(table.shape[-1] for name, table in start.items() if name.endswith("0"))
    assert choices < 4 * 10_000 ** (1 / 3)  # what a word is picked from, over all levels
    every = gru.log_likelihoods(learned, [np.array([w]) for w in range(10_000)])
    assert abs(np.exp(every).sum() - 1) < 1e-3


def test_language_model_learns_from_the_rows_of_every_task(spark):
    rows = spark.range(0, 800, 1, 2).select("id", F.when(F.col("id") < 400, F.repeat(F.lit("a b c "), 200)).otherwise(F.repeat(F.lit("d e f "), 200)).alias("text"))
    table = np.sort(perplexity.codes([b"a", b"b", b"c", b"d", b"e", b"f", b"\n"]))
    numbering = np.arange(2, 9)
    start = gru.counted_model(np.ones(9))
    learned = perplexity.train_on_all(rows, table, numbering, start)
    for text in (b"a b c a b c a b c", b"d e f d e f d e f"):
        number = [perplexity._numbered(text, table, numbering)]
        assert gru.log_likelihoods(learned, number)[0] > gru.log_likelihoods(start, number)[0] + 2


def test_each_different_word_is_looked_up_once(monkeypatch):
    seen = []
    monkeypatch.setattr(words, "xxh3_64_intdigest", lambda word: seen.append(word) or len(word))
    monkeypatch.setattr(words, "KNOWN_WORDS", 0)  # nothing is remembered from text to text
    texts = ["b  AA\x0bb\x1cb ", None, "", " \n", "aa b\n", "É aa"] * 3
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    counts = pa.Table.from_batches(list(perplexity._counted(iter([batch]))))
    assert sum(counts["n"].to_pylist()) == sum(len((t or "").encode().split()) + 1 for t in texts)
    assert sorted(seen) == sorted({w for t in texts for w in (t or "").encode().lower().split()})


def test_scores_of_counts(docs, texts):
    words = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in texts.items()}
    learned = [w for i, own in words.items() if i != 9 for w in own]
    found = {r.doc_id: r for r in perplexity.language_model_scores(docs, F.col("doc_id") != 9).collect()}
    n, v = len(learned), len(set(learned))
    for i, own in words.items():
        base = sum(np.log10((learned.count(w) + 0.5) / (n + 0.5 * (v + 1))) for w in own[:500])
        assert (found[i].n_tokens, found[i].train_tokens) == (len(own), n)
        assert i == 8 or abs(found[i].base_score - base) < 1e-6


def test_pieces_match_the_library(spark, docs, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encode, decode = pieces.encoder(model), pieces.decoder(model)
    library = pieces._processor(model)
    for r in docs.select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", decode("ids").alias("back")).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "") and r.back == library.decode(r.ids)
    for text in ("  a\n b", " ", "\n\n x  \n", "a▁▁b\r\n;\r x", "é  ﬁ\t\t b 12 345", "\x00a \x01"):
        assert pieces.encode_texts(model, [text]).to_pylist()[0] == library.encode(text)


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert exact_copies.mark_copies(none).count() == near_copies.near_copy_groups(none).count() == 0
    assert repeats.repeated_spans(none).count() == licenses.license_notices(none).count() == 0
    assert languages.document_languages(none, languages.train_languages(none)).count() == 0
    assert perplexity.language_model_scores(none, F.lit(True)).count() == 0
    assert quality.quality_scores(none, none.select("doc_id", F.lit(1).alias("quality")), F.lit(True)).count() == 0
