"""Token counts equal those of whole texts, wherever long texts are cut."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import token_counts
from tidemark.llm.token_counts import pieces, read_tokenizer

SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def content():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer(content):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content)


def whole(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


ALPHABET = st.sampled_from(["a", "Z", "'", "s", "'re", " ", "  ", "\n", "\t", " ", " ", "\x1c", "9", ".", "é", "漢", "。",
                            "क्", "👩‍👩‍👧", "́", SPECIAL, "<|", "endoftext", "|>"])


@settings(max_examples=300, deadline=None)
@given(text=st.lists(ALPHABET, max_size=60).map("".join), size=st.integers(1, 12))
def test_pieces_add_up_to_the_whole_text(tokenizer, text, size):
    cut = list(pieces(text, [SPECIAL], size))
    assert "".join(cut) == text
    assert sum(whole(tokenizer, p) for p in cut) == whole(tokenizer, text)


def test_counts_of_odd_rows(spark, content, tokenizer):
    long = "one two, three's 4th\n\n  of many " * 20_000
    texts = [None, "", " ", "Hello world", f"a{SPECIAL}b {SPECIAL}", long, "漢字。" * 40_000, "x" * 100_000, "Hello world"]
    # The other columns bear the names of results, made up for the test.
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, over_limit string")
    got = {r["doc_id"]: r for r in token_counts.token_counts(docs, content, 512).collect()}
    for i, text in enumerate(texts):
        n = whole(tokenizer, text)
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), n, n > 512)
    assert len(got) == len(texts)


def test_texts_of_other_tokenizers_stay_whole(spark):
    content = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    from tokenizers import Tokenizer

    text = "Some Words  don't. " * 9_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert token_counts.token_counts(docs, content, 10).first()["n_tokens"] == whole(Tokenizer.from_str(content), text)


def test_empty_table(spark, content):
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), content, 512).count() == 0
