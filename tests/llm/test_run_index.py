"""The run-length index and repeated passages against plain searches.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import repeats
from tidemark.llm.repeats import repeated_spans
from tidemark.llm.run_index import RunIndex


@pytest.mark.parametrize("letters", [b"a", b"ab", b"ab\0\xf4"])
def test_matching_statistics(letters):
    draw = random.Random(len(letters))

    def text():
        return bytes(draw.choice(letters) for _ in range(draw.randint(1, 40)))

    for _ in range(60):
        groups = np.sort([draw.randint(0, 3) for _ in range(draw.randint(1, 9))])
        texts, asked = [text() for _ in groups], [text() for _ in range(6)]
        own = np.array([draw.choice(groups) for _ in asked])
        for pattern, group, lengths in zip(asked, own, RunIndex(texts, groups).matching_statistics(asked, own)):
            indexed = [t for t, g in zip(texts, groups) if g == group]
            want = [max(n for n in range(len(pattern) - at + 1) if any(pattern[at: at + n] in t for t in indexed))
                    for at in range(len(pattern))]
            assert lengths[:-1].tolist() == want


def test_common_passage_in_many_contexts(spark):
    draw = random.Random(7)

    def noise(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))

    passage, edited = noise(300), []
    for i in range(60):
        at = draw.randint(0, 299)
        own = passage if i % 3 else passage[:at] + "#" + passage[at + 1:]
        edited.append((100 - i, noise(draw.randint(0, 90)) + own[draw.randint(0, 80):] + noise(draw.randint(0, 90))))
    edited += [(200, "x" * 450), (201, "xy" * 150), (202, None)]
    seen, want = set(), {}
    for i, text in sorted(edited):
        own = (text or "").encode()
        gone = bytearray(len(own))
        for at in range(len(own) - 99):
            if own[at: at + 100] in seen:
                gone[at: at + 100] = b"\1" * 100
            seen.add(own[at: at + 100])
        want[i] = sum(gone), hashlib.sha256(bytes(b for b, g in zip(own, gone) if not g)).hexdigest()
    rows = repeated_spans(spark.createDataFrame(edited, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in rows} == want


def test_small_anchors_are_compared_together(monkeypatch):
    draw, calls, later = random.Random(3), [], repeats._later
    monkeypatch.setattr(repeats, "_later", lambda rows: calls.append(len(rows)) or later(rows))
    own = [bytes(draw.choices(b"abcd", k=120)) for _ in range(50)]
    batches = [pa.RecordBatch.from_arrays([pa.array([k, k]), pa.array([1, 2]), pa.array([k * 200] * 2), pa.array([120, 121]), pa.array([t, b"x" + t])],
                                          names=["anchor", "id", "start", "size", "bytes"]) for k, t in enumerate(own)]
    found = pa.Table.from_batches(list(repeats._compared(iter(batches)))).to_pylist()
    assert sorted((r["id"], r["start"], r["end"]) for r in found) == [(2, k * 200 + 1, k * 200 + 121) for k in range(50)]
    assert calls == [100]


def test_regions_do_not_depend_on_how_much_is_hashed_at_once(monkeypatch):
    draw = random.Random(4)
    pieces = [(i, 0, bytes(draw.choices(b"ab", k=n))) for i, n in enumerate([99, 100, 700, 1, 101, 250, 30])]
    whole = repeats.regions(pieces)
    monkeypatch.setattr(repeats, "CACHED", 64)
    assert all((a == b).all() for a, b in zip(whole, repeats.regions(pieces)))
    assert np.bincount(whole[0], whole[2], len(pieces)).tolist() == [max(0, len(p[2]) - 99) for p in pieces]
