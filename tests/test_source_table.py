"""Following a changing table delivers each new row once, wherever the stream is stopped."""

import pytest

from tests.helpers import rows
from tests.test_lanes import visits
from tidemark.plans.replica import ParquetReplica
from tidemark.session import new_work_dir
from tidemark.streaming.changes import ALL_AVAILABLE
from tidemark.streaming.source_table import Delivery, VersionedTable, delivered_schema, follow_table

#: (id, created_at, updated_at) of each version.
VERSIONS = [
    [("a", 1, None), ("b", 2, 5), ("b", 2, 5), ("none", None, None)],
    [("a", 1, 6), ("b", 2, 5), ("late", 1, None), ("c", 3, None), ("new none", None, None)],
    [],
    [("a", 1, 6), ("c", 3, 7), ("d", 9, 2), ("e", 4, None), ("f", 3, None)],
]
DELIVERED = {(0, "a"), (0, "b"), (0, "none"), (1, "a"), (1, "c"), (3, "c"), (3, "e")}


def parts(spark):
    work = new_work_dir(spark, "followed")
    return VersionedTable(spark, f"{work}/source"), ParquetReplica(spark, f"{work}/sink", schema=delivered_schema()), f"{work}/checkpoint"


def follow(table, sink, checkpoint):
    query = follow_table(table, sink, checkpoint, ALL_AVAILABLE)
    query.awaitTermination()


@pytest.mark.parametrize("stops", [(3,), (0, 1, 2, 3), (1, 3)], ids=["one start", "a start each", "two starts"])
def test_each_row_is_delivered_once(spark, stops):
    table, sink, checkpoint = parts(spark)
    for version, content in enumerate(VERSIONS):
        assert table.publish(visits(spark, content)) == version
        if version in stops:
            follow(table, sink, checkpoint)
    follow(table, sink, checkpoint)
    found = rows(sink.read().select("source_version", "id"))
    assert set(found) == DELIVERED and found[(0, "b")] == 2 and sum(found.values()) == len(DELIVERED) + 1


def test_a_stop_between_delivery_and_checkpoint_repeats_nothing(spark):
    table, sink, checkpoint = parts(spark)
    for content in VERSIONS[:2]:
        table.publish(visits(spark, content))
    Delivery(table, sink).up_to(1)  # as if the stream had died before its checkpoint knew
    before = rows(sink.read())
    follow(table, sink, checkpoint)
    assert rows(sink.read()) == before


def test_a_failed_delivery_is_made_up_for(spark, monkeypatch):
    table, sink, checkpoint = parts(spark)
    for content in VERSIONS:
        table.publish(visits(spark, content))
    written = sink._write

    def fail_after_writing(df, name):
        written(df, name)
        if name.startswith("version-000000001"):
            raise OSError("made-up failure")

    monkeypatch.setattr(sink, "_write", fail_after_writing)
    with pytest.raises(Exception, match="made-up failure"):
        follow(table, sink, checkpoint)
    monkeypatch.setattr(sink, "_write", written)
    follow(table, sink, checkpoint)
    assert set(rows(sink.read().select("source_version", "id"))) == DELIVERED
