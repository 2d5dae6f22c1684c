"""The ranges of seen numbers let each number through once and stay small."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tidemark.session import new_work_dir
from tidemark.streaming import seen
from tidemark.streaming.changes import ALL_AVAILABLE


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), min_size=1, unique=True), max_size=8))
def test_ranges_hold_exactly_the_numbers_added(batches):
    lows = highs = np.array([], np.int64)
    held = set()
    for batch in batches:
        numbers = np.array(batch, np.int64)
        assert seen.within(numbers, lows, highs).tolist() == [n in held for n in batch]
        new = numbers[~seen.within(numbers, lows, highs)]
        if len(new):
            lows, highs = seen.joined(lows, highs, new)
        held |= set(batch)
        assert {n for low, high in zip(lows, highs) for n in range(low, high + 1)} == held
        assert all(b > a + 1 for a, b in zip(highs, lows[1:]))


def test_stream_lets_each_change_through_once_over_restarts(spark):
    work, found, states = new_work_dir(spark, "seen"), [], []
    for start in range(3):
        # Every landing repeats the latter half of the one before; 7 comes last of all.
        numbers = [n for n in range(start * 5000, start * 5000 + 10_000) if n != 7] + [7] * (start == 2)
        spark.createDataFrame([(n, "c") for n in numbers * 2], "lsn bigint, op string").coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema("lsn bigint, op string").option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        query = (seen.unseen_changes(stream, ["lsn", "op"]).writeStream.option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(**ALL_AVAILABLE).foreachBatch(lambda df, _: found.append(rows(df))).start())
        query.awaitTermination()
        states.append(query.recentProgress[-1].stateOperators[0].numRowsTotal)
    together = sum(found, start=type(found[0])())
    assert set(together) == {(n, "c") for n in range(20_000)} and max(together.values()) == 1
    assert max(states) <= 2  # one entry per block of numbers
