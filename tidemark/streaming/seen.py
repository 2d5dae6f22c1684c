"""Which change numbers a stream has seen, kept as ranges.

Log sequence numbers are given out one after the other, so what has been seen soon closes up.  A thousand
numbers in a row take as much state as one; only gaps add to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Numbers that share one state entry.  It bounds an entry's size and spreads the numbers over the tasks.
BLOCK = 1 << 14


def within(numbers: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Whether each number lies in one of the ranges, which are sorted and include both ends."""
    if not len(lows):
        return np.zeros(len(numbers), bool)
    at = np.searchsorted(lows, numbers, "right") - 1
    return (at >= 0) & (numbers <= highs[np.maximum(at, 0)])


def joined(lows: np.ndarray, highs: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new numbers added, neighbours closed up."""
    order = np.argsort(np.concatenate([lows, new]), kind="stable")
    low, high = np.concatenate([lows, new])[order], np.concatenate([highs, new])[order]
    starts = np.flatnonzero(np.append(True, low[1:] > high[:-1] + 1))
    return low[starts], high[np.append(starts[1:] - 1, len(high) - 1)]


def _unseen(columns: list[str]):
    """What picks the rows of one block whose numbers are new to the stream."""

    def each(_, rows: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
        lows, highs = (np.array(part, np.int64) for part in (seen.get if seen.exists else ([], [])))
        changed = False
        for batch in rows:
            batch = batch.drop_duplicates("lsn")
            new = batch[~within(batch["lsn"].to_numpy(), lows, highs)]
            if len(new):
                changed = True
                lows, highs = joined(lows, highs, new["lsn"].to_numpy())
                yield new[columns]
        if changed:
            seen.update((lows.tolist(), highs.tolist()))

    return each


def unseen_changes(stream: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each change that the stream delivers for the first time; ``lsn`` numbers the changes.

    Deliveries of one ``lsn`` carry the same change, so it doesn't matter which of them comes through.
    Any of Spark's state stores can hold what has been seen.
    """
    schema = T.StructType([stream.schema[c] for c in columns])
    picked = stream.select(F.floor(F.col("lsn") / BLOCK).alias("_block"), "lsn", *[c for c in columns if c != "lsn"])
    return picked.groupBy("_block").applyInPandasWithState(
        _unseen(columns), schema, "lows array<bigint>, highs array<bigint>", "append", GroupStateTimeout.NoTimeout)
