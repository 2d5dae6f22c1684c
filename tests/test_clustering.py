"""Files cut along the curve are of even size and can be skipped by lookups on any clustered column."""

from collections import Counter
from itertools import product

import pytest

from tests.helpers import rows
from tests.test_lanes import visits
from tidemark.jobs import sync, tables
from tidemark.operators.clustering import clustered, hilbert_position


@pytest.mark.parametrize("n, bits", [(1, 3), (2, 3), (3, 3), (4, 2)])
def test_the_curve_visits_each_cell_once_and_moves_to_neighbours(n, bits):
    cells = sorted(product(range(1 << bits), repeat=n), key=lambda c: hilbert_position(c, bits))
    assert sorted(hilbert_position(c, bits) for c in cells) == list(range(1 << n * bits))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def share_of_files(found, column):
    """The files whose range covers a value, as a share, averaged over the column's values."""
    files = found.groupby("file_no")[column].agg(["min", "max"])
    values = found[column].unique()
    return sum(((files["min"] <= v) & (v <= files["max"])).mean() for v in values) / len(values)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_lookups_skip_most_files(spark, data_root, size):
    folder = f"{data_root}/{size}"
    df = sync.clustered_replica(spark, folder)
    assert rows(df.drop("file_no")) == rows(tables.visit_target(spark, folder))
    found = df.select("file_no", "id", "customer_id", "branch_id").toPandas()
    sizes = found["file_no"].value_counts()
    assert len(sizes) == 64 and sizes.max() <= 2 * len(found) / 64
    assert all(share_of_files(found, c) <= 0.4 for c in ("id", "customer_id", "branch_id"))


def test_nulls_and_one_value_for_all(spark):
    df = visits(spark, [(str(i), None, 1) for i in range(500)] + [(None, 1, 1)] * 3)
    parts = clustered(df, ["id", "created_at", "updated_at"], 8)
    assert rows(parts) == rows(df)
    sizes = Counter(r[0] for r in parts.selectExpr("spark_partition_id()").collect())
    assert len(sizes) == 8 and max(sizes.values()) < 2 * 503 / 8
    assert clustered(df.limit(0), ["id"], 4).count() == 0
