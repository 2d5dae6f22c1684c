"""Properties over random small replicas and sources (Hypothesis), each checked against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_lanes import visits
from tidemark.operators import lanes, versions

cursor = st.one_of(st.none(), st.integers(min_value=0, max_value=30))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), cursor, cursor), max_size=25)
mark = st.one_of(st.none(), st.integers(min_value=0, max_value=30))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows, wu=mark, wc=mark)
def test_lanes_match_their_rules(spark, rows, wu, wc):
    src = visits(spark, rows)
    marks = lanes.Marks(wu, wc, 1)
    got = sorted(((r["id"], r["created_at"], r["updated_at"], r["lane"])
                  for r in lanes.incremental_delta(src, marks).collect()), key=str)
    want = []
    for vid, c, u in rows:
        up = wu is None or (u is not None and u > wu)
        cr = wc is None or (u is None and c is not None and c > wc)
        if up or cr:
            want.append((vid, c, u, "updated" if up else "created"))
    assert got == sorted(want, key=str)


@SETTINGS
@given(rows=rows, replayed=st.lists(st.integers(min_value=0, max_value=24), max_size=6))
def test_replaying_rows_changes_no_resolution(spark, rows, replayed):
    base = visits(spark, rows)
    again = visits(spark, rows + [rows[i] for i in replayed if i < len(rows)])
    def keyset(df):
        return sorted(map(tuple, df.select("id", "created_at", "updated_at").collect()), key=str)
    assert keyset(versions.collapse_replays(base)) == keyset(versions.collapse_replays(again))
    assert keyset(versions.latest_by_key(base)) == keyset(versions.latest_by_key(again))
