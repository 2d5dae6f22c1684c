"""Stages keep the rows and columns they should, whatever those are called."""

from tidemark.llm import exact_copies


def test_one_row_of_equal_texts_stays_with_all_columns(spark):
    # The columns _digest and _keep bear the names of working columns, made up for the test.
    rows = [(3, "a  b", 1, "x"), (1, "a b", 2, "y"), (2, "other", 3, None), (4, None, 4, "z"), (5, "", 5, "z"), (6, "a\nb", 6, "x"),
            (2, "other", 3, None), (7, "long " * 50_000, 7, "x"), (None, "no id", 8, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest int, _KEEP string")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a b", 2, "y"), (2, "other", 3, None), (4, None, 4, "z"), (7, "long " * 50_000, 7, "x"), (None, "no id", 8, "x")], key=str)
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0


def test_only_repeated_texts_are_shuffled(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {min(i, 90)}") for i in range(100)], "doc_id long, text string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        for bits in (exact_copies.FILTER_BITS, 1):  # a full filter lets everything through to the comparison
            monkeypatch.setattr(exact_copies, "FILTER_BITS", bits)
            kept = exact_copies.drop_copies(docs)
            assert kept._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 1  # of the copies
            assert sorted(r.doc_id for r in kept.collect()) == list(range(91))
    finally:
        spark.conf.set(setting, before)
