"""The sync command between database tables.  A stand-in answers the reads and writes, so no database is needed."""

import pytest
from pyspark.sql import functions as F

from tidemark import sync_command
from tidemark.operators.lanes import high_water_marks
from tidemark.session import exists, new_work_dir
from tidemark.plans import locations
from tidemark.sources import jdbc
from tidemark.spec import VISITS


@pytest.mark.parametrize("url, table, stored", [
    ("jdbc:postgresql://h/d", "Visits", (None, "visits")), ("jdbc:postgresql://h/d", 'Shop."Visits"', ("shop", "Visits")),
    ("jdbc:clickhouse://h/d", "Shop.Visits", ("Shop", "Visits")), ("jdbc:oracle:thin:@h", "shop.visits", ("SHOP", "VISITS")),
    ("jdbc:postgresql://h/d", '"a.b"."c""d"', ("a.b", 'c"d'))])
def test_names_are_looked_up_as_the_database_stores_them(url, table, stored):
    assert jdbc.stored_name(jdbc.Connection(url), table) == stored


@pytest.mark.parametrize("url, sql", [
    ("jdbc:postgresql://h/d", 'SELECT * FROM visits ORDER BY "id" LIMIT 5'),
    ("jdbc:mysql://h/d", "SELECT * FROM visits ORDER BY `id` LIMIT 5"),
    ("jdbc:sqlserver://h", 'SELECT TOP 5 * FROM visits ORDER BY "id"'),
    ("jdbc:oracle:thin:@h", 'SELECT * FROM visits ORDER BY "id" FETCH FIRST 5 ROWS ONLY')])
def test_previews_are_ordered_and_cut_by_the_database(monkeypatch, url, sql):
    sent = []
    monkeypatch.setattr(jdbc, "jdbc_query_scan", lambda spark, conn, text: sent.append(text))
    locations.preview_at(None, f"{url}#visits", 5, "id")
    assert sent == [sql]


def test_locations(monkeypatch):
    # Made-up login for the test.
    monkeypatch.setenv("SOURCE_DB_USER", "reader")
    monkeypatch.setenv("SOURCE_DB_PASSWORD", "not-a-secret")
    conn, table = locations.database_table("jdbc:postgresql://h/d?ssl=true#shop.visits", "source")
    assert table == "shop.visits"
    assert conn.options() == {"url": "jdbc:postgresql://h/d?ssl=true", "user": "reader", "password": "not-a-secret"}
    assert locations.database_table("s3a://bucket/visits#1", "source") is None
    with pytest.raises(ValueError, match="names no table"):
        locations.database_table("jdbc:postgresql://h/d", "source")


class Databases:
    """Tables by URL and name, kept as Parquet; answers what the JDBC functions would send."""

    def __init__(self, spark, monkeypatch):
        self.spark, self.root, self.ranges = spark, new_work_dir(spark, "databases"), []
        monkeypatch.setattr(locations, "jdbc_table_scan", self.scan)
        monkeypatch.setattr(locations, "even_ranges", lambda spark, conn, table, column, n: (column, n))
        for name, answer in [("jdbc_table_scan", self.scan), ("table_exists", self.exists), ("jdbc_append", self.append),
                             ("jdbc_query_scan", self.query)]:
            monkeypatch.setattr(f"tidemark.plans.replica.{name}", answer)

    def path(self, conn, table):
        return f"{self.root}/{conn.url.split(':')[1]}/{table}"

    def exists(self, spark, conn, table):
        return exists(spark, self.path(conn, table))

    def scan(self, spark, conn, table, partitioning=None):
        self.ranges.append(partitioning)
        return spark.read.parquet(self.path(conn, table))

    def append(self, df, conn, table, *args, **options):
        df.write.mode("append").parquet(self.path(conn, table))

    def query(self, spark, conn, sql):
        assert sql.startswith('SELECT MAX("updated_at")')
        return high_water_marks(self.scan(spark, conn, sql.rpartition(" ")[2]), VISITS)


def test_sync_from_database_to_database(spark, monkeypatch, sf0001):
    databases = Databases(spark, monkeypatch)
    visits = spark.read.parquet(f"{sf0001}/visit_source.parquet")
    source, replica = "jdbc:postgresql://h/shop#visits", "jdbc:clickhouse://h/dwh#visits"
    upper = visits.withColumnRenamed("countryCode", "COUNTRYCODE").withColumn("extra", F.lit(1))
    databases.append(upper, *locations.database_table(source, "source"))
    state = new_work_dir(spark, "state")

    first = sync_command.start(spark, source, replica, state, ranges=4)
    assert (first.mode, first.rows_after) == ("backfill", visits.count())
    assert ("created_at", 4) in databases.ranges
    assert sync_command.start(spark, source, replica, state).mode == "noop"

    edited = upper.limit(3).withColumn("updated_at", F.lit(first.new_updated + 60).cast("long"))
    databases.append(edited, *locations.database_table(source, "source"))
    again = sync_command.start(spark, source, replica, state)
    assert (again.mode, again.updated_rows, again.created_rows) == ("delta", 3, 0)
    stored = spark.read.parquet(f"{databases.root}/clickhouse/visits")
    assert stored.columns == VISITS.columns and stored.count() == visits.count() + 3


def test_a_sync_without_state_folder_is_refused():
    with pytest.raises(SystemExit):
        sync_command.main(["/tables/visits", "/replica"])


def test_preview_of_a_path(spark, sf0001, capsys):
    sync_command.main([f"{sf0001}/branches.parquet", "--preview", "2"])
    first = sorted(r["id"] for r in spark.read.parquet(f"{sf0001}/branches.parquet").collect())[:2]
    shown = capsys.readouterr().out
    assert all(i in shown for i in first)
