"""Data quality jobs over the source schema: NOT NULL, keys, foreign keys, quarantine, deletes."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sizing import written_side
from tidemark.jobs import tables
from tidemark.operators import integrity, repairs
from tidemark.operators.changes import edited_columns
from tidemark.operators.integrity import Relationship, Table
from tidemark.operators.null_values import null_stand_ins
from tidemark.operators.rules import propose_rules
from tidemark.session import new_work_dir
from tidemark.spec import APP_USERS, BRANCHES, CASHIERS, DIMENSIONS, STORES, VISIT_COLUMNS, VISITS

WALK_IN_CUSTOMER = "usr_walkin_guest"

# The visits table under its stored name, and where each foreign key of the schema points.
VISIT_RELATIONSHIPS = [
    Relationship("visit_source", "customer_id", "app_users"),
    Relationship("visit_source", "branch_id", "branches"),
    Relationship("visit_source", "store_id", "stores"),
    Relationship("visit_source", "cashier_id", "cashiers"),
]
DIMENSION_RELATIONSHIPS = [
    Relationship("stores", "branch_id", "branches"),
    Relationship("cashiers", "branch_id", "branches"),
]
REFERENCE_COLUMNS = ["customer_id", "branch_id", "store_id", "cashier_id"]


def schema_tables(spark: SparkSession, tables_dir: str) -> dict[str, Table]:
    return {
        "visit_source": Table("visit_source", tables.visit_source(spark, tables_dir), VISITS),
        "branches": Table("branches", tables.branches(spark, tables_dir), BRANCHES),
        "stores": Table("stores", tables.stores(spark, tables_dir), STORES),
        "cashiers": Table("cashiers", tables.cashiers(spark, tables_dir), CASHIERS),
        "app_users": Table("app_users", tables.app_users(spark, tables_dir), APP_USERS),
    }


def _q(c: str) -> str:
    return f'"{c}"'


_REQUIRED = {"visit_source": list(VISITS.required), "branches": list(BRANCHES.required),
             "stores": list(STORES.required), "cashiers": list(CASHIERS.required),
             "app_users": list(APP_USERS.required)}

NOT_NULL_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name FROM {t} WHERE {_q(c)} IS NULL"
    for t, cols in _REQUIRED.items() for c in cols) + "\n)"


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values a NOT NULL constraint of the source schema would reject, across visits and dimensions."""
    t = schema_tables(spark, tables_dir)
    return integrity.not_null_violations(list(t.values()))


FK_ORPHANS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{r.child}' AS table_name, c.id, '{r.column}' AS column_name, c.{r.column} AS value "
    f"FROM {r.child} c WHERE c.{r.column} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.id = c.{r.column})"
    for r in VISIT_RELATIONSHIPS + DIMENSION_RELATIONSHIPS) + "\n)"


def fk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent, over all six relationships."""
    t = schema_tables(spark, tables_dir)
    return integrity.fk_orphans(t, VISIT_RELATIONSHIPS + DIMENSION_RELATIONSHIPS)


PK_DUPLICATES_SQL = "SELECT id, count(*) AS copies FROM visit_source GROUP BY id HAVING count(*) > 1"


def pk_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source visit ids found on more than one row, with their row count."""
    return integrity.pk_duplicates(tables.visit_source(spark, tables_dir), VISITS)


_REPORT_REQUIRED = ["customer_id", "branch_id", "store_id", "cashier_id", "is_deleted", "is_fraud"]

INTEGRITY_REPORT_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS \"check\", id, '{c}' AS column_name FROM visit_source WHERE {c} IS NULL"
     for c in _REPORT_REQUIRED]
    + ["SELECT 'duplicate_key', id, 'id' FROM visit_source GROUP BY id HAVING count(*) > 1"]
    + [f"SELECT 'orphan', c.id, '{r.column}' FROM visit_source c WHERE c.{r.column} IS NOT NULL "
       f"AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.id = c.{r.column})" for r in VISIT_RELATIONSHIPS]
) + "\n)"


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint fault of the source visits: NULL required values, repeated keys, orphans."""
    t = schema_tables(spark, tables_dir)
    visits = t["visit_source"]
    nulls = (integrity.not_null_violations([visits], {"visit_source": _REPORT_REQUIRED})
             .select(F.lit("not_null").alias("check"), "id", "column_name"))
    dups = (integrity.pk_duplicates(visits.df, VISITS)
            .select(F.lit("duplicate_key").alias("check"), "id", F.lit("id").alias("column_name")))
    orphans = (integrity.fk_orphans(t, VISIT_RELATIONSHIPS)
               .select(F.lit("orphan").alias("check"), "id", "column_name"))
    return nulls.unionByName(dups).unionByName(orphans).distinct()


QUARANTINE_BAD_VISITS_SQL = """
WITH flags AS (
  SELECT v.id,
    (v.customer_id IS NULL OR v.branch_id IS NULL OR v.store_id IS NULL OR v.cashier_id IS NULL) AS null_required,
    ((v.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users p WHERE p.id = v.customer_id))
     OR (v.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches p WHERE p.id = v.branch_id))
     OR (v.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.id = v.store_id))
     OR (v.cashier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cashiers p WHERE p.id = v.cashier_id))) AS orphan
  FROM visit_source v),
per_id AS (SELECT id, count(*) > 1 AS duplicate, bool_or(null_required) AS null_required, bool_or(orphan) AS orphan
           FROM flags GROUP BY id)
SELECT id, list_filter(['duplicate', 'null_required', 'orphan'],
                       lambda x: (x = 'duplicate' AND duplicate) OR (x = 'null_required' AND null_required)
                                 OR (x = 'orphan' AND orphan)) AS reasons
FROM per_id WHERE duplicate OR null_required OR orphan
"""


def quarantine_reasons(visits: DataFrame, t: dict[str, Table]) -> DataFrame:
    """(id, reasons) for every visit id with at least one reason, reasons sorted ascending.

    Repeats and NULL references come from one aggregate per id; orphan references from the ids that
    :func:`tidemark.operators.integrity.orphan_keys` finds, joined on the unique id.
    """
    row_null = F.array_contains(F.array(*[F.col(c).isNull() for c in REFERENCE_COLUMNS]), True)
    per_id = visits.groupBy("id").agg((F.count(F.lit(1)) > 1).alias("_dup"), F.max(row_null).alias("_null_any"))
    tables_here = dict(t)
    tables_here["visit_source"] = Table("visit_source", visits, VISITS)
    orphans = integrity.orphan_keys(tables_here, VISIT_RELATIONSHIPS).withColumn("_orph_any", F.lit(True))
    flagged = per_id.join(orphans, "id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_dup"), F.lit("duplicate")),
        F.when(F.col("_null_any"), F.lit("null_required")),
        F.when(F.col("_orph_any").isNotNull(), F.lit("orphan"))))
    return flagged.select("id", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def quarantine_split(visits: DataFrame, reasons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, one per id; failing rows with their reasons)."""
    bad = visits.join(reasons, "id").select(*VISIT_COLUMNS, "reasons")
    clean = visits.join(reasons, "id", "left_anti").select(*VISIT_COLUMNS)
    return clean, bad


def quarantine_bad_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the source into a clean table and a quarantine of failing rows with their reasons.

    Both tables are written under the shared work folder; the result lists each quarantined id once
    with its sorted reasons, read back from the quarantine table.  The reasons (one row per failing
    id) are written once; while their file is small, Spark broadcasts them to both splits, which then
    need no shuffle of the visits.
    """
    t = schema_tables(spark, tables_dir)
    visits = t["visit_source"].df
    reasons = written_side(quarantine_reasons(visits, t))
    clean, bad = quarantine_split(visits, reasons)
    out = new_work_dir(spark, "quarantine")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").dropDuplicates(["id"]).select("id", "reasons")


DEDUPE_SOURCE_EXTRACT_SQL = "SELECT DISTINCT * FROM visit_source"


def dedupe_source_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: repeated copies of the export removed (map-side combined before the shuffle)."""
    return tables.visit_source(spark, tables_dir).dropDuplicates(["id"])


CASCADE_DELETE_BRANCH_SQL = """
WITH root AS (SELECT b.id FROM branches b JOIN visit_source v ON v.branch_id = b.id
              GROUP BY b.id ORDER BY count(*) DESC, b.id LIMIT 1),
rs AS (SELECT id FROM stores WHERE branch_id IN (SELECT id FROM root)),
rc AS (SELECT id FROM cashiers WHERE branch_id IN (SELECT id FROM root)),
rv AS (SELECT id FROM visit_source WHERE branch_id IN (SELECT id FROM root)
       OR store_id IN (SELECT id FROM rs) OR cashier_id IN (SELECT id FROM rc))
SELECT DISTINCT * FROM (
  SELECT 'branches' AS table_name, id FROM root
  UNION ALL SELECT 'stores', id FROM rs
  UNION ALL SELECT 'cashiers', id FROM rc
  UNION ALL SELECT 'visit_source', id FROM rv)
"""


def busiest_branch(visits: DataFrame, branches: DataFrame) -> DataFrame:
    """The branch id with the most visit rows (ties to the smallest id), as a one-row DataFrame."""
    counts = visits.groupBy(F.col("branch_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(branches.select("id"), "id", "left_semi")
            .orderBy(F.col("_n").desc(), F.col("id").asc()).limit(1).select("id"))


def cascade_delete_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the busiest branch and everything that depends on it through cascading foreign keys.

    The surviving rows of each table are written parents first; the result is the removed keys.
    """
    t = schema_tables(spark, tables_dir)
    del t["app_users"]
    busiest = busiest_branch(t["visit_source"].df, t["branches"].df)
    root = spark.createDataFrame(busiest.collect(), busiest.schema)  # one id, found once for all relationships
    removed, survivors = integrity.cascade_delete(t, VISIT_RELATIONSHIPS + DIMENSION_RELATIONSHIPS,
                                                  "branches", root)
    # The removed keys are small and feed every later step; keep them instead of recomputing the chain.
    for df in removed.values():
        df.persist(StorageLevel.MEMORY_AND_DISK)
    out = new_work_dir(spark, "cascade")
    integrity.removed_report(removed).write.mode("overwrite").parquet(f"{out}/removed")
    for name in integrity.parents_first(list(t), VISIT_RELATIONSHIPS + DIMENSION_RELATIONSHIPS):
        survivors[name].write.mode("overwrite").parquet(f"{out}/{name}")
    for df in removed.values():
        df.unpersist()
    return spark.read.parquet(f"{out}/removed")


def withdraw_branches(t: dict[str, Table], rels: list[Relationship], roots: DataFrame) -> DataFrame:
    """Delete branches and all that depends on them, though the foreign keys form a cycle; the removed keys by depth.

    The surviving rows of each table are written beside them.
    """
    out = new_work_dir(roots.sparkSession, "withdrawn")
    integrity.cascade_depths(t, rels, "branches", roots).write.parquet(f"{out}/removed")
    removed = roots.sparkSession.read.parquet(f"{out}/removed")
    for table in t.values():
        integrity.surviving_rows(table, rels, removed).write.parquet(f"{out}/{table.name}")
    return removed


def parents_for_orphans(visits: DataFrame, t: dict[str, Table]) -> DataFrame:
    """Per reference of the visits that names no parent: its visits, and the parents it was probably meant for."""
    columns = [(r.column, r.parent) for r in VISIT_RELATIONSHIPS]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c, _ in columns])
    ids = reduce(DataFrame.unionAll, [t[parent].df.select(F.lit(c).alias("column_name"), "id") for c, parent in columns])
    orphans = written_side(repairs.orphan_values(visits.dropDuplicates(["id"]).select(F.inline(pairs)), ids))
    return repairs.suggest_parents(orphans, ids).select("column_name", "value", F.col("uses").alias("visits"), "parents")


ERASE_CUSTOMER_SQL = f"""
SELECT 'app_users' AS table_name, count(*) FILTER (WHERE id = '{WALK_IN_CUSTOMER}') AS removed_rows FROM app_users
UNION ALL SELECT 'visit_source', count(*) FILTER (WHERE customer_id = '{WALK_IN_CUSTOMER}') FROM visit_source
UNION ALL SELECT 'visit_target', count(*) FILTER (WHERE customer_id = '{WALK_IN_CUSTOMER}') FROM visit_target
"""


def erase_customer(spark: SparkSession, tables_dir: str, customer_id: str = WALK_IN_CUSTOMER) -> DataFrame:
    """Erase one customer account and, by cascade, all of its visits in the source and the replica.

    Each table is rewritten without the erased rows in one pass; an observation counts the removed
    rows during the same write.
    """
    out = new_work_dir(spark, "erase")
    plan = [("app_users", tables.app_users(spark, tables_dir), F.col("id")),
            ("visit_source", tables.visit_source(spark, tables_dir), F.col("customer_id")),
            ("visit_target", tables.visit_target(spark, tables_dir), F.col("customer_id"))]
    counts = []
    for name, df, key in plan:
        hit = F.coalesce(key == F.lit(customer_id), F.lit(False))
        obs = Observation(f"erase_{name}")
        df.observe(obs, F.count_if(hit).alias("removed")).filter(~hit).write.mode("overwrite").parquet(
            f"{out}/{name}")
        counts.append((name, int(obs.get["removed"])))
    return spark.createDataFrame(counts, "table_name string, removed_rows bigint")



BRANCH_MISMATCHES_SQL = """
WITH v AS (SELECT DISTINCT id, branch_id, store_id, cashier_id FROM visit_source)
SELECT v.id, 'store_id' AS column_name, v.branch_id AS visit_branch, s.branch_id AS other_branch
FROM v JOIN stores s ON s.id = v.store_id WHERE s.branch_id IS DISTINCT FROM v.branch_id
UNION ALL
SELECT v.id, 'cashier_id', v.branch_id, c.branch_id
FROM v JOIN cashiers c ON c.id = v.cashier_id WHERE c.branch_id IS DISTINCT FROM v.branch_id
"""


def branch_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits whose store or cashier belongs to another branch than the visit itself.

    Such visits point at data-entry or sync problems and distort per-branch reports.  The visits are
    joined with the two dimensions by key; Spark broadcasts a dimension when its size estimate allows.
    """
    visits = (tables.visit_source(spark, tables_dir).select("id", "branch_id", "store_id", "cashier_id")
              .dropDuplicates(["id"]))
    frames = []
    for column, dim in (("store_id", tables.stores(spark, tables_dir)), ("cashier_id", tables.cashiers(spark, tables_dir))):
        d = dim.select(F.col("id").alias("_dim_id"), F.col("branch_id").alias("other_branch"))
        j = visits.join(d, F.col(column) == F.col("_dim_id"))
        frames.append(j.filter(~F.col("other_branch").eqNullSafe(F.col("branch_id")))
                      .select("id", F.lit(column).alias("column_name"), F.col("branch_id").alias("visit_branch"),
                              "other_branch"))
    return frames[0].unionByName(frames[1])


_CHANGED_SQL = ", ".join(f"""CASE WHEN c."{c}" IS DISTINCT FROM b."{c}" THEN '{c}' END""" for c in VISIT_COLUMNS)
CHANGE_AUDIT_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY extract_id) AS k FROM visit_changes) WHERE k = 1),
images AS (SELECT lsn, {', '.join(f'"{c}"' for c in VISIT_COLUMNS)} FROM c
           UNION ALL SELECT NULL, * FROM (SELECT DISTINCT * FROM visit_source)),
p AS (SELECT lsn, id, lag(lsn) OVER w AS before, row_number() OVER w AS place FROM images
      WINDOW w AS (PARTITION BY id ORDER BY lsn NULLS FIRST))
SELECT c.lsn, c.id, c.commit_at, CASE WHEN p.place > 1 THEN list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) END AS changed_columns
FROM c JOIN p ON p.lsn = c.lsn LEFT JOIN images b ON b.id = c.id AND b.lsn IS NOT DISTINCT FROM p.before AND p.place > 1
WHERE c.op = 'u'
"""


def change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that each edit of the change feed changed; edits that leave updated_at alone escape the sync."""
    return edited_columns(tables.visit_changes(spark, tables_dir), tables.visit_source(spark, tables_dir))


def choose_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each nullable visit column, how often the replica's stand-in for NULL is a real value, and a better one."""
    return null_stand_ins(tables.visit_source(spark, tables_dir), VISITS)


def propose_table_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, required columns, dependencies and references that hold in the source tables, as rules for their specs."""
    parents = {name: getattr(tables, name)(spark, tables_dir) for name in DIMENSIONS}
    found = [propose_rules(rows, parents).select(F.lit(name).alias("table_name"), "rule", "columns", "target")
             for name, rows in {"visit_source": tables.visit_source(spark, tables_dir), **parents}.items()]
    return reduce(DataFrame.unionAll, found)
