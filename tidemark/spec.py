"""Table descriptions.

A :class:`TableSpec` says everything the generic operators need to know about a table: its declared
schema, primary key, the two cursor columns that drive incremental sync, the columns a NOT NULL
constraint protects, column defaults and the foreign keys that cascade on delete.  Operators take a
spec instead of hard-coding one table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child table references ``parent_key`` of ``parent``; deletes cascade."""

    column: str
    parent: str
    parent_key: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ("id",)
    created: str | None = "created_at"
    updated: str | None = "updated_at"
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    fill_nulls: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def field(self, name: str) -> T.StructField:
        return self.schema[name]


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


S, I, L, D, H = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.ShortType()

VISIT_SCHEMA = _schema([
    ("id", S), ("phone_number", S), ("seen", I), ("state", I), ("points", D), ("receipt", D),
    ("countryCode", S), ("remaining", D), ("customer_id", S), ("branch_id", S), ("store_id", S),
    ("cashier_id", S), ("created_at", L), ("updated_at", L), ("expired", I), ("expires_at", L),
    ("order_id", S), ("is_deleted", H), ("is_fraud", H), ("sync_mechanism", S), ("is_bulk_points", S),
])

VISIT_COLUMNS = [f.name for f in VISIT_SCHEMA.fields]

BRANCHES = TableSpec(
    name="branches",
    schema=_schema([("id", S), ("name", S), ("address", S), ("city", S), ("country", S),
                    ("created_at", L), ("updated_at", L)]),
    required=("id", "name"),
)

CASHIERS = TableSpec(
    name="cashiers",
    schema=_schema([("id", S), ("name", S), ("branch_id", S), ("created_at", L), ("updated_at", L)]),
    required=("id", "name", "branch_id"),
    foreign_keys=(ForeignKey("branch_id", "branches"),),
)

STORES = TableSpec(
    name="stores",
    schema=_schema([("id", S), ("name", S), ("branch_id", S), ("created_at", L), ("updated_at", L)]),
    required=("id", "name", "branch_id"),
    foreign_keys=(ForeignKey("branch_id", "branches"),),
)

APP_USERS = TableSpec(
    name="app_users",
    schema=_schema([("id", S), ("phone_number", S), ("name", S), ("created_at", L), ("updated_at", L)]),
    required=("id",),
)

VISITS = TableSpec(
    name="visits",
    schema=VISIT_SCHEMA,
    required=("id", "customer_id", "branch_id", "store_id", "cashier_id", "is_deleted", "is_fraud"),
    defaults={"is_deleted": 0, "is_fraud": 0},
    foreign_keys=(
        ForeignKey("customer_id", "app_users"),
        ForeignKey("branch_id", "branches"),
        ForeignKey("store_id", "stores"),
        ForeignKey("cashier_id", "cashiers"),
    ),
    fill_nulls=True,
)

# The schema of the landed change feed: change metadata followed by the row image.
CHANGE_SCHEMA = T.StructType(
    [T.StructField("lsn", L), T.StructField("op", S), T.StructField("commit_at", L),
     T.StructField("extract_id", L), T.StructField("landed_at", T.TimestampType())]
    + list(VISIT_SCHEMA.fields)
)

CHANGES = TableSpec(name="visit_changes", schema=CHANGE_SCHEMA, key=("lsn",))

# Raw text files stored one line per row.
LINES_SCHEMA = _schema([("file_name", S), ("line_no", I), ("line", S)])

DIMENSIONS = {s.name: s for s in (BRANCHES, STORES, CASHIERS, APP_USERS)}

