"""CSV in and out: files stored one line per row, Spark CSV directories, and id lists.

Parsing runs inside Spark's own CSV reader (``from_csv``), one line at a time, so a table of lines of
any size is parsed in parallel.  The conventions follow the seed files:

* a field in double quotes may hold commas; a doubled quote inside it is one quote;
* an unquoted empty field is NULL, while a quoted empty string ``""`` is the empty string;
* white space around fields is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import strip_key_text
from tidemark.spec import TableSpec

# A NULL marker that cannot appear in text, so that "" reads as '' and only an empty field as NULL.
_NULL_MARKER = "\u0000"

READ_OPTIONS = {"escape": '"', "quote": '"', "nullValue": _NULL_MARKER,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

WRITE_OPTIONS = {"escape": '"', "quote": '"', "header": "true", "nullValue": "", "emptyValue": '""',
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

APOSTROPHE_AND_CR = "'\r"  # what the seed loader deletes by default


def as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def data_lines(lines: DataFrame, file_filter=None) -> DataFrame:
    """Lines after each file's header (line 1), optionally only of files matching ``file_filter``."""
    out = lines.filter(F.col("line_no") > 1)
    if file_filter is not None:
        out = out.filter(file_filter)
    return out


def parse_lines(lines: DataFrame, schema: T.StructType, delete_chars: str | None = None,
                strip_one_cr: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a ``line`` column as CSV into ``schema`` (fields by position, numbers may be quoted).

    ``delete_chars`` are removed from the whole line before parsing (the seed loader deletes carriage
    returns and apostrophes); otherwise one trailing carriage return is removed.  ``keep`` columns of
    the input are carried along.
    """
    line = F.col("line")
    if delete_chars:
        line = F.translate(line, delete_chars, "")
    elif strip_one_cr:
        line = F.regexp_replace(line, "\r$", "")
    parsed = F.from_csv(line, as_text_schema(schema).simpleString(), READ_OPTIONS)
    out = lines.select(*keep, parsed.alias("_row"))
    return out.select(*keep, *[F.col(f"_row.`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def checked_lines(lines: DataFrame, spec: TableSpec, delete_chars: str = APOSTROPHE_AND_CR) -> DataFrame:
    """Parse lines into the columns of ``spec``, with ``line`` and the ``reasons`` that make a row unfit by itself.

    Reasons: another number of fields, a number that is none, and NULL in a required column.
    """
    fields = ", ".join(f"`{name}` string" for name in [*spec.columns, "_malformed"])
    row = F.from_csv(F.translate("line", delete_chars, ""), fields, {**READ_OPTIONS, "columnNameOfCorruptRecord": "_malformed"})
    parsed = lines.select("file_name", "line_no", "line", row.alias("_row"))
    reasons = [F.when(F.col("_row").isNull() | F.col("_row._malformed").isNotNull(), F.lit("number of fields"))]
    columns = []
    for f in spec.schema.fields:
        value = F.col(f"_row.`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            number = F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), value.try_cast(f.dataType))
            reasons.append(F.when(value.isNotNull() & number.isNull(), F.lit(f"{f.name} is no number")))
            value = number
        if f.name in spec.required:
            reasons.append(F.when(value.isNull(), F.lit(f"{f.name} is missing")))
        columns.append(value.alias(f.name))
    return parsed.select("file_name", "line_no", "line", *columns, F.array_compact(F.array(*reasons)).alias("reasons"))


def key_lists(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, id) for every line after the header: white space, then single quotes, stripped
    at both ends.  Blank lines give '' and repeated ids are kept."""
    return data_lines(lines).select("file_name", "line_no", strip_key_text(F.col("line")).alias("id"))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``file_name`` and ``is_header`` (the first line of its file).

    Files are read in parallel splits.  The first line of a file is the earliest line of the split that
    starts at byte 0; finding it takes one row per file.
    Carriage returns of CRLF files stay on the lines, as in the stored line tables.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_start"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    first = raw.filter(F.col("_start") == 0).groupBy("file_name").agg(F.min("_pos").alias("_first"))
    return (raw.join(first, "file_name", "left")
            .select("file_name", "line", (F.col("_pos") == F.col("_first")).alias("is_header")))


def key_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read id files from storage (one id per line after a header) with the clean-up of :func:`key_lists`."""
    lines = text_lines(spark, path)
    return lines.filter(~F.col("is_header")).select("file_name", strip_key_text(F.col("line")).alias("id"))


def csv_export(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Overwrite a CSV directory with a header and a fixed column order.

    NULL is written as an empty field and '' as ``""``, embedded quotes are doubled, and white space is
    kept, so :func:`csv_read` gives back the same rows.
    """
    cols = columns or df.columns
    df.select(*cols).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV directory written by :func:`csv_export` with its declared schema."""
    return (spark.read.schema(schema).options(**READ_OPTIONS).option("header", "true")
            .option("multiLine", "true").csv(path))


def csv_bulk_load(spark: SparkSession, path: str, schema: T.StructType, delete_chars: str = APOSTROPHE_AND_CR
                  ) -> DataFrame:
    """Load CSV files from storage the way the seed loader does: each file's header skipped,
    ``delete_chars`` removed from every line, then fields parsed by position and cast to ``schema``."""
    lines = text_lines(spark, path).filter(~F.col("is_header"))
    return parse_lines(lines, schema, delete_chars)
