"""CSV loading and export, id lists and generated dimensions, on lines built here and on the tables."""

import csv
import io
import math
import os
from tidemark.session import local_path, new_work_dir
from tidemark.sources import csv_text
from tidemark.spec import BRANCHES

# Made-up branch file lines: CRLF endings, an apostrophe in a name, an empty field, a quoted empty string,
# a comma inside quotes, a doubled quote, quoted digits and white space around a value.
BRANCH_LINES = [
    "id,name,address,city,country,created_at,updated_at\r",
    "b1,O'Hara #1,\"12 Main St, Suite 4\",Oslo,,\"100\",200\r",
    "b2,\"Say \"\"hi\"\" #2\",\"\",  Lima ,PE,300,\r",
    "b3,Ünïcode 北京 #3,1 Elm,Rome,IT,400,500\r",
]


def lines_df(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, "
                                 "line_no int, line string")


def test_seed_loader_deletes_apostrophes_and_keeps_empty_vs_null(spark):
    lines = csv_text.data_lines(lines_df(spark, "branches.csv", BRANCH_LINES))
    rows = {r["id"]: r for r in csv_text.parse_lines(lines, BRANCHES.schema, delete_chars="'\r").collect()}
    assert rows["b1"]["name"] == "OHara #1" and rows["b1"]["address"] == "12 Main St, Suite 4"
    assert rows["b1"]["country"] is None and rows["b1"]["created_at"] == 100
    assert rows["b2"]["name"] == 'Say "hi" #2' and rows["b2"]["address"] == "" and rows["b2"]["city"] == "  Lima "
    assert rows["b2"]["updated_at"] is None
    assert rows["b3"]["name"] == "Ünïcode 北京 #3"


def test_apostrophes_kept_without_deletion(spark):
    lines = csv_text.data_lines(lines_df(spark, "branches.csv", BRANCH_LINES))
    rows = {r["id"]: r for r in csv_text.parse_lines(lines, BRANCHES.schema).collect()}
    assert rows["b1"]["name"] == "O'Hara #1" and rows["b3"]["updated_at"] == 500


def test_export_reads_back_unchanged(spark):
    rows = [("b1", "O'Hara, \"Jr\" ", "", None, " x", 1, None), ("b2", "\tTabé", None, "", "IT", None, 2)]
    df = spark.createDataFrame(rows, BRANCHES.schema)
    out = new_work_dir(spark, "test-export")
    csv_text.csv_export(df, out, BRANCHES.columns)
    back = csv_text.csv_read(spark, out, BRANCHES.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_key_lists_strip_space_then_quotes(spark):
    lines = ["id\r", "  'k1' \r", "k2", "'k''3'", "", "k2"]
    got = [r["id"] for r in csv_text.key_lists(lines_df(spark, "branch_ids.csv", lines)).orderBy("line_no").collect()]
    assert got == ["k1", "k2", "k''3", "", "k2"]


def _split_raw(text):
    parts, buf, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            parts.append(buf)
            buf = ""
        else:
            buf += ch
    parts.append(buf)
    return parts


def test_files_from_storage_skip_each_header(spark):
    folder = local_path(new_work_dir(spark, "test-files"))
    os.makedirs(folder)
    # Made-up seed files: one with CRLF endings and a trailing blank line, one plain.
    with open(os.path.join(folder, "a_ids.csv"), "w", newline="") as f:
        f.write("id\r\n  'k1' \r\nk2\r\n\r\n")
    with open(os.path.join(folder, "b_ids.csv"), "w", newline="") as f:
        f.write("id\nk3\n")
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["id"]) for r in csv_text.key_list_scan(spark, folder).collect())
    assert got == [("a_ids.csv", ""), ("a_ids.csv", "k1"), ("a_ids.csv", "k2"), ("b_ids.csv", "k3")]
    with open(os.path.join(folder, "..", os.path.basename(folder) + "-branches.csv"), "w", newline="") as f:
        f.write("".join(BRANCH_LINES[0:1]) + "\n" + "\n".join(line for line in BRANCH_LINES[1:]) + "\n")
    loaded = csv_text.csv_bulk_load(spark, folder + "-branches.csv", BRANCHES.schema)
    assert sorted(r["id"] for r in loaded.collect()) == ["b1", "b2", "b3"]
