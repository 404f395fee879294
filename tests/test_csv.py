"""CSV sales files read by header name, and the review export round trip."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from salescast.operators.marts import numbered, ordered_mart
from salescast.schemas import LANDING_FILE_COLUMNS, SALES_COLUMNS
from salescast.sources import csv_files, csv_folder, csv_text, landing

# A made-up sales file: columns reordered, an extra column, doubled quotes, an embedded
# newline, a leading-zero code, a bad date and an empty store name.
HEADER = ["store_location", *reversed(SALES_COLUMNS), "extra"]


def _line(values: dict) -> str:
    out = []
    for c in HEADER:
        v = values.get(c, "")
        out.append('"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v)
    return ",".join(out)


def test_read_by_header_keeps_text_and_positions(spark, scratch_dir):
    rows = [
        {"invoice_id": "INV-1", "ordered_on": "2024-01-05", "store_no": "0042",
         "store_name": 'The "Big" Store', "store_address": "1 Main St\nSuite 2",
         "pack": "12", "sales_dollars": "10.50", "county_fips_code": "09153"},
        {"invoice_id": "INV-2", "ordered_on": "2024-02-30", "store_no": "7", "store_name": "",
         "pack": "x", "sales_dollars": "$5"},
    ]
    path = os.path.join(scratch_dir, "sales_2024-01-05.csv")
    with open(path, "w", newline="") as f:
        f.write(",".join(HEADER) + "\n" + "\n".join(_line(r) for r in rows) + "\n")
    lines, rejected = csv_folder.folder_lines(spark, path)
    assert rejected.isEmpty()
    assert lines.columns == ["source_file", "line_no", *LANDING_FILE_COLUMNS]
    got = {r.invoice_id: r for r in lines.collect()}
    assert got["INV-1"].store_name == 'The "Big" Store'
    assert got["INV-1"].store_address == "1 Main St\nSuite 2"
    assert got["INV-1"].store_no == "0042" and got["INV-1"].county_fips_code == "09153"
    assert sorted(r.line_no for r in got.values()) == [2, 3]
    typed = landing.type_lines(lines)
    good = landing.good_lines(typed).collect()
    assert [r.invoice_id for r in good] == ["INV-1"]
    assert good[0].ordered_on == date(2024, 1, 5) and good[0].pack == 12
    bad = landing.constraint_violations(lines).where(F.col("line_no") == 3)
    assert {(r.column_name, r.rule) for r in bad.collect()} == {
        ("ordered_on", "bad_type"), ("store_name", "missing"), ("pack", "bad_type"),
        ("sales_dollars", "bad_type")}


def test_files_with_other_columns_or_orders_load_side_by_side(spark, scratch_dir):
    # Made-up files: the same line under two column orders, and faulty files.
    values = {c: f"{c}-value" for c in SALES_COLUMNS}
    texts = {
        "a.csv": [SALES_COLUMNS, [values[c] for c in SALES_COLUMNS]],
        "b.csv": [SALES_COLUMNS[::-1], [values[c] for c in SALES_COLUMNS[::-1]]],
        "short.csv": [SALES_COLUMNS[1:], SALES_COLUMNS[1:]],
        "long.csv": [SALES_COLUMNS, [*SALES_COLUMNS, "more"]],
        "open.csv": [SALES_COLUMNS, ['"open']],
    }
    for name, rows in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("\n".join(map(",".join, rows)))
    lines, rejected = csv_folder.folder_lines(spark, scratch_dir)
    assert [r.asDict() for r in lines.select(*SALES_COLUMNS).collect()] == [values, values]
    reasons = {os.path.basename(r.source_file): r.reason for r in rejected.collect()}
    assert reasons == {"short.csv": "missing columns: invoice_id", "open.csv": "a quote stays open",
                       "long.csv": "a record is longer than the header"}


def test_a_large_file_is_read_by_many_tasks_and_its_lines_are_numbered(spark, scratch_dir):
    # Made-up lines: invoices numbered in file order, some short ones and a blank one.
    header, empty = ",".join(SALES_COLUMNS), "," * (len(SALES_COLUMNS) - 1)
    lines = [f"I{n}" if n % 50 == 0 else f"I{n}{empty}" for n in range(2, 5000)]
    for name in ("with spaces", "b"):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as f:
            f.write("\n".join([header, *lines[:100], "", *lines[100:]]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        rows, rejected = csv_folder.folder_lines(spark, scratch_dir)
        assert csv_folder.read_alike(
            spark, [os.path.join(scratch_dir, "b.csv")], SALES_COLUMNS, False).rdd.getNumPartitions() > 3
        found = rows.select("source_file", "line_no", "invoice_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rejected.isEmpty() and len(found) == 2 * len(lines)
    assert all(r.invoice_id == f"I{r.line_no}" for r in found)


def test_records_follow_the_quoting_rules():
    text = 'a,"b ""c"", d",\r\n\r\n"",x"y",\r"z\n"two\nlines",1'
    assert list(csv_text.records(text)) == [
        ["a", 'b "c", d', None], ["", 'x"y"', '\r"z'], ["two\nlines", "1"]]
    assert list(csv_text.records("a,")) == [["a", None]]
    assert list(csv_text.records("")) == []


def test_typed_files_load_whole_or_not_at_all(spark):
    # Made-up population files; the header names don't matter.
    good = "x\n" + ",".join(["R1", *[""] * 7, "2020", "7", "", "1.5", "01/02/2020", "", "", '""', "", "", "YES"])
    files = spark.createDataFrame(
        [("good", good), ("bad", good + "\n" + good[2:].replace("2020,7", "2020,x")),
         ("narrow", good + "\nR2,1"), ("unnamed", good.replace("R1", ""))],
        "path string, content string")
    rows, rejected = csv_text.typed_population(files)
    row = rows.first()
    assert rows.count() == 1 and row.source_file == "good"
    assert (row.record_id, row.estimate, row.change, row.estimate_as_of, row.is_current_annual_est) == (
        "R1", 7, None, date(2020, 1, 2), True)
    assert (row.publication, row.fips_code) == ("", None)
    assert {r.source_file: r.reason for r in rejected.collect()} == {
        "bad": "estimate has a wrong type", "narrow": "a record has 2 fields instead of 19",
        "unnamed": "record_id is missing"}


def test_export_round_trip_quotes_text(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', 0.1 + 0.2, None), ("line\nbreak", None, 1e-300, 5),
         (" spaces ", "", 1.0, 1)],
        "t string, u string, x double, n int")
    path = os.path.join(scratch_dir, "out.csv")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_sorted_export_is_numbered_in_file_order(spark, scratch_dir):
    df = spark.range(3000).selectExpr("int(id % 100) AS day", "concat('a', char(10), id) AS t").repartition(6)
    path = os.path.join(scratch_dir, "sorted.csv")
    csv_files.write_csv(df.orderBy("day"), path)
    rows = csv_files.read_numbered(spark, path, df.schema).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 3001))
    assert [r.day for r in rows] == sorted(r.day for r in rows)
    assert len({r.t for r in rows}) == 3000


def test_ordered_mart_puts_nulls_like_a_database(spark):
    mart = spark.createDataFrame(
        [(None, 2024, 1.0), ("B", 2024, None), ("B", 2024, 5.0), ("A", 2024, 2.0)],
        "county string, year int, total_sales double")
    got = [tuple(r) for r in ordered_mart(mart, "county_sales").collect()]
    assert got == [("A", 2024, 2.0), ("B", 2024, None), ("B", 2024, 5.0), (None, 2024, 1.0)]


def test_positions_count_through_all_partitions(spark):
    rows = numbered(spark.range(1000).repartition(7).orderBy("id"))
    assert [(r.position, r.id) for r in rows.orderBy("id").collect()] == [(i + 1, i) for i in range(1000)]
