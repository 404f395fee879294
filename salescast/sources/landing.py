"""Typing and validating raw sales CSV lines.

Landing lines hold every value as read text. Each line is typed with built-in expressions and
checked against the sales table's constraints: required values, parsable types and text limits.
All checks run inside one projection per line (no shuffle); only deduplication of repeated lines
shuffles, and Spark combines the copies on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.schemas import (
    LANDING_FILE_COLUMNS,
    SALES_COLUMNS,
    SALES_DOUBLE_COLUMNS,
    SALES_FILE_SCHEMA,
    SALES_REQUIRED,
    SALES_TEXT_LIMITS,
)

# Accepted spellings of a date, a whole number and a plain decimal number.
# Anchored at both ends of the value (\z, unlike $, does not match before a final newline).
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"
WHOLE_NUMBER = r"^[+-]?\d+\z"
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def _text(c: str) -> Column:
    """The raw value with an empty string read as NULL."""
    return F.when(F.col(c) != "", F.col(c))


def parse_date(raw: Column) -> Column:
    """A real date written ``YYYY-MM-DD`` or ``MM/DD/YYYY``, else NULL (2024-02-30 is NULL)."""
    return (
        F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
        .when(raw.rlike(US_DATE), F.try_to_date(raw, "MM/dd/yyyy"))
    )


def parse_int(raw: Column) -> Column:
    return F.when(raw.rlike(WHOLE_NUMBER), raw.try_cast("int"))


def parse_double(raw: Column) -> Column:
    """A plain decimal number: optional sign, digits, optional fraction or exponent.

    Currency signs, thousands separators and words are rejected, not stripped.
    """
    return F.when(raw.rlike(PLAIN_DECIMAL), raw.try_cast("double"))


def typed_columns() -> dict[str, Column]:
    """Typed value of every sales column, NULL when missing or unparsable."""
    cols = {}
    for field in SALES_FILE_SCHEMA.fields:
        raw = _text(field.name)
        kind = field.dataType.typeName()
        if kind == "date":
            cols[field.name] = parse_date(raw)
        elif kind == "integer":
            cols[field.name] = parse_int(raw)
        elif kind == "double":
            cols[field.name] = parse_double(raw)
        else:
            cols[field.name] = raw
    return cols


def violation_checks() -> list[tuple[str, str, Column]]:
    """``(column, rule, broken)`` for every constraint of a raw sales line."""
    typed = typed_columns()
    checks = [(c, "missing", _text(c).isNull()) for c in SALES_REQUIRED]
    for c in ["ordered_on", "pack", *SALES_DOUBLE_COLUMNS]:
        checks.append((c, "bad_type", _text(c).isNotNull() & typed[c].isNull()))
    for c, limit in SALES_TEXT_LIMITS.items():
        checks.append((c, "too_long", F.coalesce(F.length(_text(c)) > limit, F.lit(False))))
    return checks


def violations_array() -> Column:
    """Array of ``(column_name, rule)`` structs of the constraints a line breaks."""
    items = [
        F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
        for c, rule, broken in violation_checks()
    ]
    return F.filter(F.array(*items), lambda v: v.isNotNull())


def constraint_violations(landing: DataFrame) -> DataFrame:
    """One row per line and broken rule: ``(source_file, line_no, column_name, rule)``."""
    return landing.select("source_file", "line_no", F.inline(violations_array()))


def dedup_lines(landing: DataFrame) -> DataFrame:
    """Exact repeats over the 22 file columns kept once, at their first file position.

    ``source_file`` and ``line_no`` are not compared; the surviving copy keeps the least
    ``(source_file, line_no)``, so a quarantined line can be traced to its first occurrence.
    """
    first = F.min(F.struct("source_file", "line_no")).alias("_first")
    return (
        landing.groupBy(*LANDING_FILE_COLUMNS)
        .agg(first)
        .select("_first.source_file", "_first.line_no", *LANDING_FILE_COLUMNS)
    )


def type_lines(landing: DataFrame) -> DataFrame:
    """Typed sales columns plus the list of broken rules (``violations``) of every line."""
    typed = typed_columns()
    return landing.select(
        "source_file", "line_no", *[typed[c].alias(c) for c in SALES_COLUMNS],
        violations_array().alias("violations"),
    )


def good_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("violations") == 0).select(*SALES_COLUMNS)


def quarantine(typed: DataFrame) -> DataFrame:
    """Bad lines with file, line number and a readable reason."""
    reason = F.array_join(
        F.transform("violations", lambda v: F.concat_ws(":", v["column_name"], v["rule"])), "; "
    )
    return typed.where(F.size("violations") > 0).select(
        "source_file", "line_no", reason.alias("reason")
    )



def _violations_sql(lines: str) -> str:
    """Cross-check SQL listing ``(source_file, line_no, column_name, rule)`` of table ``lines``."""
    parts = [
        f"SELECT source_file, line_no, '{c}' AS column_name, 'missing' AS rule FROM {lines} "
        f"WHERE NULLIF({c}, '') IS NULL"
        for c in SALES_REQUIRED
    ]
    parts.append(
        f"SELECT source_file, line_no, 'ordered_on', 'bad_type' FROM {lines} "
        f"WHERE NULLIF(ordered_on, '') IS NOT NULL AND ({_DATE_SQL}) IS NULL"
    )
    parts.append(
        f"SELECT source_file, line_no, 'pack', 'bad_type' FROM {lines} "
        "WHERE NULLIF(pack, '') IS NOT NULL AND NOT (regexp_full_match(pack, '[+-]?\\d+') "
        "AND TRY_CAST(pack AS INTEGER) IS NOT NULL)"
    )
    parts += [
        f"SELECT source_file, line_no, '{c}', 'bad_type' FROM {lines} "
        f"WHERE NULLIF({c}, '') IS NOT NULL AND NOT regexp_full_match({c}, "
        "'[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?')"
        for c in SALES_DOUBLE_COLUMNS
    ]
    parts += [
        f"SELECT source_file, line_no, '{c}', 'too_long' FROM {lines} "
        f"WHERE length(NULLIF({c}, '')) > {limit}"
        for c, limit in SALES_TEXT_LIMITS.items()
    ]
    return "\nUNION ALL\n".join(parts)


_DATE_SQL = (
    "CASE WHEN regexp_full_match(ordered_on, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN CAST(try_strptime(ordered_on, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(ordered_on, '\\d{2}/\\d{2}/\\d{4}') "
    "THEN CAST(try_strptime(ordered_on, '%m/%d/%Y') AS DATE) END"
)

CONSTRAINT_VIOLATIONS_SQL = _violations_sql("sales_landing")

# Good lines after exact repeats are removed, each kept at its first file position.
INGEST_SALES_FILES_SQL = (
    "WITH first_lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY " + ", ".join(LANDING_FILE_COLUMNS) + " ORDER BY source_file, line_no) AS rn "
    "FROM sales_landing) WHERE rn = 1),\n"
    "bad AS (" + _violations_sql("first_lines") + ")\n"
    "SELECT " + ", ".join(
        _DATE_SQL + " AS ordered_on" if f.name == "ordered_on"
        else f"TRY_CAST(NULLIF({f.name}, '') AS INTEGER) AS {f.name}"
        if f.dataType.typeName() == "integer"
        else f"TRY_CAST(NULLIF({f.name}, '') AS DOUBLE) AS {f.name}"
        if f.dataType.typeName() == "double"
        else f"NULLIF({f.name}, '') AS {f.name}"
        for f in SALES_FILE_SCHEMA.fields
    )
    + " FROM first_lines f WHERE NOT EXISTS (SELECT 1 FROM bad b "
    "WHERE b.source_file = f.source_file AND b.line_no = f.line_no)"
)
