"""Small CSV files that a table holds as text: split into records and bound to columns.

Files are rows ``(path, content)``; folders of files are read by ``csv_folder``. Fields are parted by
commas and records end in LF or CRLF. A field that starts with a double quote may hold commas, line
breaks and doubled quotes; in other fields quotes are plain text. Empty lines are skipped.

A file is the unit of loading: it gives all of its records or, if it is faulty, none and a reason.
Splitting runs as one small Python step per file; typing and checking are built-in expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.schemas import (
    LANDING_FILE_COLUMNS, POPULATION_REQUIRED, POPULATION_SCHEMA, POPULATION_TEXT_LIMITS,
    SALES_COLUMNS, SALES_FILE_SCHEMA, SALES_REQUIRED, SALES_TEXT_LIMITS,
)
from salescast.sources.landing import parse_date, parse_double, parse_int
from salescast.storage import reliable_checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED = re.compile(r'"((?:[^"]|"")*+)"([^,\n]*)')
PLAIN = re.compile(r"[^,\n]*")
# Records handed to Spark at once.
BATCH_RECORDS = 5000
RECORDS = "source_file string, line_no bigint, fields array<string>, reason string"


class FileError(ValueError):
    """Why a file can't be loaded."""


def records(content: str) -> Iterator[list[str | None]]:
    """The records of a CSV text. An unquoted empty field is None, a quoted one is ``""``."""
    fields: list[str | None] = []
    at, size = 0, len(content)
    while at < size or fields:
        quoted = content.startswith('"', at)
        found = (QUOTED if quoted else PLAIN).match(content, at)
        if found is None:
            raise FileError("a quote stays open")
        at = found.end()
        rest = found[2] if quoted else found[0]
        if at < size and content[at] == "\n" and rest.endswith("\r"):
            rest = rest[:-1]
        fields.append(found[1].replace('""', '"') + rest if quoted else rest or None)
        if at < size and content[at] == ",":
            at += 1
            continue
        at += 1
        if fields != [None]:
            yield fields
        fields = []


def by_header(content: str) -> Iterator[list[str | None]]:
    """Records as ``LANDING_FILE_COLUMNS``, matched by the names in the first record."""
    rows = records(content)
    header = next(rows, [])
    missing = [c for c in SALES_COLUMNS if c not in header]
    if missing:
        raise FileError("missing columns: " + ", ".join(missing))
    places = [header.index(c) if c in header else len(header) for c in LANDING_FILE_COLUMNS]
    for row in rows:
        if len(row) > len(header):
            raise FileError("a record is longer than the header")
        row += [None] * (len(header) + 1 - len(row))
        yield [row[i] or None for i in places]


def by_position(width: int) -> Callable[[str], Iterator[list[str | None]]]:
    """Records after the first one, each of which must have ``width`` fields."""
    def bind(content: str) -> Iterator[list[str | None]]:
        rows = records(content)
        next(rows, None)
        for row in rows:
            if len(row) != width:
                raise FileError(f"a record has {len(row)} fields instead of {width}")
            yield row

    return bind


def current_files(history: DataFrame, at: str | None = None) -> DataFrame:
    """The files of a folder from its history of writes (path, written_at, content).

    Each path's last write counts, up to the time ``at`` if given; a NULL content is a deletion.
    """
    known = history if at is None else history.where(F.col("written_at") <= F.lit(at).cast("timestamp"))
    return known.groupBy("path").agg(
        F.max("written_at").alias("written_at"),
        F.max_by(F.struct("content"), "written_at").alias("last"),
    ).select("path", "written_at", "last.content").where("content IS NOT NULL")


def split_files(
    files: DataFrame, bind: Callable[[str], Iterator[list[str | None]]]
) -> DataFrame:
    """One row per record of every good file, and one with a ``reason`` for every other file.

    The result is stored, as good and faulty files are taken from it separately.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["source_file", "line_no", "fields", "reason"]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    rows = list(bind(content))
                except FileError as error:
                    yield pd.DataFrame([(path, None, None, str(error))], columns=columns)
                    continue
                for start in range(0, len(rows), BATCH_RECORDS):
                    part = rows[start:start + BATCH_RECORDS]
                    yield pd.DataFrame({
                        "source_file": path, "line_no": range(start + 2, start + 2 + len(part)),
                        "fields": part, "reason": None}, columns=columns)

    return reliable_checkpoint(files.select("path", "content").mapInPandas(run, RECORDS))


def sales_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw landing lines of the files that have every sales column, and the rejected files.

    Columns may come in any order; others are ignored. Every value stays text, and empty ones are
    NULL. ``line_no`` counts the records of a file, its header being the first.
    """
    split = split_files(files, by_header)
    lines = split.where("reason IS NULL").select(
        "source_file", "line_no",
        *[F.col("fields")[i].alias(c) for i, c in enumerate(LANDING_FILE_COLUMNS)])
    return lines, split.where("reason IS NOT NULL").select("source_file", "reason")


def parse_boolean(raw: Column) -> Column:
    """The spellings of a truth value that relational databases accept."""
    text = F.lower(raw)
    return F.when(text.isin("true", "t", "yes", "y", "on", "1"), True).when(
        text.isin("false", "f", "no", "n", "off", "0"), False)


PARSERS = {"date": parse_date, "integer": parse_int, "double": parse_double,
           "boolean": parse_boolean, "string": lambda raw: raw}


def typed_files(
    files: DataFrame, schema: T.StructType, required: list[str], limits: dict[str, int],
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the files in which every record fits the schema, and the rejected files.

    Fields bind by position, whatever the header says.
    """
    raw = {f.name: F.col("fields")[i] for i, f in enumerate(schema.fields)}
    typed = {f.name: PARSERS[f.dataType.typeName()](raw[f.name]) for f in schema.fields}
    checks = [F.when(raw[c].isNull(), f"{c} is missing") for c in required]
    checks += [F.when(raw[c].isNotNull() & typed[c].isNull(), f"{c} has a wrong type") for c in raw]
    checks += [F.when(F.length(raw[c]) > n, f"{c} is too long") for c, n in limits.items()]
    split = split_files(files, by_position(len(schema.fields))).select(
        "source_file", *[typed[c].alias(c) for c in raw],
        F.coalesce("reason", *checks).alias("reason"))
    rejected = split.where("reason IS NOT NULL").groupBy("source_file").agg(
        F.min("reason").alias("reason"))
    good = split.join(rejected, "source_file", "left_anti")
    return good.select("source_file", *raw), rejected


def typed_sales(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    return typed_files(files, SALES_FILE_SCHEMA, SALES_REQUIRED, SALES_TEXT_LIMITS)


def typed_population(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    return typed_files(files, POPULATION_SCHEMA, POPULATION_REQUIRED, POPULATION_TEXT_LIMITS)
