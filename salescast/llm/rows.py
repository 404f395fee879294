"""Shared plumbing of the text operators: reading tables and running NumPy/Arrow code over texts.

Operators that need Python receive whole rows and give back whole rows with results beside them,
so no join by id is needed to attach a result, rows with a NULL or repeated id keep their own
result, and extra columns can have any name.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salescast.sources.tables import table_path
from salescast.storage import new_run_folder

# Executors need not have this package installed: functions of these modules travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts handled together in one NumPy pass. Temporary arrays take about 50 bytes per text byte.
BLOCK_BYTES = 1 << 21


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def with_results(
    rows: DataFrame,
    column: str,
    results: StructType,
    prepare: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Compute ``results`` from the text in ``column``; give ``row`` (all of the row) beside them.

    ``prepare`` runs once in each task and returns the function that turns an Arrow array of
    UTF-8 bytes (NULL texts are empty) into one list or array per result field.
    """
    packed = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"))
    place = rows.columns.index(column)
    schema = StructType([StructField("row", packed.schema["row"].dataType), *results.fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in results.fields]
        compute = prepare()
        for batch in batches:
            packed_rows = batch.column(0)
            texts = as_bytes(packed_rows.field(place))
            start = 0
            for end in block_ends(texts):
                found = compute(texts.slice(start, end - start))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, k)
                          for x, k in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [packed_rows.slice(start, end - start), *arrays], names)
                start = end

    return packed.mapInArrow(run, schema)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Texts as their UTF-8 bytes; NULL becomes the empty text."""
    return texts.cast(pa.binary()).fill_null(b"")


def block_ends(texts: pa.Array, limit: int = BLOCK_BYTES) -> list[int]:
    """Row numbers that cut ``texts`` into blocks of about ``limit`` bytes, one row at least."""
    if not len(texts):
        return []
    offsets = offsets_of(texts)
    ends, start = [], 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        start = min(max(end, start + 1), len(texts))
        ends.append(start)
    return ends


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts (one more than texts) in their data buffer."""
    raw = np.frombuffer(texts.buffers()[1], np.int32)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after another, and the offset of each text in them."""
    offsets = offsets_of(texts)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table in the shared folder, and read back.

    Like a checkpoint it cuts the lineage, so later stages survive lost executors without
    computing it again; as Parquet it takes a fraction of the space.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans sorted, with those that overlap or touch joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]
