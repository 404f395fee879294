"""Product-quantised vectors: each vector as a few bytes, by codebooks fitted with Lloyd's rounds.

Vectors are cut into equal parts, and each part position has a codebook. A round assigns every part
to its nearest entry and moves each entry to the mean of its parts.

Blocks of vectors keep a cover tree for each part position. If the nearest entry of a node's centre
is nearer than all others by more than the node's width, the triangle inequality gives it the whole
node: its parts are added up from cumulative sums without looking at them. Only the nodes where that
fails are opened, and only the parts in the last of them are compared one by one. The trees are
built once, stored, and used in every round; what leaves a task are sums per codebook entry.

Components are scaled and rounded down to whole numbers, so all sums and comparisons are exact and
the result doesn't depend on how the vectors are distributed.

Defined cases: rows whose vector is NULL, or has a NULL or non-finite component, are left out; so
every row is if the table is empty. With fewer vectors than entries the codebooks are smaller. A NULL
id comes after all others. Vectors of different lengths, and components beyond ``MOST`` once scaled,
raise an error that names them.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, LongType, StructField, StructType,
)

from salescast.llm.rows import read, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Up to here, distances of parts with up to 256 components are exact in floating-point numbers.
MOST = 1 << 21
# Vectors that share their trees.
BLOCK_ROWS = 4096
# Parts under a last node, on average.
LEAF_PARTS = 16
# Rows that an equal label is spread over when its error is handed back.
SALTS = 16


class CoverTree(NamedTuple):
    """Points in tree order, and nodes: runs of points around a centre, from the widest level down.

    ``nodes`` has a row for each node: begin, end, place of its centre, and its parent's row.
    """

    order: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    widths: np.ndarray
    levels: np.ndarray


TREE = StructType([StructField(name, BinaryType()) for name in CoverTree._fields])
TREE_TYPES = ("<i4", "<i4", "<i4", "<f8", "<i4")


def squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, a)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree of the rows of ``points``.

    The point farthest from all centres becomes the next one. A level is complete when every point
    lies within its scale, so its centres are farther apart than that, and all of them are centres
    of the next level too, whose scale is half as large.
    """
    at = points.astype(float)
    near, owner, centres = squares(at - at[0]), np.zeros(len(at), np.int64), [0]
    most = max(1, len(at) // LEAF_PARTS)
    scale, parents, sizes = near.max(), [np.zeros(1, np.int64)], [1]
    while scale > 0 and len(centres) < most:
        scale /= 4
        above, known = owner.copy(), len(centres)
        while len(centres) < most:
            new = int(near.argmax())
            if near[new] <= scale:
                break
            apart = squares(at - at[new])
            closer = apart < near
            near[closer], owner[closer] = apart[closer], len(centres)
            centres.append(new)
        if len(centres) > known:
            parents.append(np.concatenate((np.arange(known), above[centres[known:]])))
            sizes.append(len(centres))
    # The node of each point at every level, from the last one up.
    chain = [owner]
    for parent in parents[:0:-1]:
        chain.append(parent[chain[-1]])
    chain.reverse()
    order = np.lexsort(chain[::-1])
    at, place = at[order], np.argsort(order)
    nodes, widths, above = [], [], 0
    row_of = np.zeros(1, np.int64)
    for level, (names, parent) in enumerate(zip(chain, parents, strict=True)):
        names = names[order]
        begin = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        own = names[begin]
        centre = place[np.array(centres)[own]]
        end = np.append(begin[1:], len(at))
        widths.append(np.sqrt(np.maximum.reduceat(
            squares(at - np.repeat(at[centre], end - begin, axis=0)), begin)))
        nodes.append(np.column_stack((begin, end, centre, row_of[parent[own]] if level else own)))
        row_of = np.zeros(sizes[level], np.int64)
        row_of[own] = above + np.arange(len(own))
        above += len(own)
    return CoverTree(
        order.astype("<i4"), points[order].astype("<i4"), np.vstack(nodes).astype("<i4"),
        np.concatenate(widths), np.array([len(n) for n in nodes], "<i4"))


def packed_tree(tree: CoverTree) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(values).tobytes()
            for name, values in zip(CoverTree._fields, tree, strict=True)}


def unpacked_tree(fields: dict[str, bytes]) -> CoverTree:
    order, points, nodes, widths, levels = (
        np.frombuffer(fields[name], kind)
        for name, kind in zip(CoverTree._fields, TREE_TYPES, strict=True))
    return CoverTree(order, points.reshape(len(order), -1), nodes.reshape(-1, 4), widths, levels)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries. The numbers are whole, so they are exact."""
    a, b = points.astype(float), entries.astype(float)
    return squares(a)[:, None] + squares(b) - 2 * (a @ b.T)


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of points in tree order with the entry nearest to each of them: begin, end, entry."""
    runs, row = [], 0
    # Below a settled node nothing is left to decide.
    is_open = np.zeros(len(tree.nodes), bool)
    begin, end, centre, parent = tree.nodes.T
    for level, size in enumerate(tree.levels):
        rows = np.arange(row, row + size)
        row += size
        if level:
            rows = rows[is_open[parent[rows]]]
        if not len(rows):
            break
        apart = np.sqrt(distances(tree.points[centre[rows]], entries))
        nearest = apart.argmin(axis=1)
        least = apart[np.arange(len(rows)), nearest]
        apart[np.arange(len(rows)), nearest] = np.inf
        # The small factor outweighs the rounding of the roots.
        settled = (least + 2 * tree.widths[rows]) * (1 + 1e-12) < apart.min(axis=1)
        runs.append((begin[rows[settled]], end[rows[settled]], nearest[settled]))
        is_open[rows[~settled]] = True
    last = np.arange(len(tree.nodes) - tree.levels[-1], len(tree.nodes))
    last = last[is_open[last]]
    sizes = (end - begin)[last]
    single = np.arange(sizes.sum()) + np.repeat(begin[last] - np.cumsum(sizes) + sizes, sizes)
    runs.append((single, single + 1, distances(tree.points[single], entries).argmin(axis=1)))
    return tuple(np.concatenate(x) for x in zip(*runs, strict=True))


def scaled(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of whole numbers."""
    sizes = set(np.unique(vectors.value_lengths().to_numpy()).tolist())
    if len(sizes) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(sizes)}")
    values = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    if len(values) and np.abs(values).max() > MOST:
        raise ValueError(f"a component is beyond {MOST // SCALE}")
    return values.astype(np.int64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def with_trees(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """Blocks of vectors: their ``rows``, and a cover tree for each part position in ``trees``."""
    packed = vectors.where(usable(F.col(column))).select(F.struct("*").alias("row"), column)
    schema = StructType([StructField("rows", ArrayType(packed.schema["row"].dataType)),
                         StructField("trees", ArrayType(TREE))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        tree_type = to_arrow_type(schema["trees"].dataType)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                whole = scaled(block.column(1))
                if whole.shape[1] % parts:
                    raise ValueError(f"{whole.shape[1]} components can't be cut in {parts} parts")
                trees = [packed_tree(build_tree(part)) for part in np.split(whole, parts, axis=1)]
                rows = pa.ListArray.from_arrays(
                    pa.array([0, block.num_rows], pa.int32()), block.column(0))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([trees], tree_type)], ["rows", "trees"])

    return packed.mapInArrow(run, schema)


def first_codebooks(vectors: DataFrame, id_column: str, column: str, parts: int,
                    entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: an array by part, entry and component."""
    first = vectors.where(usable(F.col(column))).orderBy(
        F.col(id_column).asc_nulls_last(), column).select(column).limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    whole = scaled(first.column(0).combine_chunks())
    return whole.reshape(len(whole), parts, -1).swapaxes(0, 1)


def moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round. Only sums per entry are brought together."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, fields in enumerate(trees.as_py()):
                    tree = unpacked_tree(fields)
                    sums = np.zeros((len(tree.points) + 1, tree.points.shape[1]), np.int64)
                    np.cumsum(tree.points, axis=0, out=sums[1:])
                    begin, end, entry = assign(tree, books[part])
                    np.add.at(totals[part], entry, sums[end] - sums[begin])
                    np.add.at(counts[part], entry, end - begin)
        part, entry, place = np.indices(books.shape).reshape(3, -1)
        used = counts[part, entry] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[used]) for x in (part, entry, place, totals.ravel(), counts[part, entry])],
            ["part", "entry", "place", "total", "n"])

    sums = blocks.select("trees").mapInArrow(
        run, "part long, entry long, place long, total long, n long")
    new = codebooks.copy()
    for row in sums.groupBy("part", "entry", "place").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return new


def with_codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row``, its ``code`` (a byte per part) and the squared distance that it leaves (``error``)."""
    shared = blocks.sparkSession.sparkContext.broadcast(codebooks)
    schema = StructType([
        StructField("row", blocks.schema["rows"].dataType.elementType),
        StructField("code", BinaryType()), StructField("error", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(0).slice(i, 1).flatten()
                codes = np.zeros((len(rows), len(books)), np.uint8)
                errors = np.zeros(len(rows), np.int64)
                for part, fields in enumerate(batch.column(1)[i].as_py()):
                    tree = unpacked_tree(fields)
                    begin, end, entry = assign(tree, books[part])
                    sort = np.argsort(begin)
                    own = np.repeat(entry[sort], (end - begin)[sort])
                    codes[tree.order, part] = own
                    errors[tree.order] += squares(tree.points.astype(np.int64) - books[part][own])
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                    ["row", "code", "error"])

    return blocks.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``row``, ``code`` and ``error`` of every usable vector, and the codebooks they refer to.

    ``entries`` may be up to 256. The codebooks are an array of scaled whole numbers by part, entry
    and component.
    """
    codebooks = first_codebooks(vectors, id_column, column, parts, entries)
    blocks = stored(with_trees(vectors, column, parts), "vector-trees")
    for _ in range(rounds if codebooks.size else 0):
        codebooks = moved(blocks, codebooks)
    return with_codes(blocks, codebooks), codebooks


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code, the error that it leaves, and that of all vectors with its label."""
    coded, codebooks = compress_vectors(read(spark, folder, "embeddings"))
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # Many vectors can have one label: they are spread over several copies of its sum.
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(
        F.sum("error").alias("label_error")).withColumn(
        "of_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)))
    return salted.join(
        totals, salted["label"].eqNullSafe(totals["of_label"]) & (F.col("salt") == F.col("of_salt"))
    ).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
             F.lit(digest).alias("codebooks_sha256"))
