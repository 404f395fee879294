from __future__ import annotations

import hashlib

import numpy as np
import pytest

from frames import data_dir
from salescast.llm import vector_codes as vc


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of scaled vectors in order of their ids, all compared."""
    codes, errors, books = [], np.zeros(len(vectors), int), []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for left in range(rounds, -1, -1):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            for entry in set(nearest.tolist()) if left else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors += apart.min(axis=1)
        books.append(book)
    return np.column_stack(codes), errors, np.stack(books)


@pytest.mark.parametrize("points", [
    np.zeros((1, 3), int), np.zeros((500, 2), int),
    np.random.default_rng(0).integers(-9, 9, (900, 2)),
    np.repeat(np.random.default_rng(1).integers(-500, 500, (40, 4)), 25, axis=0),
])
def test_trees_find_the_nearest_entries(points):
    tree = vc.build_tree(points)
    assert (points[tree.order] == tree.points).all()
    for begin, end, centre, parent in tree.nodes[1:]:
        assert tree.nodes[parent][0] <= begin < end <= tree.nodes[parent][1]
    begin = 0
    for size in tree.levels:
        assert (np.diff(tree.nodes[begin:begin + size, :2]) > 0).all()
        begin += size
    for entries in (points[:20], points[:1], np.vstack([points[:3], points[:3]])):
        begin, end, entry = vc.assign(tree, entries)
        assert np.sort(np.concatenate([np.arange(a, b) for a, b in zip(begin, end)])).tolist() == list(
            range(len(points)))
        own = np.zeros(len(points), int)
        for a, b, e in zip(begin, end, entry):
            own[a:b] = e
        assert (own == vc.distances(tree.points, entries).argmin(axis=1)).all()


def test_parts_far_from_other_entries_are_assigned_together():
    rng = np.random.default_rng(2)
    centres = np.array([[0, 0], [9000, 0], [0, 9000]])
    points = centres[rng.integers(0, 3, 3000)] + rng.integers(-50, 50, (3000, 2))
    begin, end, _ = vc.assign(vc.build_tree(points), centres)
    assert len(begin) < 20


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 8)).round(2)
    vectors[100:300] = vectors[0]
    inf, nan = float("inf"), float("nan")
    # Made up: unusable vectors with the smallest ids, and result names among the columns.
    odd = [(-5, None), (-4, [None] + [1.0] * 7), (-3, [nan] * 8), (-2, [inf] * 8), (-1, [-inf] * 8)]
    rows = odd + [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(
        [(i, v, "x", 1.5) for i, v in rows], "vec_id long, embedding array<float>, code string, row double")
    coded, books = vc.compress_vectors(table.repartition(5), parts=4, entries=16, rounds=3)
    whole = np.floor(vectors.astype(np.float32).astype(float) * vc.SCALE).astype(int)
    codes, errors, plain_books = plain_codes(whole, 4, 16, 3)
    found = {r.row.vec_id: r for r in coded.collect()}
    assert sorted(found) == list(range(700))
    assert (books == plain_books).all()
    for i, row in found.items():
        assert list(row.code) == codes[i].tolist() and row.error == errors[i]
        assert (row.row.code, row.row.row) == ("x", 1.5)


def test_empty_tables_and_bad_lengths(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vc.compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and not books.size
    one = spark.createDataFrame([(None, [0.5] * 16, None)], schema)
    assert vc.compress_vectors(one)[0].first()["error"] == 0
    mixed = spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], schema)
    with pytest.raises(Exception, match="different lengths"):
        vc.compress_vectors(mixed)


def test_report_over_stored_vectors(spark):
    folder = data_dir("odd")
    rows = {r.vec_id: r for r in vc.vector_code_report(spark, folder).collect()}
    kept = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    whole = np.floor(np.array([r.embedding for r in kept], float) * 256).astype(int)
    codes, errors, books = plain_codes(whole, 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label: dict = {}
    for row, error in zip(kept, errors):
        by_label[row.label] = by_label.get(row.label, 0) + error
    assert sorted(rows) == [r.vec_id for r in kept]
    for row, code, error in zip(kept, codes, errors):
        found = rows[row.vec_id]
        assert found.code == "".join(f"{c:02x}" for c in code)
        assert (found.error, found.label_error) == (error, by_label[row.label])
        assert found.codebooks_sha256 == digest
