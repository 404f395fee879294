from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from frames import data_dir
from invented import sentence
from salescast.llm import fill_in_middle as fim


def plain_example(doc_id, text: str, draws: fim.Draws) -> tuple:
    """(lines, form, output, prefix size, middle size) of a document, one step after another."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{draws.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= draws.cut:
        return len(lines), "plain", text, None, None
    first, second = sorted(d % (len(lines) + 1) for d in draw[:2])
    prefix, middle, suffix = map("".join, (lines[:first], lines[first:second], lines[second:]))
    if draw[3] % 100 < draws.suffix_first:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, output, len(prefix), len(middle)


def check(documents, draws=fim.Draws()):
    examples = fim.fill_in_middle(documents, draws).select(
        "*", fim.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(examples) == documents.count()
    for e in examples:
        text = e.row.text or ""
        assert (e.n_lines, e.form, e.output, e.prefix_chars, e.middle_chars) == plain_example(
            e.row.doc_id, text, draws)
        assert e.restored == text
    return examples


def test_examples_equal_a_plain_version(spark):
    # Made-up texts: line breaks at every place, markers and parts of markers.
    texts = ["", "\n", "\n\n", "a", "a\n", "\na", "a\n\nb\n", "<P>\nb", "x<S\n>P>\n<\n<M", "é\r\n𝄞\n" * 9,
             "\n".join(sentence(i, 5) for i in range(400)), "<", "a<\n<\n<\n<"]
    rows = [(7 * i + k, text) for k in range(6) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    forms = {e.form for e in check(documents)}
    assert forms == {"plain", "psm", "spm"}
    assert {e.form for e in check(documents, fim.Draws(3, cut=40, suffix_first=0))} == {
        "plain", "psm"}


def test_odd_and_empty_tables(odd_documents, no_documents):
    for example in check(odd_documents):
        assert example.row.row == "r"
    assert fim.fill_in_middle(no_documents).count() == 0


def test_report_over_stored_documents(spark):
    folder = data_dir("odd")
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = fim.fill_in_middle_report(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for row in rows:
        n, form, output, prefix, middle = plain_example(
            row.doc_id, texts[row.doc_id], fim.Draws())
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
