from __future__ import annotations

import re
from collections import Counter

from salescast.llm.quality_rules import Rule, judge


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark, odd_documents):
    more = spark.createDataFrame(
        [(20, "a b\na b\n\n \n#*$%&|<> a b"), (21, "one two three four five six seven eight " * 2)],
        "doc_id long, text string")
    for row in judge(odd_documents.select("doc_id", "text").union(more)).collect():
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == counted(row.row.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_rules_are_data(spark):
    text = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    short = Rule("mean_word_length", "word_chars / n_words", 5.0, 9.0)
    row = judge(documents, [short]).first()
    assert not row.kept and row.broken_rules == ["mean_word_length"]
    assert judge(documents, []).first().kept


def test_ordinary_text_is_kept_and_junk_is_not(spark):
    good = "The report of the year was sent to the office and it is on the desk for a week. " \
           "Nobody in the team has read it, as they said that other work with a date came first."
    junk = "sale### now*** cheap$$$ offer%%% buy&&& " * 2 + " ".join(f"w{i}###" for i in range(30))
    rows = judge(spark.createDataFrame([(1, good), (2, junk)], "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.kept for r in rows} == {1: True, 2: False}


def test_empty_table(no_documents):
    assert judge(no_documents).count() == 0
