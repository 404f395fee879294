"""Free-text questions: the county and date that they name, and the outlook they get."""

from __future__ import annotations

import math
import re
from datetime import date, timedelta

import duckdb
import pytest

from frames import data_dir
from salescast.operators.messages import counties_in, first_date
from salescast.plans import messages

# Made-up counties, among them names within names, with spaces and signs.
COUNTIES = ["LEE", "LEE NORTH", "ST. MARK", "O'DAY", "(X)", "ÅBO", "NORTH"]
# Made-up questions, each with the county and date to be read from it.
QUESTIONS = [
    ("forecast Lee 2025-01-31", "LEE", date(2025, 1, 31)),
    ("lee north, please", "LEE NORTH", None),
    ("Leeds or north? 12025-01-01 2025-02-30 then 2024-02-29.", "NORTH", date(2024, 2, 29)),
    ("lee2 (x) 2025-01-011", "(X)", None),
    ("a(x) (x)b", None, None),
    ("In st. Mark\nor o'day on 2025-13-01", "ST. MARK", None),
    ("o'day's åbo", "O'DAY", None),
    ("Åbo2025-03-04x", None, date(2025, 3, 4)),
    ("åbo/lee", "ÅBO", None),
    ("lee " * 3000 + "0000-01-01", "LEE", None),
    ("", None, None),
    (None, None, None),
]


def read_plainly(text: str | None, counties: list[str]) -> tuple[str | None, date | None]:
    """The same by trying every name at every place of the text."""
    text = text or ""
    places = [(m.start(), -len(c), c) for c in counties
              for m in re.finditer(rf"(?<![^\W_]){re.escape(c)}(?![^\W_])", text.upper())]
    for year, month, day in re.findall(r"(?<!\d)(\d{4})-(\d\d)-(\d\d)(?!\d)", text):
        try:
            return min(places)[2] if places else None, date(int(year), int(month), int(day))
        except ValueError:
            pass
    return min(places)[2] if places else None, None


def test_county_and_date_of_a_message(spark):
    asked = spark.createDataFrame(
        [(i, q[0]) for i, q in enumerate(QUESTIONS)], "request_id bigint, message string")
    names = spark.createDataFrame([(c,) for c in COUNTIES], "county string")
    found = {r.request_id: r.county for r in counties_in(asked, names).collect()}
    starts = {r.request_id: r.start for r in asked.select(
        "request_id", first_date(asked.message).alias("start")).collect()}
    for i, (text, county, start) in enumerate(QUESTIONS):
        assert (found.get(i), starts[i]) == (county, start) == read_plainly(text, COUNTIES), text
    assert counties_in(asked, names.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_every_request_gets_an_outlook_or_a_reason(spark, scale):
    base = data_dir(scale)
    days = dict(duckdb.sql(f"""
        SELECT upper(trim(county_name, ' ')) AS county, COUNT(DISTINCT ordered_on)
        FROM '{base}/liquor_sales.parquet' GROUP BY 1 HAVING county <> ''""").fetchall())
    asked = dict(duckdb.sql(
        f"SELECT request_id, message FROM '{base}/forecast_requests.parquet'").fetchall())
    answers: dict[int, list] = {}
    for row in messages.answer_outlook_messages(spark, base).collect():
        answers.setdefault(row.request_id, []).append(row)
    assert answers.keys() == asked.keys()
    for request, text in asked.items():
        county, start = read_plainly(text, list(days))
        error = ("unknown county" if county is None else "missing date" if start is None
                 else "no history" if days[county] < 2 else None)
        rows = answers[request]
        assert {(r.county, r.error) for r in rows} == {(county, error)}
        if error:
            assert [(r.ds, r.forecast) for r in rows] == [(None, None)]
        else:
            assert sorted(r.ds for r in rows) == [start + timedelta(days=i) for i in range(30)]
            assert all(math.isfinite(r.forecast) for r in rows)


def test_unknown_amounts_are_not_learned_from(spark):
    # Made up: one county sells 5 a day, one has only unknown amounts, one has a single day.
    first = date(2025, 1, 1)
    nan = float("nan")
    history = spark.createDataFrame(
        [("A", first + timedelta(days=i), nan if i % 7 == 3 else 5.0) for i in range(60)]
        + [("B", first + timedelta(days=i), nan) for i in range(5)] + [("C", first, 1.0)],
        "county string, ds date, y double")
    requests = spark.createDataFrame(
        [(i, f"{c} 2025-03-10") for i, c in enumerate("ABC")] * 2,
        "request_id bigint, message string")
    rows = messages.outlook_answers(requests, history).collect()
    found = {c: [r.forecast for r in rows if r.county == c] for c in "ABC"}
    assert found["A"] == pytest.approx([5.0] * 30, rel=0.05)
    assert found["B"] == [0.0] * 30 and found["C"] == [None]
