"""Forecasts of new offers, over offers made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from offer_lake import jobs
from offer_lake.operators.forecast import forecast_new_offers, weekly_new_offers

START = datetime(2025, 1, 6, 9, tzinfo=timezone.utc)
SILVER = "rome_code string, date_created timestamp, first_seen timestamp, last_seen timestamp"


def offers(spark, per_week):
    """Silver offers: ``per_week`` holds for each code the number of new offers of every week."""
    rows = [
        (code, None if i % 2 else START + timedelta(weeks=week), START + timedelta(weeks=week), START + timedelta(weeks=week, days=6))
        for code, counts in per_week.items() for week, n in enumerate(counts) for i in range(n)
    ]
    return spark.createDataFrame(rows, SILVER)


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame([("A", True), ("B", True), ("none", True), ("X", False)], "rome_code string, is_target boolean")


def test_weeks_without_offers_count_as_zero(spark, codes):
    silver = offers(spark, {"A": [2, 0, 3], "B": [0, 0, 1], "X": [1, 1, 1], None: [1, 0, 0]})
    found = {r.rome_code: r.counts for r in weekly_new_offers(silver, codes).collect()}
    assert found == {"A": [2, 0, 3], "B": [0, 0, 1], "none": [0, 0, 0]}
    rows = forecast_new_offers(silver, codes).collect()
    assert len(rows) == 12 and {r.method for r in rows} == {"average"} and {r.held_out_error for r in rows} == {None}
    assert {(r.rome_code, round(r.expected_new, 6)) for r in rows} == {("A", 1.666667), ("B", 0.333333), ("none", 0.0)}
    assert min(r.week_start for r in rows) == (START + timedelta(weeks=3)).date()


def test_a_lasting_rise_is_followed(spark, codes):
    silver = offers(spark, {"A": [2] * 8 + [20] * 16, "B": [5] * 24})
    rows = {r.rome_code: r for r in forecast_new_offers(silver, codes).collect()}
    assert rows["A"].method == "recent weeks" and rows["A"].expected_new == 20 and rows["B"].expected_new == 5
    assert rows["A"].held_out_error == 0 < rows["A"].average_error


def test_yearly_seasons_are_repeated(spark, codes):
    year = [1 + (week * 7) % 13 for week in range(52)]
    silver = offers(spark, {"A": (year * 3)[:130]})
    rows = sorted((r for r in forecast_new_offers(silver, codes).collect() if r.rome_code == "A"), key=lambda r: r.week_start)
    assert {r.method for r in rows} == {"year before"}
    assert [r.expected_new for r in rows] == (year * 3)[130:134]


def test_no_offers_give_no_forecast(spark, codes):
    assert forecast_new_offers(spark.createDataFrame([], SILVER), codes).count() == 0


def test_every_target_code_gets_four_weeks(spark, sf001):
    rows = jobs.forecast_new_offers(spark, sf001).collect()
    assert rows and len({(r.rome_code, r.week_start) for r in rows}) == len(rows) == 4 * len({r.rome_code for r in rows})
    assert all(r.expected_new >= 0 for r in rows)
