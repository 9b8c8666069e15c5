"""How many new offers to expect in the coming weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weeks forecast, and weeks of history a method needs before it is judged.
HORIZON = 4
YEAR = 52
#: Weight of the newest week in the smoothed level.
SMOOTHING = 0.3


def forecasts(past: Column) -> dict[str, Column]:
    """What each method expects for the next ``HORIZON`` weeks after the weekly counts ``past``, the simplest first.

    ``year before`` repeats the same weeks of the last year and is null while there is no full year.
    """
    weeks = F.size(past)

    def mean(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda total, n: total + n) / F.size(counts)

    levels = {
        "average": mean(past),
        "recent weeks": mean(F.slice(past, F.greatest(weeks - HORIZON + 1, F.lit(1)), HORIZON)),
        "smoothed": F.aggregate(past, F.get(past, F.lit(0)).cast("double"), lambda level, n: level + SMOOTHING * (n - level)),
    }
    year_before = F.transform(F.slice(past, F.greatest(weeks - YEAR + 1, F.lit(1)), HORIZON), lambda n: n.cast("double"))
    return {name: F.array_repeat(level, HORIZON) for name, level in levels.items()} | {
        "year before": F.when(weeks >= YEAR, year_before)
    }


def weekly_new_offers(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """(rome_code, next_day, counts): new offers of each target code in every full week of collection, oldest first.

    An offer is new on the day it was created or first seen, whichever is
    earlier.  Weeks are counted back from the last day on which any offer was
    seen; weeks without a new offer count as zero.
    """
    opened = silver.select("rome_code", F.to_date(F.least("date_created", "first_seen")).alias("opened"))
    span = silver.agg(F.to_date(F.min("first_seen")).alias("begin"), F.date_add(F.to_date(F.max("last_seen")), 1).alias("next_day")).select(
        "next_day", F.floor(F.datediff("next_day", "begin") / 7).cast("int").alias("weeks")
    ).where("weeks > 0")
    targets = codes.where("is_target").select("rome_code").distinct().join(F.broadcast(span))  # one row
    weeks_ago = F.floor((F.datediff("next_day", "opened") - 1) / 7).cast("int")
    counted = (
        opened.join(F.broadcast(targets), "rome_code").select("rome_code", weeks_ago.alias("weeks_ago"), "weeks")
        .where("weeks_ago < weeks").groupBy("rome_code", "weeks_ago").agg(F.count("*").alias("n"))
        .groupBy("rome_code").agg(F.map_from_entries(F.collect_list(F.struct("weeks_ago", "n"))).alias("found"))
    )
    counts = F.transform(F.sequence(F.col("weeks") - 1, F.lit(0), F.lit(-1)), lambda ago: F.coalesce(F.col("found")[ago], F.lit(0)))
    return targets.join(counted, "rome_code", "left").select("rome_code", "next_day", counts.alias("counts"))


def backtest(weekly: DataFrame) -> DataFrame:
    """(rome_code, weeks_left, method, error): mean error per week had each method been used at earlier times.

    ``weeks_left`` counts the known weeks after that time; the forecast covers the first ``HORIZON`` of them.
    """
    cuts = F.sequence(F.lit(HORIZON), F.size("counts") - HORIZON)
    known = weekly.where(F.size("counts") >= 2 * HORIZON).select("rome_code", "counts", F.explode(cuts).alias("cut")).select(
        "rome_code", (F.size("counts") - F.col("cut")).alias("weeks_left"),
        F.slice("counts", 1, F.col("cut")).alias("past"), F.slice("counts", F.col("cut") + 1, HORIZON).alias("came"),
    )
    tried = F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), expected.alias("expected")) for name, expected in forecasts(F.col("past")).items()
    ]))
    missed = F.zip_with("expected", "came", lambda expected, n: F.abs(expected - n))
    return known.select("rome_code", "weeks_left", "came", tried.alias("tried")).select("rome_code", "weeks_left", "came", "tried.*").where(
        "expected is not null"
    ).select("rome_code", "weeks_left", "method", (F.aggregate(missed, F.lit(0.0), lambda total, x: total + x) / HORIZON).alias("error"))


def forecast_new_offers(silver: DataFrame, codes: DataFrame) -> DataFrame:
    """New offers expected per target occupation code in each of the next ``HORIZON`` weeks.

    The method is the one that erred least over all codes at earlier times;
    the last ``HORIZON`` weeks take no part in that choice.  On them,
    ``held_out_error`` is the mean error per week of the chosen method and
    ``average_error`` that of the plain average of all weeks; both are null
    while the history is too short, and the plain average is then used.
    """
    weekly = weekly_new_offers(silver, codes).checkpoint()
    tested = backtest(weekly).checkpoint()
    # A year of history is needed before all methods can be compared at the same times.
    judged = tested.where(F.col("weeks_left") >= 2 * HORIZON)
    complete = judged.groupBy("weeks_left").agg(F.countDistinct("method").alias("methods"))
    most = complete.agg(F.max("methods")).scalar()
    fair = judged.join(complete.where(F.col("methods") == most), "weeks_left")
    best = fair.groupBy("method").agg(F.avg("error").alias("error")).orderBy("error", "method").first()
    method = best.method if best else "average"
    errors = tested.where(F.col("weeks_left") == HORIZON).groupBy("rome_code").agg(
        F.max(F.when(F.col("method") == method, F.col("error"))).alias("held_out_error"),
        F.max(F.when(F.col("method") == "average", F.col("error"))).alias("average_error"),
    )
    expected = weekly.select("rome_code", "next_day", F.posexplode(forecasts(F.col("counts"))[method]).alias("week", "expected_new"))
    return expected.join(errors, "rome_code", "left").select(
        "rome_code", F.date_add("next_day", F.col("week") * 7).alias("week_start"), "expected_new",
        F.lit(method).alias("method"), "held_out_error", "average_error",
    )
