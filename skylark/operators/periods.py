"""Box-plot numbers for any range of days, from one stored summary per day.

A day keeps its count, extremes and a quantile sketch for each group. Sketches merge, so a range of days is
answered from a few small rows, and rows are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values a sketch keeps on its widest level; ranks are then right to well within 1%.
SKETCH_SIZE = 1024
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(values: DataFrame, keys: list[str]) -> DataFrame:
    """``day``, ``keys``, ``n``, ``lowest``, ``highest`` and ``sketch`` of the present values of each day."""
    return values.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("day", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def _merged(grouped) -> DataFrame:
    return grouped.agg(F.sum("n").alias("n"), F.min("lowest").alias("lowest"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_sketch"),
                       F.max("highest").alias("highest"))


def _numbers() -> list[Column]:
    return [F.col("n"), F.col("lowest"), *[F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(q) for q, p in QUARTILES.items()], F.col("highest")]


def box_between(summaries: DataFrame, keys: list[str], first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``keys, n, lowest, q1, median, q3, highest`` over all days from ``first_day`` to ``last_day``."""
    return _merged(summaries.where(F.col("day").between(first_day, last_day)).groupBy(*keys)).select(*keys, *_numbers())


def box_by_calendar(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """The same for every week, Monday to Sunday, and every calendar month that has values."""
    monday, month = F.date_trunc("week", "day").cast("date"), F.date_trunc("month", "day").cast("date")
    periods = F.array(F.struct(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day")),
                      F.struct(month.alias("first_day"), F.last_day("day").alias("last_day")))
    return _merged(summaries.select("*", F.inline(periods)).groupBy("first_day", "last_day", *keys)).select("first_day", "last_day", *keys, *_numbers())
