"""Weekly cohorts: who comes back, and how play styles shift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions.stats import utc_day
from skylark.operators.clustering import PERSONAS


def week_of(ts: Column | str) -> Column:
    """Monday of the UTC week that holds an instant."""
    return F.trunc(utc_day(ts), "week")


def retention(games: DataFrame) -> DataFrame:
    """For each week's new players, how many of them play in that and every later week.

    ``games`` has ``player, start_ts``. Weeks in which nobody came back are listed with 0, up to the
    last week of the table.
    """
    active = games.select("player", week_of("start_ts").alias("week")).distinct()
    first = active.groupBy("player").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("n_players"))
    last = active.agg(F.max("week").alias("_last"))
    weeks = F.explode(F.sequence(F.lit(0), F.floor(F.date_diff("_last", "cohort_week") / 7).cast("int")))
    grid = sizes.join(F.broadcast(last)).select("cohort_week", "n_players", weeks.alias("weeks_later"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    seen = active.join(first, "player").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("_n"))
    n_active = F.coalesce("_n", F.lit(0))
    return grid.join(seen, ["cohort_week", "weeks_later"], "left") \
        .select("cohort_week", "weeks_later", "n_players", n_active.alias("n_active"), (n_active / F.col("n_players")).alias("share"))


def persona_shares(personas: DataFrame, games: DataFrame) -> DataFrame:
    """Share of each persona among a player's games per week; personas without games have 0."""
    weekly = personas.join(games.select("player", "game_no", week_of("end_ts").alias("week_start")), ["player", "game_no"]) \
        .groupBy("player", "week_start").agg(F.count(F.lit(1)).alias("week_games"),
                                             *[F.count_if(F.col("persona") == p).alias(p) for p in PERSONAS])
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("persona"), F.col(p).alias("n_games")) for p in PERSONAS]))
    return weekly.select("player", "week_start", "week_games", each.alias("_p")) \
        .select("player", "week_start", "_p.persona", "_p.n_games", "week_games", (F.col("_p.n_games") / F.col("week_games")).alias("share"))
