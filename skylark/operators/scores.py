"""Score channel and score history: parsing, latest scores, leaderboards and
all-time rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.parse import with_score
from skylark.functions.stats import utc_day
from skylark.operators.scan import top_k

SCORE_TOPIC = "/scores"


def on_score_channel(topic: F.Column | str = "topic", root: str = SCORE_TOPIC) -> F.Column:
    """``root`` itself or any topic below it (``/scores/#``); ``/scoresheet`` is not."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return (t == F.lit(root)) | t.startswith(root + "/")


def parse_score_messages(feed: DataFrame) -> DataFrame:
    """``offset, arrival_ts, topic, name, score, ok, reason`` for every score-channel message."""
    parsed = with_score(feed.where(on_score_channel()), "value")
    return parsed.select("offset", "arrival_ts", "topic", "name", "score", F.col("reason").isNull().alias("ok"),
                         "reason")


def latest_scores(good: DataFrame) -> DataFrame:
    """Per name: score of the latest message (by arrival, then offset), first and last seen."""
    latest = F.max_by("score", F.struct("arrival_ts", "offset"))
    return good.groupBy("name").agg(latest.alias("score"), F.min("arrival_ts").alias("first_seen"),
                                    F.max("arrival_ts").alias("last_seen"))


def leaderboard(latest: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` names by score, ties by first seen then name; ``rank`` 1..n."""
    return top_k(latest, [], [F.desc("score"), F.asc("first_seen"), F.asc("name")], n) \
        .select(F.col("rank").cast("int"), "name", "score")


def distinct_history(history: DataFrame) -> DataFrame:
    """Score history with exact repeat rows counted once."""
    return history.distinct()


def top_scores(history: DataFrame, n: int = 5) -> DataFrame:
    """Best ``n`` games (a player may repeat); ties by time, then name."""
    order = [F.desc("score"), F.asc("time_stamp"), F.asc("name"), F.asc_nulls_last("date")]
    return top_k(distinct_history(history), [], order, n).select(
        F.col("rank").cast("int"), "time_stamp", "name", "score", "date")


def top_scores_by_name(history: DataFrame, n: int = 5) -> DataFrame:
    """Each name's best ``n`` games; ties by time, then date (NULL last)."""
    order = [F.desc("score"), F.asc("time_stamp"), F.asc_nulls_last("date")]
    return top_k(distinct_history(history), ["name"], order, n).select(
        "name", F.col("rank").cast("int"), "time_stamp", "score")


def daily_top_scores(history: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` games of each UTC day of ``time_stamp``."""
    day = F.date_from_unix_date(F.floor(F.col("time_stamp") / 86400).cast("int"))
    order = [F.desc("score"), F.asc("time_stamp"), F.asc("name"), F.asc_nulls_last("date")]
    ranked = top_k(distinct_history(history).withColumn("day", day), ["day"], order, n)
    return ranked.select("day", F.col("rank").cast("int"), "time_stamp", "name", "score")


def latest_max_score(history: DataFrame) -> DataFrame:
    """The newest row holding the maximum score (ties: highest time_stamp, then name)."""
    return (history.where(F.col("score").isNotNull())
            .orderBy(F.desc("score"), F.desc("time_stamp"), F.desc("name"))
            .limit(1).select("time_stamp", "name", "score"))


def daily_distinct_names(good: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per UTC day of arrival (HyperLogLog++, bounded memory)."""
    return good.groupBy(utc_day("arrival_ts").alias("day")).agg(
        F.approx_count_distinct("name", rsd).alias("est_names"))


def player_rollup(history: DataFrame) -> DataFrame:
    """Per name over distinct recorded games: count, best, mean, first and last time, and the
    score of the latest game (ties in time broken by the higher score)."""
    latest = F.max_by("score", F.struct("time_stamp", "score"))
    return distinct_history(history).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_games"), F.max("score").alias("best"), F.avg("score").alias("mean_score"),
        F.min("time_stamp").alias("first_time_stamp"), F.max("time_stamp").alias("last_time_stamp"),
        latest.alias("latest_score"))
