"""Profiling of a feature table: counts, group statistics, histograms, box plots,
z-scores and cohort filters.

NaN is treated as a missing value everywhere (turned into NULL before
aggregating). Whole-table statistics are one-row aggregates used as scalar
subqueries, so they are computed once and never joined as a growing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.functions.stats import present
from skylark.operators.scan import running_total

SD_FEATURES = ["x_sd", "y_sd", "z_sd"]
ALL_FEATURES = ["x_mean", "y_mean", "z_mean", "x_sd", "y_sd", "z_sd"]


def _present(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return present(name)
    return F.col(name)


def long_features(df: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """``keys..., feature, value`` with NaN as NULL: one row per input row and feature."""
    cleaned = df.select(*keys, *[present(f).alias(f) for f in features])
    return cleaned.unpivot(list(keys), list(features), "feature", "value")


def profile_counts(df: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_present`` for every column (present = not NULL, not NaN)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + \
           [F.count(_present(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.unpivot(["n_rows"], df.columns, "column_name", "n_present") \
               .select("column_name", "n_rows", "n_present")


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group (NULL keys left out, NaN skipped)."""
    kept = df.where(F.lit(True) if not keys else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return kept.groupBy(*keys).agg(*[F.avg(present(c)).alias(c) for c in cols])


def group_mean_sd(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """``key, feature, n, mean, sd`` (sample SD, NULL below two values)."""
    long = long_features(df.where(F.col(key).isNotNull()), features, [key])
    return long.groupBy(key, "feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def class_counts(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Rows and present values per column for each class (the class-balance check)."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(_present(df, c)).alias(c) for c in cols])


def label_dictionary(df: DataFrame, code: str, name: str) -> DataFrame:
    """Distinct (code, name) pairs, NULLs included as values, with their row counts."""
    return df.groupBy(code, name).agg(F.count(F.lit(1)).alias("n_rows"))


def histogram(df: DataFrame, key: str, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins over each ``(key, feature)`` cohort's own range, empty bins included.

    Bin ``b`` covers ``[lo + (b-1) w, lo + b w)``; the last bin also holds the
    maximum; a constant cohort puts everything in bin 1.
    """
    long = long_features(df.where(F.col(key).isNotNull()), features, [key]).where(F.col("value").isNotNull())
    ranges = long.groupBy(key, "feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1
    binned = long.join(F.broadcast(ranges), [key, "feature"]).select(
        key, "feature", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy(key, "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(key, "feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edges = grid.select(key, "feature", "bin",
                        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                        (F.col("lo") + F.col("bin") * width).alias("bin_hi"))
    return (edges.join(counts, [key, "feature", "bin"], "left")
            .select(key, "feature", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).alias("n")))


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    accuracy: int = 10000, few_groups: bool = True) -> DataFrame:
    """Exact linear-interpolation quantiles (position ``p (n - 1)``) per group.

    With ``few_groups``, such as classes and features, the table of groups is sent to every task.

    Each quantile is first bracketed with ``percentile_approx`` (rank error at
    most n / accuracy); only the distinct values inside the bracket, with their
    multiplicities, are ranked, offset by the exact count below it. The values next
    to the bracket are kept too, as a short bracket may end one value early. Each
    ranking therefore sees a bounded share of the rows however large a group is.

    ``long`` has ``keys..., value`` with NULLs already removed. Returns
    ``keys..., n, q0, q1, ...`` (one column per probability).
    """
    keys = list(keys)
    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("value", lows + highs, accuracy).alias("_b"))
    k = len(probs)
    brackets = stats.select(*keys, "_n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("q"), F.col("_b")[i].alias("lo"), F.col("_b")[k + i].alias("hi")) for i in range(k)])))
    joined = long.join(F.broadcast(brackets) if few_groups else brackets, keys)
    value, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    around = joined.groupBy(*keys, "q").agg(
        F.count_if(value < lo).alias("_below"), F.max(F.when(value < lo, value)).alias("_before"),
        F.min(F.when(value > hi, value)).alias("_after"))
    inside = joined.where((value >= lo) & (value <= hi))
    distinct = inside.groupBy(*keys, "q", "_n", "value").agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(*keys, "q").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("_cum", F.sum("_m").over(w)).join(around, [*keys, "q"])
    # positions are 0-based: value covers [below + cum - m, below + cum - 1]
    prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("q") + 1)
    pos = prob * (F.col("_n") - 1)
    i_lo = F.floor(pos)
    first = ranked.withColumn("_start", F.col("_below") + F.col("_cum") - F.col("_m")) \
                  .withColumn("_end", F.col("_below") + F.col("_cum") - 1) \
                  .withColumn("_pos", pos).withColumn("_i", i_lo)
    picked = first.groupBy(*keys, "q", "_n", "_below", "_before", "_after", "_pos", "_i").agg(
        F.min(F.when((F.col("_start") <= F.col("_i")) & (F.col("_end") >= F.col("_i")), value)).alias("_in"),
        F.min(F.when(F.col("_end") >= F.col("_i") + 1, value)).alias("_next"))
    at = F.when(F.col("_i") < F.col("_below"), F.col("_before")).otherwise(F.coalesce("_in", "_after"))
    frac = F.col("_pos") - F.col("_i")
    value = F.when(frac == 0, at).otherwise(at + frac * (F.coalesce("_next", "_after") - at))
    per_q = picked.select(*keys, F.col("_n").alias("n"), "q", value.alias("v"))
    wide = per_q.groupBy(*keys, "n").pivot("q", list(range(k))).agg(F.first("v"))
    return wide.select(*keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(k)])


def box_stats(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per cohort."""
    long = long_features(df.where(F.col(key).isNotNull()), features, [key]).where(F.col("value").isNotNull())
    quart = exact_quantiles(long, [key, "feature"], [0.25, 0.5, 0.75]) \
        .select(key, "feature", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    joined = long.join(F.broadcast(fences), [key, "feature"])
    whiskers = joined.groupBy(key, "feature").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("upper_whisker"))
    with_w = joined.join(F.broadcast(whiskers), [key, "feature"])
    outliers = with_w.groupBy(key, "feature").agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .alias("n_outliers"))
    return (quart.join(whiskers, [key, "feature"]).join(outliers, [key, "feature"])
            .select(key, "feature", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"))


def approx_quartiles(df: DataFrame, key: str, features: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartiles from mergeable per-group sketches (rank error at most n / accuracy)."""
    long = long_features(df.where(F.col(key).isNotNull()), features, [key]).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(key, "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select(key, "feature", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))


def range_profiles(df: DataFrame, key: str, scope: str, features: Sequence[str]) -> DataFrame:
    """Per scope ('all' or a ``scope`` value), class and feature: min, mean and max of
    the feature scaled to [0, 1] by its whole-table range (0 when constant)."""
    long = long_features(df.where(F.col(key).isNotNull()), features, [key, scope]).where(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    scaled = long.join(F.broadcast(ranges), "feature").select(
        key, "feature", F.explode(F.array(F.lit("all"), F.col(scope))).alias("scope"),
        F.when(span == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("_lo")) / span).alias("v"))
    return scaled.where(F.col("scope").isNotNull()).groupBy("scope", key, "feature").agg(
        F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max"))


def zscores(df: DataFrame, features: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Append ``(v - mean) / population SD`` per feature over the whole table.

    The score is 0 when the SD is 0 and NULL when the value is missing. The
    whole-table statistics are one struct computed by a single scalar subquery.
    """
    names = list(names) if names else [f"{f}_z" for f in features]
    stats = df.agg(F.struct(*[F.avg(present(f)).alias(f"m{i}") for i, f in enumerate(features)],
                            *[F.stddev_pop(present(f)).alias(f"s{i}") for i, f in enumerate(features)]))
    s = stats.scalar()
    out = df
    for i, (f, name) in enumerate(zip(features, names)):
        mean, sd, v = s.getField(f"m{i}"), s.getField(f"s{i}"), present(f)
        out = out.withColumn(name, F.when(v.isNull(), F.lit(None).cast("double"))
                             .when(sd == 0, F.lit(0.0)).otherwise((v - mean) / sd))
    return out


def drop_outliers(df: DataFrame, features: Sequence[str], z: float = 3.0) -> DataFrame:
    """Keep rows with ``|z| < z`` on every feature; a missing value drops only its own row."""
    names = [f"_z_{f}" for f in features]
    scored = zscores(df, features, names)
    keep = F.lit(True)
    for c in names:
        keep = keep & F.col(c).isNotNull() & (F.abs(F.col(c)) < z)
    return scored.where(keep).drop(*names)


def filter_cohort(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal all the given values exactly (NULL never matches)."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def swap_codes(df: DataFrame, col: str, a: int, b: int) -> DataFrame:
    """Swap two codes of ``col``; every other value (NULL included) stays."""
    c = F.col(col)
    return df.withColumn(col, F.when(c == a, F.lit(b)).when(c == b, F.lit(a)).otherwise(c))


def index_by_frequency(df: DataFrame, col: str) -> DataFrame:
    """``col, n_rows, label_index``: 0, 1, ... by descending count, ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.desc("n_rows"), F.asc(col))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def largest_share_gap(live: DataFrame, reference: DataFrame, group: str) -> DataFrame:
    """How far the ``live`` values of each ``group`` and ``feature`` have moved from ``reference``.

    Returns ``group, feature, n, distance``; ``distance`` is the largest difference, over all numbers
    ``v``, between the shares of live and of reference values up to ``v`` (the two-sample
    Kolmogorov-Smirnov distance), NULL for a feature without reference values. Equal values are counted
    first, then both running shares are taken over ranges of values, so a large group stays spread out.
    The shares can only be furthest apart at a live value or just before one.
    """
    # Ranges of 1/64 keep the scans parallel; any monotone function of the value would do.
    span = F.floor(F.col("value") * 64)
    counted = live.groupBy(group, "feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    known = reference.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_m"))
    points = known.unionByName(counted.select("feature", "value", F.lit(0).cast("long").alias("_m"))) \
        .groupBy("feature", "value").agg(F.sum("_m").alias("_m")).withColumn("_span", span)
    points = running_total(points, ["feature"], ["value"], "_span", "_m", "_m_upto").drop("_span")
    both = running_total(counted.join(points, ["feature", "value"]).withColumn("_span", span),
                         [group, "feature"], ["value"], "_span", "_n", "_n_upto")
    sizes = counted.groupBy(group, "feature").agg(F.sum("_n").alias("n")) \
        .join(known.groupBy("feature").agg(F.sum("_m").alias("_known")), "feature", "left")
    upto = F.abs(F.col("_n_upto") / F.col("n") - F.col("_m_upto") / F.col("_known"))
    before = F.abs((F.col("_n_upto") - F.col("_n")) / F.col("n") - (F.col("_m_upto") - F.col("_m")) / F.col("_known"))
    return both.join(sizes, [group, "feature"]).groupBy(group, "feature", "n").agg(F.max(F.greatest(upto, before)).alias("distance"))
