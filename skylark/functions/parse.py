"""Parsing of raw messages: accelerometer readings and ``NAME: SCORE`` lines.

Every parser adds typed columns plus a ``reason`` that is NULL for a good
message, so one pass serves both the good and the quarantine path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.functions.text import unwrap_bytes_literal

# A finite decimal in plain or exponent notation (e or E), e.g. 9.81, -.5, 5E-4.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Device clock stamp, whole seconds.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Device clocks run at UTC+7.
DEVICE_UTC_OFFSET_HOURS = 7
# An integer score, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _emit_once(staged: DataFrame, outputs: dict[str, Column], drop: list[str]) -> DataFrame:
    """Attach ``outputs`` through a one-row generator and drop the staging columns.

    Filters on parsed columns (``reason IS NULL``) cannot be pushed through a
    generator, so the optimizer does not inline the whole parse into a scan-side
    filter, where each reference would re-run the split and regex matches.
    """
    packed = F.inline(F.array(F.struct(*[c.alias(n) for n, c in outputs.items()])))
    keep = [c for c in staged.columns if c not in drop and c not in outputs]
    return staged.select(*keep, packed)


def with_reading(df: DataFrame, value: str = "value", wrapped: bool = True, prefix: str = "") -> DataFrame:
    """Add ``ts, x, y, z, reason`` (``reason`` NULL for a good reading) parsed from ``value``.

    A reading is ``time,x,y,z[,...]``; with ``wrapped`` one enclosing ``b'...'``
    is removed first and extra trailing fields are ignored. The work is staged in
    separate projections (payload, fields, typed values, reason) so every step
    is computed once per row instead of once per reference.
    """
    col = F.col(value)
    payload = unwrap_bytes_literal(col) if wrapped else col
    p = prefix
    staged = df.withColumn(f"{p}_parts", F.split(payload, ",", -1))
    staged = staged.withColumns({
        f"{p}_n": F.size(f"{p}_parts"),
        f"{p}_f1": F.trim(F.get(F.col(f"{p}_parts"), 0)),
        f"{p}_f2": F.trim(F.get(F.col(f"{p}_parts"), 1)),
        f"{p}_f3": F.trim(F.get(F.col(f"{p}_parts"), 2)),
        f"{p}_f4": F.trim(F.get(F.col(f"{p}_parts"), 3)),
    })
    staged = staged.withColumns({
        f"{p}ts": F.when(F.col(f"{p}_f1").rlike(TIME_PATTERN),
                         F.try_to_timestamp(F.col(f"{p}_f1"), F.lit(TIME_FORMAT))
                         - F.expr(f"INTERVAL {DEVICE_UTC_OFFSET_HOURS} HOURS")),
        f"{p}_x": F.when(F.col(f"{p}_f2").rlike(DECIMAL_PATTERN), F.col(f"{p}_f2").cast("double")),
        f"{p}_y": F.when(F.col(f"{p}_f3").rlike(DECIMAL_PATTERN), F.col(f"{p}_f3").cast("double")),
        f"{p}_z": F.when(F.col(f"{p}_f4").rlike(DECIMAL_PATTERN), F.col(f"{p}_f4").cast("double")),
    })

    def finite(c: str) -> Column:
        v = F.col(c)
        return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)

    staged = staged.withColumns({f"{p}x": finite(f"{p}_x"), f"{p}y": finite(f"{p}_y"), f"{p}z": finite(f"{p}_z")})
    reason = (F.when(col.isNull(), F.lit("null value"))
              .when(F.col(f"{p}_n") < 4, F.lit("too few fields"))
              .when(F.col(f"{p}ts").isNull(), F.lit("bad time"))
              .when(F.col(f"{p}x").isNull() | F.col(f"{p}y").isNull() | F.col(f"{p}z").isNull(), F.lit("bad number")))
    return _emit_once(staged, {f"{p}ts": F.col(f"{p}ts"), f"{p}x": F.col(f"{p}x"), f"{p}y": F.col(f"{p}y"),
                               f"{p}z": F.col(f"{p}z"), f"{p}reason": reason},
                      [f"{p}{c}" for c in ("_parts", "_n", "_f1", "_f2", "_f3", "_f4", "_x", "_y", "_z",
                                           "ts", "x", "y", "z")])


def with_score(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name, score, reason`` parsed from a ``NAME: SCORE`` message (``reason`` NULL when good).

    One enclosing ``b'...'`` is removed; exactly one colon; the name is kept byte
    for byte and must be non-empty; the score is trimmed of spaces and must be an
    integer that fits a bigint. Staged like :func:`with_reading`.
    """
    col = F.col(value)
    staged = df.withColumn("_parts", F.split(unwrap_bytes_literal(col), ":", -1))
    staged = staged.withColumns({"_n": F.size("_parts"), "_name": F.get(F.col("_parts"), 0),
                                 "_score_text": F.trim(F.get(F.col("_parts"), 1))})
    staged = staged.withColumn("_score", F.when(F.col("_score_text").rlike(INTEGER_PATTERN),
                                                F.col("_score_text").try_cast("bigint")))
    reason = (F.when(col.isNull(), F.lit("null value"))
              .when(F.col("_n") != 2, F.lit("needs exactly one colon"))
              .when(F.length("_name") == 0, F.lit("empty name"))
              .when(F.col("_score").isNull(), F.lit("score is not an integer")))
    return _emit_once(staged, {"name": F.when(reason.isNull(), F.col("_name")),
                               "score": F.when(reason.isNull(), F.col("_score")), "reason": reason},
                      ["_parts", "_n", "_name", "_score_text", "_score"])
