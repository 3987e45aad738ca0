"""Collision candidates between bullets and other objects of the same frame.

Two objects hit when the distance between their ``(x + width, y + height)``
corners is strictly below ``(w_a + w_b + h_a + h_b) / divisor``. Instead of
pairing every bullet with every object of a frame, objects are placed on grids.
Each object has a size level, a power of two above its width plus height, and
each level has a grid whose cells are as wide as the largest limit among objects
up to that level. A pair meets once, on the grid of the larger of the two, so one
huge object does not widen the cells in which small ones are compared. The
bullet side is copied into the eight neighbouring cells; then the exact distance
test runs. The equi-join keys spread a crowded frame over cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylark.session import cut_lineage

SMALLEST_SIZE = 1e-9


def _levels(objs: DataFrame) -> Column:
    """The size levels in ``objs``: a few small integers, as the exponent of a double is bounded."""
    return F.coalesce(objs.agg(F.collect_set("level")).scalar(), F.array().cast("array<bigint>"))


def proximity_hits(positions: DataFrame, divisor: float = 5.0, bullet_kind: str = "bullet") -> DataFrame:
    size = F.greatest(F.col("width") + F.col("height"), F.lit(SMALLEST_SIZE))
    objs = positions.distinct().select(
        "session_id", "frame", "object_id", "kind", "width", "height",
        (F.col("x") + F.col("width")).alias("cx"), (F.col("y") + F.col("height")).alias("cy"),
        (F.floor(F.log2(size)) + 1).alias("level"))
    bullets, others = objs.where(F.col("kind") == bullet_kind), objs.where(F.col("kind") != bullet_kind)

    # ``by_bullet`` tells whose level a grid belongs to. Bullets win ties, so no pair meets twice.
    def on_grids(side: DataFrame, opposite: DataFrame, by_bullet: bool) -> DataFrame:
        larger = (lambda g: g > F.col("level")) if by_bullet else (lambda g: g >= F.col("level"))
        own = F.array(F.struct(F.lit(by_bullet).alias("by_bullet"), F.col("level").alias("grid")))
        above = F.transform(F.filter("_levels", larger), lambda g: F.struct(F.lit(not by_bullet).alias("by_bullet"), g.alias("grid")))
        cell = F.pow(F.lit(2.0), F.col("grid") + 1) / F.lit(divisor)
        return side.withColumn("_levels", _levels(opposite)).select("*", F.inline(F.concat(own, above))) \
            .withColumns({"gx": F.floor(F.col("cx") / cell), "gy": F.floor(F.col("cy") / cell)})

    near = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    shot = on_grids(bullets, others, by_bullet=True) \
        .select("*", F.inline(near)) \
        .select("session_id", "frame", "by_bullet", "grid", F.col("object_id").alias("bullet_id"), F.col("width").alias("bw"),
                F.col("height").alias("bh"), F.col("cx").alias("bx"), F.col("cy").alias("by"),
                (F.col("gx") + F.col("dx")).alias("gx"), (F.col("gy") + F.col("dy")).alias("gy"))
    targets = on_grids(others, bullets, by_bullet=False)
    pairs = shot.join(targets, ["session_id", "frame", "by_bullet", "grid", "gx", "gy"])
    dx = F.col("bx") - F.col("cx")
    dy = F.col("by") - F.col("cy")
    distance = F.sqrt(dx * dx + dy * dy)
    limit = (F.col("bw") + F.col("width") + F.col("bh") + F.col("height")) / F.lit(divisor)
    return (pairs.withColumn("distance", distance)
            .where(F.col("distance") < limit)
            .select("session_id", "frame", "bullet_id", "object_id", "kind", "distance"))


# Most steps of a path; an object that moves further walks a coarser grid.
MOST_STEPS = 64


def _corner(prefix: str = "") -> list[Column]:
    return [(F.col(f"{prefix}x") + F.col(f"{prefix}width")), (F.col(f"{prefix}y") + F.col(f"{prefix}height"))]


def moves(positions: DataFrame) -> DataFrame:
    """Each object's way from one frame of its session to the next one, where it is in both.

    ``ax, ay`` is its corner at the start, ``vx, vy`` how far it moves, and ``later`` its kind, size and corner
    in the next frame.
    """
    objs = positions.distinct()
    following = objs.select("session_id", "frame").distinct() \
        .withColumn("next_frame", F.lead("frame").over(Window.partitionBy("session_id").orderBy("frame"))).where("next_frame IS NOT NULL")
    cx, cy = _corner()
    ends = objs.select("session_id", F.col("frame").alias("next_frame"), "object_id",
                       F.struct("kind", (F.col("width") + F.col("height")).alias("size"), cx.alias("x"), cy.alias("y")).alias("later"))
    return objs.join(following, ["session_id", "frame"]).join(ends, ["session_id", "next_frame", "object_id"]).select(
        "session_id", "frame", "next_frame", "object_id", "kind", (F.col("width") + F.col("height")).alias("size"), cx.alias("ax"), cy.alias("ay"),
        (F.col("later.x") - cx).alias("vx"), (F.col("later.y") - cy).alias("vy"), "later")


def hits_between_frames(positions: DataFrame, divisor: float = 5.0, bullet_kind: str = "bullet") -> DataFrame:
    """Bullets and objects that come closer than the limit at any moment between two successive frames.

    Both move in a straight line at steady speed. Each walks the cells along its own way, on grids by size as in
    :func:`proximity_hits` with cells twice as wide; two that hit have a step in neighbouring cells. Returns
    ``session_id, frame, next_frame, bullet_id, object_id, kind, distance, seen``: the smallest distance on the
    way, and whether the pair is also a hit in one of the two frames themselves.
    """
    way = moves(positions)
    length = F.sqrt(F.col("vx") ** 2 + F.col("vy") ** 2)
    way = cut_lineage(way.withColumn("_length", length)
                      .withColumn("level", F.floor(F.log2(F.greatest("size", F.col("_length") * divisor / MOST_STEPS, F.lit(SMALLEST_SIZE)))) + 1))
    bullets, others = way.where(F.col("kind") == bullet_kind), way.where(F.col("kind") != bullet_kind)

    near = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    with_neighbours = lambda cells: F.flatten(F.transform(cells, lambda c: F.transform(
        near, lambda by: F.struct((c.gx + by.dx).alias("gx"), (c.gy + by.dy).alias("gy")))))

    def steps(side: DataFrame, opposite: DataFrame, by_bullet: bool) -> DataFrame:
        """The cells of a side's ways, each once per way: on the grids of larger objects opposite, and on its own grid if any there are smaller.

        Bullets also get the neighbouring cells.
        """
        larger = (lambda g: g > F.col("level")) if by_bullet else (lambda g: g >= F.col("level"))
        own = F.filter(F.array(F.struct(F.lit(by_bullet).alias("by_bullet"), F.col("level").alias("grid"))), lambda _: F.exists("_levels", lambda g: ~larger(g)))
        above = F.transform(F.filter("_levels", larger), lambda g: F.struct(F.lit(not by_bullet).alias("by_bullet"), g.alias("grid")))
        cell = F.pow(F.lit(2.0), F.col("grid") + 2) / divisor
        n = F.ceil(2 * F.col("_length") / cell)
        at = lambda c, step: F.floor((F.col(f"a{c}") + F.col(f"v{c}") * step / F.greatest("_n", F.lit(1))) / cell).alias(f"g{c}")
        cells = F.array_distinct(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("_n")), lambda step: F.struct(at("x", step), at("y", step))))
        return side.withColumn("_levels", _levels(opposite)).select("session_id", "frame", "object_id", "ax", "ay", "vx", "vy", "_length", F.inline(F.concat(own, above))) \
            .withColumn("_n", n) \
            .select("session_id", "frame", "object_id", "by_bullet", "grid", F.inline(F.array_distinct(with_neighbours(cells)) if by_bullet else cells))

    shot = steps(bullets, others, True).withColumnRenamed("object_id", "bullet_id")
    pairs = shot.join(steps(others, bullets, False), ["session_id", "frame", "by_bullet", "grid", "gx", "gy"]) \
        .select("session_id", "frame", "bullet_id", "object_id").distinct()
    keys = ["session_id", "frame"]
    side = lambda df, name: df.select(*keys, *(["next_frame"] if name == "object" else []), F.col("object_id").alias(f"{name}_id"),
                                      F.struct("kind", "size", "ax", "ay", "vx", "vy", "later").alias(name))
    both = pairs.join(side(bullets, "bullet"), [*keys, "bullet_id"]).join(side(others, "object"), [*keys, "object_id"])
    gap = lambda c: F.col(f"bullet.{c}") - F.col(f"object.{c}")
    rx, ry, vx, vy = gap("ax"), gap("ay"), gap("vx"), gap("vy")
    speed = vx * vx + vy * vy
    when = F.when(speed > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(rx * vx + ry * vy) / speed))).otherwise(0.0)
    distance = lambda t: F.sqrt((rx + vx * t) ** 2 + (ry + vy * t) ** 2)
    limit = (F.col("bullet.size") + F.col("object.size")) / divisor
    ex, ey = gap("later.x"), gap("later.y")
    seen_later = (F.col("bullet.later.kind") == bullet_kind) & (F.col("object.later.kind") != bullet_kind) & (
        F.sqrt(ex * ex + ey * ey) < (F.col("bullet.later.size") + F.col("object.later.size")) / divisor)
    start = F.sqrt(rx * rx + ry * ry)
    nearest = F.least(distance(when), start, F.sqrt(ex * ex + ey * ey))
    return both.where(nearest < limit).select(*keys, "next_frame", "bullet_id", "object_id", F.col("object.kind").alias("kind"),
                                              F.round(nearest, 6).alias("distance"), ((start < limit) | seen_later).alias("seen"))
