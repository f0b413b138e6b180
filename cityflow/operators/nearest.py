"""Nearest earlier event: for each row the closest one in space among those shortly before it.

The search widens. Points lie in a grid of cubes around the globe, which has no seams at poles or
date line. A row first meets the points in the cubes within some reach of it. Whatever lies outside
is farther away, so a match within reach is the nearest; the other rows go on to a longer reach and
larger cubes. Rows at exactly the same place are matched before, by running minima, because very many
events may share one place and comparing them pair by pair would grow with their square.

The first search takes nearly all rows. It deals events to large blocks once and fits the reach to the
events of each block, so neither the copies sent around nor the pairs met for a row grow with density.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.session import stage_once

EARTH_RADIUS_M = 6_371_008.8
REACHES_M = (400.0, 3_200.0, 25_600.0, 2 * EARTH_RADIUS_M)  # after the first search; the last is the whole globe
BLOCK_M = 3_200.0
BLOCK_REACH_M = 200.0  # longest reach of the first search; a block also holds the points this near to it
BLOCK_SLOTS = 4  # time slots that a block covers
EXPECTED = 8  # earlier points that the first search should find within reach of a row
TIE_M = 1e-3  # more than distances that count as equal differ by
_AXES = ("x", "y", "z")
_BLOCK = ("g", "span", "bx", "by", "bz")


def _placed(events: DataFrame, event_id: str, group: Sequence[str], time: str, latitude: str, longitude: str, seconds: int) -> DataFrame:
    """Events with their position in metres from the globe's centre and a time slot as long as the window."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    at = F.unix_micros(time)
    return events.select(
        F.col(event_id).alias("id"),
        F.struct(*group).alias("g"),
        at.alias("t"),
        F.floor(at / F.lit(seconds * 1_000_000)).alias("slot"),
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )


def _span(slot: Column) -> Column:
    return F.floor(slot / F.lit(BLOCK_SLOTS))


def _same_place(points: DataFrame, seconds: int) -> DataFrame:
    """Each event with the smallest id among the earlier ones at its very place, as ``near`` (id, time).

    The window before an event covers the start of its own slot and the end of the slot before.
    Running minima from either side give both parts without comparing events pairwise. All windows
    lie within the cubes and spans of slots that the events are dealt by, so they move only once.
    """
    dealt = ["g", "span", *[f"c{a}" for a in _AXES]]
    spans = F.explode(F.sequence(_span(F.col("slot")), _span(F.col("slot") + 1)))  # the last slot of a span also precedes the next
    at = points.select("*", spans.alias("span"), *[_cube(F.col(a), BLOCK_REACH_M).alias(f"c{a}") for a in _AXES]).repartition(*dealt)
    place = [*dealt, *_AXES, "slot"]
    event = F.struct("id", "t")
    start = Window.partitionBy(*place).orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    both = at.withColumn("in_slot", F.min(event).over(start)).withColumn("moved", F.explode(F.array(F.lit(0), F.lit(1))))
    both = both.withColumn("earlier", F.when(F.col("moved") == 1, event))
    both = both.withColumn("t", F.col("t") + F.col("moved") * F.lit(seconds * 1_000_000)).withColumn("slot", F.col("slot") + F.col("moved"))
    end = Window.partitionBy(*place).orderBy(F.desc("t"), F.desc("moved")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("before_slot", F.min("earlier").over(end)).where((F.col("moved") == 0) & (F.col("span") == _span(F.col("slot"))))
    return found.select(*points.columns, F.least("in_slot", "before_slot").alias("near"))


def _cube(position: Column, reach: float) -> Column:
    """Number of the cube along one axis; cubes are twice the reach wide, so a reach touches two."""
    return F.floor(position / (2 * reach)).cast("int")


def _around(rows: DataFrame, reach: Column | float) -> DataFrame:
    """Each row once for every cube within reach."""
    for axis in _AXES:
        rows = rows.withColumn(f"c{axis}", F.explode(F.sequence(_cube(F.col(axis) - reach, reach), _cube(F.col(axis) + reach, reach))))
    return rows


def _others(points: DataFrame, reach: Column | float, *keys: str) -> DataFrame:
    """Points as candidates: in their cube, for rows of their own slot and the next."""
    slots = F.explode(F.array(F.col("slot"), F.col("slot") + 1))
    return points.select(*keys, slots.alias("slot"), *[_cube(F.col(a), reach).alias(f"c{a}") for a in _AXES], *[F.col(a).alias(f"o{a}") for a in _AXES], F.col("id").alias("other"), F.col("t").alias("ot"))


def _earlier(seconds: int) -> Column:
    before = (F.col("ot") < F.col("t")) | ((F.col("ot") == F.col("t")) & (F.col("other") < F.col("id")))
    return before & (F.col("t") - F.col("ot") <= seconds * 1_000_000)


def _chord() -> Column:
    return F.sqrt(sum(((F.col(a) - F.col(f"o{a}")) * (F.col(a) - F.col(f"o{a}")) for a in _AXES), F.lit(0.0)))


def _met() -> Column:
    return F.struct(F.round(_chord(), 4).alias("rounded"), F.col("other").alias("near_id"), F.col("ot").alias("near_t"), _chord().alias("chord"))


@contextmanager
def _joins_keep_blocks(spark: SparkSession) -> Iterator[None]:
    """Let a join on blocks and cubes use tables dealt by block as they are, not deal every copy again."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _nearest_in_blocks(rows: DataFrame, points: DataFrame, seconds: int) -> DataFrame:
    """Each row with its nearest earlier point within its block's reach (``best``: metres, id, time), or null.

    A row lies in one block, which also holds all points within reach of it, so its pairs are made
    and reduced where the block is. A row meets itself too, which keeps rows without a match.
    """
    in_block = lambda move: [F.floor((F.col(a) + move) / BLOCK_M).cast("int") for a in _AXES]
    own = lambda frame: frame.select("*", _span(F.col("slot")).alias("span"), *[b.alias(f"b{a}") for a, b in zip(_AXES, in_block(0.0), strict=True)])
    near = points.withColumn("span", F.explode(F.sequence(_span(F.col("slot")), _span(F.col("slot") + 1))))
    for axis, low, high in zip(_AXES, in_block(-BLOCK_REACH_M), in_block(BLOCK_REACH_M), strict=True):
        near = near.withColumn(f"b{axis}", F.explode(F.sequence(low, high)))
    fitted = BLOCK_M * F.sqrt(F.lit(EXPECTED * BLOCK_SLOTS / 3.14) / F.count("*"))
    reaches = stage_once(own(points).groupBy(*_BLOCK).agg(F.least(F.lit(BLOCK_REACH_M), F.greatest(F.lit(1.0), fitted)).alias("reach")), "reaches")
    reach = F.col("reach")
    asking = _around(own(rows).repartition(*_BLOCK).join(reaches, [*_BLOCK]), reach)
    met = asking.join(_others(near.repartition(*_BLOCK).join(reaches, [*_BLOCK]), reach, *_BLOCK), [*_BLOCK, "slot", "cx", "cy", "cz"])
    close = _earlier(seconds) & (_chord() <= reach - TIE_M)
    met = met.where(close | (F.col("other") == F.col("id")))
    row = F.any_value(F.struct("t", "slot", *_AXES)).alias("row")
    return met.groupBy(*_BLOCK, "id").agg(row, F.min(F.when(F.col("other") != F.col("id"), _met())).alias("best")).select("id", "g", "row.*", "best")


def _nearest_around(rows: DataFrame, points: DataFrame, reach: float, seconds: int) -> DataFrame:
    """Each row with its nearest earlier point within reach (``best``: metres, id, time), or null."""
    met = _around(rows, reach).join(_others(points, reach, "g"), ["g", "slot", "cx", "cy", "cz"]).where(_earlier(seconds))
    if reach != REACHES_M[-1]:
        met = met.where(_chord() <= reach - TIE_M)
    return rows.join(met.groupBy("id").agg(F.min(_met()).alias("best")), "id", "left")


def nearest_earlier(events: DataFrame, event_id: str, group: Sequence[str], time: str, latitude: str, longitude: str, seconds: int) -> DataFrame:
    """(id, near_id, distance_m, apart_us): each event's nearest one of the same group made at
    most ``seconds`` before it.

    Of events at the same instant the one with the smaller id is earlier; of equally near ones the smallest id
    wins (to a tenth of a millimetre). Events without an earlier one give no row. Ids must be unique; no column may be null.
    Distances follow the great circle.
    """
    points = stage_once(_same_place(_placed(events, event_id, group, time, latitude, longitude, seconds), seconds), "points")
    found = points.where("near is not null").select("id", F.col("near.id").alias("near_id"), F.lit(0.0).alias("chord"), "t", F.col("near.t").alias("near_t"))
    rows, points = points.where("near is null").drop("near"), points.drop("near")
    with _joins_keep_blocks(events.sparkSession):
        searched = stage_once(_nearest_in_blocks(rows, points, seconds), "nearest")
    for reach in (*REACHES_M, None):
        found = found.unionByName(searched.where("best is not null").select("id", "best.near_id", "best.chord", "t", "best.near_t"))
        rows = searched.where("best is null").drop("best")
        if reach is None or rows.isEmpty():
            break
        searched = stage_once(_nearest_around(rows, points, reach, seconds), "nearest")
    arc = 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.col("chord") / (2 * EARTH_RADIUS_M)))
    return found.select("id", "near_id", arc.alias("distance_m"), (F.col("t") - F.col("near_t")).alias("apart_us"))
