"""Locate points in rectangular regions with an equi-join on quadtree cells.

Space is one square that is split into four, again and again. A region is covered by few
cells: starting from the smallest one that holds it whole, cells are split along its edges for
a few levels. So a continent takes no more cells than a street. A point lies in one cell per
level, and joins those levels that the regions use; only every second one is used, so these
are few.

Where many regions share a cell, each point is compared with those of that cell alone, by the
half-open rule ``min <= x < max`` on both axes. The join stays an equi-join, broadcast when the
cells are checked to be few and shuffled with skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGIN = -512.0   # the square's lower left corner on both axes; its side is 1024 degrees
SIDE = 1024.0
LEVELS = 28       # the finest cells are less than a metre wide
STEP = 4          # levels from one that is used to the next
SPLITS = 2        # levels by which a region's cells may be finer than the region: up to 25 cells
REGION = ["region_id", "province", "city", "min_lon", "min_lat", "max_lon", "max_lat"]


def _cell(position: Column, level: Column | int) -> Column:
    """The cell's number along one axis at ``level``; what lies outside the square falls to its edge."""
    count = F.pow(F.lit(2.0), level)
    number = F.greatest(F.lit(0.0), F.least(count - 1, F.floor((position - ORIGIN) / SIDE * count)))
    return F.when(position.isNotNull(), number.cast("bigint"))


def region_cells(regions: DataFrame, splits: int = SPLITS) -> DataFrame:
    """One row per cell that a region touches: ``_level``, ``_cx``, ``_cy`` and ``_cands``, its regions by id.

    A region's cells are at least a 2**``splits``-th of its longer side, so there are at most
    (2**splits + 1)**2 of them.
    """
    filled = regions.select(*REGION).where("min_lon < max_lon and min_lat < max_lat")
    longer = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"))
    level = F.floor((F.log2(F.lit(SIDE) / longer) + splits) / STEP) * STEP
    covered = filled.withColumn("_level", F.greatest(F.lit(0), F.least(F.lit(LEVELS), level)).cast("int"))
    for axis, side in (("_cx", "lon"), ("_cy", "lat")):
        covered = covered.withColumn(axis, F.explode(F.sequence(
            _cell(F.col(f"min_{side}"), F.col("_level")), _cell(F.col(f"max_{side}"), F.col("_level")))))
    return covered.groupBy("_level", "_cx", "_cy").agg(F.sort_array(F.collect_list(F.struct(*REGION))).alias("_cands"))


def locate(points: DataFrame, regions: DataFrame, lon: str = "longitude", lat: str = "latitude",
           splits: int = SPLITS, max_broadcast_cells: int = 1_000_000) -> DataFrame:
    """Add ``region_id``, ``province`` and ``city`` of the region holding each point.

    If several regions hold a point the smallest ``region_id`` wins. A null coordinate
    or a point in no region gets nulls. Every input row is kept exactly once.
    """
    cells = region_cells(regions, splits)
    sizes = {row._level: row["count"] for row in cells.groupBy("_level").count().collect()}  # a row per level
    x, y = F.col(lon), F.col(lat)
    located = points.withColumn("_hit", F.lit(None).cast("struct<region_id: int, province: string, city: string>"))
    for level, size in sorted(sizes.items()):
        of_level = cells.where(F.col("_level") == level).select("_cx", "_cy", "_cands")
        found = F.get(F.filter("_cands", lambda c: (c["min_lon"] <= x) & (x < c["max_lon"])
                               & (c["min_lat"] <= y) & (y < c["max_lat"])), 0)
        hit = F.when(found.isNotNull(), F.struct(*(found[c].alias(c) for c in REGION[:3])))
        # Structs compare by their first field, the region's id, and nulls are passed over.
        located = located.withColumn("_cx", _cell(x, F.lit(level))).withColumn("_cy", _cell(y, F.lit(level))) \
            .join(F.broadcast(of_level) if size <= max_broadcast_cells else of_level, ["_cx", "_cy"], "left") \
            .withColumn("_hit", F.array_min(F.array("_hit", hit))).drop("_cx", "_cy", "_cands")
    return (located.withColumn("region_id", F.col("_hit.region_id")).withColumn("province", F.col("_hit.province"))
            .withColumn("city", F.col("_hit.city")).drop("_hit"))
