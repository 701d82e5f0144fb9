"""Point-in-polygon join.

Points are matched to candidate outlines with an equi-join on map tiles, then tested against each
candidate's raster. Both lookup tables are broadcast when their measured size is small enough, so
the points are never shuffled. Larger tables fall back to sort-merge joins, where adaptive query
execution splits skewed tiles and outlines across several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.planning import pushdown_barrier
from tremorgrid.functions.raster import (
    lookup_cell_parts,
    parts_contain_point,
    rasterize_outline,
)
from tremorgrid.session import get_default_parallelism

# Each limit caps a broadcast at about 200 MB. A polygon has at most nine tiles and usually two,
# and a raster takes about 200 bytes per vertex.
MAX_BROADCAST_OUTLINES = 500_000
MAX_BROADCAST_VERTICES = 1_200_000

_VERTICES_PER_TASK = 25_000

# Tiles are at least half as wide as their outline's widest polygon. Each point needs one lookup
# per distinct tile size, so sizes are rounded up to a power of 16.
_TILE_SIZE_SQL = """pow(16, ceil(log(16, least(1e300d, array_max(transform(
    parts, part -> greatest(part.max_x - part.min_x, part.max_y - part.min_y, 0.01d)))) / 2)))"""
_POLYGON_BBOXES_SQL = """transform(transform(geom, rings -> flatten(rings)), vertices -> named_struct(
    'min_x', array_min(vertices.x), 'max_x', array_max(vertices.x),
    'min_y', array_min(vertices.y), 'max_y', array_max(vertices.y), 'size', size(vertices)))"""
_TILES_SQL = """array_distinct(flatten(transform(parts, part -> flatten(
    transform(sequence(floor(part.min_x / tile_size), floor(part.max_x / tile_size)), x ->
    transform(sequence(floor(part.min_y / tile_size), floor(part.max_y / tile_size)), y ->
        xxhash64(tile_size, x, y)))))))"""
_IN_BBOX_TEMPLATE = (
    "lon >= {0}min_x AND lon <= {0}max_x AND lat >= {0}min_y AND lat <= {0}max_y"
)


@dataclass(frozen=True)
class OutlineIndex:
    """Spatial index over a table of outlines, used for point-in-polygon lookups."""

    key: str
    tile_sizes: Sequence[float]
    tiles: DataFrame
    rasters: DataFrame
    tile_join: str
    raster_join: str

    @classmethod
    def build(cls, outlines: DataFrame, key: str) -> "OutlineIndex":
        """Index the `geom` column of a table that has one row per `key`."""
        geometries = outlines.select(key, "geom").where("array_size(geom) > 0")
        bboxes = geometries.select(
            key, pushdown_barrier(F.expr(_POLYGON_BBOXES_SQL)).alias("parts")
        )
        bboxes = bboxes.withColumn(
            "tile_size", pushdown_barrier(F.expr(_TILE_SIZE_SQL))
        )
        tile_sizes, polygon_count, vertex_count = bboxes.selectExpr(
            "collect_set(tile_size)",
            "coalesce(sum(size(parts)), 0)",
            "coalesce(sum(aggregate(parts, 0, (total, part) -> total + part.size)), 0)",
        ).first()

        aggs = ("min", "max")
        bbox_exprs = (
            f"array_{agg}(parts.{agg}_{axis}) AS {agg}_{axis}"
            for agg in aggs
            for axis in "xy"
        )
        can_broadcast_rasters = vertex_count <= MAX_BROADCAST_VERTICES
        parallelism = get_default_parallelism(outlines.sparkSession)
        if (
            can_broadcast_rasters
            and (num_partitions := min(parallelism, vertex_count // _VERTICES_PER_TASK))
            > 1
        ):
            geometries = geometries.repartition(num_partitions, key)
        return cls(
            key,
            sorted(tile_sizes) or [1.0],
            bboxes.selectExpr(key, f"explode({_TILES_SQL}) AS tile", *bbox_exprs),
            geometries.select(key, rasterize_outline().alias("raster")),
            tile_join=(
                "broadcast" if polygon_count <= MAX_BROADCAST_OUTLINES else "merge"
            ),
            raster_join="broadcast" if can_broadcast_rasters else "merge",
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a join hint to a lookup table with at most one small row per outline.

        The table is broadcast if the number of outlines is small enough.
        """
        return lookup_df.hint(self.tile_join)

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each point (lon, lat) to the key of every outline that strictly contains it.

        An outline contains a point if one of its polygons does by the even-odd rule, and the
        point is on none of that polygon's rings.
        """
        return self.candidates(points).where("inside").drop("inside")

    def candidates(self, points: DataFrame) -> DataFrame:
        """Return one row per point and candidate outline, with its key and an `inside` flag.

        `inside` is true if the outline contains the point, null if the point is on its boundary
        and false otherwise.
        """
        tile_keys = ", ".join(map(_tile_key_sql, self.tile_sizes))
        return _with_inside_flag(
            points.selectExpr("*", f"explode(array({tile_keys})) AS tile")
            .join(self.tiles.hint(self.tile_join), "tile")
            .where(_IN_BBOX_TEMPLATE.format(""))
            .drop("tile", "min_x", "min_y", "max_x", "max_y")
            .join(self.rasters.hint(self.raster_join), self.key)
        )

    def counted_candidates(self, points: DataFrame) -> DataFrame:
        """Like `candidates`, but add each point's candidate count as the column `candidates`.

        A point with no candidates keeps one row, with a null key. Each tile's bounding boxes are
        collected into one array, so this suits adjacent outlines, not heavily overlapping ones.
        """
        bboxes_by_tile = self.tiles.groupBy("tile").agg(
            F.collect_list(F.struct(self.key, "min_x", "min_y", "max_x", "max_y"))
        )
        joined, match_exprs = points, []
        for i, size in enumerate(self.tile_sizes):
            tile_lookup = bboxes_by_tile.toDF(f"tile_{i}", f"boxes_{i}").hint(
                self.tile_join
            )
            joined = joined.join(
                tile_lookup, F.expr(f"tile_{i} = {_tile_key_sql(size)}"), "left"
            )
            match_exprs.append(
                f"coalesce(filter(boxes_{i}, box -> {_IN_BBOX_TEMPLATE.format('box.')}), array())"
            )
        flagged = _with_inside_flag(
            joined.selectExpr(
                *points.columns, f"concat({', '.join(match_exprs)}).{self.key} AS keys"
            )
            .selectExpr("*", "size(keys) AS candidates")
            .selectExpr("* EXCEPT (keys)", f"explode_outer(keys) AS {self.key}")
            .join(self.rasters.hint(self.raster_join), self.key, "left")
        )
        return flagged.withColumn("inside", F.expr("candidates > 0 AND inside"))


def _tile_key_sql(size: float) -> str:
    return f"xxhash64({size!r}d, floor(lon / {size!r}d), floor(lat / {size!r}d))"


def _with_inside_flag(pairs: DataFrame) -> DataFrame:
    """Replace the `raster` column with an `inside` flag from the point-in-polygon test."""
    # The edge test is interpreted. Keeping it out of the joins lets them use whole-stage codegen.
    parts = pushdown_barrier(lookup_cell_parts("raster", "lon", "lat")).alias("parts")
    return (
        pairs.select(F.expr("* EXCEPT (raster)"), parts)
        .withColumn("inside", parts_contain_point("parts", "lon", "lat"))
        .drop("parts")
    )
