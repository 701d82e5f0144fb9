"""Seismic source regions, found by k-means clustering of epicentres in 3D Cartesian coordinates."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.sphere import EARTH_RADIUS_KM, is_valid_lon_lat, position
from tremorgrid.scratch import materialize_with_count
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse

Centre = tuple[float, float]

_VOXELS_PER_REGION = 5
_NUM_RESTARTS = 4
_POINT_TOLERANCE_KM = 1e-9


def get_source_regions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "source_regions")


def fit_regions(
    warehouse: Warehouse,
    quakes: DataFrame,
    num_clusters: int = 20,
    voxel_sizes_km: tuple[float, ...] = (50.0, 1.0, 0.01),
) -> DataFrame:
    """Write cluster centres to `gold/source_regions` and return the events with their nearest one.

    No cluster is empty, so there are fewer than `num_clusters` only if there are fewer distinct
    epicentres. Events are aggregated into voxels for the fit, without sampling. The voxel size is
    the first of `voxel_sizes_km` that gives at least five voxels per region; pass a single size to
    fix the resolution.
    """
    events = quakes.where(is_valid_lon_lat())
    centres = _reseed_empty_clusters(
        events, _fit_k_means(events, num_clusters, voxel_sizes_km), num_clusters
    )
    arrow_table = pa.table(
        {
            "cluster_no": pa.array(range(len(centres)), pa.int32()),
            "centre_lon": pa.array([lon for lon, _ in centres], pa.float64()),
            "centre_lat": pa.array([lat for _, lat in centres], pa.float64()),
        }
    )
    get_source_regions_table(warehouse).replace(
        warehouse.spark.createDataFrame(arrow_table).coalesce(1)
    )
    return assign_regions(warehouse, events)


def assign_regions(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Add cluster_no, centre_lon and centre_lat of the nearest stored centre."""
    centres = [
        (lon, lat)
        for _, lon, lat in sorted(get_source_regions_table(warehouse).read().collect())
    ]
    lons_sql, lats_sql = (
        ", ".join(f"{centre[axis]!r}d" for centre in centres) for axis in (0, 1)
    )
    return _with_nearest_centre(events, centres).selectExpr(
        *events.columns,
        "cluster_no",
        f"double(get(array({lons_sql}), cluster_no)) AS centre_lon",
        f"double(get(array({lats_sql}), cluster_no)) AS centre_lat",
    )


def _fit_k_means(
    events: DataFrame, num_clusters: int, voxel_sizes_km: tuple[float, ...]
) -> list[Centre]:
    """Run k-means on weighted voxels to avoid rescanning the events on every iteration."""
    for voxel_size in voxel_sizes_km:
        voxels, num_voxels = materialize_with_count(
            events.select(*position())
            .groupBy(*(F.expr(f"floor({axis} / {voxel_size}d)") for axis in "xyz"))
            .agg(
                F.expr("count(*) AS weight"),
                F.expr("array(avg(x), avg(y), avg(z)) AS mean"),
            )
            .select("weight", "mean")
        )
        if num_voxels >= _VOXELS_PER_REGION * num_clusters:
            break
    means = (
        [row.mean for row in voxels.collect()]
        if num_voxels <= num_clusters
        else _select_best_centres(voxels, num_clusters)
    )
    return [
        (math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y))))
        for x, y, z in means
    ]


def _select_best_centres(voxels: DataFrame, num_clusters: int) -> list:
    """Run k-means with several seeds in parallel and return the lowest-cost centres.

    A single initialisation can miss a remote cluster.
    """
    vectors_df = voxels.withColumn("features", array_to_vector(F.col("mean")))

    def fit_with_seed(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="weight", maxIter=15, tol=5.0, seed=seed
        ).fit(vectors_df)

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(voxels.sparkSession)(fit_with_seed), seed
            )
            for seed in range(_NUM_RESTARTS)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.clusterCenters()


def _reseed_empty_clusters(
    events: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Drop empty clusters and seed new ones from the events farthest from their centre."""
    while centres:
        farthest_points = (
            _with_nearest_centre(events, centres)
            .groupBy("cluster_no")
            .agg(
                F.expr("sqrt(max(squared_km)) AS km"),
                F.expr("max_by(lon, squared_km) AS lon"),
                F.expr("max_by(lat, squared_km) AS lat"),
            )
            .collect()
        )
        non_empty_centres = [centres[row.cluster_no] for row in sorted(farthest_points)]
        sorted_by_distance = sorted(farthest_points, key=lambda row: -row.km)
        candidate_centres = [
            (row.lon, row.lat)
            for row in sorted_by_distance
            if row.km > _POINT_TOLERANCE_KM
        ]
        centres = (non_empty_centres + candidate_centres)[:num_clusters]
        if len(centres) == len(non_empty_centres):
            break
    return centres


def _with_nearest_centre(events: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    def squared_distance_sql(lon: float, lat: float) -> str:
        lon, lat = math.radians(lon), math.radians(lat)
        unit_vector = (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )
        deltas = [
            f"({axis} - {EARTH_RADIUS_KM * u!r}d)"
            for axis, u in zip("xyz", unit_vector, strict=True)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances_sql = (
        ", ".join(squared_distance_sql(*centre) for centre in centres) or "double(NULL)"
    )
    return (
        events.select("*", *position())
        .selectExpr("*", f"array({distances_sql}) AS to_each")
        .selectExpr(
            "*",
            "array_min(to_each) AS squared_km",
            "int(array_position(to_each, squared_km)) - 1 AS cluster_no",
        )
    )
