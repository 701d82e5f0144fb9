"""Read and write GeoJSON feature collections of polygons entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.crs import is_supported_srid
from tremorgrid.functions.json_values import parse_json_object, json_text
from tremorgrid.functions.outlines import map_vertices_sql, orient_outline
from tremorgrid.session import get_default_parallelism
from tremorgrid.sources.files import has_ending
from tremorgrid.storage import Storage

_FEATURES_SCHEMA = "array<struct<properties:map<string,string>,geometry:variant>>"
_POLYGON_SCHEMA = "array<array<array<double>>>"
_BYTE_ORDER_MARK = "\\uFEFF"


def parse_geojson_features(files_df: DataFrame) -> DataFrame:
    """Parse the .geojson files in `files_df`. See `parse_boundary_features` for the schema."""
    text_df = files_df.where(has_ending("geojson")).selectExpr(
        "file_path",
        f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM try_validate_utf8(string(content))) AS text",
    )
    collections_df = text_df.select(
        "file_path", parse_json_object("text").alias("document")
    ).select(
        "file_path",
        json_text("document", "$.crs.properties.name").alias("crs_name"),
        F.expr(
            f"try_variant_get(document, '$.features', '{_FEATURES_SCHEMA}') AS features"
        ),
    )
    features_df = collections_df.selectExpr(
        "file_path",
        "if(features IS NULL, 'not a complete JSON object with features', NULL) AS error",
        "crs_name",
        r"try_cast(regexp_extract(crs_name, r'(?i)EPSG.*?(\d+)$') AS INT) AS srid",
        """array_distinct(flatten(transform(features,
            feature -> coalesce(map_keys(feature.properties), array())))) AS columns""",
        "features",
    ).selectExpr(
        "* EXCEPT (features)", "posexplode_outer(features) AS (feature_no, feature)"
    )
    coordinates_sql = "try_variant_get(feature.geometry, '$.coordinates', '{}')".format
    polygons_sql = f"""CASE try_variant_get(feature.geometry, '$.type', 'string')
        WHEN 'Polygon' THEN array({coordinates_sql(_POLYGON_SCHEMA)})
        WHEN 'MultiPolygon' THEN {coordinates_sql(f"array<{_POLYGON_SCHEMA}>")} END"""
    non_empty_polygons_sql = f"""transform(filter({polygons_sql}, rings -> array_size(get(rings, 0)) > 0),
        rings -> filter(rings, ring -> array_size(ring) > 0))"""
    vertex_sql = "named_struct('x', get(v, 0), 'y', get(v, 1))"
    # CRS84 is GeoJSON's name for its default longitude/latitude CRS.
    is_epsg_or_default_crs = F.expr(
        "srid IS NOT NULL OR crs_name IS NULL OR endswith(crs_name, 'CRS84')"
    )
    return features_df.withColumns(
        {
            "crs_known": is_supported_srid() & is_epsg_or_default_crs,
            "attributes": F.col("feature.properties"),
            "geom": F.expr(map_vertices_sql(non_empty_polygons_sql, vertex_sql)),
        }
    ).drop("feature")


def write_feature_collections(
    outlines_df: DataFrame,
    output_dir: str,
    partition_by: str,
    order_by: str,
    properties: Sequence[str],
) -> None:
    """Write one `<value>.geojson` file per value of `partition_by` into a new directory.

    Features are MultiPolygons with RFC 7946 winding order. They are streamed one line at a time,
    so a file never has to fit in memory.
    """
    geometry_sql = f"""if(array_size(geom) > 0, named_struct('type', 'MultiPolygon',
        'coordinates', {map_vertices_sql("geom", "array(v.x, v.y)")}), NULL)"""
    feature_sql = f"""to_json(named_struct('type', 'Feature',
        'properties', struct({", ".join(properties)}), 'geometry', {geometry_sql}),
        map('ignoreNullFields', 'false'))"""
    window_sql = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    line_sql = f"""concat(
        if(lag(true) {window_sql}, '', '{{"type":"FeatureCollection","features":[\\n'),
        feature,
        if(lead(true) {window_sql}, ',', '\\n]}}'))"""
    num_partitions = get_default_parallelism(outlines_df.sparkSession)
    lines_df = (
        outlines_df.repartition(num_partitions, partition_by)
        .withColumn("geom", orient_outline())
        .selectExpr(partition_by, order_by, f"{feature_sql} AS feature")
        .selectExpr(partition_by, order_by, f"{line_sql} AS line")
        .sortWithinPartitions(partition_by, order_by)
        .drop(order_by)
    )
    writer = lines_df.write.options(
        maxRecordsPerFile=0, compression="none"
    ).partitionBy(partition_by)
    writer.text(f"{output_dir}/_parts")

    storage = Storage(outlines_df.sparkSession, output_dir)
    for part_file in storage.matches(f"{output_dir}/_parts/*/part-*"):
        partition_value = part_file.split("/")[-2].removeprefix(f"{partition_by}=")
        storage.rename(part_file, f"{output_dir}/{partition_value}.geojson")
