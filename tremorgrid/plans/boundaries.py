"""Jobs that read boundary files: load the county table, scan an archive, audit datasets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.cleaning import clean_outline
from tremorgrid.functions.crs import LON_LAT_METADATA, to_lon_lat
from tremorgrid.operators.borders import (
    find_possibly_invalid_outlines,
    rebuild_outlines,
)
from tremorgrid.operators.crossings import count_crossings
from tremorgrid.scratch import (
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from tremorgrid.sources.boundaries import (
    ATTRIBUTE_ALIASES,
    DATASET_EXTENSIONS,
    parse_boundary_features,
    with_county_attributes,
)
from tremorgrid.sources.files import read_files
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse
from tremorgrid.storage import Storage

logger = logging.getLogger(__name__)

# Feature-level errors that prevent a dataset from loading, in order of precedence.
_ERROR_CONDITIONS = {
    "unreadable": "error IS NOT NULL",
    "unknown_crs": "NOT crs_known",
    "missing_attribute": " OR ".join(
        f"{role}_column IS NULL" for role in ATTRIBUTE_ALIASES
    ),
    "bad_code": "feature_no IS NOT NULL AND length(county_fips) IS DISTINCT FROM 5",
}

_REQUIRED_ATTRIBUTES_TEXT = "; ".join(
    " or ".join(aliases) for aliases in ATTRIBUTE_ALIASES.values()
)
_ERROR_MESSAGES = {
    "unreadable": "concat('unreadable: ', error)",
    "unknown_crs": "format_string('unsupported coordinate system %s', crs_name)",
    "missing_attribute": f"concat('needs {_REQUIRED_ATTRIBUTES_TEXT}. Found columns: ', array_join(columns, ', '))",
    "bad_code": "format_string('state %s and county %s make no key', state_value, county_value)",
}


class BoundaryError(ValueError):
    """Raised when boundary files cannot be loaded as a county table."""


def counties_from_files(files: DataFrame) -> DataFrame:
    """Parse boundary files into a county table keyed by FIPS, with cleaned EPSG:4326 outlines.

    Raises `BoundaryError` if any dataset is invalid or no counties are found.
    """
    when_clauses = (
        f"WHEN {_ERROR_CONDITIONS[name]} THEN {message}"
        for name, message in _ERROR_MESSAGES.items()
    )
    parsed_df = with_county_attributes(parse_boundary_features(files)).select(
        "county_fips",
        "state_fips",
        "county_name",
        clean_outline(to_lon_lat()).alias("geom", metadata=LON_LAT_METADATA),
        F.expr(f"concat(file_path, ': ', CASE {' '.join(when_clauses)} END) AS fault"),
    )
    has_nan = " OR ".join(
        f"isnan(array_max(flatten(flatten(geom)).{axis}))" for axis in "xy"
    )
    nan_error = (
        f"if({has_nan}, concat(county_fips, ': a coordinate is not a number'), NULL)"
    )
    counties, metrics = materialize_with_metrics(
        parsed_df,
        fault=F.expr(f"min(coalesce(fault, {nan_error}))"),
        counties=F.count("county_fips"),
    )
    if metrics["fault"] or not metrics["counties"]:
        raise BoundaryError(
            metrics["fault"] or "No county in any .geojson, .zip or .shp file"
        )
    return counties.where("county_fips IS NOT NULL").drop("fault")


@scratch_scope()
def load_counties(
    warehouse: Warehouse, path: str, rebuild_invalid: bool = True
) -> None:
    """Overwrite the county table from a boundary file or a directory of them.

    Outlines whose rings still cross after cleaning are recorded in `ref/invalid_county_outlines`,
    and repaired if `rebuild_invalid` is set. A failed load leaves the existing table unchanged.
    """
    files = read_files(warehouse.spark, path)
    if empty_file := Storage(warehouse.spark, path).first_empty(
        path, DATASET_EXTENSIONS
    ):
        raise BoundaryError(f"{empty_file}: unreadable: the file is empty")
    counties = counties_from_files(files)
    suspect_df, suspect_count = materialize_with_count(
        find_possibly_invalid_outlines(counties, "county_fips")
    )
    if suspect_count and rebuild_invalid:
        rebuilt_df = rebuild_outlines(suspect_df, "county_fips")
        counties = counties.join(suspect_df, "county_fips", "anti").unionByName(
            rebuilt_df
        )
    warehouse.counties.replace(counties.withMetadata("geom", LON_LAT_METADATA))
    warehouse.define_centroid_view()

    report_table = get_invalid_county_outlines_table(warehouse)
    report_table.replace(count_crossings(suspect_df, "county_fips"))
    if not report_table.read().isEmpty():
        logger.warning(
            "Some county outlines have crossing rings; see %s", report_table.path
        )


def get_invalid_county_outlines_table(warehouse: Warehouse) -> Table:
    return warehouse.table("ref", "invalid_county_outlines")


@scratch_scope()
def scan_boundaries(warehouse: Warehouse, path: str) -> DataFrame:
    """Write every feature under `path` as is to `ref/boundary_outlines` and return that table.

    Unreadable datasets are skipped and recorded in `ref/unreadable_boundary_files`.
    """
    features, unreadable_count = materialize_with_count(
        parse_boundary_features(read_files(warehouse.spark, path)),
        _ERROR_CONDITIONS["unreadable"],
    )
    report_table = get_unreadable_boundary_files_table(warehouse)
    report_table.replace(
        features.where(_ERROR_CONDITIONS["unreadable"]).select("file_path", "error")
    )
    if unreadable_count:
        logger.warning(
            "Skipped %d unreadable datasets; see %s",
            unreadable_count,
            report_table.path,
        )
    outlines_table = warehouse.table("ref", "boundary_outlines")
    outlines_table.replace(features.where("feature_no IS NOT NULL").drop("error"))
    return outlines_table.read()


def get_unreadable_boundary_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("ref", "unreadable_boundary_files")


def audit_datasets(files: DataFrame) -> DataFrame:
    """Validate each dataset as a county table, reporting 'ok' or the first error that applies."""
    when_clauses = " ".join(
        f"WHEN any({condition}) THEN '{name}'"
        for name, condition in _ERROR_CONDITIONS.items()
    )
    verdict_sql = f"""CASE {when_clauses}
        WHEN count(DISTINCT county_fips) < count(county_fips) THEN 'duplicate_key' ELSE 'ok' END"""
    return (
        with_county_attributes(parse_boundary_features(files))
        .groupBy("file_path")
        .agg(
            F.expr(f"{verdict_sql} AS verdict"),
            F.expr(
                "if(count(error) = 0, int(count(feature_no)), NULL) AS feature_count"
            ),
            *(
                F.expr(f"min({role}_column) AS {role}_column")
                for role in ATTRIBUTE_ALIASES
            ),
        )
    )
