"""Parse boundary datasets in any supported format and extract their county attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.sources.geojson import parse_geojson_features
from tremorgrid.sources.shapefile import parse_shapefile_features

DATASET_EXTENSIONS = (".geojson", ".zip", ".shp")

# Column names used for each attribute in Census files, in order of preference.
ATTRIBUTE_ALIASES = {
    "state": ("STATEFP", "STATEFP20", "STATEFP10"),
    "county": ("COUNTYFP", "COUNTYFP20", "COUNTYFP10"),
    "name": ("NAME", "NAMELSAD"),
}


def parse_boundary_features(files: DataFrame) -> DataFrame:
    """Parse every .geojson, .zip and .shp dataset in `files` into one row per feature.

    Each row has the dataset's file_path, crs_name, srid, crs_known and attribute names (`columns`),
    and the feature's feature_no, `attributes` and raw `geom`. An empty or unreadable dataset
    produces a single row with a null feature_no; for an unreadable one, `error` is also set.
    """
    return parse_geojson_features(files).unionByName(parse_shapefile_features(files))


def with_county_attributes(features: DataFrame) -> DataFrame:
    """Add state_fips, county_fips and county_name, along with their source column names.

    The source names are stored in state_column, county_column and name_column. A non-numeric code
    produces a null key. An overlong code is never truncated, so it produces an overlong key.
    """
    resolved_df = features.withColumns(
        {
            f"{attr}_column": _resolve_column_alias(aliases)
            for attr, aliases in ATTRIBUTE_ALIASES.items()
        }
    )
    values_df = resolved_df.withColumns(
        {
            f"{attr}_value": _get_attribute_value(f"{attr}_column")
            for attr in ATTRIBUTE_ALIASES
        }
    )
    return values_df.withColumns(
        {
            "state_fips": _zero_pad("state_value", 2),
            "county_fips": F.concat(
                _zero_pad("state_value", 2), _zero_pad("county_value", 3)
            ),
            "county_name": F.expr("nullif(trim(name_value), '')"),
        }
    )


def _resolve_column_alias(aliases: Sequence[str]) -> Column:
    match_exprs = (
        f"get(filter(columns, name -> upper(name) = '{alias}'), 0)" for alias in aliases
    )
    return F.expr(f"coalesce({', '.join(match_exprs)})")


def _get_attribute_value(column: str) -> Column:
    matching_entries_sql = (
        f"map_filter(attributes, (name, value) -> upper(name) = upper({column}))"
    )
    return F.expr(f"get(map_values({matching_entries_sql}), 0)")


def _zero_pad(column: str, width: int) -> Column:
    digits_sql = rf"nullif(regexp_extract({column}, r'^(\d+)(\.0*)?\z'), '')"
    return F.expr(f"lpad({digits_sql}, greatest(length({digits_sql}), {width}), '0')")
