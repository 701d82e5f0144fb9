"""Earthquake risk at insured sites, by county score and by distance."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.sphere import arc_km, is_valid_lon_lat, position
from tremorgrid.operators.counting import build_county_index, with_counts, with_scores
from tremorgrid.operators.proximity import (
    Search,
    Split,
    make_nearest_pruner,
    distance_join,
)
from tremorgrid.operators.skew import salted_join
from tremorgrid.scratch import materialize

LOCATION_COLUMNS = ["lon", "lat"]

# Distances are rounded to whole metres for ranking, so distances up to a metre apart can tie.
_TIE_TOLERANCE_KM = 0.0011


def compute_site_scores(
    sites: DataFrame,
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Return one row per site with its county's score, or nulls if no county contains it.

    Where counties overlap, choose the one with the highest event count, then the lowest FIPS code.
    """
    county_index = build_county_index(counties)
    county_quakes = county_index.containing(quakes.where(rule.is_counted(as_of)))
    counts = county_index.lookup(
        with_counts(counties.select("county_fips"), county_quakes)
    )
    candidates = county_index.containing(sites).join(counts, "county_fips")
    return with_scores(
        candidates.unionByName(sites, allowMissingColumns=True)
        .groupBy("site_id", "portfolio_id", "insured_usd")
        .agg(
            F.expr("""min_by(county_fips, struct(-quakes_14d, county_fips))
                FILTER (WHERE county_fips IS NOT NULL) AS county_fips"""),
            F.expr("max(quakes_14d) AS quakes_14d"),
        ),
        rule,
    )


def aggregate_exposure_by_score(site_scores: DataFrame) -> DataFrame:
    """Total the sites and insured value from `compute_site_scores` by portfolio and score band."""
    portfolio_total_sql = "sum(insured_usd) OVER (PARTITION BY portfolio_id)"
    return (
        site_scores.groupBy("portfolio_id", "risk_score")
        .agg(
            F.expr("count(*) AS site_count"),
            F.expr("coalesce(sum(insured_usd), 0) AS insured_usd"),
        )
        .selectExpr(
            "*", f"try_divide(insured_usd, {portfolio_total_sql}) AS value_share"
        )
    )


def find_unmatched_sites(sites: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the sites that match no county and therefore have no score, with the likely reason.

    `swapped_county` is the county a site would match with longitude and latitude swapped, if any.
    """
    coordinate_variants = sites.selectExpr(
        "site_id", "stack(2, false, lon, lat, true, lat, lon) AS (swapped, lon, lat)"
    )
    match_results = (
        build_county_index(counties)
        .candidates(coordinate_variants)
        .groupBy("site_id")
        .agg(
            F.expr("any(inside AND NOT swapped) AS placed"),
            F.expr("any(inside IS NULL AND NOT swapped) AS on_border"),
            F.expr(
                "min(county_fips) FILTER (WHERE inside AND swapped) AS swapped_county"
            ),
        )
    )
    reason_sql = """CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_coordinates'
        WHEN on_border THEN 'on_border'
        WHEN lon = 0 AND lat = 0 THEN 'zero_coordinates'
        WHEN swapped_county IS NOT NULL THEN 'swapped' ELSE 'outside' END AS reason"""
    return (
        sites.distinct()
        .join(match_results, "site_id", "left")
        .where("placed IS NOT true")
        .selectExpr(*sites.columns, reason_sql, "swapped_county")
    )


def get_distinct_locations(df: DataFrame) -> DataFrame:
    """Return the distinct (lon, lat) pairs, with position columns for a distance join's probe side."""
    return df.select(LOCATION_COLUMNS).distinct().select("*", *position("probe_"))


def find_nearest_quakes(
    sites: DataFrame, quakes: DataFrame, k: int = 3, max_km: float = 50.0
) -> DataFrame:
    """Return the `k` nearest events to each site, ranked by distance in whole metres, then by ID."""
    valid_sites = (
        sites.where(is_valid_lon_lat()).select("site_id", *LOCATION_COLUMNS).distinct()
    )
    # Among events with identical coordinates, only the first k by ID can be selected.
    targets = (
        quakes.where(is_valid_lon_lat())
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY lon, lat ORDER BY quake_id) AS no"
        )
        .where(f"no <= {k}")
        .select("quake_id", "mag", *position())
    )
    order_by_sql = "ORDER BY floor(distance_km * 1000 + 0.5d), quake_id"
    pruner = make_nearest_pruner(k, _TIE_TOLERANCE_KM, "quake_id")
    nearest_quakes = (
        distance_join(
            get_distinct_locations(valid_sites),
            targets,
            Search.on_globe(max_km),
            pruner,
        )
        .select(
            *LOCATION_COLUMNS,
            "quake_id",
            arc_km("distance").alias("distance_km"),
            "mag",
        )
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY lon, lat {order_by_sql}) AS rank_no"
        )
        .where(f"rank_no <= {k}")
    )
    return salted_join(valid_sites, nearest_quakes, LOCATION_COLUMNS).select(
        "site_id", "rank_no", "quake_id", "distance_km", "mag"
    )


def compute_quake_exposure(
    quakes: DataFrame, sites: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Compute the site count, portfolio count and insured value within `max_km` of each event."""
    events = quakes.where(is_valid_lon_lat()).select(
        "quake_id", "mag", *LOCATION_COLUMNS
    )
    holdings = (
        sites.where(is_valid_lon_lat())
        .distinct()
        .groupBy(*LOCATION_COLUMNS, "portfolio_id")
        .agg(F.expr("count(*) AS sites"), F.expr("sum(insured_usd) AS usd"))
        .select("portfolio_id", "sites", "usd", *position())
    )
    pre_aggregator = _ExposurePreAggregator()
    pairwise_totals = (
        distance_join(
            get_distinct_locations(events),
            holdings,
            Search.on_globe(max_km),
            pre_aggregator,
        )
        .groupBy(LOCATION_COLUMNS)
        .agg(
            *_sum_columns("sites", "usd"),
            F.expr("count(DISTINCT portfolio_id) AS portfolios"),
            F.expr("min(distance) AS nearest"),
        )
    )
    totals = (
        reduce(DataFrame.unionByName, [pairwise_totals, *pre_aggregator.totals])
        .groupBy(LOCATION_COLUMNS)
        .agg(
            *_sum_columns("sites", "usd", "portfolios"),
            F.expr("min(nearest) AS nearest"),
        )
    )
    return salted_join(events, totals, LOCATION_COLUMNS, "left").select(
        "quake_id",
        "mag",
        F.expr("coalesce(sites, 0) AS site_count"),
        F.expr("coalesce(portfolios, 0) AS portfolio_count"),
        F.expr("coalesce(usd, 0) AS insured_usd"),
        arc_km("nearest").alias("nearest_km"),
    )


class _ExposurePreAggregator:
    """Distance join pruner that pre-aggregates, per cell, the holdings in range of all its events.

    Pre-aggregated holdings are passed on only if they could be the nearest, and only as positions.
    The remaining holdings have their portfolio ID set to null if the cell total already includes
    that portfolio, which prevents double counting when the partial totals are summed.
    """

    def __init__(self) -> None:
        self.totals: list[DataFrame] = []

    def __call__(self, split: Split) -> DataFrame:
        portfolio_totals = materialize(
            split.pairs()
            .where(split.reaches_all)
            .groupBy("cell", "portfolio_id")
            .agg(*_sum_columns("sites", "usd"), F.expr("min(gap) AS gap"))
        )
        cell_totals = portfolio_totals.groupBy("cell").agg(
            *_sum_columns("sites", "usd"),
            F.expr("count(portfolio_id) AS portfolios"),
            F.expr("min(gap) AS bound"),
        )
        self.totals.append(
            salted_join(split.probes, cell_totals, ["cell"]).selectExpr(
                *LOCATION_COLUMNS,
                "sites",
                "usd",
                "portfolios",
                "double(NULL) AS nearest",
            )
        )
        counted_portfolios = portfolio_totals.selectExpr(
            "cell", "portfolio_id", "true AS is_counted"
        )
        pairs = split.pairs(cell_totals.select("cell", "bound"))
        remaining_holdings = (
            pairs.where(f"NOT {split.reaches_all}")
            .join(counted_portfolios, ["cell", "portfolio_id"], "left")
            .withColumn("portfolio_id", F.expr("if(is_counted, NULL, portfolio_id)"))
        )
        nearest_candidates = pairs.where(
            f"{split.reaches_all} AND gap <= bound + 2 * radius"
        )
        positions = nearest_candidates.select("cell", "x", "y", "z").distinct()
        return remaining_holdings.unionByName(positions, allowMissingColumns=True)


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]
