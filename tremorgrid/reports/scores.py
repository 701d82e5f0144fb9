"""Reports on current county scores: rankings, rollups, parameter sweeps and features."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import DAY, period_index
from tremorgrid.operators.centroids import county_centroids
from tremorgrid.operators.counting import assign_to_counties, with_counts, with_scores
from tremorgrid.operators.ranking import compute_exact_medians, rank_top_n
from tremorgrid.scratch import materialize

FEATURE_LOOKBACK_DAYS = (1, 7, 14, 30, 90)


def county_scores(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Compute the gold score table rows directly, bypassing the stored silver layer."""
    county_quakes = assign_to_counties(quakes.where(rule.is_counted(as_of)), counties)
    return with_scores(with_counts(county_centroids(counties), county_quakes), rule)


def get_top_counties(scores: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the `top_n` counties by event count, breaking ties by lowest FIPS code."""
    return rank_top_n(scores, top_n, F.desc("quakes_14d"), F.asc("county_fips"))


def get_strongest_quakes(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` strongest events that contribute to each county's score.

    The county assignment is materialized once for both ranking and counting. Spark applies the
    rank limit before the shuffle, so even a county with many events shuffles few rows.
    """
    county_quakes = assign_to_counties(quakes.where(rule.is_counted(as_of)), counties)
    county_quakes = materialize(
        county_quakes.select("county_fips", "quake_id", "mag", "time_utc", "place")
    )
    rank_sql = "row_number() OVER (PARTITION BY county_fips ORDER BY mag DESC, time_utc DESC, quake_id)"
    strongest_quakes = county_quakes.selectExpr(
        "county_fips", f"{rank_sql} AS rank_no", "quake_id", "mag", "time_utc", "place"
    ).where(f"rank_no <= {top_n}")
    return with_counts(strongest_quakes, county_quakes)


def roll_up_by_state(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Aggregate county scores by state, with a national total row under the state 'ALL'.

    An event in overlapping counties counts for each of them, but once for a state or the nation.
    """
    county_states = counties.select("county_fips", "state_fips")
    is_first_county_sql = "county_fips = min(county_fips) OVER (PARTITION BY {})".format
    counts = (
        assign_to_counties(quakes.where(rule.is_counted(as_of)), counties)
        .join(county_states, "county_fips")
        .repartition("quake_id")
        .selectExpr(
            "county_fips",
            f"{is_first_county_sql('quake_id, state_fips')} AS for_state",
            f"{is_first_county_sql('quake_id')} AS for_nation",
        )
        .groupBy("county_fips")
        .agg(
            F.expr("count(*) AS quakes"),
            F.expr("count_if(for_state) AS for_state"),
            F.expr("count_if(for_nation) AS for_nation"),
        )
    )
    return (
        county_states.join(counts, "county_fips", "left")
        .fillna(0)
        .withColumn("score", rule.score("quakes"))
        .rollup("state_fips")
        .agg(
            F.expr("count(*) AS county_count"),
            F.expr("count_if(quakes > 0) AS active_counties"),
            F.expr(
                "if(grouping_id() = 0, sum(for_state), sum(for_nation)) AS distinct_quakes"
            ),
            F.expr("max(score) AS max_score"),
            F.expr("avg(score) AS mean_score"),
            F.expr(
                "min_by(county_fips, struct(-quakes, county_fips)) AS top_county_fips"
            ),
        )
        .fillna({"state_fips": "ALL"})
    )


def run_parameter_sweep(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    lookback_days: Sequence[int] = (7, 14, 30),
    min_magnitudes: Sequence[float] = (1.5, 2.5, 3.5, 4.5),
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Score every county for each combination of lookback window and magnitude threshold.

    `score_shift` is the difference from the baseline score under `rule`. Events are assigned and
    counted in a single pass for all combinations.
    """
    variants = [
        ScoreRule(*params, rule.bands)
        for params in product(lookback_days, min_magnitudes)
    ]
    broadest_rule = ScoreRule(
        max(*lookback_days, rule.lookback_days),
        min(*min_magnitudes, rule.min_magnitude),
    )
    counts = (
        assign_to_counties(quakes.where(broadest_rule.is_counted(as_of)), counties)
        .groupBy("county_fips")
        .agg(
            F.count_if(rule.is_counted(as_of)).alias("standard"),
            *(
                F.count_if(v.is_counted(as_of)).alias(f"n{i}")
                for i, v in enumerate(variants)
            ),
        )
    )
    stack_args = ", ".join(
        f"{v.lookback_days}, {v.min_magnitude}d, n{i}" for i, v in enumerate(variants)
    )
    score = rule.score("quake_count")
    return (
        counties.select("county_fips")
        .join(counts, "county_fips", "left")
        .fillna(0)
        .selectExpr(
            "county_fips",
            "standard",
            f"stack({len(variants)}, {stack_args}) AS (window_days, min_mag, quake_count)",
        )
        .withColumns(
            {"risk_score": score, "score_shift": score - rule.score("standard")}
        )
        .drop("standard")
    )


def build_county_features(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Build county features: counts per lookback window, 30-day statistics and last event time."""
    lookback_filters = {
        f"quakes_{days}d": replace(rule, lookback_days=days).is_recent(as_of)
        for days in FEATURE_LOOKBACK_DAYS
    }
    in_last_30d = lookback_filters["quakes_30d"]
    partial_aggs = materialize(
        assign_to_counties(quakes.where(rule.is_strong()), counties)
        .groupBy(
            "county_fips",
            F.when(in_last_30d, period_index("time_utc", DAY)).alias("day"),
            F.when(in_last_30d, F.col("depth_km")).alias("depth_km"),
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in lookback_filters.items()
            ),
            F.max(F.when(in_last_30d, F.col("mag"))).alias("max_mag"),
            F.max("time_utc").alias("last_at"),
        )
    )
    totals = partial_aggs.groupBy("county_fips").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in lookback_filters),
        F.expr("count(DISTINCT day) AS active_days_30d"),
        F.expr("max(max_mag) AS max_mag_30d"),
        F.expr("max(last_at) AS last_quake_at"),
    )
    medians = compute_exact_medians(
        partial_aggs, "county_fips", "depth_km", weight="quakes_30d"
    )
    return (
        counties.join(totals, "county_fips", "left")
        .join(medians, "county_fips", "left")
        .selectExpr(
            "county_fips",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in (*lookback_filters, "active_days_30d")
            ),
            "max_mag_30d",
            "median AS median_depth_30d",
            "last_quake_at",
        )
    )


def compute_magnitude_quantiles(quakes: DataFrame, counties: DataFrame) -> DataFrame:
    """Approximate each county's p50, p90 and p99 magnitude, with rank error at most 0.0005."""
    return (
        assign_to_counties(quakes.where("mag IS NOT NULL"), counties)
        .groupBy("county_fips")
        .agg(
            F.expr("count(*) AS quake_count"),
            F.expr("approx_percentile(mag, array(0.5, 0.9, 0.99), 2000) AS mags"),
        )
        .selectExpr(
            "* EXCEPT (mags)",
            "mags[0] AS mag_p50",
            "mags[1] AS mag_p90",
            "mags[2] AS mag_p99",
        )
    )
