"""Transformations shared by most jobs: county assignment, event counts and risk scoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import ScoreRule
from tremorgrid.operators.containment import OutlineIndex


def build_county_index(counties: DataFrame) -> OutlineIndex:
    return OutlineIndex.build(counties, "county_fips")


def assign_to_counties(events: DataFrame, counties: DataFrame) -> DataFrame:
    """Join each event to the `county_fips` of every county that strictly contains it.

    An event on a boundary matches neither county, and overlapping counties each get a row.
    """
    return build_county_index(counties).containing(events)


def with_counts(counties: DataFrame, assigned_events: DataFrame) -> DataFrame:
    """Add each county's number of `assigned_events` as `quakes_14d`, defaulting to zero.

    Events are aggregated before the join, so even a skewed county shuffles only one row per task.
    """
    counts = assigned_events.groupBy("county_fips").agg(F.expr("count(*) AS counted"))
    return counties.join(counts, "county_fips", "left").selectExpr(
        "* EXCEPT (counted)", "coalesce(counted, 0) AS quakes_14d"
    )


def with_recent_counts(
    counties: DataFrame, quakes: DataFrame, as_of: datetime, rule: ScoreRule
) -> DataFrame:
    """Apply `with_counts` to the events that qualify under `rule` at `as_of`."""
    return with_counts(
        counties, assign_to_counties(quakes.where(rule.is_counted(as_of)), counties)
    )


def with_scores(counts: DataFrame, rule: ScoreRule) -> DataFrame:
    """Add `risk_score` and its explanation, `drivers`, both derived from `quakes_14d`."""
    return counts.withColumns(
        {
            "risk_score": rule.score("quakes_14d"),
            "drivers": rule.explanation("quakes_14d"),
        }
    )
