"""Score reliability reports: sources of overcounting and undercounting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import DAY, WEEK, to_utc, to_micros
from tremorgrid.operators.counting import assign_to_counties
from tremorgrid.reports.duplicates import find_duplicate_groups
from tremorgrid.reports.families import find_parent_ids

# The modal magnitude underestimates the magnitude of completeness by about this much
# (Woessner and Wiemer, 2005).
_COMPLETENESS_CORRECTION_TENTHS = 2


def compute_declustered_scores(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Return each county's standard score and its declustered score (main shocks only).

    Earthquakes reported by several networks are deduplicated to their preferred report.
    `main_shocks` counts the deduplicated events, excluding aftershocks.
    """
    duplicates = find_duplicate_groups(quakes).where("quake_id != preferred_id")
    # An event in the week before the lookback window can still be the parent of one inside it.
    candidates = quakes.where(rule.is_counted(to_utc(as_of) - WEEK))
    main_shock_flags = find_parent_ids(
        candidates.join(duplicates, "quake_id", "anti"), WEEK
    ).selectExpr("quake_id", "parent_id IS NULL AS is_main_shock")
    counted_quakes = quakes.where(rule.is_counted(as_of)).join(
        main_shock_flags, "quake_id", "left"
    )
    counts = (
        assign_to_counties(counted_quakes, counties)
        .groupBy("county_fips")
        .agg(
            F.expr("count(*) AS quakes_14d"),
            F.expr("count(is_main_shock) AS distinct_quakes"),
            F.expr("count_if(is_main_shock) AS main_shocks"),
        )
    )
    score_cols = {
        "risk_score": rule.score("quakes_14d"),
        "main_shock_score": rule.score("main_shocks"),
    }
    all_county_counts = counties.select("county_fips").join(
        counts, "county_fips", "left"
    )
    return all_county_counts.fillna(0).withColumns(score_cols)


def compute_magnitude_bias(
    quakes: DataFrame, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> DataFrame:
    """Compute each network's magnitude bias relative to other networks reporting the same events.

    `threshold_disputes` counts the earthquakes for which the network's magnitude and the mean of
    the others fall on opposite sides of the scoring threshold.
    """
    peer_mean_template = (
        "(sum(mag) OVER ({0}) - mag) / nullif(count(*) OVER ({0}) - 1, 0)"
    )
    return (
        find_duplicate_groups(quakes)
        .join(quakes.where("mag IS NOT NULL"), "quake_id")
        .groupBy("preferred_id", "source_name")
        .agg(F.expr("round(avg(mag), 6) AS mag"))
        .selectExpr(
            "*",
            f"round({peer_mean_template.format('PARTITION BY preferred_id')}, 9) AS others",
        )
        .where("others IS NOT NULL")
        .groupBy("source_name")
        .agg(
            F.expr("count(*) AS shared_quakes"),
            F.expr("avg(mag - others) AS mean_difference"),
            F.expr("avg(abs(mag - others)) AS mean_absolute_difference"),
            F.count_if(rule.crosses_threshold("others", "mag")).alias(
                "threshold_disputes"
            ),
        )
    )


def estimate_completeness_magnitude(
    quakes: DataFrame,
    counties: DataFrame,
    min_quakes: int = 50,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Estimate the magnitude of completeness for each county with at least `min_quakes` events.

    Small events outnumber large ones, so a drop in counts at lower magnitudes indicates missed
    events. `undercounts` is true if the estimate exceeds the rule's minimum magnitude.
    """
    modal_bin_sql = "max_by(tenth, struct(count, -tenth))"
    return (
        assign_to_counties(quakes.where("mag IS NOT NULL"), counties)
        .groupBy("county_fips", F.expr("floor(mag * 10 + 0.5d) AS tenth"))
        .count()
        .groupBy("county_fips")
        .agg(
            F.expr("sum(count) AS quake_count"),
            F.expr(
                f"({modal_bin_sql} + {_COMPLETENESS_CORRECTION_TENTHS}) / 10 AS complete_from"
            ),
        )
        .where(f"quake_count >= {min_quakes}")
        .withColumn("undercounts", F.col("complete_from") > rule.min_magnitude)
    )


def summarize_revision_delays(
    versions: DataFrame, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> DataFrame:
    """Count revisions in the `build_event_versions` output by event age in days at revision time.

    `share_so_far` is the cumulative share of revisions that an ingest overlap of `age_days` + 1
    days would capture. Future-dated events have age 0, since any overlap captures them.
    """
    age_days_sql = (
        f"(unix_micros(valid_from) - unix_micros(time_utc)) div {to_micros(DAY)}"
    )
    previous_versions = versions.selectExpr(
        "quake_id", "version_no + 1 AS version_no", "mag AS old_mag"
    )
    revisions_by_age = (
        versions.join(previous_versions, ["quake_id", "version_no"])
        .groupBy(F.expr(f"int(greatest({age_days_sql}, 0)) AS age_days"))
        .agg(
            F.expr("count(*) AS revisions"),
            F.count_if(rule.crosses_threshold("old_mag", "mag")).alias(
                "threshold_crossings"
            ),
        )
    )
    share_sql = "sum(revisions) OVER (ORDER BY age_days) / sum(revisions) OVER () AS share_so_far"
    return revisions_by_age.selectExpr("*", share_sql)
