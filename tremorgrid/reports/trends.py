"""County activity trends by day, by lookback period and between runs."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import (
    DAY,
    to_utc,
    timestamp_lit,
    is_in_time_range,
    utc_midnight,
    period_index,
)
from tremorgrid.operators.counting import assign_to_counties
from tremorgrid.operators.events import get_current_events, updates_to_reports


def compute_daily_counts(
    quakes: DataFrame,
    counties: DataFrame,
    start_date: date,
    end_date: date,
    rule: ScoreRule,
) -> DataFrame:
    """Return nonzero rolling counts as of each UTC midnight: county_fips, day_no and quakes_14d.

    Day 0 is `start_date`. A date's count never includes later events. Events are pre-aggregated
    by day, then exploded to the dates whose lookback window contains them.
    """
    in_range = is_in_time_range(
        "time_utc", rule.cutoff(utc_midnight(start_date)), utc_midnight(end_date)
    )
    day_index = period_index("time_utc", DAY, utc_midnight(start_date)).cast("int")
    last_day_index = (end_date - start_date).days
    day_range_sql = f"sequence(greatest(day + 1, 0), least(day + {rule.lookback_days}, {last_day_index}))"
    return (
        assign_to_counties(quakes.where(rule.is_strong() & in_range), counties)
        .groupBy("county_fips", day_index.alias("day"))
        .count()
        .selectExpr("county_fips", "count", f"explode({day_range_sql}) AS day_no")
        .groupBy("county_fips", "day_no")
        .agg(F.expr("sum(count) AS quakes_14d"))
    )


def compute_daily_scores(
    quakes: DataFrame,
    counties: DataFrame,
    start_date: date,
    end_date: date,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Return every county's daily count and score from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(f"{end_date} is before {start_date}")
    return (
        counties.selectExpr(
            "county_fips",
            f"explode(sequence(0, {(end_date - start_date).days})) AS day_no",
        )
        .join(
            compute_daily_counts(quakes, counties, start_date, end_date, rule),
            ["county_fips", "day_no"],
            "left",
        )
        .selectExpr(
            f"date_add(DATE '{start_date}', day_no) AS score_date",
            "county_fips",
            "coalesce(quakes_14d, 0) AS quakes_14d",
        )
        .withColumn("risk_score", rule.score("quakes_14d"))
    )


def find_high_score_streaks(
    quakes: DataFrame,
    counties: DataFrame,
    start_date: date,
    end_date: date,
    min_score: int = 60,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Find streaks of consecutive days on which a county scored at least `min_score` (must be > 0)."""
    to_date_sql = f"date_add(DATE '{start_date}', {{}})".format
    streak_id_sql = (
        "day_no - row_number() OVER (PARTITION BY county_fips ORDER BY day_no)"
    )
    return (
        compute_daily_counts(quakes, counties, start_date, end_date, rule)
        .where(rule.score("quakes_14d") >= min_score)
        .selectExpr("*", f"{streak_id_sql} AS spell")
        .groupBy("county_fips", "spell")
        .agg(
            F.expr(f"{to_date_sql('min(day_no)')} AS start_date"),
            F.expr(f"{to_date_sql('max(day_no)')} AS end_date"),
            F.expr("int(count(*)) AS day_count"),
            F.expr("max(quakes_14d) AS peak_count"),
            F.expr(
                f"{to_date_sql('min_by(day_no, struct(-quakes_14d, day_no))')} AS peak_date"
            ),
            F.expr(f"max(day_no) = {(end_date - start_date).days} AS ongoing"),
        )
        .drop("spell")
    )


def count_events_by_period(
    quakes: DataFrame,
    counties: DataFrame,
    start: datetime,
    num_periods: int,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
    **extra_thresholds: float,
) -> DataFrame:
    """Count every county's events in consecutive lookback periods, as the array column `counts`.

    Each entry in `extra_thresholds` adds an array column of that name for another minimum magnitude.
    """
    thresholds = {"counts": rule.min_magnitude, **extra_thresholds}
    in_range = is_in_time_range(
        "time_utc", start, to_utc(start) + num_periods * rule.lookback
    )
    events = quakes.where(in_range & (F.col("mag") >= min(thresholds.values())))

    def build_counts_sql(min_mag: float) -> str:
        return ", ".join(
            f"count_if(period = {i} AND mag >= {min_mag}d)" for i in range(num_periods)
        )

    period_counts = (
        assign_to_counties(events, counties)
        .withColumn("period", period_index("time_utc", rule.lookback, start))
        .groupBy("county_fips")
        .agg(
            *(
                F.expr(f"array({build_counts_sql(mag)}) AS {name}")
                for name, mag in thresholds.items()
            )
        )
    )
    return counties.join(period_counts, "county_fips", "left").selectExpr(
        "county_fips",
        *(
            f"coalesce({name}, array_repeat(0L, {num_periods})) AS {name}"
            for name in thresholds
        ),
    )


def run_band_backtest(
    quakes: DataFrame,
    counties: DataFrame,
    start: datetime,
    num_periods: int,
    strong_magnitude: float = 4.5,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Count period-to-period score transitions, and those with a strong event in the later period."""
    return (
        count_events_by_period(
            quakes, counties, start, num_periods, rule, strong=strong_magnitude
        )
        .selectExpr(
            "*", f"posexplode(slice(counts, 1, {num_periods - 1})) AS (no, count)"
        )
        .groupBy(
            rule.score("count").alias("risk_score"),
            rule.score("counts[no + 1]").alias("next_score"),
        )
        .agg(
            F.expr("count(*) AS case_count"),
            F.expr("count_if(strong[no + 1] > 0) AS strong_cases"),
        )
        .selectExpr(
            "* EXCEPT (strong_cases)",
            "case_count / sum(case_count) OVER (PARTITION BY risk_score) AS share",
            "strong_cases",
        )
    )


def compute_rate_anomalies(
    quakes: DataFrame,
    counties: DataFrame,
    start: datetime,
    num_periods: int,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Compute the z-score of each county's latest period count against its earlier periods."""
    baseline_counts = [f"counts[{i}]" for i in range(num_periods - 1)]
    sum_of_squares_sql = " + ".join(
        f"pow({count} - baseline_mean, 2)" for count in baseline_counts
    )
    return count_events_by_period(
        quakes, counties, start, num_periods, rule
    ).selectExpr(
        "county_fips",
        f"counts[{num_periods - 1}] AS recent_count",
        f"({' + '.join(baseline_counts)}) / {len(baseline_counts)} AS baseline_mean",
        f"sqrt(({sum_of_squares_sql}) / {len(baseline_counts) - 1}) AS baseline_sd",
        "try_divide(recent_count - baseline_mean, baseline_sd) AS z_score",
        f"recent_count > greatest({', '.join(baseline_counts)}) AS is_record",
    )


def find_score_changes(
    quakes: DataFrame,
    updates: DataFrame,
    counties: DataFrame,
    old_as_of: datetime,
    new_as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Return the counties whose score differs between runs before and after applying `updates`.

    The change is broken down into events that entered the count, aged out or were revised out.
    """
    old_events = quakes.where(rule.is_counted(old_as_of)).select(
        "quake_id",
        "lon",
        "lat",
        F.lit("old").alias("run"),
        rule.is_recent(new_as_of).alias("recent"),
    )
    new_events = (
        get_current_events(quakes, updates_to_reports(updates))
        .where(rule.is_counted(new_as_of))
        .selectExpr("quake_id", "lon", "lat", "'new' AS run", "true AS recent")
    )
    return (
        assign_to_counties(old_events.union(new_events), counties)
        .groupBy("county_fips", "quake_id")
        .agg(
            F.expr("any(run = 'old') AS in_old"),
            F.expr("any(run = 'new') AS in_new"),
            F.expr("every(recent) AS recent"),
        )
        .groupBy("county_fips")
        .agg(
            F.expr("count_if(in_old) AS old_count"),
            F.expr("count_if(in_new) AS new_count"),
            rule.score("count_if(in_old)").alias("old_score"),
            rule.score("count_if(in_new)").alias("new_score"),
            F.expr("count_if(NOT in_old) AS entered"),
            F.expr("count_if(NOT in_new AND NOT recent) AS aged_out"),
            F.expr("count_if(NOT in_new AND recent) AS revised_out"),
        )
        .where("old_score != new_score")
    )


def compute_point_in_time_scores(
    quakes: DataFrame,
    updates: DataFrame,
    counties: DataFrame,
    start_date: date,
    end_date: date,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Reconstruct the nonzero counts and their scores that each UTC midnight run would have published.

    Each event version is assigned to counties once, together with the range of runs in which it
    is both the latest known version and eligible for counting.
    """
    first_run_at = utc_midnight(start_date)
    event_struct_sql = "struct(time_utc, mag, lon, lat)"
    initial_versions = quakes.where(rule.is_counted(first_run_at)).selectExpr(
        "quake_id", "-1L AS known_from", f"{event_struct_sql} AS event"
    )
    # A report received exactly at midnight is included in that midnight's run.
    next_run_index = period_index(
        "arrival.at", DAY, first_run_at - DAY + datetime.resolution
    )
    updated_versions = (
        updates_to_reports(
            updates.where(F.col("received_at") <= timestamp_lit(utc_midnight(end_date)))
        )
        .groupBy("quake_id", F.greatest(next_run_index, F.lit(0)).alias("known_from"))
        .agg(F.expr(f"max_by({event_struct_sql}, arrival) AS event"))
    )
    replaced_at_sql = f"""lead(known_from, 1, {(end_date - start_date).days + 1})
        OVER (PARTITION BY quake_id ORDER BY known_from)"""
    last_eligible_run_index = period_index("time_utc", DAY, rule.cutoff(first_run_at))
    versions = (
        initial_versions.union(updated_versions)
        .selectExpr(
            "event.*",
            "greatest(known_from, 0) AS first_no",
            f"{replaced_at_sql} AS replaced_at",
        )
        .withColumn(
            "last_no", F.least(F.expr("replaced_at - 1"), last_eligible_run_index)
        )
        .where(rule.is_strong() & F.expr("first_no <= last_no"))
    )
    return (
        assign_to_counties(versions, counties)
        .selectExpr(
            "county_fips", "explode(sequence(int(first_no), int(last_no))) AS run_no"
        )
        .groupBy(
            F.expr(f"date_add(DATE '{start_date}', run_no) AS run_date"), "county_fips"
        )
        .agg(
            F.expr("count(*) AS quakes_14d"), rule.score("count(*)").alias("risk_score")
        )
    )
