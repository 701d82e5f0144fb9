"""Streaming jobs that incrementally update county aggregates as reports arrive."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import (
    DAY,
    WEEK,
    to_micros,
    period_index,
    period_index_sql,
)
from tremorgrid.operators.counting import build_county_index, with_counts, with_scores
from tremorgrid.operators.events import (
    get_first_reports,
    get_latest_reports,
    semi_join_reports,
    build_initial_arrival,
    filter_unapplied_reports,
    updates_to_reports,
)
from tremorgrid.scratch import materialize, materialize_with_metrics
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import EVENT_WEEK_EXPR, Warehouse, read_time_range
from tremorgrid.streaming.runner import Stream

_WINDOW_SCHEMA = (
    "county_fips string, window_start timestamp, window_end timestamp, quake_count bigint, "
    "max_mag double"
)
_BURST_SCHEMA = "county_fips string, first_at timestamp, last_at timestamp, quake_count bigint, max_mag double"


def get_live_scores_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "live_county_scores", key=["county_fips"])


def track_scores(
    stream: Stream, as_of: datetime | None = None, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> StreamingQuery:
    """Update `live_county_scores` as events arrive, are relocated or are downgraded.

    A state table, initialized from bronze, maps each event to the counties it is counted in. Each
    batch upserts its events and recomputes only the affected counties. If `as_of` is omitted, each
    batch is scored at its processing time, so events also age out of the lookback window.
    """
    warehouse = stream.warehouse
    counties = warehouse.counties.read()
    index = build_county_index(counties)
    state = warehouse.table(
        "silver", "live_counted_quakes", key=["quake_id"], partition=EVENT_WEEK_EXPR
    )
    columns = ("quake_id", "arrival", "time_utc")
    previous_cutoff = None

    def get_counted_events(events: DataFrame, run_time: datetime) -> DataFrame:
        return index.containing(events.where(rule.is_counted(run_time))).select(
            *columns, "county_fips"
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        nonlocal previous_cutoff
        run_time = as_of or datetime.now(UTC)
        if not state.exists():
            bronze_events = (
                warehouse.quakes.read()
                .drop("arrival")
                .select("*", build_initial_arrival())
            )
            state.replace(get_counted_events(bronze_events, run_time))
        reports = updates_to_reports(updates)
        prior_state = materialize(semi_join_reports(state.read(), reports))
        new_reports = materialize(
            filter_unapplied_reports(get_latest_reports(reports), prior_state)
        )
        # A row with a null county records the arrival even if the event is not counted anywhere.
        arrivals = new_reports.selectExpr(*columns, "string(NULL) AS county_fips")
        new_state, cutoff = materialize(
            get_counted_events(new_reports, run_time).union(arrivals)
        ), rule.cutoff(run_time)
        affected_counties = counties.select("county_fips")
        if previous_cutoff:
            changed_events = new_state.union(prior_state).union(
                read_time_range(state, previous_cutoff, cutoff)
            )
            affected_counties = affected_counties.join(
                changed_events.select("county_fips").distinct(), "county_fips"
            )
        existing_events = read_time_range(state, since=cutoff).join(
            affected_counties, "county_fips", "semi"
        )
        recent_events = existing_events.join(
            new_reports, "quake_id", "anti"
        ).unionByName(new_state)
        # Write the scores first: once the state is updated, a replayed batch detects no changes.
        get_live_scores_table(warehouse).upsert(
            with_scores(with_counts(affected_counties, recent_events), rule)
        )
        state.upsert(new_state)
        previous_cutoff = cutoff

    return stream.start("county_scores", stream.read("quake_updates"), process_batch)


def get_window_counts_table(warehouse: Warehouse) -> Table:
    key = ["county_fips", "window_start"]
    week_expr = period_index_sql("window_start", WEEK)
    return warehouse.table("gold", "county_window_counts", key=key, partition=week_expr)


def track_window_counts(
    stream: Stream, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> StreamingQuery:
    """Update `county_window_counts` with distinct events per county in windows that slide daily.

    Counts are never retracted and late data is never dropped. The state table has one row per
    county, event and reported event day, and each batch recomputes only the windows containing its
    reports. An event is counted on its first day within a window, so the state is pre-aggregated
    by county and day before being exploded into windows.
    """
    warehouse = stream.warehouse
    days = rule.lookback_days
    index = build_county_index(warehouse.counties.read())
    key = ["county_fips", "quake_id", "day"]
    state = warehouse.table(
        "silver", "reported_days", key=key, partition="floor(day / 7)"
    )
    state.create_if_absent(
        "county_fips string, quake_id string, day bigint, mag double"
    )
    get_window_counts_table(warehouse).create_if_absent(_WINDOW_SCHEMA)
    max_mag = F.expr("max(mag) AS mag")
    window_starts_sql = f"explode(sequence(day - {days - 1}, day)) AS first_day"
    previous_day_sql = "lag(day) OVER (PARTITION BY county_fips, quake_id ORDER BY day)"
    counts_after_sql = f"greatest({previous_day_sql}, day - {days}) AS counts_after"

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        reports = index.containing(updates_to_reports(updates).where(rule.is_strong()))
        new_state, metrics = materialize_with_metrics(
            reports.withColumn("day", period_index("time_utc", DAY))
            .groupBy(key)
            .agg(max_mag),
            days=F.collect_set("day"),
        )
        weeks = {
            nearby_day // 7
            for day in metrics["days"]
            for nearby_day in range(day - days, day + days)
        }
        prior_state = state.read(weeks).join(new_state, key, "semi")
        state.upsert(prior_state.union(new_state).groupBy(key).agg(max_mag))
        affected_windows = (
            new_state.select("county_fips", "day")
            .distinct()
            .selectExpr("county_fips", window_starts_sql)
        )
        get_window_counts_table(warehouse).upsert(
            state.read(weeks)
            .selectExpr("*", counts_after_sql)
            .groupBy("county_fips", "day", "counts_after")
            .agg(F.expr("count(*) AS quakes"), max_mag)
            .selectExpr("*", window_starts_sql)
            .join(affected_windows.distinct(), ["county_fips", "first_day"])
            .groupBy(
                "county_fips",
                F.expr(
                    f"timestamp_micros(first_day * {to_micros(DAY)}) AS window_start"
                ),
                F.expr(
                    f"timestamp_micros((first_day + {days}) * {to_micros(DAY)}) AS window_end"
                ),
            )
            .agg(
                F.expr(
                    "coalesce(sum(if(first_day > counts_after, quakes, 0)), 0) AS quake_count"
                ),
                F.expr("max(mag) AS max_mag"),
            )
        )

    return stream.start("window_counts", stream.read("quake_updates"), process_batch)


def get_bursts_table(warehouse: Warehouse) -> Table:
    """Return the table of all bursts.

    Single-event bursts are included because a late report can extend or merge any burst.
    """
    return warehouse.table("gold", "county_bursts", key=["county_fips"])


def read_swarms(warehouse: Warehouse, min_quakes: int = 3) -> DataFrame:
    return get_bursts_table(warehouse).read().where(F.col("quake_count") >= min_quakes)


def track_bursts(stream: Stream, max_gap: timedelta = DAY) -> StreamingQuery:
    """Update `county_bursts` by sessionizing each county's events on gaps longer than `max_gap`.

    Only the first report of each event is counted. Spark's session windows cannot emit a session
    that is still open, so the bursts table itself serves as the state.
    """
    warehouse = stream.warehouse
    index = build_county_index(warehouse.counties.read())
    bursts_table = get_bursts_table(warehouse)
    members_table = warehouse.table("silver", "burst_members")
    bursts_table.create_if_absent(_BURST_SCHEMA)
    members_table.create_if_absent("quake_id string")

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        reports = updates_to_reports(updates)
        seen_ids = semi_join_reports(members_table.read(), reports)
        new_events = materialize(
            get_first_reports(reports).join(seen_ids, "quake_id", "anti")
        )
        # Events in the same `max_gap` period always share a burst, so pre-aggregate by period.
        partial_bursts = materialize(
            index.containing(new_events)
            .groupBy("county_fips", period_index("time_utc", max_gap).alias("period"))
            .agg(F.min("time_utc"), F.max("time_utc"), F.count("*"), F.max("mag"))
            .drop("period")
        )
        existing_bursts = bursts_table.read().join(
            partial_bursts, "county_fips", "semi"
        )
        bursts_table.upsert(
            _merge_partial_bursts(existing_bursts.union(partial_bursts), max_gap),
            batch_id=batch_id,
        )
        members_table.upsert(new_events.select("quake_id"), batch_id=batch_id)

    return stream.start("county_bursts", stream.read("quake_updates"), process_batch)


def _merge_partial_bursts(partial_bursts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each county's partial bursts that overlap or are at most `max_gap` apart.

    A county has at most two input rows per `max_gap` of history.
    """
    window_spec = "PARTITION BY county_fips ORDER BY first_at"
    previous_end_sql = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_sql = f"unix_micros(first_at) - unix_micros({previous_end_sql})"
    return (
        partial_bursts.selectExpr(
            "*", f"{gap_sql} > {to_micros(max_gap)} AS after_pause"
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS burst_no")
        .groupBy("county_fips", "burst_no")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(quake_count) AS quake_count"),
            F.expr("max(max_mag) AS max_mag"),
        )
        .drop("burst_no")
    )
