"""Delivery health reports for the feed and the update channel."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.times import utc_date
from tremorgrid.operators.events import PAYLOAD_COLUMNS
from tremorgrid.operators.intervals import count_covering_ranges, find_range_gaps
from tremorgrid.scratch import materialize
from tremorgrid.sources import feed

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def build_poll_report(polls: DataFrame, quakes: DataFrame) -> DataFrame:
    """Report each poll's outcome, item counts and the number of new events it would insert."""
    items = materialize(feed.feed_items(polls, with_raw=False).drop(*PAYLOAD_COLUMNS))
    insert_counts = (
        feed.accepted(items)
        .groupBy("quake_id")
        .agg(F.expr("min(struct(fetched_at, poll_id)).poll_id AS poll_id"))
        .join(quakes, "quake_id", "anti")
        .groupBy("poll_id")
        .count()
    )
    return (
        feed.poll_totals(items)
        .join(insert_counts, "poll_id", "left")
        .selectExpr(
            "poll_id",
            "outcome",
            "fetched",
            "skipped",
            "upserted",
            "coalesce(count, 0) AS inserted",
        )
    )


def find_withdrawn_events(quakes: DataFrame, polls: DataFrame) -> DataFrame:
    """Return stored events that fall in a successful poll's time range but appear in no poll."""
    poll_columns = ("poll_id", "source_name", "fetched_at", "start_time", "end_time")
    items = materialize(
        feed.feed_items(polls, with_raw=False).drop("reason", *PAYLOAD_COLUMNS)
    )
    successful_polls = items.where(
        "outcome = 'ok' AND coalesce(feature_no, 0) = 0"
    ).select(*poll_columns)
    missing_events = quakes.select("quake_id", "time_utc", "source_name").join(
        items.select("quake_id").distinct(), "quake_id", "anti"
    )
    return count_covering_ranges(
        missing_events, successful_polls.distinct(), "source_name", "fetched_at"
    ).selectExpr(
        "quake_id",
        "time_utc",
        "range_count AS covering_polls",
        "fetched_at AS last_checked_at",
    )


def find_coverage_gaps(
    polls: DataFrame, watermarks: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return, per source, the intervals from `start` to `end` not covered by a successful poll."""
    poll_ranges = materialize(
        feed.parsed_polls(polls)
        .selectExpr(
            "poll_id",
            "source_name",
            "start_time",
            "end_time",
            "outcome = 'ok' AS covers",
        )
        .distinct()
    )
    sources = poll_ranges.select("source_name").union(watermarks.select("source_name"))
    return find_range_gaps(
        sources, poll_ranges.where("start_time < end_time"), "source_name", start, end
    ).withColumnRenamed("failed_ranges", "failed_polls")


def estimate_distinct_events(updates: DataFrame) -> DataFrame:
    """Count delivered rows and estimate distinct events by source, by day, by both and overall.

    One HyperLogLog sketch is built per source and day; coarser grains merge those sketches.
    """
    # Hash the id first, because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(quake_id), {_SKETCH_BITS})"
    return (
        updates.where("quake_id IS NOT NULL")
        .groupBy("source_name", utc_date("received_at").alias("received_date"))
        .agg(F.expr("count(*) AS delivered"), F.expr(f"{sketch_sql} AS sketch"))
        .cube("source_name", "received_date")
        .agg(
            F.expr(
                "array('source_day', 'source', 'day', 'all')[grouping_id()] AS grain"
            ),
            F.expr("sum(delivered) AS delivered"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_quakes"),
        )
        .select("grain", "source_name", "received_date", "delivered", "approx_quakes")
    )
