"""Fetch all events in a time range from a feed that limits its response size."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorgrid.functions.json_values import json_epoch_millis, parse_json_object
from tremorgrid.functions.times import epoch_micros, timestamp_lit, format_iso_utc
from tremorgrid.operators.intervals import find_range_gaps
from tremorgrid.scratch import materialize_with_count, materialize_with_metrics
from tremorgrid.sources.feed import parsed_polls
from tremorgrid.sources.feed_client import FeedClient
from tremorgrid.sources.inputs import read_with_schema
from tremorgrid.storage import Storage, write_parquet

_TIME_RESOLUTION = datetime.resolution
_MAX_SUBSLICES = 256


class FeedError(RuntimeError):
    """Raised when the feed cannot return complete results for a time range."""


def fetch_range(
    spark: SparkSession,
    client: FeedClient,
    landing_path: str,
    start: datetime,
    end: datetime,
    min_magnitude: float = 0.0,
    source_name: str = "feed",
    resume: bool = True,
) -> None:
    """Write polls covering all matching events from `start` to `end`, inclusive, to `landing_path`.

    A response that hits the size limit may be truncated, so it is discarded and its time slice is
    split and requested again. With `resume`, slices already landed for this source are skipped, so
    an interrupted run continues where it left off. Without it they are refetched, which picks up
    revised events.
    """
    Storage(spark, landing_path).make_folder(landing_path)
    landed_polls = read_with_schema(spark, landing_path, "feed_polls").where(
        (F.col("source_name") == source_name) & F.lit(resume)
    )
    pending_slices, pending_count = materialize_with_count(
        _find_pending_slices(landed_polls, start, end)
    )
    while pending_count:
        responses, metrics = materialize_with_metrics(
            _with_response_flags(
                client.fetch(pending_slices, min_magnitude), client.max_events
            ),
            unreadable=F.expr("count_if(NOT readable)"),
            full_instants=F.expr("count_if(is_full AND start_time = end_time)"),
        )
        if metrics["unreadable"]:
            raise FeedError(
                f"{metrics['unreadable']} responses are not complete JSON objects"
            )
        if metrics["full_instants"]:
            _require_not_truncated(client, responses, min_magnitude)
        polls = _responses_to_polls(
            responses.where("NOT is_full OR start_time = end_time"), source_name
        )
        write_parquet(polls, landing_path, "append")
        pending_slices, pending_count = materialize_with_count(
            _split_truncated_slices(
                responses.where("is_full AND start_time < end_time")
            )
        )


def _find_pending_slices(
    landed_polls: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the time slices not yet covered by a successful poll.

    Slices include both ends, so one microsecond is added to convert them to half-open ranges.
    """
    if epoch_micros(end) < epoch_micros(start):
        raise ValueError(f"The range ends at {end}, before it starts")
    polled_ranges = parsed_polls(landed_polls).selectExpr(
        "0 AS run",
        "start_time",
        "timestamp_micros(unix_micros(end_time) + 1) AS end_time",
        "outcome = 'ok' AS covers",
    )
    run_df = landed_polls.sparkSession.sql("SELECT 0 AS run")
    gaps = find_range_gaps(
        run_df,
        polled_ranges.where("start_time < end_time"),
        "run",
        start,
        end + _TIME_RESOLUTION,
    )
    return gaps.selectExpr(
        "gap_start AS start_time",
        "timestamp_micros(unix_micros(gap_end) - 1) AS end_time",
        "0 AS skip",
    )


def _with_response_flags(responses: DataFrame, max_events: int) -> DataFrame:
    last_feature_path = f"$.features[{max_events - 1}]"
    return (
        responses.withColumn("document", parse_json_object("body"))
        .withColumns(
            {
                "readable": F.expr("document IS NOT NULL"),
                "is_full": F.expr(
                    f"try_variant_get(document, '{last_feature_path}', 'variant') IS NOT NULL"
                ),
                "oldest": json_epoch_millis(
                    "document", f"{last_feature_path}.properties.time"
                ),
            }
        )
        .drop("document")
    )


def _require_not_truncated(
    client: FeedClient, responses: DataFrame, min_magnitude: float
) -> None:
    """Raise `FeedError` unless every full response for a single timestamp is complete.

    Such a slice cannot be split further, so request the next page and check that it is empty.
    """
    next_page_requests = responses.where(
        "is_full AND start_time = end_time"
    ).selectExpr("start_time", "end_time", f"{client.max_events} AS skip")
    next_pages = _with_response_flags(
        client.fetch(next_page_requests, min_magnitude), max_events=1
    )
    if (
        truncated_row := next_pages.where("is_full OR NOT readable")
        .select(format_iso_utc("start_time"))
        .first()
    ):
        raise FeedError(f"More than {client.max_events} events at {truncated_row[0]}")


def _split_truncated_slices(truncated_df: DataFrame) -> DataFrame:
    """Split each slice into subslices expected to return about half the response limit.

    The size is estimated from the time span the truncated response covered. The timestamp at which
    it was truncated gets its own subslice, in case many events share it.
    """
    step = f"greatest((last - reached) div 2, (last - first) div {_MAX_SUBSLICES} + 1)"
    bounds = f"array_union(sequence(first, last, {step}), array(reached, reached + 1, last + 1))"
    return (
        truncated_df.selectExpr(
            "unix_micros(start_time) AS first",
            "unix_micros(end_time) AS last",
            "least(greatest(unix_micros(oldest), first), last) AS reached",
            f"sort_array({bounds}) AS bounds",
        )
        .selectExpr("bounds", "explode(sequence(1, size(bounds) - 1)) AS no")
        .selectExpr(
            "timestamp_micros(bounds[no - 1]) AS start_time",
            "timestamp_micros(bounds[no] - 1) AS end_time",
            "0 AS skip",
        )
    )


def _responses_to_polls(responses: DataFrame, source_name: str) -> DataFrame:
    source = F.lit(source_name)
    fetched_at = timestamp_lit(datetime.now(UTC))
    return responses.select(
        F.xxhash64(source, fetched_at, "start_time", "end_time").alias("poll_id"),
        source.alias("source_name"),
        fetched_at.alias("fetched_at"),
        "start_time",
        "end_time",
        F.lit(200).alias("http_status"),
        "body",
    )
