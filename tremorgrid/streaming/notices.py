"""Streaming jobs that append notices. Notices are immutable, so reports should land in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.sphere import arc_km, is_valid_lon_lat, position
from tremorgrid.operators.events import (
    get_latest_reports,
    semi_join_reports,
    build_initial_arrival,
    filter_unapplied_reports,
    updates_to_reports,
)
from tremorgrid.operators.proximity import (
    Search,
    make_first_match_pruner,
    distance_join,
)
from tremorgrid.operators.sequences import Sequences
from tremorgrid.operators.skew import salted_join
from tremorgrid.reports.sites import LOCATION_COLUMNS, get_distinct_locations
from tremorgrid.scratch import materialize
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse
from tremorgrid.streaming.runner import Stream

_ALERT_SCHEMA = "site_id bigint, quake_id string, mag double, alerted_at timestamp, distance_km double"


def get_site_alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "site_alerts")


def alert_sites(
    stream: Stream, sites: DataFrame, min_magnitude: float = 4.0, max_km: float = 25.0
) -> StreamingQuery:
    """Append to `site_alerts` on a site's first report of at least `min_magnitude` within `max_km`."""
    table = get_site_alerts_table(stream.warehouse)
    table.create_if_absent(_ALERT_SCHEMA)
    valid_sites = materialize(
        sites.where(is_valid_lon_lat()).select("site_id", *LOCATION_COLUMNS).distinct()
    )
    search = Search.on_globe(max_km)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        unalerted_sites = valid_sites.join(table.read(), "site_id", "anti")
        first_report_per_location = materialize(
            reports.groupBy(LOCATION_COLUMNS)
            .agg(F.expr("min(struct(arrival, quake_id, mag)) AS report"))
            .select("report.*", *position())
        )
        matches = distance_join(
            get_distinct_locations(unalerted_sites),
            first_report_per_location,
            search,
            make_first_match_pruner("arrival"),
        )
        first_matches = matches.groupBy(LOCATION_COLUMNS).agg(
            F.expr("min(struct(arrival, quake_id, mag, distance)) AS hit")
        )
        alerts = salted_join(unalerted_sites, first_matches, LOCATION_COLUMNS).select(
            "site_id",
            "hit.quake_id",
            "hit.mag",
            F.expr("hit.arrival.at AS alerted_at"),
            arc_km("hit.distance").alias("distance_km"),
        )
        table.upsert(alerts, batch_id=batch_id)

    eligible_updates = stream.read("quake_updates").where(
        is_valid_lon_lat() & (F.col("mag") >= min_magnitude)
    )
    return stream.start(
        "site_alerts", updates_to_reports(eligible_updates), process_batch
    )


def get_threshold_notices_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "threshold_notices")


def notify_threshold_crossings(
    stream: Stream, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> StreamingQuery:
    """Append to `threshold_notices` when a revised magnitude crosses the scoring threshold.

    A state table, initialized from bronze, holds each event's latest magnitude. It is updated only
    after the batch's notices are written, so a failure between the two writes loses no notices.
    """
    warehouse = stream.warehouse
    state = warehouse.table("silver", "last_magnitudes", key=["quake_id"])
    if not state.exists():
        state.replace(
            warehouse.quakes.read().select("quake_id", "mag", build_initial_arrival())
        )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        prior_state = materialize(semi_join_reports(state.read(), reports))
        versions = materialize(
            filter_unapplied_reports(reports.distinct(), prior_state).union(prior_state)
        )
        notices = (
            Sequences.of(versions, "quake_id", ["arrival"])
            .scan(previous={"before": "struct(mag)"})
            .to_rows()
            .where(
                F.expr("before IS NOT NULL")
                & rule.crosses_threshold("before.mag", "mag")
            )
            .withColumn("direction", F.when(rule.is_strong(), "up").otherwise("down"))
            .selectExpr(
                "arrival.sequence AS update_id",
                "quake_id",
                "arrival.at AS received_at",
                "before.mag AS old_mag",
                "mag AS new_mag",
                "direction",
            )
        )
        get_threshold_notices_table(warehouse).upsert(notices, batch_id=batch_id)
        state.upsert(
            get_latest_reports(versions).drop("first_arrival_at"), batch_id=batch_id
        )

    reports = updates_to_reports(stream.read("quake_updates")).select(
        "quake_id", "mag", "arrival"
    )
    return stream.start("threshold_notices", reports, process_batch)
