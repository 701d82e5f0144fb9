"""The command line: `python -m tremorgrid --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.models import queries as model_queries
from tremorgrid.operators.quality import ConstraintError
from tremorgrid.plans import boundaries, data_tests, etl, fetch, ingest, layers, publish
from tremorgrid.plans import queries as job_queries
from tremorgrid.reports import queries as report_queries
from tremorgrid.reports.scores import get_top_counties
from tremorgrid.session import SettingError, build_session
from tremorgrid.sources.database import Database
from tremorgrid.sources.feed_client import DEFAULT_ENDPOINT, HttpFeed
from tremorgrid.sources.inputs import read_with_schema, read_with_schema_validation
from tremorgrid.sources.warehouse import LOADED_TABLES, Warehouse
from tremorgrid.streaming import counties as county_streams
from tremorgrid.streaming import ingest as ingest_streams
from tremorgrid.streaming import notices
from tremorgrid.streaming import queries as stream_queries
from tremorgrid.streaming.runner import Stream

logger = logging.getLogger("tremorgrid")

# Failures that a message explains better than a traceback.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    SettingError,
    ConstraintError,
    boundaries.BoundaryError,
    data_tests.DataTestError,
    fetch.FeedError,
)


def _stream_jobs(as_of: datetime | None, rule: ScoreRule) -> dict[str, Callable]:
    return {
        "feed": ingest_streams.upsert_feed,
        "etl": partial(ingest_streams.continuous_etl, as_of=as_of, rule=rule),
        "source-health": ingest_streams.track_source_health,
        "scores": partial(county_streams.track_scores, as_of=as_of, rule=rule),
        "window-counts": partial(county_streams.track_window_counts, rule=rule),
        "bursts": county_streams.track_bursts,
        "threshold-notices": partial(notices.notify_threshold_crossings, rule=rule),
    }


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (job_queries, report_queries, stream_queries, model_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """One method per command. Its docstring is the command's help; a returned table is shown."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.warehouse = Warehouse(spark, args.warehouse)
        self.as_of = args.as_of or datetime.now(UTC)
        self.rule = ScoreRule(args.lookback_days, args.min_magnitude)

    def etl(self) -> None:
        """Load counties, ingest landed polls, rebuild silver and gold, and test them."""
        args = self.args
        sources = (args.boundaries, args.landing)
        etl.run_etl(
            self.warehouse, *sources, self.as_of, self.rule, args.rebuild_invalid
        )

    def migrate(self) -> DataFrame:
        """Create what is missing, add new columns and rebuild the derived tables."""
        etl.migrate(self.warehouse, self.as_of, self.rule)
        return etl.summarize_tables(self.warehouse)

    def adopt(self) -> None:
        """Start a table from existing Parquet files, without copying them."""
        etl.register_existing_table(self.warehouse, self.args.table, self.args.location)

    def load_counties(self) -> None:
        """Replace the county table from a .geojson, .zip or .shp file, or a folder of them."""
        boundaries.load_counties(
            self.warehouse, self.args.boundaries, self.args.rebuild_invalid
        )

    def fetch(self) -> None:
        """Land the events of the last days from the feed."""
        args = self.args
        fetch.fetch_range(
            self.spark,
            HttpFeed(args.endpoint),
            args.landing,
            self.as_of - timedelta(days=args.days_back),
            self.as_of,
            args.from_magnitude,
            resume=args.resume,
        )

    def ingest(self) -> None:
        """Upsert landed polls into bronze."""
        ingest.ingest_feed(self.warehouse, self.args.landing)

    def quarantine(self) -> DataFrame:
        """Store the features of landed polls that ingestion skips."""
        return ingest.quarantine_feed(self.warehouse, self.args.landing)

    def ingest_updates(self) -> DataFrame:
        """Upsert flat updates from each source's watermark on, and advance the marks."""
        return ingest.ingest_since_marks(self.warehouse, self._updates(), self.as_of)

    def commit_batches(self) -> DataFrame:
        """Upsert batches of flat updates, each all or nothing."""
        return (
            ingest.commit_batches(self.warehouse, self._updates())
            .groupBy("outcome")
            .count()
        )

    def refresh_silver(self) -> DataFrame:
        """Apply flat updates to bronze and silver without rebuilding either."""
        return (
            layers.refresh_silver(self.warehouse, self._updates())
            .groupBy("change_type")
            .count()
        )

    def build(self) -> None:
        """Rebuild silver, the counts and the scores."""
        layers.build_layers(self.warehouse, self.as_of, self.rule)

    def test(self) -> DataFrame:
        """Run the data tests. The exit status is 1 if any fails."""
        staged = self._updates() if self.args.updates else None
        report = data_tests.check_warehouse(self.warehouse, staged)
        report.raise_on_failure()
        return report.results

    def top(self) -> DataFrame:
        """Show the counties with the most recent earthquakes."""
        return get_top_counties(self.warehouse.county_scores.read(), self.args.rows)

    def sql(self) -> DataFrame:
        """Run Spark SQL over the warehouse, whose tables are named like gold_county_scores."""
        self.warehouse.define_views()
        return self.spark.sql(self.args.statement)

    def unused_folders(self) -> None:
        """Print the folders that no table's current version uses."""
        for table in self.warehouse.stored_tables().values():
            for folder in table.unused_folders():
                print(folder)

    def export_map(self) -> None:
        """Write the scores with their outlines as one GeoJSON file per state."""
        outlines = self.warehouse.counties.read().select("county_fips", "geom")
        scored = self.warehouse.county_scores.read().join(outlines, "county_fips")
        logger.info("Exported %s", publish.export_map(scored, self.args.folder))

    def publish(self) -> None:
        """Upsert bronze into the database named by spark.tremorgrid.jdbc.url."""
        database = Database.from_settings(self.spark)
        changed = publish.publish_events(self.warehouse.quakes.read(), database)
        logger.info("Published %d new or changed events", changed)

    def publish_layers(self) -> None:
        """Replace silver and the scores in the database named by spark.tremorgrid.jdbc.url."""
        silver = layers.read_silver(self.warehouse)
        scores = self.warehouse.county_scores.read()
        publish.publish_layers(silver, scores, Database.from_settings(self.spark))

    def stream(self) -> None:
        """Run a stream job over a landing folder."""
        job = _stream_jobs(self.args.as_of, self.rule)[self.args.job]
        job(self._stream()).awaitTermination()

    def alert_sites(self) -> None:
        """Alert insured sites as updates land."""
        sites = read_with_schema(self.spark, self.args.sites, "sites")
        notices.alert_sites(self._stream(), sites).awaitTermination()

    def query(self) -> DataFrame:
        """Run a ready-made query over a data folder."""
        return discover_queries()[self.args.name](self.spark, self.args.data_dir)

    def _updates(self) -> DataFrame:
        return read_with_schema_validation(
            self.spark, self.args.updates, "quake_updates"
        )

    def _stream(self) -> Stream:
        return Stream(self.warehouse, self.args.landing, self.args.every)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.run(Commands(spark, args))
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tremorgrid", description="County earthquake risk."
    )
    option = parser.add_argument
    option(
        "--warehouse",
        default="warehouse",
        help="warehouse folder (default: %(default)s)",
    )
    option("--as-of", type=_instant, help="run time (default: now)")
    option(
        "--lookback-days",
        type=int,
        default=DEFAULT_SCORE_RULE.lookback_days,
        help="of the score",
    )
    option(
        "--min-magnitude",
        type=float,
        default=DEFAULT_SCORE_RULE.min_magnitude,
        help="that scores",
    )
    option("--rows", type=int, default=25, help="rows to show (default: %(default)s)")
    option(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    option("--master", help="Spark master, unless spark-submit sets it")
    option(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> Callable:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub.add_argument

    every = {"help": "keep running, with a batch this often, such as '1 minute'"}
    rebuild = {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "repair outlines",
    }
    command(Commands.etl, "boundaries", "landing")("--rebuild-invalid", **rebuild)
    command(Commands.migrate)
    option = command(Commands.adopt)
    option("table", choices=LOADED_TABLES)
    option("location")
    command(Commands.load_counties, "boundaries")("--rebuild-invalid", **rebuild)
    option = command(Commands.fetch, "landing")
    option("--days-back", type=int, default=30)
    option("--from-magnitude", type=float, default=0.0)
    option("--endpoint", default=DEFAULT_ENDPOINT)
    option(
        "--resume",
        action="store_true",
        help="skip time slices that have already landed",
    )
    for run in (Commands.ingest, Commands.quarantine):
        command(run, "landing")
    for run in (
        Commands.ingest_updates,
        Commands.commit_batches,
        Commands.refresh_silver,
    ):
        command(run, "updates")
    for run in (
        Commands.build,
        Commands.top,
        Commands.publish,
        Commands.publish_layers,
    ):
        command(run)
    command(Commands.unused_folders)
    command(Commands.test)("--updates", help="staged updates to test as well")
    command(Commands.sql, "statement")
    command(Commands.export_map, "folder")
    option = command(Commands.stream)
    option("job", choices=_stream_jobs(None, DEFAULT_SCORE_RULE))
    option("landing")
    option("--every", **every)
    command(Commands.alert_sites, "sites", "landing")("--every", **every)
    option = command(Commands.query)
    option(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    option("data_dir")
    return parser


def _instant(text: str) -> datetime:
    """An ISO-8601 date or time, in UTC unless it names an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
