"""Client for an FDSN event service that sends its requests from the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tremorgrid.functions.times import format_iso_utc

# The public USGS event service and its maximum page size.
DEFAULT_ENDPOINT = "https://earthquake.usgs.gov/fdsnws/event/1/query"
MAX_EVENTS = 20_000
TIMEOUT_SECONDS = 60


class FeedClient(Protocol):
    max_events: int

    def fetch(self, requests_df: DataFrame, min_magnitude: float) -> DataFrame:
        """Add the GeoJSON response `body` to each request (start_time, end_time, skip), or fail.

        Each body is one page of matching events in the inclusive time range, newest first, with
        `skip` as the offset and `max_events` as the limit.
        """


@dataclass(frozen=True)
class HttpFeed:
    """HTTP feed client. `connections` limits the number of concurrent requests."""

    endpoint: str = DEFAULT_ENDPOINT
    max_events: int = MAX_EVENTS
    connections: int = 8

    def fetch(self, requests_df: DataFrame, min_magnitude: float) -> DataFrame:
        columns = requests_df.columns

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, request in enumerate(
                    batch.select(["first", "last", "skip"]).to_pylist()
                ):
                    body = pa.array(
                        [self.get(self.url(min_magnitude=min_magnitude, **request))]
                    )
                    yield batch.select(columns).slice(i, 1).append_column("body", body)

        return (
            requests_df.repartition(self.connections, "start_time")
            .withColumns(
                {
                    "first": format_iso_utc("start_time"),
                    "last": format_iso_utc("end_time"),
                }
            )
            .mapInArrow(
                fetch_batches, StructType([*requests_df.schema]).add("body", "string")
            )
        )

    def url(self, first: str, last: str, min_magnitude: float, skip: int) -> str:
        query = urlencode(
            {
                "format": "geojson",
                "starttime": first,
                "endtime": last,
                "minmagnitude": min_magnitude,
                "orderby": "time",
                "limit": self.max_events,
                "offset": skip + 1,
            }
        )
        return f"{self.endpoint}?{query}"

    def get(self, url: str) -> str:
        """Return the response body, raising on an HTTP error or timeout. 204 means no matches."""
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return (
                '{"features": []}'
                if response.status == 204
                else response.read().decode()
            )
