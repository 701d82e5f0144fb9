"""Tests for fetching through the real feed client with the HTTP call stubbed out."""

import json
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PythonException

from tests.build import NOW, make_feature, rows
from tremorgrid.functions.times import DAY, HOUR
from tremorgrid.plans.fetch import FeedError, fetch_range
from tremorgrid.sources.feed_client import HttpFeed

RESULT_LIMIT = 5


def make_fake_feed(event_times, refuse_before=None):
    """Return a fake feed client with a result limit that serves one event per timestamp."""
    features = sorted(
        (
            (time, json.dumps(make_feature(f"q{i:02d}", time=time)))
            for i, time in enumerate(event_times)
        ),
        reverse=True,
    )

    class FakeFeedClient(HttpFeed):
        def get(self, url):
            query = dict(parse_qsl(urlsplit(url).query))
            start, end = (
                datetime.fromisoformat(query[name]) for name in ("starttime", "endtime")
            )
            if refuse_before and start < refuse_before:
                raise TimeoutError(url)
            matches = [
                feature_json for time, feature_json in features if start <= time <= end
            ]
            page = matches[int(query["offset"]) - 1 :][: int(query["limit"])]
            return f'{{"features": [{", ".join(page)}]}}'

    return FakeFeedClient(
        "https://feed.invalid/query", max_events=RESULT_LIMIT, connections=2
    )


def test_fetch_raises_when_request_fails(spark, tmp_path):
    with pytest.raises(PythonException, match="TimeoutError"):
        fetch_range(
            spark,
            make_fake_feed([], refuse_before=NOW + DAY),
            str(tmp_path),
            NOW,
            NOW + DAY,
        )


def test_fetch_raises_when_events_at_one_timestamp_exceed_result_limit(spark, tmp_path):
    with pytest.raises(FeedError, match="More than 5 events at 2024-01-30T00:00:00Z"):
        fetch_range(
            spark,
            make_fake_feed([NOW] * (RESULT_LIMIT + 1)),
            str(tmp_path),
            NOW - HOUR,
            NOW + HOUR,
        )
