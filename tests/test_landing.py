"""Tests that landing directory payloads are validated and ingested without data loss."""

import os

import pytest

from tests.build import rows, table, update
from tremorgrid.functions.json_values import parse_json_object


def test_rejects_body_with_trailing_content_or_injected_brackets(spark):
    # Synthetic, deliberately malformed response bodies.
    suffixes = ["", " \n", ',"x":1', ',"text":{}', "}]<html>", '},{"x":1', "{}", "}"]
    bodies_df = table(
        spark,
        "body string",
        ({"body": '{"features":[]}' + suffix} for suffix in suffixes),
    )
    valid_df = bodies_df.where(parse_json_object("body").isNotNull())
    assert rows(valid_df) == [('{"features":[]}',), ('{"features":[]} \n',)]
