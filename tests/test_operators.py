"""Tests for ordered scans, time ranges, graphs and data quality checks, including hot-key code paths."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest

from tests.build import NOW, rows, table
from tremorgrid.functions.times import HOUR
from tremorgrid.operators import graphs, sequences, skew
from tremorgrid.operators.intervals import count_covering_ranges, find_range_gaps
from tremorgrid.operators.quality import (
    Checks,
    ConstraintError,
    run_checks,
    enforce_checks,
)
from tremorgrid.operators.ranking import compute_exact_medians
from tremorgrid.operators.sequences import Sequences


@pytest.fixture(params=["uncut", "cut into spans"])
def both_scans(request, monkeypatch):
    if request.param != "uncut":
        monkeypatch.setattr(sequences, "MAX_UNCUT_ROWS", 0)


def skewed_values(seed):
    rng = random.Random(seed)
    sizes = {
        "hot": 400,
        "lone": 1,
        **{f"key{i}": rng.randint(2, 20) for i in range(20)},
    }
    return {
        key: [rng.choice([None, *range(40)]) for _ in range(n)]
        for key, n in sizes.items()
    }


def make_values_df(spark, values):
    records = (
        {"key": key, "no": i, "value": value}
        for key, series in values.items()
        for i, value in enumerate(series)
    )
    return table(spark, "key string, no int, value int", records)


@pytest.mark.usefixtures("both_scans")
def test_scan_computes_lag_lead_and_running_sum_across_whole_sequence(spark):
    values = skewed_values(1)
    scanned = (
        Sequences.of(make_values_df(spark, values), "key", ["no"])
        .scan(previous={"before": "value"})
        .where("value < 4")
        .scan(following={"after": "no"}, running_sums={"total": "value"})
    )

    expected = []
    for key, series in sorted(values.items()):
        matching_indices = [
            i for i, value in enumerate(series) if value is not None and value < 4
        ]
        totals = accumulate(series[i] for i in matching_indices)
        for i, next_index, total in zip(
            matching_indices, [*matching_indices[1:], None], totals, strict=False
        ):
            expected.append(
                (key, i, series[i], series[i - 1] if i else None, next_index, total)
            )
    assert rows(scanned.to_rows()) == expected


@pytest.mark.usefixtures("both_scans")
def test_medians_are_exact(spark):
    values = skewed_values(2)
    non_null_values = {
        key: [v for v in series if v is not None] for key, series in values.items()
    }
    medians_df = compute_exact_medians(make_values_df(spark, values), "key", "value")
    assert dict(rows(medians_df)) == {
        key: statistics.median(v) for key, v in non_null_values.items() if v
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    skewed_df = make_values_df(spark, {**skewed_values(5), None: [1] * 30})
    small_df = make_values_df(
        spark, {"hot": [1, 2], "lone": [3], "key1": [None], "absent": [4]}
    )
    lookup_df = small_df.selectExpr("key", "value AS found")
    assert rows(skew.salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_covering_ranges_match_brute_force(spark):
    rng = random.Random(3)

    def random_duration():
        return timedelta(microseconds=int(10 ** rng.uniform(0, 13.5)))

    ranges = []
    for i in range(150):
        start = (
            rng.choice([NOW, NOW.replace(year=1970, day=1)])
            + random_duration()
            - random_duration()
        )
        end = start + rng.choice([1, 1, 1, 0, -1]) * random_duration()
        ranges.append({"key": i % 2, "start_time": start, "end_time": end, "no": i})
    tick = timedelta(microseconds=1)
    bounds = [r[field] for r in ranges for field in ("start_time", "end_time")]
    timestamps = {bound + n * tick for bound in bounds for n in (-1, 0, 1)}

    covered_df = count_covering_ranges(
        table(
            spark,
            "key int, time_utc timestamp",
            ({"key": 0, "time_utc": ts} for ts in timestamps),
        ),
        table(
            spark, "key int, start_time timestamp, end_time timestamp, no int", ranges
        ),
        "key",
        "no",
    )

    covering_range_ids = {
        ts: [r["no"] for r in ranges[::2] if r["start_time"] <= ts <= r["end_time"]]
        for ts in sorted(timestamps)
    }
    assert rows(covered_df) == [
        (0, ts, len(ids), max(ids)) for ts, ids in covering_range_ids.items() if ids
    ]


@pytest.mark.usefixtures("both_scans")
def test_finds_coverage_gaps_and_counts_overlapping_failures(spark):
    hour_ranges = [
        ("a", -5, 1, True),
        ("a", 1, 2, True),
        ("a", 4, 7, True),
        ("a", 5, 6, True),
        ("a", 0, 2, False),
        ("a", 3, 8, False),
        ("a", 10, 12, False),
        ("whole", 0, 10, True),
    ]
    ranges_df = table(
        spark,
        "key string, start_time timestamp, end_time timestamp, covers boolean",
        (
            {
                "key": key,
                "start_time": NOW + start * HOUR,
                "end_time": NOW + end * HOUR,
                "covers": covers,
            }
            for key, start, end, covers in hour_ranges
        ),
    )
    keys_df = table(
        spark, "key string", ({"key": key} for key in ("a", "a", "idle", "whole"))
    )

    gaps = rows(find_range_gaps(keys_df, ranges_df, "key", NOW, NOW + 10 * HOUR))

    assert [
        (key, (start - NOW) / HOUR, (end - NOW) / HOUR, failures)
        for key, start, end, failures in gaps
    ] == [
        ("a", 2, 4, 1),
        ("a", 7, 10, 1),
        ("idle", 0, 10, 0),
    ]


@pytest.fixture(params=["one task", "join passes"])
def both_graph_paths(request, monkeypatch):
    if request.param != "one task":
        monkeypatch.setattr(graphs, "MAX_EDGES_IN_ONE_TASK", 50)


@pytest.mark.usefixtures("both_graph_paths")
def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, 1001 + i) for i in range(100)),
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    edges_df = table(
        spark, "one bigint, other bigint", ({"one": a, "other": b} for a, b in edges)
    )

    nodes_by_component = defaultdict(list)
    for node, component in rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].append(node)

    assert list(nodes_by_component.values()) == [
        sorted(chain),
        list(range(1000, 1101)),
        [2000, 2001],
        [3000],
    ]


@pytest.mark.usefixtures("both_graph_paths")
def test_roots_and_depths_of_deep_and_wide_trees(spark):
    expected = [(i, i - 1 if i else None, 0, i) for i in range(58)]
    expected += [(100, None, 100, 0), *((i, 100, 100, 1) for i in range(101, 200))]
    nodes = ({"node": node, "parent": parent} for node, parent, _, _ in expected)
    assert (
        rows(graphs.find_tree_roots(table(spark, "node int, parent int", nodes)))
        == expected
    )


def test_checks_count_null_rows_and_duplicate_values(spark):
    ids = ["a", "a", "a", "b", "", None, None]
    df = table(
        spark, "no int, id string", ({"no": n, "id": v} for n, v in enumerate(ids))
    )
    checks = Checks(not_null=["id"], unique="id")

    assert rows(run_checks(df, checks, row_id="no")) == [
        ("id", "not_null", 7, 2, 2, 5),
        ("id", "unique", 7, 1, 3, 0),
    ]
    assert rows(run_checks(df.limit(0), checks), "failures") == [(0,), (0,)]
    with pytest.raises(ConstraintError, match=r"not_null\(id\) x 2, unique\(id\) x 1"):
        enforce_checks(df, checks, "ids")
