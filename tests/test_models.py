import json
import random

import numpy as np
import pytest

from tests.build import NOW, box, make_county, make_feature, make_quake, rows, table
from tremorgrid.expected import load_shared_sql
from tremorgrid.functions.times import DAY
from tremorgrid.models import activity, aftershocks, events, source_regions
from tremorgrid.models.linear import LinearModel, load_named_values
from tremorgrid.sources.inputs import HISTORY_START, SNAPSHOT_TIME
from tremorgrid.sources.warehouse import Warehouse, with_point_geometry


@pytest.fixture
def store(spark, warehouse):
    counties = [make_county(f"01{i:03d}", [box(i, 0, i + 1, 2)]) for i in range(40)]
    warehouse.counties.replace(table(spark, "counties", counties))
    return lambda quakes: warehouse.quakes.replace(
        with_point_geometry(table(spark, "quakes", quakes))
    )


def test_saved_magnitude_model_reproduces_estimates_and_ignores_held_out_labels(
    warehouse, store
):
    def make_labelled_quake(i, mag, day_offset):
        raw = json.dumps(make_feature("", mag, nst=str(2 ** (i % 6 + 2)), gap=-1))
        return make_quake(
            f"{day_offset} {i:02d}", mag=mag, raw=raw, time_utc=NOW + day_offset * DAY
        )

    held_out = [make_labelled_quake(i, 99.0, 0) for i in range(6)] + [
        make_quake("unreadable", raw="{")
    ]
    store([*(make_labelled_quake(i, i % 6, -1) for i in range(30)), *held_out])

    estimates = rows(
        events.estimate_magnitudes(warehouse, NOW), "quake_id", "estimated_mag"
    )

    assert [value for _, value in estimates] == pytest.approx(
        [*range(6), 2.5], abs=0.05
    )
    model = LinearModel(load_named_values(warehouse, "magnitude_model"))
    features_df, _ = events.build_magnitude_features(
        table(warehouse.spark, "quakes", held_out)
    )
    assert rows(features_df.select("quake_id", model.estimate())) == [
        (quake_id, pytest.approx(value)) for quake_id, value in estimates
    ]
    assert (
        load_named_values(warehouse, "magnitude_model_quality")["held_out_events"] == 7
    )


@pytest.mark.parametrize("labelled", [0, 3], ids=["no labels", "one class"])
def test_blast_classifier_handles_missing_or_single_class_labels(
    warehouse, store, labelled
):
    raw = json.dumps(make_feature("", status="reviewed", type="earthquake"))
    training_quakes = [
        make_quake(str(i), raw=raw, time_utc=NOW - DAY) for i in range(labelled)
    ]
    store([*training_quakes, make_quake("later", mag=None)])

    ((quake_id, is_blast, probability),) = rows(events.classify_blasts(warehouse, NOW))

    assert (quake_id, is_blast) == ("later", None) and 0 <= probability <= 0.5
    assert load_named_values(warehouse, "blast_model_quality") == {
        "area_under_roc": None
    }


def test_activity_forecast_has_no_leakage_from_target_period(warehouse, store):
    rng = random.Random(1)
    history = [
        make_quake(
            str(i), rng.expovariate(0.2) % 40, time_utc=NOW - rng.uniform(0.1, 56) * DAY
        )
        for i in range(150)
    ]
    forecasts = []
    for future_quakes in ([], [make_quake("later", 39.5)]):
        store([*history, *future_quakes])
        forecasts.append(rows(activity.forecast_activity(warehouse, NOW - 56 * DAY, 5)))

    baseline, with_future = forecasts
    assert [row[1] for row in with_future] == pytest.approx(
        [row[1] for row in baseline], abs=1e-9
    )
    assert (
        with_future[0][1] > with_future[-1][1]
        and with_future[-1][2]
        and not baseline[-1][2]
    )


def test_mainshock_increases_forecast_for_its_county(warehouse, store):
    rng = random.Random(2)
    quakes = []
    for i in range(30):
        start = NOW - rng.uniform(15, 80) * DAY
        quakes.append(make_quake(f"main {i}", i + 0.5, time_utc=start, mag=5.0))
        lags = (rng.expovariate(0.5) * DAY for _ in range(10))
        quakes += [
            make_quake(f"{i} {lag}", i + 0.5, time_utc=start + lag, mag=2.6)
            for lag in lags
        ]
    store([*quakes, make_quake("yesterday", 35.5, time_utc=NOW - DAY / 2, mag=5.0)])

    forecast_df = aftershocks.forecast_counts(warehouse, NOW - 100 * DAY, NOW)

    predicted_counts = dict(rows(forecast_df, "county_fips", "expected_quakes"))
    assert 5 < predicted_counts.pop("01035") < 12 and max(predicted_counts.values()) < 1
    weights = load_named_values(warehouse, "aftershock_model")
    assert weights["own_1_1"] > weights["own_4_7"] > weights["nearby_4_7"]


def test_count_forecast_beats_baselines_on_held_out_period(spark, data_dir, duck):
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes", "counties")
    forecast_df = aftershocks.forecast_counts(
        warehouse, HISTORY_START, SNAPSHOT_TIME - 14 * DAY
    )
    predicted_counts = (
        forecast_df.toArrow().to_pandas().set_index("county_fips").expected_quakes
    )
    periods = duck.sql(load_shared_sql("period_counts")).df()
    counts = periods.pivot(index="county_fips", columns="period", values="quakes_14d")

    def poisson_log_likelihood(rate):
        return (counts[8] * np.log(rate) - rate).sum()

    mean_baseline = counts[8].mean()
    persistence_baseline = 0.9 * counts[7] + 0.1 * counts[7].mean()
    baseline_scores = map(poisson_log_likelihood, (mean_baseline, persistence_baseline))
    assert poisson_log_likelihood(predicted_counts) > max(baseline_scores)


@pytest.mark.parametrize("places", [0, 3, 22])
def test_no_region_is_empty_even_with_few_distinct_locations(spark, warehouse, places):
    quakes = [
        make_quake(f"{i} {suffix}", 179 + i**3 * 1e-6)
        for i in range(places)
        for suffix in "ab"
    ]

    assigned_df = source_regions.fit_regions(warehouse, table(spark, "quakes", quakes))

    centres = set(rows(assigned_df, "cluster_no", "centre_lon", "centre_lat"))
    assert sorted(centres) == rows(
        source_regions.get_source_regions_table(warehouse).read()
    )
    assert len({centre[1:] for centre in centres}) == len(centres) == min(places, 20)
