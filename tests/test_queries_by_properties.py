"""Test queries with no SQL equivalent using round trips, brute force and holdout accuracy."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.build import geom_to_tuples
from tests.compare import connect_duckdb
from tests.jts import Jts
from tremorgrid.expected import load_shared_sql
from tremorgrid.plans.boundaries import counties_from_files
from tremorgrid.sources.inputs import read_input

query = pytest.mark.query


def fetch_outlines(duck, sql):
    return {key: geom_to_tuples(geom) for key, geom in duck.sql(sql).fetchall()}


def load_geojson_documents(duck, table_name):
    """Map each .geojson file path to its parsed document, or None if parsing fails."""
    documents = {}
    for path, content in duck.sql(
        f"FROM {table_name} WHERE file_path LIKE '%.geojson'"
    ).fetchall():
        try:
            documents[path] = json.loads(content)
        except ValueError:
            documents[path] = None
    return documents


def extract_polygons(feature):
    geometry = feature["geometry"] or {"type": "MultiPolygon", "coordinates": []}
    coordinates = geometry["coordinates"]
    polygons = [coordinates] if geometry["type"] == "Polygon" else coordinates
    return [[list(map(tuple, ring)) for ring in polygon] for polygon in polygons]


@query("audit_boundary_files")
def test_audit_reports_verdict_for_every_dataset(result, duck):
    audit_by_path = {row["file_path"]: row for row in result.to_pylist()}
    paths = (
        path for (path,) in duck.sql("SELECT file_path FROM boundary_files").fetchall()
    )
    assert set(audit_by_path) == {
        path for path in paths if path.endswith((".geojson", ".zip", ".shp"))
    }
    for path, document in load_geojson_documents(duck, "boundary_files").items():
        assert (audit_by_path[path]["verdict"] == "unreadable") == (document is None)
        assert audit_by_path[path]["feature_count"] == (
            document and len(document["features"])
        )


@pytest.fixture(scope="module")
def duck_after_release(spark, data_dir):
    """Return a DuckDB connection whose counties view is replaced by the new county release."""
    connection = connect_duckdb(data_dir)
    release_df = counties_from_files(read_input(spark, data_dir, "county_files"))
    connection.from_arrow(release_df.toArrow()).create_view("counties", replace=True)
    return connection


@query("boundary_release_impact")
def test_release_impact_matches_silver_table_diff(result, duck, duck_after_release):
    pairs_sql = f"SELECT county_fips, quake_id FROM ({load_shared_sql('silver')})"
    old, new = (
        set(conn.sql(pairs_sql).fetchall()) for conn in (duck, duck_after_release)
    )
    impact = result.to_pandas().set_index("county_fips")
    expected = {
        "quakes_before": old,
        "quakes_after": new,
        "gained": new - old,
        "lost": old - new,
    }
    for column, pairs in expected.items():
        assert impact[column][impact[column] > 0].to_dict() == Counter(
            fips for fips, _ in pairs
        )


@query("repair_zone_rings")
def test_ring_repair_matches_brute_force(result, duck):
    zones = fetch_outlines(duck, "SELECT zone_id, geom FROM zones")
    assert sorted(result["zone_id"].to_pylist()) == sorted(zones)
    for row in result.to_pylist():
        outline = brute_force.cleaned(zones[row["zone_id"]])
        rings = [ring for polygon in outline for ring in polygon]
        assert row["polygon_count"] == len(outline)
        assert row["hole_count"] == len(rings) - len(outline)
        assert row["vertices_after"] == sum(map(len, rings))
        perimeter = sum(math.dist(*edge) for ring in rings for edge in pairwise(ring))
        assert row["perimeter"] == pytest.approx(perimeter)


@query("rebuild_invalid_outlines")
def test_rebuilt_outlines_are_valid_and_preserve_area(result, duck, spark):
    jts, zones = Jts(spark), fetch_outlines(duck, "SELECT zone_id, geom FROM zones")
    assert sorted(result["zone_id"].to_pylist()) == sorted(zones)
    for row in result.to_pylist():
        zone_geom = jts.surface(brute_force.cleaned(zones[row["zone_id"]]))
        assert row["area"] == pytest.approx(zone_geom.getArea(), rel=1e-6)
        assert row["wkt"] is None or jts.from_wkt(row["wkt"]).isValid()


@query("zone_county_crosswalk")
def test_zone_area_shares_match_polygon_intersection(result, duck, spark):
    def compute_bbox(outline):
        vertices = np.array(
            [v for polygon in outline for ring in polygon for v in ring]
        )
        return np.concatenate([vertices.min(axis=0), vertices.max(axis=0)])

    jts = Jts(spark)
    counties = fetch_outlines(
        duck, "SELECT county_fips, geom FROM counties WHERE len(geom) > 0"
    )
    fips_codes = np.array(list(counties))
    bboxes = np.array(list(map(compute_bbox, counties.values())))
    expected = {}
    for zone_id, outline in fetch_outlines(
        duck, load_shared_sql("zone_outlines")
    ).items():
        if outline := brute_force.cleaned(outline):
            zone_geom = jts.surface(outline)
            zone_bbox = compute_bbox(outline)
            for fips in fips_codes[
                (
                    (bboxes[:, :2] <= zone_bbox[2:]) & (zone_bbox[:2] <= bboxes[:, 2:])
                ).all(axis=1)
            ]:
                overlap_area = zone_geom.intersection(
                    jts.multipolygon(counties[fips])
                ).getArea()
                if overlap_area > 1e-6 * zone_geom.getArea():
                    expected[zone_id, fips] = overlap_area / zone_geom.getArea()
    shares = {
        (r["zone_id"], r["county_fips"]): r["area_share"] for r in result.to_pylist()
    }
    assert shares == pytest.approx(expected, abs=1e-6)


@query("zone_scores_from_counties")
def test_single_county_zone_inherits_county_score(result, duck):
    first_vertex_scores = duck.sql(f"""
        WITH points AS (
          SELECT id AS zone_id, geom[1][1][1].x AS lon, geom[1][1][1].y AS lat
          FROM ({load_shared_sql("zone_outlines")}))
        SELECT zone_id, risk_score
        FROM ({load_shared_sql("points_by_county")}) JOIN ({load_shared_sql("county_scores")})
        USING (county_fips)""")
    zones = result.to_pandas().merge(first_vertex_scores.df(), on="zone_id")
    assert zones.weighted_score.round(9).between(zones.min_score, zones.max_score).all()
    single_county = zones[zones.county_count == 1]
    assert len(single_county) and np.allclose(
        single_county.weighted_score, single_county.risk_score
    )


@query("simplify_zone_outlines")
def test_simplified_rings_stay_within_tolerance(result, duck):
    indices_by_ring = defaultdict(list)
    for row in result.sort_by("vertex_no").to_pylist():
        indices_by_ring[row["zone_id"], row["polygon_no"], row["ring_no"]].append(
            row["vertex_no"]
        )
    for zone_id, outline in fetch_outlines(
        duck, load_shared_sql("zone_outlines")
    ).items():
        for polygon_no, polygon in enumerate(outline):
            for ring_no, ring in enumerate(polygon):
                indices = indices_by_ring.pop((zone_id, polygon_no, ring_no))
                assert (indices[0], indices[-1]) == (0, len(ring) - 1) and len(
                    indices
                ) >= min(4, len(ring))
                assert all(
                    brute_force.is_valid_shortcut(ring, *segment, 0.0005)
                    for segment in pairwise(indices)
                )
    assert not indices_by_ring


@query("county_label_points")
def test_label_points_lie_inside_their_county(result, duck):
    counties = fetch_outlines(duck, "SELECT county_fips, geom FROM counties")
    assert result.num_rows == len(counties)
    for row in result.to_pylist():
        outline = counties[row["county_fips"]]
        label = (row["label_lon"], row["label_lat"])
        centroid = (row["centroid_lon"], row["centroid_lat"])
        assert row["centroid_inside"] == brute_force.contains(outline, centroid)
        if row["centroid_inside"] or not outline:
            assert label == centroid
        else:
            assert brute_force.polygon_contains(
                max(outline, key=brute_force.polygon_area), label
            )


@query("approx_county_quantiles")
def test_approx_quantiles_are_within_rank_error(result, duck):
    quakes_with_mag = duck.sql(load_shared_sql("silver")).filter("mag IS NOT NULL")
    mags_by_county = dict(
        quakes_with_mag.aggregate("county_fips, list(mag)").fetchall()
    )
    assert result.num_rows == len(mags_by_county)
    for row in result.to_pylist():
        mags = np.array(mags_by_county[row["county_fips"]])
        assert row["quake_count"] == len(mags)
        for percentile in (50, 90, 99):
            estimate = row[f"mag_p{percentile}"]
            assert estimate in mags
            assert (mags < estimate).mean() - 0.005 <= percentile / 100
            assert (mags <= estimate).mean() + 0.005 >= percentile / 100


@query("approx_distinct_quakes")
def test_approx_distinct_counts_are_within_tolerance(result, duck):
    exact_counts = duck.sql("""
        SELECT (source_name, received_at::DATE), (count(*), count(DISTINCT quake_id))
        FROM quake_updates WHERE quake_id IS NOT NULL
        GROUP BY CUBE (source_name, received_at::DATE)""")
    counts_by_group = dict(exact_counts.fetchall())
    assert result.num_rows == len(counts_by_group)
    for grain, source, day, row_count, estimate in (
        row.values() for row in result.to_pylist()
    ):
        exact_rows, exact_distinct = counts_by_group[source, day]
        assert ("source" in grain, "day" in grain) == (
            source is not None,
            day is not None,
        )
        assert row_count == exact_rows and abs(estimate - exact_distinct) <= max(
            0.05 * exact_distinct, 2
        )


@query("forecast_county_activity")
def test_activity_forecast_beats_constant_baseline(result):
    forecast = result.to_pandas()
    brier_score = ((forecast.probability - forecast.observed) ** 2).mean()
    assert forecast.probability.between(0, 1).all()
    assert brier_score <= 0.9 * forecast.observed.var(ddof=0)


@query("estimate_missing_magnitudes")
def test_magnitude_estimates_beat_training_mean_baseline(result, duck):
    train_mean, holdout_count = duck.sql("""
        SELECT avg(mag) FILTER (trains), count(*) FILTER (NOT trains)
        FROM (SELECT mag, mag IS NOT NULL AND time_utc < '2024-01-01' AS trains FROM quakes)
        """).fetchall()[0]
    holdout = result.to_pandas()
    assert len(holdout) == holdout_count and np.isfinite(holdout.estimated_mag).all()
    mae = (holdout.estimated_mag - holdout.mag).abs().mean()
    assert mae <= 0.75 * (holdout.mag - train_mean).abs().mean()


@query("classify_quarry_blasts")
def test_blast_classifier_meets_holdout_auc_threshold(result):
    events = result.to_pandas()
    assert events.blast_probability.between(0, 1).all()
    quake_probs, blast_probs = (
        group.to_numpy() for _, group in events.groupby("is_blast").blast_probability
    )
    assert (np.sign(blast_probs[:, None] - quake_probs).mean() + 1) / 2 >= 0.88


@query("cluster_epicentres")
def test_events_are_assigned_to_nearest_of_twenty_compact_clusters(result, duck):
    def to_unit_vectors(lon, lat):
        lon, lat = np.radians(lon), np.radians(lat)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    quakes = duck.sql(
        "FROM quakes WHERE mag >= 2.5 AND abs(lon) <= 180 AND abs(lat) <= 90"
    ).df()
    events = quakes.merge(result.to_pandas(), on="quake_id", validate="1:1")
    centres = events[["cluster_no", "centre_lon", "centre_lat"]].drop_duplicates()
    assert len(events) == len(quakes) and sorted(centres.cluster_no) == list(range(20))
    points = to_unit_vectors(events.lon, events.lat)
    assigned_dist = np.linalg.norm(
        points - to_unit_vectors(events.centre_lon, events.centre_lat), axis=1
    )
    dist_matrix = np.linalg.norm(
        points[:, None] - to_unit_vectors(centres.centre_lon, centres.centre_lat),
        axis=2,
    )
    assert (assigned_dist <= dist_matrix.min(axis=1) + 1e-9).all()
    single_centre_cost = 2 * (len(points) - np.linalg.norm(points.sum(axis=0)))
    assert (assigned_dist**2).sum() <= 0.12 * single_centre_cost


@query("fit_aftershock_forecast")
def test_aftershock_forecast_is_consistent_with_recent_14_day_counts(result, duck):
    forecast = result.to_pandas()
    recent = (
        duck.sql(load_shared_sql("county_scores"))
        .df()
        .merge(forecast, on="county_fips")
    )
    assert len(recent) == len(forecast) and forecast.probability.between(0, 1).all()
    assert 0.4 < forecast.expected_quakes.sum() / recent.quakes_14d.sum() < 2.5
    assert recent.expected_quakes.corr(recent.quakes_14d) > 0.7
