import math
import random

import pytest

from tests.build import (
    box,
    make_geojson_file,
    geom_to_tuples,
    parse_ring,
    rows,
    make_shapefile_parts,
    table,
    zip_files,
)
from tremorgrid.operators.quality import ConstraintError
from tremorgrid.plans import boundaries
from tremorgrid.sources.warehouse import CENTROID_VIEW

ISLAND_IN_LAKE = [
    [box(0, 0, 10, 10), box(1, 1, 9, 9)],
    [box(2, 2, 8, 8), box(4, 4, 5, 5)],
]
SQUARE = [[box(0, 0, 1, 1)]]


def county_attributes(state, county, name="A"):
    return {"STATEFP": state, "COUNTYFP": county, "NAME": name}


def unzipped_files(stem, parts):
    return {f"{stem}.{extension}": content for extension, content in parts.items()}


@pytest.fixture
def folder(tmp_path_factory):
    def write_files(files):
        root = tmp_path_factory.mktemp("county files")
        for name, content in files.items():
            (root / name).parent.mkdir(exist_ok=True)
            (root / name).write_bytes(content)
        return str(root)

    return write_files


def make_boundary_files_df(spark, files):
    records = (
        {"file_path": name, "content": content} for name, content in files.items()
    )
    return table(spark, "boundary_files", records)


def test_all_formats_yield_same_geometry_and_corrupt_files_are_reported(
    warehouse, folder
):
    features = [
        (county_attributes("06", "037", "Doña"), ISLAND_IN_LAKE),
        (county_attributes("06", "038", None), None),
    ]
    parts = make_shapefile_parts(features)
    # The truncated files are synthetic test data.
    files = {
        "a.geojson": b"\xef\xbb\xbf" + make_geojson_file(features),
        "deep/b.zip": zip_files(make_shapefile_parts(features, encoding="UTF-8")),
        **unzipped_files("c", parts),
        "cut.geojson": make_geojson_file(features)[:-1],
        "cut.zip": zip_files(parts)[:-30],
        **unzipped_files("cut", {**parts, "shp": parts["shp"][:-1]}),
        **unzipped_files("lone", {"shp": parts["shp"]}),
        "notes.txt": b"ignored",
    }

    scanned_df = boundaries.scan_boundaries(warehouse, folder(files))

    actual = rows(scanned_df, "file_path", "feature_no", "attributes.NAME", "geom")
    assert [(*row[:3], geom_to_tuples(row[3])) for row in actual] == [
        row
        for path in ("a.geojson", "c.shp", "deep/b.zip")
        for row in (
            (path, 0, "Doña", to_source_winding(path, ISLAND_IN_LAKE)),
            (path, 1, None, []),
        )
    ]
    assert rows(
        boundaries.get_unreadable_boundary_files_table(warehouse).read(), "file_path"
    ) == [
        ("cut.geojson",),
        ("cut.shp",),
        ("cut.zip",),
        ("lone.shp",),
    ]


def to_source_winding(path, polygons):
    """Return polygons in the source format's winding order; shapefiles store exterior rings clockwise."""
    return (
        polygons
        if path.endswith("geojson")
        else [[p[0][::-1], *p[1:]] for p in polygons]
    )


def test_audit_reports_first_error_per_dataset(spark):
    def make_dataset(*attributes, epsg=None):
        return make_geojson_file([(values, SQUARE) for values in attributes], epsg)

    aliases = {
        "statefp10": "x",
        "StateFP20": 6.0,
        "countyfp10": "7",
        "NAMELSAD": "B",
        "name": None,
    }
    files = {
        "ok.geojson": make_dataset(aliases),
        "ok.zip": zip_files(
            make_shapefile_parts(
                [(county_attributes("6.0", 37), SQUARE)], "GCS_North_American_1983"
            )
        ),
        "unreadable.geojson": b"\xff{}",
        "unknown_crs.geojson": make_dataset({}, epsg=2263),
        "unknown_crs.zip": zip_files(
            make_shapefile_parts([(county_attributes(6, 37), SQUARE)], "Local_Grid")
        ),
        "missing_attribute.geojson": make_dataset({"STATEFP": 123, "NAME": "A"}),
        "missing_attribute.empty.geojson": make_dataset(),
        "bad_code.long.geojson": make_dataset(
            county_attributes(123, 1), county_attributes(123, 1)
        ),
        "bad_code.null.geojson": make_dataset(county_attributes(6, 1), {"STATEFP": 6}),
        "bad_code.fraction.geojson": make_dataset(county_attributes(6, 1.5)),
        "duplicate_key.geojson": make_dataset(
            county_attributes("06", "001"), county_attributes(6.0, 1)
        ),
    }

    audit = {
        row[0]: row[1:]
        for row in rows(boundaries.audit_datasets(make_boundary_files_df(spark, files)))
    }

    assert {path: row[0] for path, row in audit.items()} == {
        p: p.split(".")[0] for p in files
    }
    assert audit["ok.geojson"] == ("ok", 1, "StateFP20", "countyfp10", "name")
    assert audit["unreadable.geojson"] == ("unreadable", None, None, None, None)
    assert audit["missing_attribute.empty.geojson"][1] == 0


def test_audit_classifies_randomly_corrupted_files_without_raising(spark):
    features = [
        (county_attributes("06", "037", "Doña"), ISLAND_IN_LAKE),
        (county_attributes("06", "038"), None),
    ]
    parts = make_shapefile_parts(features, "GCS_WGS_1984", "UTF-8")
    rng = random.Random(1)

    # Simulate corruption by overwriting up to three random bytes.
    def corrupt(content):
        content = bytearray(content)
        for _ in range(rng.randint(0, 3)):
            content[rng.randrange(len(content))] = rng.choice(
                [0, 12, 14, 127, 128, 255]
            )
        return bytes(content)

    files = {}
    for i in range(2000):
        files[f"{i}.zip"] = corrupt(zip_files(parts))
        files[f"{i}.geojson"] = corrupt(make_geojson_file(features))
        files |= unzipped_files(
            i, {extension: corrupt(content) for extension, content in parts.items()}
        )

    verdicts = rows(
        boundaries.audit_datasets(make_boundary_files_df(spark, files)), "verdict"
    )
    assert len(verdicts) == 6000 and {("ok",), ("unreadable",)} <= set(verdicts)


def test_load_builds_keys_reprojects_cleans_and_reports_invalid_geometry(
    spark, warehouse, folder
):
    two_degrees = math.radians(2) * 6378137
    mercator = [[box(0, -1000, two_degrees, 1000)]]
    files = {
        "a.geojson": make_geojson_file(
            [
                (
                    county_attributes(6.0, "37", " Spiked "),
                    [[parse_ring("0 0, 4 0, 9 9, 4 0, 4 4, 0 4")]],
                ),
                (county_attributes(6, 38, " "), [[parse_ring("0 0, 4 4, 4 0, 0 4")]]),
            ]
        ),
        "b.geojson": make_geojson_file(
            [(county_attributes("07", "001"), mercator)], epsg=3857
        ),
    }

    boundaries.load_counties(warehouse, folder(files), rebuild_invalid=True)

    assert rows(spark.table(CENTROID_VIEW)) == [
        ("06037", "Spiked", "06", 2, 2),
        ("06038", None, "06", 2, pytest.approx(2)),
        ("07001", "A", "07", pytest.approx(0, abs=1e-9), pytest.approx(1)),
    ]
    assert rows(boundaries.get_invalid_county_outlines_table(warehouse).read()) == [
        ("06038", 1, 0, 0)
    ]


def test_failed_load_leaves_existing_table_unchanged(warehouse, folder):
    initial_dir = folder(
        unzipped_files("one", make_shapefile_parts([(county_attributes(1, 1), SQUARE)]))
        | {"other.zip": b"x"}
    )
    boundaries.load_counties(warehouse, f"{initial_dir}/one.shp")
    valid_file = make_geojson_file([(county_attributes(2, 2), SQUARE)])
    bad_coordinate_file = make_geojson_file(
        [(county_attributes(2, 2), [[box(0, 0, "east", 1)]])]
    )
    missing_columns_file = make_geojson_file([({"STATEFP": 2, "TITLE": "A"}, SQUARE)])

    with pytest.raises(FileNotFoundError):
        boundaries.load_counties(warehouse, f"{initial_dir}/absent.zip")
    with pytest.raises(boundaries.BoundaryError, match="Found columns: STATEFP, TITLE"):
        boundaries.load_counties(warehouse, folder({"a.geojson": missing_columns_file}))
    with pytest.raises(boundaries.BoundaryError, match="the file is empty"):
        boundaries.load_counties(
            warehouse, folder({"a.geojson": valid_file, "deep/b.zip": b""})
        )
    with pytest.raises(
        boundaries.BoundaryError, match="02002: a coordinate is not a number"
    ):
        boundaries.load_counties(warehouse, folder({"a.geojson": bad_coordinate_file}))
    with pytest.raises(boundaries.BoundaryError, match="No county"):
        boundaries.load_counties(warehouse, folder({"notes.txt": b"x"}))
    with pytest.raises(ConstraintError, match=r"unique\(county_fips\)"):
        boundaries.load_counties(
            warehouse, folder({"a.geojson": valid_file, "b.geojson": valid_file})
        )

    assert rows(warehouse.counties.read(), "county_fips") == [("01001",)]
