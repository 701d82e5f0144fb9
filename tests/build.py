"""Builders for small test inputs. All events, places and boundaries are synthetic."""

import io
import json
import struct
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorgrid.sources.inputs import SCHEMAS

NOW = datetime(2024, 1, 30, tzinfo=UTC)


def table(spark, schema, records):
    """Create a DataFrame from dicts. `schema` is an input table name or a DDL string."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


def rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    arrow_table = (df.selectExpr(*columns) if columns else df).toArrow()
    tuples = (tuple(row.values()) for row in arrow_table.to_pylist())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def frames_reading_source(dfs, source_df):
    """Return the DataFrames that read any input file of `source_df`."""
    source_files = set(source_df.inputFiles())
    return [df for df in dfs if source_files & set(df.inputFiles())]


def make_quake(quake_id, lon=1.0, lat=1.0, **other):
    event = {"quake_id": quake_id, "time_utc": NOW, "mag": 3.0, "lon": lon, "lat": lat}
    return {
        **event,
        "ingested_at": NOW,
        "updated_at": NOW,
        "source_name": "net",
        **other,
    }


def update(update_id, quake_id, received_at=NOW, batch_id=1, **other):
    metadata = {
        "update_id": update_id,
        "batch_id": batch_id,
        "received_at": received_at,
    }
    return {**make_quake(quake_id, **other), **metadata}


def make_feature(
    quake_id, mag=3.0, time=NOW, coordinates=(1.0, 1.0, 5.0), **properties
):
    millis = round(time.timestamp() * 1000) if isinstance(time, datetime) else time
    return {
        "type": "Feature",
        "id": quake_id,
        "properties": {"time": millis, "mag": mag, **properties},
        "geometry": {"type": "Point", "coordinates": coordinates},
    }


def make_poll(poll_id, features=(), fetched_at=NOW, **other):
    request = {
        "poll_id": poll_id,
        "source_name": "net",
        "start_time": NOW,
        "end_time": NOW,
    }
    body = json.dumps({"type": "FeatureCollection", "features": features})
    return {
        **request,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **other,
    }


def parse_ring(text):
    """Parse vertices from text such as '0 0, 4 0, 4 4, 0 0'."""
    return [tuple(map(float, vertex.split())) for vertex in text.split(",")]


def box(west, south, east, north):
    """Return a closed, counter-clockwise ring for the bounding box."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def geom(*polygons):
    return [
        [[{"x": x, "y": y} for x, y in ring] for ring in polygon]
        for polygon in polygons
    ]


def geom_to_tuples(outline):
    """Convert vertex structs back to (x, y) tuples; the inverse of `geom`."""
    return [
        [[(v["x"], v["y"]) for v in ring] for ring in polygon]
        for polygon in outline or ()
    ]


def make_county(fips, *polygons):
    attributes = {
        "county_fips": fips,
        "state_fips": fips[:2],
        "county_name": f"County {fips}",
    }
    return {**attributes, "geom": geom(*polygons)}


def make_zones_df(spark, outlines):
    """Create a zones DataFrame, using each outline's index as its `zone_id`."""
    return table(
        spark,
        "zones",
        ({"zone_id": n, "geom": geom(*o)} for n, o in enumerate(outlines)),
    )


def make_geojson_file(features, epsg=None):
    """Serialize (attributes, polygons) pairs as a GeoJSON FeatureCollection, in bytes."""

    def to_geometry(polygons):
        if polygons and len(polygons) == 1:
            return {"type": "Polygon", "coordinates": polygons[0]}
        return (
            None
            if polygons is None
            else {"type": "MultiPolygon", "coordinates": polygons}
        )

    document = {
        "type": "FeatureCollection",
        "crs": epsg and {"properties": {"name": f"urn:ogc:def:crs:EPSG::{epsg}"}},
        "features": [
            {"properties": a, "geometry": to_geometry(p)} for a, p in features
        ],
    }
    return json.dumps(document, ensure_ascii=False).encode()


def make_shapefile_parts(features, crs=None, encoding=None):
    """Build a shapefile's component files, keyed by extension. Holes precede all shells."""
    records, index = b"", b""
    for record_number, (_, polygons) in enumerate(features, start=1):
        content = struct.pack("<i", 0)
        if polygons:
            rings = [hole for p in polygons for hole in p[1:]] + [
                p[0][::-1] for p in polygons
            ]
            offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
            coords = [value for ring in rings for vertex in ring for value in vertex]
            fmt = f"<i32xii{len(offsets)}i{len(coords)}d"
            content = struct.pack(
                fmt, 5, len(rings), len(coords) // 2, *offsets, *coords
            )
        index += struct.pack(">ii", (100 + len(records)) // 2, len(content) // 2)
        records += struct.pack(">ii", record_number, len(content) // 2) + content

    def with_header(body):
        code_and_length = struct.pack(">i20xi", 9994, (100 + len(body)) // 2)
        return code_and_length + struct.pack("<ii64x", 1000, 5) + body

    names, width = list(features[0][0]), 24
    dbf = struct.pack(
        "<B3xIHH20x", 3, len(features), 33 + 32 * len(names), 1 + width * len(names)
    )
    dbf += (
        b"".join(struct.pack("<11sc4xB15x", n.encode(), b"C", width) for n in names)
        + b"\r"
    )
    for attributes, _ in features:
        texts = (
            "" if attributes[name] is None else str(attributes[name]) for name in names
        )
        dbf += b" " + b"".join(
            text.encode(encoding or "latin-1").ljust(width) for text in texts
        )
    parts = {"shp": with_header(records), "shx": with_header(index), "dbf": dbf}
    if crs:
        parts["prj"] = f'GEOGCS["{crs}",DATUM["D"]]'.encode()
    if encoding:
        parts["cpg"] = encoding.encode()
    return parts


def zip_files(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for extension, part in parts.items():
            archive.writestr(f"data/counties.{extension}", part)
    return buffer.getvalue()
