"""Parse zipped or unzipped polygon shapefiles on the executors.

The layout follows the ESRI Shapefile Technical Description (1998) and the dBASE III file format.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.arrow_outlines import Polygon, to_outline_array
from tremorgrid.functions.assembly import nest_rings, ring_area
from tremorgrid.functions.crs import SRID_BY_PRJ_NAME
from tremorgrid.functions.outlines import OUTLINE_TYPE
from tremorgrid.sources.files import has_ending

_REQUIRED_EXTENSIONS = ("shp", "shx", "dbf")
_COMPONENT_EXTENSIONS = (*_REQUIRED_EXTENSIONS, "prj", "cpg")

_FILE_CODE = 9994
_HEADER_BYTES = 100
_NULL_SHAPE_TYPE = 0
# Polygon, PolygonZ and PolygonM. Only x and y are read.
_POLYGON_SHAPE_TYPES = (5, 15, 25)

# Exceptions raised when parsing or unzipping corrupt input.
_PARSE_ERRORS = (ValueError, LookupError, OverflowError, struct.error)
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)

_SCHEMA = f"""file_path string, error string, crs_name string, srid int, crs_known boolean,
    columns array<string>, feature_no int, attributes map<string,string>, geom {OUTLINE_TYPE}"""
_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "error": pa.string(),
        "crs_name": pa.string(),
        "srid": pa.int32(),
        "crs_known": pa.bool_(),
        "columns": pa.list_(pa.string()),
        "feature_no": pa.int32(),
        "attributes": pa.map_(pa.string(), pa.string()),
    }
)


def parse_shapefile_features(files_df: DataFrame) -> DataFrame:
    """Parse .zip and .shp datasets in `files_df`. See `parse_boundary_features` for the schema."""
    zipped_df = files_df.where(has_ending("zip")).selectExpr(
        "file_path", "map('zip', content) AS parts"
    )
    unzipped_df = (
        files_df.where(has_ending(*_COMPONENT_EXTENSIONS))
        .groupBy(
            F.expr("concat(left(file_path, length(file_path) - 3), 'shp') AS dataset")
        )
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(right(file_path, 3), content)))"
            )
        )
        .toDF("file_path", "parts")
        .where("map_contains_key(parts, 'shp')")
    )
    return zipped_df.unionByName(unzipped_df).mapInArrow(_decode_batches, _SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for dataset in batch.to_pylist():
            try:
                features = _decode_dataset(dict(dataset["parts"]))
            except _PARSE_ERRORS + _ZIP_ERRORS as error:
                features = [{"error": str(error) or type(error).__name__}]
            rows += [
                {"file_path": dataset["file_path"], **feature} for feature in features
            ]
        outlines = to_outline_array([row.get("geom") for row in rows])
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA).append_column(
            "geom", outlines
        )


def _decode_dataset(components: Mapping[str, bytes]) -> list[dict]:
    if "zip" in components:
        components = _unzip(components["zip"])
    for extension in _REQUIRED_EXTENSIONS:
        if extension not in components:
            raise ValueError(f"the .{extension} file is missing")
    shapes = _read_shapes(components["shp"], components["shx"])
    columns, records = _read_dbf_records(
        components["dbf"], _parse_cpg_encoding(components.get("cpg", b""))
    )
    if len(records) != len(shapes):
        raise ValueError(f"{len(shapes)} shapes but {len(records)} attribute records")

    projection = components.get("prj", b"").decode("latin-1").strip()
    crs_name = next(iter(re.findall(r'"([^"]*)"', projection)), None)
    srid = SRID_BY_PRJ_NAME.get(crs_name)
    metadata = {
        "crs_name": crs_name,
        "srid": srid,
        "crs_known": srid is not None or not projection,
        "columns": columns,
    }
    features = [
        {**metadata, "feature_no": i, "attributes": record, "geom": shape}
        for i, (record, shape) in enumerate(zip(records, shapes, strict=True))
        if record is not None
    ]
    return features or [metadata]


def _unzip(content: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = {
            n.lower(): n for n in archive.namelist() if not n.startswith("__MACOSX/")
        }
        stems = [name.removesuffix("shp") for name in names if name.endswith(".shp")]
        if len(stems) != 1:
            raise ValueError(f"the archive holds {len(stems)} shapefiles")
        extensions = [
            extension
            for extension in _COMPONENT_EXTENSIONS
            if stems[0] + extension in names
        ]
        return {
            extension: archive.read(names[stems[0] + extension])
            for extension in extensions
        }


def _read_shapes(shp: bytes, shx: bytes) -> list[list[Polygon] | None]:
    for extension, content in (("shp", shp), ("shx", shx)):
        file_code, num_words = struct.unpack_from(">i20xi", content)
        if file_code != _FILE_CODE or len(content) < 2 * num_words:
            raise ValueError(f"the .{extension} file is cut off or not a shapefile")
    index = struct.iter_unpack(">ii", shx[_HEADER_BYTES:])
    return [
        _read_shape(shp[2 * offset + 8 : 2 * (offset + num_words) + 8])
        for offset, num_words in index
    ]


def _read_shape(record: bytes) -> list[Polygon] | None:
    (shape_type,) = struct.unpack_from("<i", record)
    if shape_type == _NULL_SHAPE_TYPE:
        return None
    if shape_type not in _POLYGON_SHAPE_TYPES:
        raise ValueError(f"shape type {shape_type} is not a polygon")
    ring_count, point_count = struct.unpack_from("<II", record, 36)
    ring_offsets = np.frombuffer(record, "<i4", ring_count, 44)
    points = np.frombuffer(record, "<f8", 2 * point_count, 44 + 4 * ring_count).reshape(
        -1, 2
    )
    shells, holes = [], []
    for ring in filter(len, np.split(points, ring_offsets[1:])):
        (shells if ring_area(ring) < 0 else holes).append(ring)
    return nest_rings(shells, holes)


def _read_dbf_records(dbf: bytes, encoding: str) -> tuple[list[str], list[dict | None]]:
    """Return the column names and each record's values as strings. Deleted records are None."""
    record_count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + record_count * record_size:
        raise ValueError("the .dbf file is cut off")
    fields, field_offset = {}, 1
    for offset in range(32, header_size - 1, 32):
        if dbf[offset] == ord("\r"):
            break
        name, field_type, width = struct.unpack_from("<11sc4xB", dbf, offset)
        fields[name.split(b"\0")[0].decode(encoding)] = (
            field_type,
            slice(field_offset, field_offset + width),
        )
        field_offset += width

    def decode_value(field_type: bytes, raw: bytes) -> str | None:
        return (
            raw.decode(encoding).strip(" \0" if field_type == b"C" else " \0*") or None
        )

    record_offsets = range(
        header_size, header_size + record_count * record_size, record_size
    )
    rows = (dbf[offset : offset + record_size] for offset in record_offsets)
    return list(fields), [
        (
            None
            if row.startswith(b"*")
            else {
                name: decode_value(field_type, row[span])
                for name, (field_type, span) in fields.items()
            }
        )
        for row in rows
    ]


def _parse_cpg_encoding(cpg: bytes) -> str:
    """Return the codec for a .cpg file, which may hold a bare code page such as 1252 or 88591."""
    name = cpg.decode("ascii").strip().removeprefix("ANSI ") or "88591"
    if name.startswith("8859"):
        return f"iso8859-{name[4:].lstrip('-')}"
    return f"cp{name}" if name.isdigit() else name
