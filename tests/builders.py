"""Builders for small synthetic test rows, tables, files and geometries."""

import io
import struct
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from deedworks.fields import SOURCE_FIELDS
from deedworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}

HEADER = "|".join(SOURCE_FIELDS)

CODE_LISTS = {
    "sale_natures": [
        (1, "Vente"),
        (2, "Vente en l'état futur d'achèvement"),
        (4, "Vente terrain à bâtir"),
    ],
    "tax_articles": [
        ("a", "lower"),
        ("A", None),
        ("691bis", "plot"),
        ("257-7-1*2", "off-plan"),
    ],
    "land_uses": [("T", "arable"), ("S", None)],
    "special_land_uses": [("X", "special")],
    "unit_types": [(1, "house"), (2, "flat"), (3, "outbuilding"), (4, "business")],
    "property_types": [
        (code, f"type {code}")
        for code in "1 11 111 112 121 14 2 21 221 23 2313".split()
    ],
}

Ring = Sequence[tuple[float, float]]


def make_line(**fields) -> dict:
    """Build an open-data line for a basic sale, overriding the defaults with ``fields``."""
    defaults = {
        "file_name": "a.txt",
        "received_at": datetime(2024, 1, 1, tzinfo=UTC),
        "no_disposition": 1,
        "date_mutation": date(2020, 6, 1),
        "nature_mutation": "Vente",
        "valeur_fonciere": "1000,00",
        "code_departement": "22",
        "code_commune": "7",
        "section": "A",
        "no_plan": "1",
    }
    return defaults | fields


def deed_fields(number: str) -> dict:
    """Return the fields that identify a line's registry deed."""
    return {"code_service_ch": "OFFICE", "reference_document": number}


def make_sale(number: int, price: int | str | None = 1000, **fields) -> dict:
    """Build a line for registry deed ``number``. The parcel number defaults to the deed number."""
    sale_fields = {
        "no_plan": str(number),
        "valeur_fonciere": None if price is None else str(price),
    }
    return make_line(**deed_fields(str(number)) | sale_fields | fields)


def parcel_id(number: int) -> str:
    """Return the ID of a parcel in the default cadastral section of ``make_line``."""
    return f"220070000A{number:04d}"


def unit_fields(
    unit_type: int | None, area: int | None = 50, rooms: int | None = 2
) -> dict:
    """Return the fields that describe a building unit."""
    return {
        "code_type_local": unit_type,
        "surface_reelle_bati": area,
        "nombre_pieces_principales": rooms,
    }


def piece(land_use: str | None, area: int | None = 100) -> dict:
    """Return the land use and area fields of a subparcel."""
    return {"nature_culture": land_use, "surface_terrain": area}


def assign_line_numbers(lines: Iterable[dict]) -> list[dict]:
    """Assign sequential line numbers, preserving any that are already set."""
    return [{"no_ligne": number} | fields for number, fields in enumerate(lines, 1)]


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def staged(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Build a ``deed_lines`` staging DataFrame from ``lines``."""
    return make_dataframe(spark, "deed_lines", assign_line_numbers(lines))


def make_code_lists(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the two lookup tables required by a load."""
    return {
        name: make_dataframe(spark, name, CODE_LISTS[name])
        for name in ("sale_natures", "tax_articles")
    }


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables default to their ``CODE_LISTS`` rows or are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, CODE_LISTS.get(name, []))
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


class InputTables:
    """In-memory input tables for a single test."""

    def __init__(self, lines: Iterable[dict], **tables: Iterable[dict | tuple]):
        self._tables = {"deed_lines": assign_line_numbers(lines), **tables}

    def write(self, folder: Path) -> str:
        """Write the tables to ``folder`` using ``write_tables``."""
        return write_tables(folder, **self._tables)


def format_line(fields: dict) -> str:
    """Serialize ``fields`` as a pipe-delimited source file line."""

    def format_value(value: object) -> str:
        text = (
            f"{value:%d/%m/%Y}"
            if isinstance(value, date)
            else "" if value is None else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"' if "|" in text or '"' in text else text
        )

    return "|".join(format_value(fields.get(name)) for name in SOURCE_FIELDS)


def write_deliveries(folder: Path, **files: Iterable[dict | str]) -> str:
    """Write ``<name>.txt`` with a header for each keyword argument. String lines are written verbatim."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        formatted_lines = [
            HEADER,
            *(line if isinstance(line, str) else format_line(line) for line in lines),
        ]
        (folder / f"{name}.txt").write_text(
            "\n".join(formatted_lines) + "\n", encoding="utf-8"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_rectangle(x: float, y: float, width: float = 1, height: float = 1) -> Ring:
    """Build a rectangle as a closed counter-clockwise ring."""
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def wkb_point(x: float, y: float) -> bytes:
    """Encode a point as WKB."""
    return struct.pack("<BIdd", 1, 1, x, y)


def wkb_polygon(*rings: Ring) -> bytes:
    """Encode a polygon as WKB from its shell and holes."""
    packed_rings = (
        struct.pack(f"<I{2 * len(ring)}d", len(ring), *sum(ring, ())) for ring in rings
    )
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(packed_rings)


def wkb_multipolygon(*polygons: bytes) -> bytes:
    """Combine WKB polygons into a WKB multipolygon."""
    return struct.pack("<BII", 1, 6, len(polygons)) + b"".join(polygons)


def parse_multipolygon(wkb: bytes) -> list[list[Ring]]:
    """Parse a WKB multipolygon into a list of rings per polygon."""
    offset = 0

    def unpack_next(fmt: str) -> tuple:
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    polygons = [
        [
            [unpack_next("<dd") for _ in range(unpack_next("<I")[0])]
            for _ in range(unpack_next("<BII")[2])
        ]
        for _ in range(unpack_next("<BII")[2])
    ]
    assert offset == len(wkb)
    return polygons
