"""Export sales as GeoJSON in longitude/latitude, so mainland and overseas departments fit on one map."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.wkb import to_geojson_coordinates
from deedworks.operators.shards import Shards
from deedworks.sources.filesystem import escape_glob

_FEATURE_PROPERTIES = {
    "idmutinvar": "string",
    "coddep": "string",
    "datemut": "date",
    "valeurfonc": "decimal(18, 2)",
    "codtypbien": "string",
}


def write_features(sales: DataFrame, path: str, shards: Shards = Shards()) -> None:
    """Write sales with a non-null ``geompar`` as newline-delimited GeoJSON, partitioned by department.

    Sales already partitioned into the given ``shards`` are written without a shuffle.
    """
    properties_expr = f"to_json(struct({', '.join(_FEATURE_PROPERTIES)}), map('ignoreNullFields', 'false'))"
    feature_expr = f"""concat(
        '{{"type":"Feature","properties":', {properties_expr},
        ',"geometry":{{"type":"MultiPolygon","coordinates":', coordinates, '}}}}')"""
    # Shuffle before converting to GeoJSON, which is larger than WKB.
    sale_shapes = shards.gathered(
        sales.filter("geompar IS NOT NULL").select(
            *_FEATURE_PROPERTIES, "srid", "geompar"
        )
    )
    with_coordinates = sale_shapes.withColumn(
        "coordinates", to_geojson_coordinates("geompar", "srid")
    )
    with_coordinates.selectExpr(feature_expr, "coddep").write.partitionBy(
        "coddep"
    ).text(path)


def read_bounding_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported feature's properties and compute its bounding box (west, south, east, north)."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _FEATURE_PROPERTIES.items()
    )
    schema = f"properties struct<{fields}>, geometry struct<coordinates: array<array<array<array<double>>>>>"
    features = spark.read.schema(schema).json(
        escape_glob(path), recursiveFileLookup=True
    )
    longitudes, latitudes = (
        f"transform(flatten(flatten(geometry.coordinates)), vertex -> vertex[{axis}])"
        for axis in (0, 1)
    )
    return features.selectExpr(
        "properties.*",
        f"array_min({longitudes}) AS west",
        f"array_min({latitudes}) AS south",
        f"array_max({longitudes}) AS east",
        f"array_max({latitudes}) AS north",
    )
