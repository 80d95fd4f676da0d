"""Schemas of the input tables and a reader that applies them.

Every reader passes an explicit schema, so no job depends on inference and a
file with a different layout fails at read time instead of producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

MOVIES_SCHEMA = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
])

STOP_WORDS_SCHEMA = StructType([
    StructField("lang", StringType()),
    StructField("word", StringType()),
])

SPECIMENS_SCHEMA = StructType([
    StructField("specimen_id", LongType()),
    StructField("lot", StringType()),
    StructField("sepal_length_cm", DoubleType()),
    StructField("sepal_width_cm", DoubleType()),
    StructField("petal_length_cm", DoubleType()),
    StructField("petal_width_cm", DoubleType()),
    StructField("species", StringType()),
])

# Specimens measured in the field: no lot and no species.
FIELD_SPECIMENS_SCHEMA = StructType([f for f in SPECIMENS_SCHEMA if f.name not in ("lot", "species")])

MATRIX_LINES_SCHEMA = StructType([
    StructField("matrix_id", LongType()),
    StructField("block_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

LINK_LINES_SCHEMA = StructType([
    StructField("crawl_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "specimens": SPECIMENS_SCHEMA,
    "field_specimens": FIELD_SPECIMENS_SCHEMA,
    "matrix_lines": MATRIX_LINES_SCHEMA,
    "link_lines": LINK_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
