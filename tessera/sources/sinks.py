"""Text output of the jobs: one line per result, key and value separated by a tab.

Keys and values are JSON (through Spark's VARIANT type, which encodes any
scalar or nested value), so a reader splits each line at the first tab and
parses both halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def json_value(c: Column) -> Column:
    """JSON text of any value, scalars included."""
    return F.to_json(c.cast("variant"))


def key_value_line(key: Column, value: Column) -> Column:
    """``key`` as JSON, one tab, ``value`` as JSON."""
    return F.concat(json_value(key), F.lit("\t"), json_value(value))


def write_lines(lines: DataFrame, path: str, line_col: str = "line", mode: str = "error") -> None:
    """Write one text line per row of column ``line_col`` into folder ``path``."""
    lines.select(line_col).write.mode(mode).text(path)


def read_key_value_lines(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Columns key and value of the lines in folder ``path``, with these SQL types."""
    parsed = lambda part, kind: F.from_json(F.concat(F.lit("["), part, F.lit("]")), f"array<{kind}>")[0]
    halves = F.split("value", "\t", 2)
    return spark.read.text(path).select(parsed(halves[0], key).alias("key"), parsed(halves[1], value).alias("value"))


def write_key_value_lines(df: DataFrame, key: Column, value: Column, path: str,
                          mode: str = "error") -> None:
    """Write ``key<TAB>value`` JSON lines into folder ``path``."""
    write_lines(df.select(key_value_line(key, value).alias("line")), path, mode=mode)
