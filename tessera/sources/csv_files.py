"""Header CSV exports of the catalogue and the specimen measurements.

Writing quotes a field holding a comma, double quote, carriage return or line
break, doubling inner quotes; a null is an empty unquoted field and an empty
string is ``""``. White space is never trimmed. Reading finds columns by the names in each
file's own header, applies explicit types and stops on the first malformed record; for
exports without known types, ``infer_csv_types`` finds them. Multi-line records need
``multiLine`` parsing, which reads each file in one task, so exports are
written as many files.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, StructType

from tessera.functions.numbers import INTEGER_FIELD, is_decimal_field
from tessera.sources.tables import MOVIES_SCHEMA

# Header names of the specimen export, in column order.
SPECIMEN_CSV_COLUMNS = ["Id", "SepalLengthCm", "SepalWidthCm", "PetalLengthCm", "PetalWidthCm",
                        "Species"]
SPECIMEN_TABLE_COLUMNS = ["specimen_id", "sepal_length_cm", "sepal_width_cm", "petal_length_cm",
                          "petal_width_cm", "species"]

SPECIMEN_CSV_SCHEMA = StructType([
    StructField("Id", LongType()),
    StructField("SepalLengthCm", DoubleType()),
    StructField("SepalWidthCm", DoubleType()),
    StructField("PetalLengthCm", DoubleType()),
    StructField("PetalWidthCm", DoubleType()),
    StructField("Species", StringType()),
])

# Spellings of a missing species in exports of other programs.
MISSING_VALUES = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "columnPruning": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _checked(records: DataFrame) -> DataFrame:
    """The records with a filter that reads every column, so that no malformed one is skipped."""
    return records.where(F.xxhash64(*records.columns) >= F.lit(-2**63))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path``, by the column names in their first lines.

    Tasks read the lines; only distinct headers and file names reach the caller. Files without
    any line have no header and are left out.
    """
    lines = spark.read.text(path).select(
        F.regexp_replace("value", "^\ufeff|\r$", "").alias("header"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").groupBy("file").agg(F.first("header").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    # File names come escaped as in a web address.
    return {tuple(next(csv.reader([row.header]), ())): [*map(unquote, row.files)] for row in found}


def _records(spark: SparkSession, path: str, names: Sequence[str], files: str | list[str],
             kinds: dict[int, DataType], folders: Sequence[str], options: dict[str, str]) -> DataFrame:
    """Files with the header ``names``; columns are _0, _1 and so on, text where ``kinds`` gives no type."""
    schema = StructType([StructField(f"_{i}", kinds.get(i, StringType())) for i in range(len(names))]
                        + [StructField(name, StringType()) for name in folders])
    # The parser takes fields equal to nullValue for null too, so it is a text that no file can know.
    options = {**_READ_OPTIONS, "nullValue": uuid.uuid4().hex, "basePath": path, **options}
    return _checked(spark.read.schema(schema).options(**options).csv(files))


def read_csv_columns(spark: SparkSession, path: str, columns: StructType, folders: Sequence[str] = (),
                     **options: str) -> DataFrame:
    """The named columns of all CSV files below ``path``, in whatever order each file has them.

    Files with the same header are read together; other columns may hold anything. A file
    without one of the columns raises ValueError. ``folders`` are text columns that come from
    folders named ``column=value``. An unquoted empty field is null and ``""`` is the empty
    string, unless ``options`` say otherwise.
    """
    wanted, parts = [field.name for field in columns], []
    headers = csv_headers(spark, path)
    for names, files in headers.items():
        if missing := [name for name in wanted if name not in names]:
            raise ValueError(f"no column {', '.join(missing)} in {files[0]}")
        places = [names.index(name) for name in wanted]
        kinds = {place: field.dataType for place, field in zip(places, columns)}
        records = _records(spark, path, names, path if len(headers) == 1 else files, kinds, folders, options)
        parts.append(records.select(*(F.col(f"_{place}").alias(name) for place, name in zip(places, wanted)), *folders))
    if not parts:
        return spark.createDataFrame([], StructType([*columns, *(StructField(name, StringType()) for name in folders)]))
    return reduce(DataFrame.union, parts)


def infer_csv_types(spark: SparkSession, path: str, folders: Sequence[str] = (),
                    missing: Sequence[str] = ()) -> DataFrame:
    """The columns of the CSV files below ``path``: ``folders``, column_name, type, records, missing.

    Files in different ``folders`` are judged apart. A field is missing if it is empty or one of
    ``missing``. A type is the first of BIGINT, DOUBLE and STRING that fits all other fields of
    the column, and null if there are none. Columns without records have no row.
    """
    fields = []
    headers = csv_headers(spark, path)
    for names, files in headers.items():
        records = _records(spark, path, names, path if len(headers) == 1 else files, {}, folders, {})
        pairs = [F.struct(F.lit(name).alias("name"), F.col(f"_{i}").alias("value")) for i, name in enumerate(names)]
        fields.append(records.select(*folders, F.explode(F.array(*pairs)).alias("field")))
    if not fields:
        return spark.createDataFrame([], StructType(
            [StructField(name, StringType()) for name in [*folders, "column_name", "type"]]
            + [StructField(name, LongType()) for name in ("records", "missing")]))
    value, absent = F.col("field.value"), F.col("field.value").isNull() | F.col("field.value").isin(["", *missing])
    whole = value.rlike(f"\\A{INTEGER_FIELD}\\z") & value.try_cast("bigint").isNotNull()
    kind = (F.when(F.bool_and(F.when(~absent, whole)), "BIGINT").when(F.bool_and(F.when(~absent, is_decimal_field(value))), "DOUBLE")
            .when(F.count(F.when(~absent, 1)) > 0, "STRING"))
    return reduce(DataFrame.union, fields).groupBy(*folders, F.col("field.name").alias("column_name")).agg(
        kind.alias("type"), F.count(F.lit(1)).alias("records"), F.count(F.when(absent, 1)).alias("missing"))


def write_csv(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write all columns as header CSV files into folder ``path``, beside files that are there."""
    rows.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_catalogue_csv(movies: DataFrame, path: str, mode: str = "error") -> None:
    """Write movie_id, title, genres as header CSV files into folder ``path``."""
    write_csv(movies.select("movie_id", "title", "genres"), path, mode)


def read_catalogue_csv(spark: SparkSession, path: str, columns: StructType = MOVIES_SCHEMA) -> DataFrame:
    """Read a folder of catalogue CSV files: ``columns``, found by name."""
    return read_csv_columns(spark, path, columns)


def write_specimens_csv_by_lot(specimens: DataFrame, path: str, mode: str = "error") -> None:
    """Write one header CSV file per lot, below ``path/lot=<lot>/``.

    Doubles are written in Java's shortest round-trip form; a null species is
    an empty field.
    """
    renamed = specimens.select(*[F.col(t).alias(c) for t, c in
                                 zip(SPECIMEN_TABLE_COLUMNS, SPECIMEN_CSV_COLUMNS)], "lot")
    (renamed.repartition("lot").write.mode(mode).partitionBy("lot")
            .options(**_WRITE_OPTIONS).csv(path))


def read_specimen_csv(spark: SparkSession, path: str, missing: Sequence[str] = ()) -> DataFrame:
    """Read specimen CSV files laid out per lot; the lot comes from each file's folder.

    Returns specimen_id, lot, the four measurements and species (null where
    the field was empty or one of ``missing``). A non-numeric measurement or a wrong field count
    fails the read.
    """
    raw = read_csv_columns(spark, path, SPECIMEN_CSV_SCHEMA, ["lot"], multiLine="false", nullValue="")
    if missing:
        raw = raw.withColumn("Species", F.when(~F.col("Species").isin(list(missing)), F.col("Species")))
    return raw.select(*[F.col(c).alias(t) for c, t in
                        zip(SPECIMEN_CSV_COLUMNS[:1], SPECIMEN_TABLE_COLUMNS[:1])], "lot",
                      *[F.col(c).alias(t) for c, t in
                        zip(SPECIMEN_CSV_COLUMNS[1:], SPECIMEN_TABLE_COLUMNS[1:])])
