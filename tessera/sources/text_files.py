"""Reading matrix and edge-list text files into the line tables the jobs take.

Both readers return the same columns as the ``matrix_lines`` and
``link_lines`` tables, so every operator runs on raw files too. Line numbers
need a file's lines in order; ``numbered=True`` reads each file as one value
(one task per file) and numbers its lines exactly, while the default reads
lines splittably and leaves ``line_no`` null (the results do not depend on it;
only error messages name it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines end at \\n or \\r\\n, as text files are read line by line.
_LINE_BREAK = "\\r?\\n"


def read_text_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Text files as file, line_no, line (``file`` is the file name).

    Columns that folders named ``column=value`` below ``path`` give come first.
    """
    if numbered:
        whole = spark.read.text(path, wholetext=True)
        folders = [c for c in whole.columns if c != "value"]
        lines = F.split(F.regexp_replace("value", "\\r?\\n\\z", ""), _LINE_BREAK, -1)
        exploded = whole.select(*folders, F.col("_metadata.file_name").alias("file"),
                                F.posexplode(lines).alias("pos", "line"))
        return exploded.select(*folders, "file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    raw = spark.read.text(path)
    return raw.select(*[c for c in raw.columns if c != "value"], F.col("_metadata.file_name").alias("file"),
                      F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_matrix_text(spark: SparkSession, path: str, matrix_id_pattern: str | None = None,
                     numbered: bool = False) -> DataFrame:
    """Matrix block files as matrix_id, block_file, line_no, line.

    ``matrix_id_pattern`` is a regular expression whose first group, applied
    to the file name, gives the matrix id. Without it the id comes from folders named
    ``matrix_id=<id>``, and where there are none, all files form matrix 0.
    """
    lines = read_text_lines(spark, path, numbered)
    if matrix_id_pattern:
        matrix_id = F.regexp_extract("file", matrix_id_pattern, 1)
    else:
        matrix_id = F.col("matrix_id") if "matrix_id" in lines.columns else F.lit(0)
    return lines.select(matrix_id.cast("bigint").alias("matrix_id"), F.col("file").alias("block_file"),
                        "line_no", "line")


def read_edge_list_text(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Edge-list files as crawl_file, line_no, line."""
    lines = read_text_lines(spark, path, numbered)
    return lines.select(F.col("file").alias("crawl_file"), "line_no", "line")
