"""End-to-end batch jobs: read the input with its schema, compute, write text lines.

Every job writes one line per result into a new output folder, a JSON key, a
tab and a JSON value, and returns the result DataFrame. A job whose input is
malformed fails before anything is committed to the output folder.

Run from the command line, for example::

    python -m tessera.plans.jobs top-keywords --movies movies.parquet \\
        --stop-words stop_words.parquet --out out/keywords
    python -m tessera.plans.jobs knn --specimens specimens.parquet --out out/knn
    python -m tessera.plans.jobs frobenius --matrix-lines matrix_lines.parquet --out out/norm
    python -m tessera.plans.jobs reverse-graph --link-lines link_lines.parquet --out out/rev

``--csv`` and ``--text`` start a job from folders of CSV or text files instead of tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import graph as gr
from tessera.operators import keywords as kw
from tessera.operators import matrix as mx
from tessera.operators import neighbours as nb
from tessera.session import build_session
from tessera.sources import sinks
from tessera.sources.csv_files import MISSING_VALUES, read_catalogue_csv, read_specimen_csv
from tessera.sources.tables import (LINK_LINES_SCHEMA, MATRIX_LINES_SCHEMA, MOVIES_SCHEMA,
                                    SPECIMENS_SCHEMA, STOP_WORDS_SCHEMA)
from tessera.sources.text_files import read_edge_list_text, read_matrix_text


def top_keywords_job(spark: SparkSession, movies_path: str, stop_words_path: str, out: str,
                     n: int = kw.TOP_WORDS, movies_csv: bool = False) -> DataFrame:
    """The keyword job: per genre, the ``n`` most frequent cleaned title words.

    Writes ``"genre"<TAB>[["word", n], ...]`` lines and returns the ranking
    (genre, rank, word, n). With ``movies_csv`` the input is a folder of CSV files whose
    headers name a title and a genres column, among any others.
    """
    named = StructType([field for field in MOVIES_SCHEMA if field.name in ("title", "genres")])
    movies = (read_catalogue_csv(spark, movies_path, named) if movies_csv
              else spark.read.schema(MOVIES_SCHEMA).parquet(movies_path))
    stop = kw.load_stop_words(spark.read.schema(STOP_WORDS_SCHEMA).parquet(stop_words_path))
    ranked = kw.top_keywords(kw.keyword_counts(movies, stop), n)
    sinks.write_lines(kw.keyword_result_lines(kw.top_keywords_lists(ranked)), out)
    written = sinks.read_key_value_lines(spark, out, "string", "array<array<string>>")
    return (written.select(F.col("key").alias("genre"), F.posexplode("value").alias("pos", "pair"))
            .select("genre", (F.col("pos") + 1).alias("rank"), F.col("pair")[0].alias("word"),
                    F.col("pair")[1].cast("bigint").alias("n")))


def knn_job(spark: SparkSession, specimens_path: str, out: str, k: int = nb.DEFAULT_K,
            by_lot: bool = False, csv: bool = False) -> DataFrame:
    """The nearest-neighbour job: ``specimen_id<TAB>"species"`` per unlabelled specimen.

    With ``csv`` the input is a folder of specimen CSV files, one per lot, in which the usual
    spellings of a missing value mark a specimen without a species.
    """
    specimens = (read_specimen_csv(spark, specimens_path, MISSING_VALUES) if csv
                 else spark.read.schema(SPECIMENS_SCHEMA).parquet(specimens_path))
    predictions = nb.classify(specimens, k, ["lot"] if by_lot else ())
    sinks.write_key_value_lines(predictions, F.col(nb.ID), F.col("species"), out)
    written = sinks.read_key_value_lines(spark, out, "bigint", "string")
    return written.toDF(nb.ID, "species")


def frobenius_job(spark: SparkSession, matrix_lines_path: str, out: str, text: bool = False) -> DataFrame:
    """The matrix-norm job: ``matrix_id<TAB>norm`` per matrix with at least one cell.

    With ``text`` the input is a folder of matrix text files, below ``matrix_id=<id>`` folders
    if there are several matrices.
    """
    lines = (read_matrix_text(spark, matrix_lines_path) if text
             else spark.read.schema(MATRIX_LINES_SCHEMA).parquet(matrix_lines_path))
    norms = mx.frobenius_norm(lines)
    sinks.write_key_value_lines(norms, F.col("matrix_id"), F.col("frobenius_norm"), out)
    return sinks.read_key_value_lines(spark, out, "bigint", "double").toDF("matrix_id", "frobenius_norm")


def reverse_graph_job(spark: SparkSession, link_lines_path: str, out: str, text: bool = False) -> DataFrame:
    """The reversal job: ``TO<TAB>FROM`` for every link line, in one pass with no shuffle.

    With ``text`` the input is a folder of edge-list text files.
    """
    lines = (read_edge_list_text(spark, link_lines_path) if text
             else spark.read.schema(LINK_LINES_SCHEMA).parquet(link_lines_path))
    reversed_links = gr.reverse_edges(gr.links(lines))
    sinks.write_key_value_lines(reversed_links, F.col("src"), F.col("dst"), out)
    return spark.read.text(out).select(
        F.split("value", "\t")[0].cast("bigint").alias("src"),
        F.split("value", "\t")[1].cast("bigint").alias("dst"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.plans.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("top-keywords")
    p.add_argument("--movies", required=True)
    p.add_argument("--stop-words", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--max-words", type=int, default=kw.TOP_WORDS)
    p.add_argument("--csv", action="store_true", help="--movies is a folder of CSV exports")
    p = sub.add_parser("knn")
    p.add_argument("--specimens", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--k-nearest", type=int, default=nb.DEFAULT_K)
    p.add_argument("--by-lot", action="store_true", help="scale and search each lot on its own")
    p.add_argument("--csv", action="store_true", help="--specimens is a folder of CSV files per lot")
    p = sub.add_parser("frobenius")
    p.add_argument("--matrix-lines", required=True)
    p.add_argument("--text", action="store_true", help="--matrix-lines is a folder of text files")
    p.add_argument("--out", required=True)
    p = sub.add_parser("reverse-graph")
    p.add_argument("--link-lines", required=True)
    p.add_argument("--text", action="store_true", help="--link-lines is a folder of text files")
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"tessera-{args.job}")
    if args.job == "top-keywords":
        top_keywords_job(spark, args.movies, args.stop_words, args.out, args.max_words, args.csv)
    elif args.job == "knn":
        knn_job(spark, args.specimens, args.out, args.k_nearest, args.by_lot, args.csv)
    elif args.job == "frobenius":
        frobenius_job(spark, args.matrix_lines, args.out, args.text)
    else:
        reverse_graph_job(spark, args.link_lines, args.out, args.text)


if __name__ == "__main__":
    main()
