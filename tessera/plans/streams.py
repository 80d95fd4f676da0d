"""The streaming jobs run over a folder of tables until all input is processed.

Each function starts its stream in a new work folder below the shared
checkpoint folder (``spark.checkpoint.dir``), waits until every available
input file has been processed, and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import keywords as kw
from tessera.session import fresh_work_dir
from tessera.sources.tables import read_table
from tessera.streaming import growing_labels, jobs


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming the single file of table ``name``.

    File streams take a folder or a glob; a glob of one name streams that file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-keyword-counts")
    stop = kw.load_stop_words(read_table(spark, tables_dir, "stop_words"))
    _await(jobs.start_keyword_counts(spark, table_glob(tables_dir, "movies"), stop, work))
    return jobs.keyword_counts_result(spark, work)


def stream_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-top-keywords")
    stop = kw.load_stop_words(read_table(spark, tables_dir, "stop_words"))
    _await(jobs.start_keyword_counts(spark, table_glob(tables_dir, "movies"), stop, work,
                                     top_n=kw.TOP_WORDS))
    return jobs.top_keywords_result(spark, work)


def stream_frobenius_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-frobenius-norm")
    _await(jobs.start_frobenius_norm(spark, table_glob(tables_dir, "matrix_lines"), work))
    return jobs.frobenius_norm_result(spark, work)


def stream_reverse_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-reverse-links")
    _await(jobs.start_reverse_links(spark, table_glob(tables_dir, "link_lines"), work))
    return jobs.reverse_links_result(spark, work)


def stream_knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-knn-classify")
    train = read_table(spark, tables_dir, "specimens")
    _await(jobs.start_knn_classify(spark, table_glob(tables_dir, "specimens"), train, work))
    return jobs.knn_classify_result(spark, work)


def stream_knn_growing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "stream-knn-growing-labels")
    field = read_table(spark, tables_dir, "field_specimens")
    _await(growing_labels.start_growing_labels(spark, table_glob(tables_dir, "specimens"), field, work))
    return growing_labels.growing_labels_result(spark, work)
