"""Streaming jobs: results equal the batch jobs, across stops, restarts and batch sizes."""

import os

import pytest

from tessera.operators import keywords as kw
from tessera.plans import graph, keywords
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tests.oracle import rows_of


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files below ``folder``, one per sub-folder run."""
    os.makedirs(folder, exist_ok=True)
    pieces = df.randomSplit([1.0] * parts, seed=7)
    return [lambda p=p, i=i: p.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"),
                                                         mode="overwrite")
            for i, p in enumerate(pieces)]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def staged(spark, df, scratch, parts=4):
    source = os.path.join(scratch, "in")
    staging = os.path.join(scratch, "staging")
    writers = split_into_files(spark, df, staging, parts)
    os.makedirs(source, exist_ok=True)

    def deliver(indices):
        for i in indices:
            writers[i]()
            sub = os.path.join(staging, f"part{i}")
            for name in os.listdir(sub):
                if name.endswith(".parquet"):
                    os.rename(os.path.join(sub, name), os.path.join(source, f"part{i}-{name}"))
    return source, deliver


def test_keyword_counts_and_top_survive_restart(spark, odd, scratch):
    movies = read_table(spark, odd, "movies")
    stop = kw.load_stop_words(read_table(spark, odd, "stop_words"))
    source, deliver = staged(spark, movies, scratch)
    work = os.path.join(scratch, "work")
    deliver([0, 1])
    run(jobs.start_keyword_counts(spark, source, stop, work, top_n=10, max_files_per_trigger=1,
                                  snapshot_every=2))
    deliver([2, 3])
    run(jobs.start_keyword_counts(spark, source, stop, work, top_n=10, max_files_per_trigger=1,
                                  snapshot_every=2))
    run(jobs.start_keyword_counts(spark, source, stop, work, top_n=10, snapshot_every=2))
    assert os.path.isdir(os.path.join(work, "counts_snapshots", "batch_id=2"))
    assert rows_of(jobs.keyword_counts_result(spark, work)) == \
        rows_of(keywords.keyword_counts(spark, odd))
    assert rows_of(jobs.top_keywords_result(spark, work)) == \
        rows_of(keywords.top_keywords(spark, odd))


def test_frobenius_stream_stops_on_bad_cell(spark, scratch):
    from tessera.sources.tables import MATRIX_LINES_SCHEMA
    source = os.path.join(scratch, "in")
    spark.createDataFrame([(1, "b", 1, "1 2"), (1, "b", 2, "3 x")], MATRIX_LINES_SCHEMA) \
        .write.parquet(source)
    query = jobs.start_frobenius_norm(spark, source, os.path.join(scratch, "work"))
    with pytest.raises(Exception, match="non-numeric matrix cell"):
        query.awaitTermination()


def test_reverse_links_survive_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "link_lines")
    source, deliver = staged(spark, lines, scratch, parts=3)
    work = os.path.join(scratch, "work")
    deliver([0, 1])
    run(jobs.start_reverse_links(spark, source, work, max_files_per_trigger=1))
    deliver([2])
    run(jobs.start_reverse_links(spark, source, work))
    run(jobs.start_reverse_links(spark, source, work))
    assert rows_of(jobs.reverse_links_result(spark, work)) == \
        rows_of(graph.reverse_graph(spark, sf001))


def test_registered_stream_queries(spark, sf001):
    from tessera.plans import streams
    assert rows_of(streams.stream_reverse_links(spark, sf001)) == \
        rows_of(graph.reverse_graph(spark, sf001))
