"""Link-graph reports over the ``link_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import TOKEN_PATTERN
from tessera.operators import bow_tie, compact_links
from tessera.operators import graph as gr
from tessera.operators import similar_pages as similar
from tessera.operators import strong_components as components
from tessera.plans.jobs import reverse_graph_job
from tessera.session import fresh_work_dir
from tessera.sources.tables import read_table, table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.links(_lines(spark, tables_dir))


def skip_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.skip_comment_lines(_lines(spark, tables_dir))


def check_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.check_link_lines(_lines(spark, tables_dir))


def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.parse_link_lines(_lines(spark, tables_dir))


def reverse_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: its result is written as key-value lines to a new work folder, and returned."""
    return reverse_graph_job(spark, table_path(tables_dir, "link_lines"), fresh_work_dir(spark, "reverse-graph"))


def out_link_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.out_link_lists(_links(spark, tables_dir))


def in_link_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.in_link_lists(_links(spark, tables_dir))


def in_link_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.in_link_chunks(_links(spark, tables_dir))


def similar_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar.similar_pages(_links(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.strong_components(_links(spark, tables_dir))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.page_rank(_links(spark, tables_dir))


def adjacency_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial adjacency lists (one per page and crawl file) flattened back to links."""
    partial = gr.partial_out_link_lists(gr.parse_link_lines(_lines(spark, tables_dir)))
    return gr.adjacency_to_edges(partial)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.in_degree(_links(spark, tables_dir))


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.out_degree(_links(spark, tables_dir))


def top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.top_linked_pages(_links(spark, tables_dir))


def approx_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.approx_page_count(_links(spark, tables_dir))


# --- DuckDB statements of the same results (tables without malformed lines) ---

def web_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bow_tie.bow_tie(_links(spark, tables_dir))


def compact_in_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reversed link graph to a compact store in a new work folder and read it back."""
    store = fresh_work_dir(spark, "compact-in-links")
    compact_links.write_compact(gr.in_link_chunks(_links(spark, tables_dir)), store)
    return compact_links.read_compact(spark, store)


SKIP_COMMENT_LINES_SQL = (
    "SELECT crawl_file, line_no, line FROM link_lines WHERE NOT starts_with(line, '#')"
)

PARSE_LINK_LINES_SQL = (
    "SELECT crawl_file, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst "
    "FROM (SELECT crawl_file, line_no, regexp_extract_all(line, '" + TOKEN_PATTERN
    + "') AS f FROM link_lines WHERE NOT starts_with(line, '#'))"
)

_LINKS_SQL = "SELECT src, dst FROM (" + PARSE_LINK_LINES_SQL + ")"

REVERSE_GRAPH_SQL = "SELECT dst AS src, src AS dst FROM (" + _LINKS_SQL + ")"

ADJACENCY_ROUND_TRIP_SQL = _LINKS_SQL

OUT_LINK_LISTS_SQL = (
    "SELECT src, list_sort(list(dst)) AS dsts FROM (" + _LINKS_SQL + ") GROUP BY src"
)

IN_LINK_LISTS_SQL = (
    "SELECT dst AS page, list_sort(list(src)) AS srcs FROM (" + _LINKS_SQL + ") GROUP BY dst"
)

IN_LINK_CHUNKS_SQL = (
    "SELECT page, chunk, list(src ORDER BY src) AS srcs FROM (SELECT dst AS page, src, "
    "CAST((row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 10000 AS BIGINT) AS chunk FROM ("
    + _LINKS_SQL + ")) GROUP BY page, chunk"
)

IN_DEGREE_SQL = (
    "SELECT dst AS page, CAST(count(*) AS BIGINT) AS in_links, "
    "CAST(count(DISTINCT src) AS BIGINT) AS distinct_sources FROM (" + _LINKS_SQL
    + ") GROUP BY dst"
)

OUT_DEGREE_SQL = (
    "SELECT src AS page, CAST(count(*) AS BIGINT) AS out_links, "
    "CAST(count(DISTINCT dst) AS BIGINT) AS distinct_targets FROM (" + _LINKS_SQL
    + ") GROUP BY src"
)

TOP_LINKED_PAGES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY in_links DESC, page) AS INTEGER) AS rank, "
    "page, in_links FROM (SELECT dst AS page, CAST(count(*) AS BIGINT) AS in_links FROM ("
    + _LINKS_SQL + ") GROUP BY dst) ORDER BY in_links DESC, page LIMIT 20"
)

CHECK_LINK_LINES_SQL = (
    "SELECT crawl_file, line_no, line FROM (SELECT crawl_file, line_no, line, "
    "regexp_extract_all(line, '" + TOKEN_PATTERN + "') AS f FROM link_lines "
    "WHERE NOT starts_with(line, '#')) WHERE len(f) <> 2 OR TRY_CAST(f[1] AS BIGINT) IS NULL "
    "OR TRY_CAST(f[2] AS BIGINT) IS NULL OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') "
    "OR NOT regexp_full_match(f[2], '[+-]?[0-9]+')"
)
