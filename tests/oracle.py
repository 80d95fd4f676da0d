"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import math

import duckdb

TABLES = ["movies", "stop_words", "specimens", "field_specimens", "matrix_lines", "link_lines"]


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return 0.0 if value == 0 else float(f"{value:.11g}")
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    return value


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def rows_of(df):
    return sorted((normal(tuple(r)) for r in df.collect()), key=repr)


def assert_same(df, tables_dir, sql):
    got = rows_of(df)
    want = sorted((normal(tuple(r)) for r in duck_rows(tables_dir, sql)), key=repr)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"{len(got)} rows, {len(want)} expected; "
                             f"missing {missing} extra {extra}")
