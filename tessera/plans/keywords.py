"""Keyword reports over the catalogue tables (``movies``, ``stop_words``).

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import NUMERAL, SEPARATOR_PATTERN, TOKEN_PATTERN, WHITESPACE_CLASS
from tessera.operators import films, genre_model, spelling
from tessera.operators import keywords as kw
from tessera.plans.jobs import top_keywords_job
from tessera.session import fresh_work_dir
from tessera.sources.sinks import write_lines
from tessera.sources.tables import read_table, table_path


def _catalogue(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, kw.StopWords]:
    movies = read_table(spark, tables_dir, "movies")
    stop = kw.load_stop_words(read_table(spark, tables_dir, "stop_words"))
    return movies, stop


def stop_word_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.stop_word_union(read_table(spark, tables_dir, "stop_words"))


def drop_uncategorised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.drop_uncategorised(read_table(spark, tables_dir, "movies"))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.explode_genres(read_table(spark, tables_dir, "movies"))


def lowercase_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.lowercase_titles(read_table(spark, tables_dir, "movies"))


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.strip_digits(read_table(spark, tables_dir, "movies"))


def strip_roman_numerals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.strip_roman_numerals(read_table(spark, tables_dir, "movies"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.strip_punctuation(read_table(spark, tables_dir, "movies"))


def drop_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.drop_stop_words(*_catalogue(spark, tables_dir))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.clean_titles(*_catalogue(spark, tables_dir))


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.title_tokens(*_catalogue(spark, tables_dir))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of title words that differ by a single character, counted over all films."""
    words = kw.word_occurrences(*_catalogue(spark, tables_dir), []).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return spelling.spelling_variants(words)


def merge_repeated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films.merge_repeated_films(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "stop_words"))


def genre_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.genre_word_pairs(*_catalogue(spark, tables_dir))


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.keyword_counts(*_catalogue(spark, tables_dir))


def keyword_counts_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.keyword_counts_by_decade(*_catalogue(spark, tables_dir))


def distinctive_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.distinctive_keywords(keyword_counts(spark, tables_dir))


def predict_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_model.predict_genres(*_catalogue(spark, tables_dir))


def genre_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.genre_word_totals(keyword_counts(spark, tables_dir))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword job's ranking, also written as key-value lines to a new work folder."""
    return top_keywords_job(spark, table_path(tables_dir, "movies"), table_path(tables_dir, "stop_words"),
                            fresh_work_dir(spark, "top-keywords"))


def top_keywords_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.top_keywords_lists(top_keywords(spark, tables_dir))


def keyword_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword job's text output, read back from the folder it was written to."""
    out = fresh_work_dir(spark, "keyword-lines")
    ranked = kw.top_keywords(keyword_counts(spark, tables_dir))
    write_lines(kw.keyword_result_lines(kw.top_keywords_lists(ranked)), out)
    return spark.read.text(out).select(
        F.from_json(F.concat(F.lit("["), F.split("value", "\t", 2)[0], F.lit("]")), "array<string>")[0].alias("genre"),
        F.col("value").alias("line"))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.approx_top_keywords(genre_word_pairs(spark, tables_dir))


# --- DuckDB statements of the same results --------------------------------
# DuckDB's regular expressions have no look-around, so Roman numerals are
# removed by cutting the text into words (with one following dot) and single
# other characters, dropping the pieces that are numerals, and rejoining.

_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"

# One row holding the stop-word list, joined to every title row as ``s.sw``.
_STOP_LIST_SQL = (
    "(SELECT coalesce(list(DISTINCT word), []::VARCHAR[]) AS sw FROM stop_words "
    "WHERE lang IN ('english', 'italian', 'french')) AS s"
)

_NO_NUMERALS_SQL = (
    "coalesce(list_aggregate(list_filter(regexp_extract_all({src}, "
    r"'[\p{L}\p{N}_]+\.?|[^\p{L}\p{N}_]'), "
    "lambda p: p = '.' OR NOT regexp_full_match(p, '(?i)(?:" + NUMERAL + r")\.?')), "
    "'string_agg', ''), '')"
)

_DROP_STOP_SQL = (
    "array_to_string(list_filter(regexp_extract_all({src}, '" + TOKEN_PATTERN + "'), "
    "lambda t: NOT list_contains(s.sw, t)), ' ')"
)

_CLEAN_TITLE_SQL = (
    "regexp_replace("
    + _DROP_STOP_SQL.replace("{src}", _NO_NUMERALS_SQL.replace(
        "{src}", "regexp_replace(lower(title), '[0-9]', '', 'g')"))
    + ", '" + _PUNCT_CLASS + "', '', 'g')"
)

CLEAN_TITLES_SQL = (
    "SELECT movie_id, CASE WHEN title IS NULL THEN NULL ELSE " + _CLEAN_TITLE_SQL
    + " END AS clean_title FROM movies, " + _STOP_LIST_SQL
)

TITLE_TOKENS_SQL = (
    "WITH c AS (SELECT movie_id, regexp_extract_all(clean_title, '" + TOKEN_PATTERN
    + "') AS w FROM (" + CLEAN_TITLES_SQL + ") WHERE clean_title IS NOT NULL) "
    "SELECT movie_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, "
    "unnest(w) AS token FROM c"
)

GENRE_WORD_PAIRS_SQL = (
    "WITH t AS (" + TITLE_TOKENS_SQL + "), "
    "g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies "
    "WHERE genres IS NOT NULL AND genres <> '(no genres listed)') "
    "SELECT g.movie_id, g.genre, t.token AS word FROM g JOIN t USING (movie_id)"
)

KEYWORD_COUNTS_SQL = (
    "SELECT genre, word, CAST(count(*) AS BIGINT) AS n FROM (" + GENRE_WORD_PAIRS_SQL
    + ") GROUP BY genre, word"
)

KEYWORD_COUNTS_BY_DECADE_SQL = (
    "WITH d AS (SELECT movie_id, TRY_CAST(regexp_extract(title, '\\(([0-9]{4})(-[0-9]{4})?\\)["
    + WHITESPACE_CLASS + "]*$', 1) AS INTEGER) // 10 * 10 AS decade FROM movies) "
    "SELECT genre, CAST(decade AS INTEGER) AS decade, word, CAST(count(*) AS BIGINT) AS n FROM ("
    + GENRE_WORD_PAIRS_SQL + ") JOIN d USING (movie_id) GROUP BY ALL"
)

DISTINCTIVE_KEYWORDS_SQL = (
    "WITH k AS (" + KEYWORD_COUNTS_SQL + "), t AS (SELECT genre, word, n, n::DOUBLE AS a, "
    "sum(n) OVER (PARTITION BY word)::DOUBLE - n AS b, sum(n) OVER (PARTITION BY genre)::DOUBLE AS c, "
    "sum(n) OVER ()::DOUBLE - sum(n) OVER (PARTITION BY genre) AS d FROM k), "
    "s AS (SELECT genre, word, n, 2 * (a * ln(a / (c * (a + b) / (c + d))) + CASE WHEN b > 0 "
    "THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score FROM t WHERE a * d > b * c) "
    "SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, word) AS INTEGER) AS rank, "
    "word, n, score FROM s QUALIFY rank <= 10"
)

PREDICT_GENRES_SQL = (
    "WITH k AS (" + KEYWORD_COUNTS_SQL + "), p AS (SELECT genre, ln(count(*) / sum(count(*)) OVER ()) AS prior "
    "FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE title IS NOT NULL "
    "AND genres IS NOT NULL AND genres <> '(no genres listed)') GROUP BY genre), "
    "g AS (SELECT genre, prior, coalesce(sum(n), 0) AS total, (SELECT count(DISTINCT word) FROM k) AS v "
    "FROM p LEFT JOIN k USING (genre) GROUP BY genre, prior), "
    "u AS (SELECT movie_id FROM movies WHERE genres IS NULL OR genres = '(no genres listed)'), "
    "w AS (SELECT movie_id, token AS word FROM (" + TITLE_TOKENS_SQL + ") WHERE token IN (SELECT word FROM k)), "
    "s AS (SELECT u.movie_id, g.genre, prior + coalesce(sum(CASE WHEN w.word IS NOT NULL THEN "
    "ln((coalesce(k.n, 0) + 1) / (total + v)) END), 0) AS score FROM u CROSS JOIN g LEFT JOIN w USING (movie_id) "
    "LEFT JOIN k ON k.genre = g.genre AND k.word = w.word GROUP BY u.movie_id, g.genre, prior), "
    "b AS (SELECT movie_id, max(score) AS best FROM s GROUP BY movie_id) "
    "SELECT movie_id, min(genre) AS genre FROM s JOIN b USING (movie_id) WHERE score >= best - 1e-9 GROUP BY movie_id"
)

GENRE_WORD_TOTALS_SQL = (
    "SELECT genre, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) "
    "AS distinct_words FROM (" + KEYWORD_COUNTS_SQL + ") GROUP BY genre"
)

TOP_KEYWORDS_SQL = (
    "SELECT genre, CAST(rank AS INTEGER) AS rank, word, n FROM ("
    "SELECT genre, word, n, row_number() OVER (PARTITION BY genre ORDER BY n DESC, "
    "word ASC) AS rank FROM (" + KEYWORD_COUNTS_SQL + ")) WHERE rank <= 10"
)

MERGE_REPEATED_FILMS_SQL = (
    "WITH parts AS (SELECT *, regexp_extract(title, '" + films.TRAILING_WORD + "', ['head', 'word', 'rest']) AS p FROM movies), "
    "forms AS (SELECT movie_id, title, genres, nullif(trim(regexp_replace(lower(CASE WHEN p.word <> '' AND lower(p.word) IN "
    "(SELECT word FROM stop_words WHERE word IS NOT NULL) THEN p.word || ' ' || p.head || ' ' || p.rest ELSE title END), '"
    + SEPARATOR_PATTERN + "', ' ', 'g')), '') AS form FROM parts), "
    "films AS (SELECT *, min(movie_id) OVER (PARTITION BY form, CASE WHEN form IS NULL THEN movie_id END) AS film_id FROM forms), "
    "pieces AS (SELECT DISTINCT film_id, unnest(string_split(genres, '|')) AS piece FROM films "
    "WHERE genres <> '(no genres listed)') "
    "SELECT film_id, any_value(title) FILTER (movie_id = film_id) AS title, count(*) AS entries, "
    "coalesce((SELECT list(piece ORDER BY piece) FROM pieces WHERE pieces.film_id = films.film_id), []) AS genres "
    "FROM films GROUP BY film_id"
)

STOP_WORD_UNION_SQL = (
    "SELECT DISTINCT word FROM stop_words WHERE lang IN ('english', 'italian', 'french') "
    "AND word IS NOT NULL"
)

DROP_UNCATEGORISED_SQL = (
    "SELECT movie_id, title, genres FROM movies "
    "WHERE genres IS NOT NULL AND genres <> '(no genres listed)'"
)

EXPLODE_GENRES_SQL = (
    "SELECT movie_id, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS genre_pos, "
    "unnest(p) AS genre FROM (SELECT movie_id, string_split(genres, '|') AS p FROM movies "
    "WHERE genres IS NOT NULL)"
)

LOWERCASE_TITLES_SQL = "SELECT movie_id, lower(title) AS title_lower FROM movies"

STRIP_DIGITS_SQL = "SELECT movie_id, regexp_replace(title, '[0-9]', '', 'g') AS text FROM movies"

STRIP_PUNCTUATION_SQL = (
    "SELECT movie_id, regexp_replace(title, '" + _PUNCT_CLASS + "', '', 'g') AS text FROM movies"
)

STRIP_ROMAN_NUMERALS_SQL = (
    "SELECT movie_id, CASE WHEN title IS NULL THEN NULL ELSE "
    + _NO_NUMERALS_SQL.replace("{src}", "title") + " END AS text FROM movies"
)

DROP_STOP_WORDS_SQL = (
    "SELECT movie_id, CASE WHEN title IS NULL THEN NULL ELSE "
    + _DROP_STOP_SQL.replace("{src}", "lower(title)") + " END AS text FROM movies, "
    + _STOP_LIST_SQL
)
