"""The keyword job: golden catalogue, DuckDB statements, laws and the join fallback."""

import json
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.operators import keywords as kw
from tessera.operators import spelling
from tessera.operators.genre_model import predict_genres
from tessera.plans import keywords as plans
from tests.oracle import assert_same, rows_of

CATALOGUE = [
    (1, "Toy Story (1995)", "Animation|Comedy"),
    (2, "Toy Story 2 (1999)", "Animation"),
    (3, "Toy Soldiers (1991)", "Drama"),
    (4, "New York, New York (1977)", "Drama"),
    (5, "Toy, The (1982)", "Comedy"),
    (6, "Rocky III (1982)", "Drama"),
    (7, "Toy Box (2010)", "(no genres listed)"),
    (8, "1984 (1956)", "Sci-Fi"),
    (9, None, "Drama"),
    (10, "Toy Story", None),
]

# Made-up lexicon rows; 'The' is listed with a capital and must not match 'the'.
LEXICON = [("english", "the"), ("english", "The"), ("italian", "la"), ("french", "le"),
           ("german", "toy"), ("english", "the")]


@pytest.fixture(scope="module")
def golden(spark):
    movies = spark.createDataFrame(CATALOGUE, "movie_id bigint, title string, genres string")
    stop_table = spark.createDataFrame(LEXICON, "lang string, word string")
    return movies, stop_table


@pytest.mark.parametrize("literal", [True, False])
def test_golden_top_keywords(golden, literal):
    movies, stop_table = golden
    stop = kw.load_stop_words(stop_table, limit=10_000 if literal else 0)
    assert stop.is_literal == literal
    ranked = kw.top_keywords(kw.keyword_counts(movies, stop))
    got = {}
    for r in ranked.orderBy("genre", "rank").collect():
        got.setdefault(r.genre, []).append((r.word, r.n))
    assert got == {
        "Animation": [("story", 2), ("toy", 2)],
        "Comedy": [("toy", 2), ("story", 1)],
        "Drama": [("new", 2), ("york", 2), ("rocky", 1), ("soldiers", 1), ("toy", 1)],
    }


def test_smaller_n_is_a_prefix(golden):
    movies, stop_table = golden
    counts = kw.keyword_counts(movies, kw.load_stop_words(stop_table))
    full = rows_of(kw.top_keywords(counts, 10))
    top2 = rows_of(kw.top_keywords(counts, 2))
    assert top2 == [r for r in full if r[1] <= 2]
    with pytest.raises(ValueError):
        kw.top_keywords(counts, 0)


@pytest.mark.parametrize("limit", [10_000, 0])
def test_fallback_matches_literal(spark, sf001, limit):
    from tessera.sources.tables import read_table
    movies = read_table(spark, sf001, "movies")
    stop = kw.load_stop_words(read_table(spark, sf001, "stop_words"), limit=limit)
    assert_same(kw.clean_titles(movies, stop), sf001, plans.CLEAN_TITLES_SQL)
    assert_same(kw.title_tokens(movies, stop), sf001, plans.TITLE_TOKENS_SQL)
    assert_same(kw.keyword_counts(movies, stop), sf001, plans.KEYWORD_COUNTS_SQL)
    assert_same(kw.drop_stop_words(movies, stop), sf001, plans.DROP_STOP_WORDS_SQL)


QUERIES = ["stop_word_union", "drop_uncategorised", "explode_genres", "lowercase_titles",
           "strip_digits", "strip_roman_numerals", "drop_stop_words", "strip_punctuation",
           "clean_titles", "title_tokens", "genre_word_pairs", "keyword_counts", "top_keywords",
           "genre_word_totals", "keyword_counts_by_decade", "distinctive_keywords", "predict_genres"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_lists_and_lines_follow_the_ranking(spark, sf001):
    ranked = rows_of(plans.top_keywords(spark, sf001))
    lists = plans.top_keywords_lists(spark, sf001).collect()
    flat = sorted(((r.genre, i + 1, e.word, e.n) for r in lists for i, e in enumerate(r.words)),
                  key=repr)
    assert flat == ranked
    for r in plans.keyword_result_lines(spark, sf001).collect():
        key, value = r.line.split("\t", 1)
        assert "\n" not in r.line
        assert json.loads(key) == r.genre
        mine = sorted((x for x in ranked if x[0] == r.genre), key=lambda x: x[1])
        assert [tuple(x) for x in json.loads(value)] == [(w, n) for _, _, w, n in mine]


def test_counts_sum_to_occurrences(spark, sf001):
    pairs = plans.genre_word_pairs(spark, sf001)
    counts = plans.keyword_counts(spark, sf001)
    a = {r.genre: r.t for r in pairs.groupBy("genre").agg(F.count("*").alias("t")).collect()}
    b = {r.genre: r.t for r in counts.groupBy("genre").agg(F.sum("n").alias("t")).collect()}
    assert a == b


def test_approx_top_keywords_within_bounds(spark, sf001):
    counts = {(r.genre, r.word): r.n for r in plans.keyword_counts(spark, sf001).collect()}
    approx = plans.approx_top_keywords(spark, sf001).collect()
    genres = {g for g, _ in counts}
    assert {r.genre for r in approx} == genres
    for genre in genres:
        mine = sorted((n for (g, _), n in counts.items() if g == genre), reverse=True)
        total, c10 = sum(mine), mine[min(10, len(mine)) - 1]
        e = total / 1000
        rows = sorted((r for r in approx if r.genre == genre), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, len(mine)) + 1))
        assert [r.n_estimate for r in rows] == sorted((r.n_estimate for r in rows), reverse=True)
        for r in rows:
            assert abs(r.n_estimate - counts[(genre, r.word)]) <= e
            assert counts[(genre, r.word)] >= c10 - 2 * e
        returned = {r.word for r in rows}
        for (g, w), n in counts.items():
            if g == genre and n > c10 + 2 * e:
                assert w in returned


def test_plan_prunes_before_the_shuffle(spark, sf001):
    ranked = kw.top_keywords(plans.keyword_counts(spark, sf001))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_golden_genre_prediction(spark, golden):
    _, stop_table = golden
    movies = spark.createDataFrame(
        [(1, "Space War", "Sci-Fi"), (2, "Space Love", "Drama|Sci-Fi"), (3, "Love", "Drama"), (4, "Love", "Drama"),
         (5, "Space Space", None), (6, "love love", "(no genres listed)"), (7, None, None), (8, "Unseen", None)],
        "movie_id bigint, title string, genres string")
    stop = kw.load_stop_words(stop_table)
    got = dict(tuple(r) for r in predict_genres(movies, stop).collect())
    assert got == {5: "Sci-Fi", 6: "Drama", 7: "Drama", 8: "Drama"}
    assert predict_genres(movies.where("movie_id > 4"), stop).count() == 0


def test_approximate_ranking_of_equally_frequent_words(spark):
    pairs = spark.range(60_000).select(F.lit("Drama").alias("genre"), F.concat(F.lit("w"), "id").alias("word"))
    assert [r["rank"] for r in kw.approx_top_keywords(pairs).orderBy("rank").collect()] == list(range(1, 11))


def one_change(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


def test_spelling_variants_equal_all_pairs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    counts = Counter(r.token for r in plans.title_tokens(spark, tables).collect())
    words = sorted(counts)
    want = [(a, b, counts[a], counts[b]) for i, a in enumerate(words) for b in words[i + 1:]
            if abs(len(a) - len(b)) < 2 and one_change(a, b)]
    assert rows_of(plans.spelling_variants(spark, tables)) == sorted(want, key=repr) != []


def test_spelling_variants_of_short_and_repetitive_words(spark):
    words = ["a", "é", "ab", "ba", "aa", "aaa", "aab", "🎉", "x🎉"]
    df = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    want = {tuple(sorted(pair)) for pair in combinations(words, 2) if one_change(*pair)}
    rows = spelling.spelling_variants(df).collect()
    assert {(r.word_a, r.word_b) for r in rows} == want and len(rows) == len(want)
    assert all((words[r.n_a], words[r.n_b]) == (r.word_a, r.word_b) for r in rows)
