"""Films that the catalogue lists more than once."""

import pytest

from tessera.operators.films import merge_repeated_films
from tessera.plans import keywords as plans
from tests.oracle import assert_same

STOP = [("english", "the"), ("italian", "l'"), ("french", "la"), ("english", None)]
FILMS = [
    (9, "The Road (1987)", "Drama"), (3, "Road, The (1987)", "Crime|Drama"), (4, "ROAD,  the(1987)", None),
    (5, "Road, Long (1987)", "War"), (6, "road long 1987", "(no genres listed)"), (7, "Avventura, L' (1960)", "Drama|"),
    (8, "L' Avventura (1960)", "Drama"), (1, None, "War"), (2, None, "War"), (10, "?!", None), (11, "", None),
    (12, "Road, The", "War"), (13, "The Road", None),
]


def test_articles_case_and_punctuation(spark):
    movies = spark.createDataFrame(FILMS, "movie_id long, title string, genres string")
    rows = merge_repeated_films(movies, spark.createDataFrame(STOP, "lang string, word string")).collect()
    assert sorted((r.film_id, r.entries, r.genres) for r in rows) == [
        (1, 1, ["War"]), (2, 1, ["War"]), (3, 3, ["Crime", "Drama"]), (5, 2, ["War"]), (7, 2, ["", "Drama"]),
        (10, 1, []), (11, 1, []), (12, 2, ["War"])]
    assert {r.film_id: r.title for r in rows}[3] == "Road, The (1987)"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_catalogue(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(plans.merge_repeated_films(spark, folder), folder, plans.MERGE_REPEATED_FILMS_SQL)
