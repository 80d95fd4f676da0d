"""Catalogue entries that list one film several times, merged into one row per film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import SEPARATOR_PATTERN, WHITESPACE_CLASS
from tessera.operators.keywords import NO_GENRES, genre_pieces

# A title whose part before the first bracket ends in a comma and one word: what stands
# before the comma, the word, and the rest from the bracket on.
TRAILING_WORD = f"(?s)\\A([^(]*),[{WHITESPACE_CLASS}]+([^{WHITESPACE_CLASS}(]+)[{WHITESPACE_CLASS}]*(\\(.*)?\\z"


def merge_repeated_films(movies: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per film: film_id, title, entries, genres.

    Entries are one film if their titles differ only in case, punctuation, white space and an
    article put last, as in ``Road, The (1987)``; any stop word counts as an article. A film
    has the id and title of its entry with the smallest movie_id, the number of its entries and
    all their genres in order. Entries whose title is null or holds no word stay apart.
    """
    part = lambda group: F.regexp_extract("title", TRAILING_WORD, group)
    # Titles without such a word get keys that match no stop word and spread over all tasks.
    word = F.when(part(2) != "", F.lower(part(2))).otherwise(F.concat(F.lit("("), F.col("movie_id").cast("string")))
    articles = stop_words.where("word IS NOT NULL").select(F.col("word").alias("_word"), F.lit(True).alias("_moved")).distinct()
    ordered = F.when(F.col("_moved"), F.concat_ws(" ", part(2), part(1), part(3))).otherwise(F.col("title"))
    form = F.trim(F.regexp_replace(F.lower(ordered), SEPARATOR_PATTERN, " "))
    entries = (movies.withColumn("_word", F.coalesce(word, F.lit("("))).join(articles, "_word", "left")
               .select("movie_id", "title", "genres", F.when(form != "", form).alias("form"))
               .withColumn("own", F.when(F.col("form").isNull(), F.col("movie_id"))))
    first = lambda entry: F.min(entry).alias("first")
    # Entries are first counted per text of genres, so that few rows of an often repeated film meet.
    counted = entries.groupBy("form", "own", "genres").agg(
        first(F.struct("movie_id", "title")), F.count(F.lit(1)).alias("n"))
    pieces = F.when(F.col("genres") != NO_GENRES, genre_pieces(F.col("genres")))
    return (counted.select("form", "own", "first", "n", F.posexplode_outer(pieces).alias("at", "piece"))
            .groupBy("form", "own")
            .agg(first("first"), F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n"))).alias("entries"),
                 F.sort_array(F.collect_set("piece")).alias("genres"))
            .select(F.col("first.movie_id").alias("film_id"), "first.title", "entries", "genres"))
