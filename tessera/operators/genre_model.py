"""Genres predicted from title words with a multinomial naive Bayes model.

Films with genres are the training rows. A title's score for a genre is the logarithm of the
genre's share plus, for every known word, that of the word's smoothed share in the genre.

Scoring every title for every genre is not needed. A genre that shares no word with a title
scores by the number of known words alone, so the best of these is found once per number of
words; only genres that share a word with the title are scored one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import keywords as kw

TIE = 1e-9  # scores this close count as equal


def _genre_terms(training: DataFrame, counts: DataFrame) -> DataFrame:
    """Per genre: prior, the logarithm of its share, and cost, what every known word takes off."""
    pieces = (training.select(F.explode(kw.genre_pieces(F.col("genres"))).alias("genre"))
              .groupBy("genre").agg(F.count(F.lit(1)).alias("pieces")))
    occurrences = counts.groupBy("genre").agg(F.sum("n").alias("words"))
    # Without a single training word no title has a known one, and the cost is never used.
    vocabulary = F.greatest(counts.agg(F.count_distinct("word")).scalar(), F.lit(1))
    return pieces.join(occurrences, "genre", "left").select(
        "genre", F.log(F.col("pieces") / pieces.agg(F.sum("pieces")).scalar()).alias("prior"),
        F.log(F.coalesce("words", F.lit(0)) + vocabulary).alias("cost"))


def predict_genres(movies: DataFrame, stop: kw.StopWords) -> DataFrame:
    """The likeliest genre of every film without one: movie_id, genre.

    Equal scores go to the genre that sorts first. A null title, or one without known words,
    gets the most frequent genre. Without training rows the result is empty.
    """
    training = kw.drop_uncategorised(movies).where(F.col("title").isNotNull())
    counts = kw.keyword_counts(training, stop)
    genres = _genre_terms(training, counts)
    unknown = (movies.where(F.col("genres").isNull() | (F.col("genres") == kw.NO_GENRES))
               .select("movie_id", F.coalesce("title", F.lit("")).alias("title")))
    titles = unknown.select("title").distinct()

    seen = counts.groupBy("word").agg(F.collect_list(F.struct("genre", F.log(F.col("n") + 1).alias("gain"))).alias("seen"))
    known = (kw.word_occurrences(titles, stop, ["title"]).groupBy("title", "word")
             .agg(F.count(F.lit(1)).alias("times")).join(seen, "word"))
    lengths = (titles.join(known.groupBy("title").agg(F.sum("times").alias("length")), "title", "left")
               .fillna(0, "length"))

    matched = (known.select("title", "times", F.inline("seen")).groupBy("title", "genre")
               .agg(F.sum(F.col("times") * F.col("gain")).alias("gain"))
               .join(lengths, "title").join(genres, "genre")
               .select("title", "genre", (F.col("prior") - F.col("length") * F.col("cost") + F.col("gain")).alias("score")))
    every_genre = genres.agg(F.collect_list(F.struct("genre", "prior", "cost"))).scalar()
    by_length = (lengths.select("length").distinct().withColumn("genres", every_genre)
                 .select("length", F.transform("genres", lambda g: F.struct(
                     g["genre"].alias("genre"), (g["prior"] - F.col("length") * g["cost"]).alias("score"))).alias("all")))
    best_by_length = by_length.select("length", F.inline(F.filter("all", lambda g: g["score"] >= F.array_max(
        F.transform("all", lambda h: h["score"])) - TIE)))
    candidates = matched.unionByName(lengths.join(best_by_length, "length").select("title", "genre", "score"))

    best = candidates.groupBy("title").agg(F.max("score").alias("best"),
                                           F.collect_list(F.struct("genre", "score")).alias("all"))
    tied = F.filter("all", lambda g: g["score"] >= F.col("best") - TIE)
    chosen = best.select("title", F.array_min(F.transform(tied, lambda g: g["genre"])).alias("genre"))
    return unknown.join(chosen, "title").select("movie_id", "genre")
