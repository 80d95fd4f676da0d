"""Title keywords per genre: cleaning, genre pieces, word counts and rankings.

The catalogue has one row per film: ``movie_id``, ``title`` and ``genres``
(genre names joined by ``|``, or the sentinel ``(no genres listed)``). A title
is cleaned once (see ``tessera.functions.text``) and every genre piece of the
row is paired with every word occurrence of the cleaned title; the pairs are
counted per (genre, word) and ranked per genre.

Stop words come from a ``(lang, word)`` table. The union of the wanted
languages is loaded as a literal set when it has at most
``STOP_WORD_LITERAL_LIMIT`` distinct words (the membership test is then a hash
lookup inside the scan stage); a larger lexicon is applied with joins instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.operators.ranking import ranked_lists, top_n_per_group
from tessera.sources import sinks

NO_GENRES = "(no genres listed)"
STOP_WORD_LANGUAGES = ("english", "italian", "french")
STOP_WORD_LITERAL_LIMIT = 50_000
TOP_WORDS = 10


def stop_word_union(stop_words: DataFrame,
                    languages: Sequence[str] = STOP_WORD_LANGUAGES) -> DataFrame:
    """Distinct words listed under any of ``languages``; exact comparison."""
    return (stop_words.where(F.col("lang").isin(list(languages)) & F.col("word").isNotNull())
                      .select("word").distinct())


class StopWords:
    """The stop-word lexicon, as a literal set when small and as a table otherwise."""

    def __init__(self, table: DataFrame, words: list[str] | None):
        self.table = table
        self.words = words

    @property
    def is_literal(self) -> bool:
        return self.words is not None


def load_stop_words(stop_words: DataFrame, languages: Sequence[str] = STOP_WORD_LANGUAGES,
                    limit: int = STOP_WORD_LITERAL_LIMIT) -> StopWords:
    """Resolve the lexicon; at most ``limit + 1`` words ever reach the driver."""
    table = stop_word_union(stop_words, languages)
    head = [r.word for r in table.limit(limit + 1).collect()]
    return StopWords(table, head if len(head) <= limit else None)


def drop_uncategorised(movies: DataFrame) -> DataFrame:
    """Rows whose genres is not null and not exactly the no-genre sentinel."""
    return movies.where(F.col("genres").isNotNull() & (F.col("genres") != NO_GENRES))


def genre_pieces(genres: Column) -> Column:
    """Split on every '|'; empty pieces are kept and nothing is trimmed."""
    return F.split(genres, r"\|", -1)


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre piece: movie_id, genre_pos (0-based), genre."""
    return movies.select("movie_id", F.posexplode(genre_pieces(F.col("genres")))
                         .alias("genre_pos", "genre"))


def lowercase_titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", text.lowercase(F.col("title")).alias("title_lower"))


def strip_digits(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", text.strip_digits(F.col("title")).alias("text"))


def strip_roman_numerals(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", text.strip_roman_numerals(F.col("title")).alias("text"))


def strip_punctuation(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", text.strip_punctuation(F.col("title")).alias("text"))


def _rejoin_without_stop_words(movies: DataFrame, source: Column, stop: StopWords) -> DataFrame:
    """Join-based stop-word removal for a lexicon too large to ship as a literal.

    Every distinct title is split into tokens, flagged by a join against the lexicon
    table and put back together in position order, then joined to the rows that have it.
    """
    exploded = (movies.select("title").where("title IS NOT NULL").distinct()
                .select("title", F.posexplode_outer(text.tokens(source)).alias("_pos", "_tok")))
    lexicon = stop.table.select(F.col("word").alias("_tok"), F.lit(True).alias("_stop"))
    flagged = exploded.join(lexicon, "_tok", "left")
    kept = F.when(F.col("_tok").isNotNull() & F.col("_stop").isNull(),
                  F.struct(F.col("_pos"), F.col("_tok")))
    grouped = flagged.groupBy("title").agg(F.array_sort(F.collect_list(kept)).alias("_kept"))
    joined = F.array_join(F.transform("_kept", lambda e: e["_tok"]), " ")
    return (movies.select("movie_id", "title").join(grouped.select("title", joined.alias("text")), "title", "left")
            .select("movie_id", "text"))


def drop_stop_words(movies: DataFrame, stop: StopWords) -> DataFrame:
    """Lower-cased titles with stop-word tokens removed, rejoined with single spaces."""
    lowered = text.lowercase(F.col("title"))
    if stop.is_literal:
        return movies.select("movie_id", text.drop_stop_words(lowered, stop.words).alias("text"))
    return _rejoin_without_stop_words(movies, lowered, stop)


def clean_titles(movies: DataFrame, stop: StopWords) -> DataFrame:
    """The cleaned title of every movie: movie_id, clean_title."""
    if stop.is_literal:
        return movies.select("movie_id",
                             text.clean_text(F.col("title"), stop.words).alias("clean_title"))
    rejoined = _rejoin_without_stop_words(movies, text.pre_stop_words(F.col("title")), stop)
    return rejoined.select("movie_id", text.strip_punctuation(F.col("text")).alias("clean_title"))


def _word_occurrences(movies: DataFrame, stop: StopWords, keep: Sequence[str],
                      with_pos: bool = True) -> DataFrame:
    """One row per counted word occurrence: ``keep`` columns, (pos,) word."""
    if stop.is_literal:
        words = text.clean_words(F.col("title"), stop.words)
        if with_pos:
            return movies.select(*keep, F.posexplode(words).alias("pos", "word"))
        return movies.select(*keep, F.explode(words).alias("word"))
    # Positions are counted once per distinct title, so rows that share an id stay apart.
    source, keep_tokens = (movies.select("title").distinct(), ["title"]) if with_pos else (movies, keep)
    exploded = source.select(*keep_tokens, F.posexplode(text.tokens(text.pre_stop_words(F.col("title"))))
                             .alias("_pos", "_tok"))
    # A left join and a null test rather than an anti join: it also runs
    # between a stream and the static lexicon table.
    lexicon = stop.table.select(F.col("word").alias("_tok"), F.lit(True).alias("_stop"))
    kept = exploded.join(lexicon, "_tok", "left").where(F.col("_stop").isNull())
    words = kept.select(*keep_tokens, "_pos", text.strip_punctuation(F.col("_tok")).alias("word"))
    words = words.where(F.col("word") != "")
    if not with_pos:
        return words.drop("_pos")
    order = Window.partitionBy("title").orderBy("_pos")
    ordered = words.select("title", (F.row_number().over(order) - 1).alias("pos"), "word")
    return movies.join(ordered, "title").select(*keep, "pos", "word")


def title_tokens(movies: DataFrame, stop: StopWords) -> DataFrame:
    """The counted words of every title in order: movie_id, pos, token."""
    occurrences = _word_occurrences(movies.where(F.col("title").isNotNull()), stop, ["movie_id"])
    return occurrences.select("movie_id", F.col("pos").cast("int"), F.col("word").alias("token"))


def word_occurrences(movies: DataFrame, stop: StopWords, keep: Sequence[str]) -> DataFrame:
    """One row per counted word of every title: the ``keep`` columns and word."""
    return _word_occurrences(movies.where(F.col("title").isNotNull()), stop, keep, with_pos=False)


def genre_word_pairs(movies: DataFrame, stop: StopWords, keep: Sequence[str] = ("movie_id",)) -> DataFrame:
    """Every (genre piece, word occurrence) pairing within a row: ``keep`` columns, genre, word.

    Titles are cleaned once per row, before the genre pieces are exploded.
    """
    occurrences = word_occurrences(drop_uncategorised(movies), stop, [*keep, "genres"])
    return occurrences.select(*keep, F.explode(genre_pieces(F.col("genres"))).alias("genre"), "word")


def keyword_counts(movies: DataFrame, stop: StopWords) -> DataFrame:
    """Occurrences per (genre, word): genre, word, n.

    A partial aggregate runs before the shuffle, so each map task sends one row
    per distinct (genre, word) it saw; hashing on both columns spreads a hot
    genre over all reducers.
    """
    return (genre_word_pairs(movies, stop, ()).groupBy("genre", "word")
            .agg(F.count(F.lit(1)).alias("n")))


# A release year, or a span of years, in brackets at the very end of a title.
RELEASE_YEAR = f"\\(([0-9]{{4}})(?:-[0-9]{{4}})?\\)[{text.WHITESPACE_CLASS}]*\\z"


def keyword_counts_by_decade(movies: DataFrame, stop: StopWords) -> DataFrame:
    """Occurrences per (genre, release decade, word): genre, decade, word, n.

    Titles that do not end in a year count under a null decade.
    """
    year = F.regexp_extract("title", RELEASE_YEAR, 1).try_cast("int")
    dated = movies.withColumn("decade", year - year % 10)
    return (genre_word_pairs(dated, stop, ["decade"]).groupBy("genre", "decade", "word")
            .agg(F.count(F.lit(1)).alias("n")))


def distinctive_keywords(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` words that most set a genre apart from all others: genre, rank, word, n, score.

    A word's count and the genre's total are compared with those of the other genres by the
    log-likelihood ratio (Dunning, 1993). Only words that are relatively more frequent in the
    genre take part.
    """
    words = counts.groupBy("word").agg(F.sum("n").alias("_word"))
    genres = counts.groupBy("genre").agg(F.sum("n").alias("_genre"))
    table = (counts.join(words, "word").join(genres, "genre")
             .withColumn("_all", counts.agg(F.sum("n")).scalar()))
    a, c = F.col("n"), F.col("_genre")
    b, d = F.col("_word") - a, F.col("_all") - c
    exact = lambda x: x.cast("decimal(19,0)")
    own, other = c * (a + b) / (c + d), d * (a + b) / (c + d)
    score = 2 * (a * F.log(a / own) + F.when(b > 0, b * F.log(b / other)).otherwise(0.0))
    scored = (table.where(exact(a) * exact(d) > exact(b) * exact(c))
              .select("genre", "word", "n", score.alias("score")))
    ranked = top_n_per_group(scored, ["genre"], [F.col("score").desc(), F.col("word").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "word", "n", "score")


def genre_word_totals(counts: DataFrame) -> DataFrame:
    """Per genre: word occurrences (the total behind every count) and distinct words."""
    return counts.groupBy("genre").agg(F.sum("n").alias("occurrences"),
                                       F.count(F.lit(1)).alias("distinct_words"))


def top_keywords(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` most frequent words per genre: genre, rank, word, n.

    Ties on the count go to the word that sorts first in code-point order.
    """
    ranked = top_n_per_group(counts, ["genre"], [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "word", "n")


def top_keywords_lists(ranked: DataFrame) -> DataFrame:
    """One row per genre: words, an array of (word, n) structs in rank order."""
    return ranked_lists(ranked, ["genre"], "rank", ["word", "n"], "words")


def keyword_result_lines(lists: DataFrame) -> DataFrame:
    """The job's text output: genre and its line ``"genre"\\t[["word", n], ...]``."""
    pairs = F.transform("words", lambda e: F.array(e["word"].cast("variant"),
                                                   e["n"].cast("variant")))
    return lists.select("genre", sinks.key_value_line(F.col("genre"), pairs).alias("line"))


def approx_top_keywords(pairs: DataFrame, n: int = TOP_WORDS,
                        items_tracked: int = 10_000) -> DataFrame:
    """Approximate ``n`` most frequent words per genre from a frequent-items sketch.

    Each map task keeps one bounded sketch per genre and the sketches are
    merged per genre, so no exact (genre, word) table is built or shuffled.
    With ``items_tracked`` = 10000 the sketch's error bound is about 3.5/16384
    of a genre's word occurrences, inside one thousandth of them.

    The sketch only returns words that stand out from that bound. Genres for which it
    returns fewer than ``n`` words are filled up with others by their exact counts.
    """
    sketch = F.expr(f"approx_top_k(word, {int(n)}, {int(items_tracked)})")
    tops = pairs.groupBy("genre").agg(sketch.alias("top"))
    found = tops.select("genre", F.inline("top")).select(
        "genre", F.col("item").alias("word"), F.col("count").cast("bigint").alias("n_estimate"))
    short = tops.where(F.size("top") < n).select("genre")
    others = (pairs.join(short, "genre", "left_semi").groupBy("genre", "word")
              .agg(F.count(F.lit(1)).alias("n_estimate")).join(found, ["genre", "word"], "left_anti"))
    ranked = top_n_per_group(found.unionByName(others), ["genre"],
                             [F.col("n_estimate").desc(), F.col("word").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "word", "n_estimate")
