"""Title cleaning, one expression at a time and as the whole chain."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import text

# A made-up lexicon for these cases: the English, Italian and French stop words
# the cases touch.
LEXICON = ["the", "a", "an", "of", "don't", "è", "la", "il", "le", "l'"]

# Input title, expected counted words.
CASES = [
    ("Toy Story 2 (1999)", ["toy", "story"]),
    ("Matrix, The (1999)", ["matrix"]),
    ("Rocky III (1982)", ["rocky"]),
    ("Se7en (1995)", ["seen"]),
    ("Friday the 13th", ["friday", "th"]),
    ("Piranha 3D", ["piranha"]),
    ("X-Men", ["men"]),
    ("L'avventura", ["avventura"]),
    ("part_ii", ["partii"]),
    ("Léon", ["léon"]),
    ("Mix Civil Mild", ["civil", "mild"]),
    ("iiii mmmm", ["iiii"]),
    ("Henry V.Returns", ["henry", "returns"]),
    ("L.A. Confidential", ["a", "confidential"]),
    ("Life (Vita è bella, La)", ["life", "vita", "bella", "la"]),
    ("Don't Blink", ["blink"]),
    ("Spider-Man", ["spiderman"]),
    ("Ocean's Eleven", ["oceans", "eleven"]),
    ("8½ — WALL·E", ["½", "—", "wall·e"]),
    ("New York, New York", ["new", "york", "new", "york"]),
    ("red\u00a0blue\u001fgreen", ["red", "blue", "green"]),
    ("1984 (1956)", []),
    ("  lead\ttab\nline\r\n", ["lead", "tab", "line"]),
    ("Part IV: II. Return", ["part", "return"]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, title string")
    return {r.id: r for r in df.select(
        "id", text.clean_words(F.col("title"), LEXICON).alias("words"),
        text.clean_text(F.col("title"), LEXICON).alias("clean")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_counted_words(cleaned, i):
    assert cleaned[i].words == CASES[i][1]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_words_are_tokens_of_the_clean_title(cleaned, i):
    assert cleaned[i].clean.split() == cleaned[i].words


def test_single_steps(spark):
    df = spark.createDataFrame([("Se7en (1995)",), ("Part IV",), ("Spider-Man",), ("CŒUR",),
                                ("Mix Civil iiii Léon II.",), (None,)], "t string")
    rows = df.select(text.strip_digits(F.col("t")).alias("d"),
                     text.strip_roman_numerals(F.col("t")).alias("r"),
                     text.strip_punctuation(F.col("t")).alias("p"),
                     text.lowercase(F.col("t")).alias("l")).collect()
    assert rows[0].d == "Seen ()"
    assert rows[1].r == "Part "
    assert rows[2].p == "SpiderMan"
    assert rows[3].l == "cœur"
    assert rows[4].r == " Civil iiii Léon "
    assert rows[5].d is None and rows[5].r is None and rows[5].p is None


def test_clean_text_keeps_null_and_empties(spark):
    df = spark.createDataFrame([(None,), ("",), ("1984 (1956)",), ("Se7en (1995)",)], "t string")
    got = [r.c for r in df.select(text.clean_text(F.col("t"), LEXICON).alias("c")).collect()]
    assert got == [None, "", "", "seen "]


def test_tokens_never_empty(spark):
    df = spark.createDataFrame([("  a  b\t\tc  ",), ("",), (" ",)], "t string")
    assert [r.x for r in df.select(text.tokens(F.col("t")).alias("x")).collect()] == \
        [["a", "b", "c"], [], []]


def test_whitespace_set_is_pythons():
    import sys
    spaces = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    assert text.WHITESPACE_CHARS == spaces
