"""Words that differ by a single character, found without comparing all words with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_variants(words: DataFrame) -> DataFrame:
    """Pairs of words that inserting, deleting or replacing one character turns into each other.

    ``words`` has word and n, each word once. Returns word_a, word_b (word_a first in code-point
    order), n_a, n_b. Every word is listed under all forms that lack one of its characters: two
    words with the same form and gap differ in that character alone, and a form that is a word
    itself is the shorter variant.
    """
    gaps = words.where(F.length("word") > 0).select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("gap"))
    form = F.concat(F.expr("substring(word, 1, gap - 1)"), F.expr("substring(word, gap + 1)"))
    forms = gaps.select("word", "n", "gap", form.alias("form"))
    replaced = (forms.toDF("word_a", "n_a", "gap", "form").join(forms.toDF("word_b", "n_b", "gap", "form"), ["gap", "form"])
                .where("word_a < word_b").select("word_a", "word_b", "n_a", "n_b"))
    # Two gaps in a run of one letter give the same form.
    shorter = forms.select("word", "n", "form").distinct().join(words.toDF("form", "n_form"), "form")
    first = F.col("form") < F.col("word")
    shortened = shorter.select(F.least("form", "word"), F.greatest("form", "word"), F.when(first, F.col("n_form")).otherwise(F.col("n")),
                               F.when(first, F.col("n")).otherwise(F.col("n_form")))
    return replaced.union(shortened)
