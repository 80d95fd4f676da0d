"""Document quality: fixed rules, then an isolation forest over the rules' statistics.

The fixed rules reject texts that are very short or mostly repeat themselves. What
remains is scored by an isolation forest (Liu, Ting and Zhou, 2008): trees of random
splits, grown on good labelled documents, isolate unusual statistics after few splits.
The score above which a document is rejected is calibrated on all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.session import fresh_work_dir

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols_per_word", "dup_lines_per_line", "repeated_words",
          "stuttered_words", "upper_case", "digits", "distinct_words", "punctuation")
STATISTICS = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATIOS)])
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SCORE_STEPS = 1000

_SYMBOL, _UPPER, _DIGIT, _CHARACTER, _PUNCTUATION = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[0x41:0x5B] = True
_DIGIT[0x30:0x3A] = True
_CHARACTER[:0x80] = _CHARACTER[0xC0:] = True
_PUNCTUATION[list(b"!\"'(),-./:;?[]_{}~")] = True


def _duplicate_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines)), len(lines)


def statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The rules' counts and ratios of every text; null counts as empty."""
    data, offsets = tx.utf8(column)
    words = tx.Words(data, offsets)
    bounds, n_words = words.first, np.diff(words.first)
    count = lambda kind: tx.per_document(kind[data], offsets)

    hashes = tx.window_hashes(words.hash, REPEAT_WINDOW)
    inside = np.flatnonzero(words.document[:len(hashes)] == words.document[len(words) - len(hashes):])
    keys = tx.mix(hashes[inside], words.document[inside].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = tx.per_document(tx.covered(inside[twice], REPEAT_WINDOW, len(words)), bounds)

    keys = tx.mix(words.hash, words.document.astype(np.uint64))
    order = np.argsort(keys)
    distinct = np.ones(len(words), dtype=bool)
    distinct[order[1:][keys[order][1:] == keys[order][:-1]]] = False

    stutters = np.zeros(len(words), dtype=bool)
    stutters[1:] = keys[1:] == keys[:-1]

    lines = np.array([_duplicate_lines(t) for t in tx.strings(column)], np.int64).reshape(-1, 2)
    word_chars = count(tx.SPACED & _CHARACTER)
    symbols = count(_SYMBOL)
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": symbols,
        "n_dup_lines": lines[:, 0], "n_repeat_words": repeated,
        "word_length": word_chars / some_words,
        "symbols_per_word": symbols / some_words,
        "dup_lines_per_line": lines[:, 0] / np.maximum(lines[:, 1], 1),
        "repeated_words": repeated / some_words,
        "stuttered_words": tx.per_document(stutters, bounds) / some_words,
        "upper_case": count(_UPPER) / some_chars,
        "digits": count(_DIGIT) / some_chars,
        "distinct_words": tx.per_document(distinct, bounds) / np.sqrt(some_words),
        "punctuation": count(_PUNCTUATION) / some_words,
    }


def rule_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and the statistics of its whole text."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **statistics(part["text"])})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, f"doc_id long, {STATISTICS}")


def base_failed(n_words, n_repeat_words):
    """Whether the fixed rules reject a text, from columns or arrays of its counts."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


@dataclass
class IsolationForest:
    """Random splits as arrays indexed by [tree, node]; node i has children 2i + 1 and 2i + 2.

    A leaf has feature -1, and ``depth`` holds its path length, which includes the
    expected depth of the training rows that it still holds together. Splits are drawn
    on a logarithmic scale, since most ratios are near zero in ordinary texts, and from
    the whole range between ``low`` and ``high``, so that they also cut off regions in
    which no training row lies.
    """

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    normal: float
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100,
            sample: int = 256, seed: int = 1) -> IsolationForest:
        """Grow ``trees`` trees, each on ``sample`` random rows; without rows all scores are equal."""
        rng = np.random.default_rng(seed)
        size = min(sample, len(rows))
        height = max(1, int(np.ceil(np.log2(max(size, 2)))))
        shape = (trees, 2 ** (height + 1) - 1)
        forest = cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape), max(_expected_depth(size), 1.0))
        rows, low, high = _scaled(rows), _scaled(low), _scaled(high)
        for tree in range(trees):
            waiting = [(0, 0, rows[rng.choice(len(rows), size, replace=False)], low, high)] if size else []
            while waiting:
                node, level, held, low_here, high_here = waiting.pop()
                if level == height or len(held) < 2:
                    forest.depth[tree, node] = level + _expected_depth(len(held))
                    continue
                feature = rng.integers(rows.shape[1])
                split = rng.uniform(low_here[feature], high_here[feature])
                forest.feature[tree, node], forest.split[tree, node] = feature, split
                left, cut = held[:, feature] <= split, np.arange(rows.shape[1]) == feature
                waiting += [(2 * node + 1, level + 1, held[left], low_here, np.where(cut, split, high_here)),
                            (2 * node + 2, level + 1, held[~left], np.where(cut, split, low_here), high_here)]
        return forest

    def score(self, rows: np.ndarray) -> np.ndarray:
        """2 ** -(mean path length / expected length): near 1 for rows that few splits isolate."""
        rows, total = _scaled(rows), np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                chosen = feature[node]
                right = rows[at, chosen] > split[node]
                node = np.where(chosen < 0, node, 2 * node + 1 + right)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.normal)


def _scaled(ratios: np.ndarray) -> np.ndarray:
    return np.log(np.asarray(ratios, float) + 0.01)


def _expected_depth(rows: int) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of ``rows`` rows."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def fit_quality_forest(measured: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                       max_false_rejects: float = 0.003) -> IsolationForest:
    """An isolation forest with its threshold, from statistics and (doc_id, quality) labels.

    The trees grow on at most ``sample_rows`` good documents that pass the fixed rules,
    chosen by a hash of their id. The threshold is the score that finds most bad documents
    while it rejects at most a share ``max_false_rejects`` of the good ones; it uses every
    labelled document. Without bad labels, or if no score finds any, nothing is rejected.
    """
    passed = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    labelled = passed.join(labels.select("doc_id", "quality").where("quality IS NOT NULL"), "doc_id")
    good = (labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), *RATIOS).limit(sample_rows)
            .select(*RATIOS).toPandas().to_numpy(float).reshape(-1, len(RATIOS)))
    limits = labelled.agg(*(f(c) for f in (F.min, F.max) for c in RATIOS)).first()
    low, high = np.array([x or 0.0 for x in limits]).reshape(2, -1)
    forest = IsolationForest.fit(good, low, high)
    counts = (score_statistics(labelled.select("doc_id", "quality", *RATIOS), forest, "quality int")
              .groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"), "quality").count().collect())
    found = np.zeros((2, SCORE_STEPS + 2))
    for row in counts:
        found[int(row["quality"] == 1), row["step"] + 1] += row["count"]
    above = found[:, ::-1].cumsum(axis=1)[:, ::-1]
    allowed = above[1] <= max_false_rejects * above[1, 0]
    best = int(np.argmax(np.where(allowed, above[0], -1)[::-1]))
    step = SCORE_STEPS + 1 - best
    forest.threshold = (step - 1) / SCORE_STEPS if above[0, step] else 2.0
    return forest


def score_statistics(measured: DataFrame, forest: IsolationForest, keep: str) -> DataFrame:
    """The columns named in the schema string ``keep`` with the forest's score of each row."""
    names = [field.split()[0] for field in keep.split(", ")]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in RATIOS])
            yield pa.RecordBatch.from_pydict({**{c: batch[c] for c in names}, "score": forest.score(rows)})

    return measured.mapInArrow(score, f"{keep}, score double")


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the fixed rules' counts, base_failed, score and kept.

    Null and empty texts have no words and fail the fixed rules. Repeated rows are judged
    alike, each in its own row; columns other than doc_id and text are not read.
    """
    spark = documents.sparkSession
    folder = fresh_work_dir(spark, "quality")
    rule_statistics(documents).write.parquet(folder)
    measured = spark.read.parquet(folder)
    forest = fit_quality_forest(measured, labels)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (score_statistics(measured, forest, f"doc_id long, {counts}")
            .select("doc_id", *COUNTS, failed.alias("base_failed"),
                    (~failed & (F.col("score") < forest.threshold)).alias("kept"), "score"))


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``rule_statistics`` of the documents that have a label.

    Texts are measured where they are; only their statistics are moved to meet the labels.
    """
    return rule_statistics(documents).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    spark = documents.sparkSession
    folder = fresh_work_dir(spark, "quality")
    labelled_statistics(documents, labels).write.parquet(folder)
    forest = fit_quality_forest(spark.read.parquet(folder), labels)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            found = statistics(part["text"])
            failed = base_failed(found["n_words"], found["n_repeat_words"])
            score = forest.score(np.column_stack([found[c] for c in RATIOS]))
            yield part.filter(pa.array(~failed & (score < forest.threshold)))

    return documents.mapInArrow(keep, documents.schema)
