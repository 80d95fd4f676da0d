"""Deduplication operators against brute-force versions over whole small tables."""

import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tessera.llm import lines, passages, simhash, suffixes
from tessera.llm.components import connected_components


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts_by_id(documents):
    return {row.doc_id: row.text for row in documents.select("doc_id", "text").collect() if row.doc_id is not None}


@pytest.fixture(params=["generated", "odd"])
def documents(request, spark, sf001, odd_documents):
    return spark.read.parquet(f"{sf001}/documents.parquet") if request.param == "generated" else odd_documents


def test_repeated_passages(documents):
    texts = {i: words_of(t) for i, t in texts_by_id(documents).items()}
    windows = lambda words: [tuple(words[i:i + 35]) for i in range(len(words) - 34)]
    seen = Counter(w for words in texts.values() for w in windows(words))
    for row in passages.remove_repeated_passages(documents).where("doc_id IS NOT NULL").collect():
        gone = {j for i, w in enumerate(windows(texts[row.doc_id])) if seen[w] > 1 for j in range(i, i + 35)}
        kept = [w for i, w in enumerate(texts[row.doc_id]) if i not in gone]
        assert (row.n_words, row.n_removed, row.kept) == (len(texts[row.doc_id]), len(gone), " ".join(kept))


def test_repeated_bytes(documents):
    texts = texts_by_id(documents)
    expected, seen = {}, set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, out in zip(data, gone) if not out)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    for row in suffixes.remove_repeated_bytes(documents).where("doc_id IS NOT NULL").collect():
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id]


def test_nameless_documents_stay_whole(odd_documents):
    for found in (passages.remove_repeated_passages(odd_documents), suffixes.remove_repeated_bytes(odd_documents)):
        assert [row.n_removed for row in found.where("doc_id IS NULL").collect()] == [0]


@pytest.mark.parametrize("size, letters", [(1, 3), (2, 2), (30, 2), (300, 1), (500, 3), (800, 257)])
def test_suffix_array(size, letters):
    text = np.random.default_rng(size).integers(0, letters, size)
    assert suffixes.suffix_array(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_near_duplicate_groups(documents):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts_by_id(documents).items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least < group[i]
            group[i] = min(least, group[i])
    found = simhash.group_near_duplicates(documents).where("doc_id IS NOT NULL").collect()
    assert len(found) >= len(prints)
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in found)
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("rows", [10, 10**5, 10**7, 10**9])
def test_search_plan_finds_every_link(rows):
    both = np.full((64, 64), rows / 4) + np.eye(64) * rows / 4
    plan = simhash.plan_search(rows, both, 4)
    assert sum(threshold + 1 for _, threshold in plan) == 5
    bits = [bit for group, _ in plan for bit in group]
    assert len(bits) == len(set(bits))


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(
        spark.createDataFrame([(500, 501), (501, 500), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_shared_lines_go_after_their_first_occurrence(spark):
    passage = "\n".join(f"shared line {i}" for i in range(40))
    rows = [(2, f"own a\n{passage}\nend a"), (1, f"{passage}\nend b"), (3, "own c\nand more\nof it"), (4, None)]
    found = {r.doc_id: r for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
             .collect()}
    assert found[1].text == rows[1][1] and found[3].text == rows[2][1] and found[4].text is None
    assert found[2].n_removed > 30 and found[2].text.startswith("own a") and found[2].text.endswith("end a")


def test_repeated_runs_of_lines_go_whole(documents):
    """Every line that stands beside the same neighbour earlier goes, and no other."""
    texts, seen, expected = texts_by_id(documents), set(), {}
    for doc_id in sorted(texts):
        rows, gone = (texts[doc_id] or "").split("\n"), set()
        for line, pair in enumerate(zip(rows, rows[1:])):
            gone |= {line, line + 1} if pair in seen else set()
            seen.add(pair)
        expected[doc_id] = "\n".join(row for line, row in enumerate(rows) if line not in gone)
    found = lines.remove_repeated_lines(documents).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.text or "" for r in found} == expected


@pytest.mark.parametrize("size", [2, 3, 5])
def test_short_shared_passages_go_whole(spark, size):
    passage = "\n".join(f"shared line {i}" for i in range(size))
    rows = [(i, f"own {i}\n{passage}\nend {i}") for i in range(3)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: rows[0][1], 1: "own 1\nend 1", 2: "own 2\nend 2"}


def test_lines_of_odd_documents(odd_documents):
    found = lines.remove_repeated_lines(odd_documents)
    assert found.columns == [*odd_documents.columns, "n_lines", "n_removed"]
    assert found.count() == odd_documents.count()


def test_empty_tables(no_documents):
    for found in (passages.remove_repeated_passages(no_documents), suffixes.remove_repeated_bytes(no_documents),
                  simhash.group_near_duplicates(no_documents), lines.remove_repeated_lines(no_documents)):
        assert found.count() == 0
