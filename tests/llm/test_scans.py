"""Scans and encoders on small made-up texts, none of them real credentials or people."""

import os

import numpy as np
import pytest
import sentencepiece

from tessera.llm import decontamination, personal, pieces, quality, secrets, tokens

TEXT = "mail ann.b@example.com or +1 (555) 010-9999, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111"


def test_personal_patterns():
    found = {(kind, TEXT[start:end]) for kind, start, end in personal.labelled_entities(TEXT)}
    assert found == {("email", "ann.b@example.com"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")}


def test_copies_do_not_hide_disclosing_terms(spark):
    """The person and the address are made up."""
    words = np.random.default_rng(2).choice(["red", "blue", "green", "white", "black", "brown"], (4, 60))
    around = [" ".join(row) for row in words]
    texts = [f"{a} Quillfeather quillfeather@example.com {a}" for a in around[:3]] + [around[3]]
    rows = list(enumerate(texts + texts[:1] * 10))
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, *(rows[r.doc_id][1][t.start:t.end] for t in r.terms)) for r in found} == {
        (i, "Quillfeather") if i != 3 else (i,) for i in range(14)}


def test_frequent_terms_are_not_counted_in_full(spark):
    met = spark.createDataFrame([(1, 10, 3), (1, 11, 3), (1, 12, 3), (2, 10, 60)], "entity long, term long, together long")
    noted = spark.createDataFrame([(10, place) for place in range(100)] + [(11, 5)] * 100, "term long, place long")
    left = personal.possibly_disclosing(met, noted, max_unknown_bits=1.0).select("entity", "term").collect()
    assert sorted(map(tuple, left)) == [(1, 11), (1, 12), (2, 10)]


def test_secret_patterns_do_not_retry():
    kinds = lambda text: [kind for kind, _, _ in secrets.labelled_secrets(text)]
    assert kinds("Password: 'abcdef'") == ["assign"]
    assert kinds("secret:token:abcdefgh") == []
    assert kinds("AKIA" + "A1" * 8 + " " + "0f" * 12) == ["access", "hex"]


def test_random_strings_of_any_kind_and_length(spark):
    """The keys are made up of random characters, the prose of letters before an e."""
    draw = np.random.default_rng(5)
    key = lambda letters, size: "".join(draw.choice(list(letters), size))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    prose = lambda: " ".join(letter + "e" for letter in draw.choice(list(mixed), 200))
    rows = [(i, f"{prose()} token={key(mixed, 40)}") for i in range(200)]
    keys = [key(mixed[:52], 20), key(mixed, 16)]
    rows += [(200, f"été {keys[0]} {prose()}"), (201, f"{prose()} {'aebece' * 4} 🎉 {keys[1]}"), (202, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert [(r.doc_id, texts[r.doc_id][s.start:s.end]) for r in sorted(found) for s in r.secrets
            if s.kind == "random"] == [(200, keys[0]), (201, keys[1])]


def test_forest_isolates_unusual_rows():
    rows = np.random.default_rng(3).uniform(0.4, 0.6, (500, 4))
    forest = quality.IsolationForest.fit(rows[:400], np.zeros(4), np.ones(4) * 3)
    assert forest.score(np.full((1, 4), 2.5))[0] > forest.score(rows[400:]).max()


def test_texts_are_measured_before_they_meet_labels(spark):
    documents = spark.createDataFrame([(1, "one two"), (2, "three"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, 1)], "doc_id long, quality int")
    measured = quality.labelled_statistics(documents, labels)
    assert sorted((r.doc_id, r.n_words) for r in measured.collect()) == [(1, 2), (3, 0)]
    plan = measured._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")


def test_any_token_without_decoding():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50_000, 2**31], 3000)
    levels = tokens.pack(ids)
    assert tokens.unpack(levels).tolist() == ids.tolist() == [tokens.token_at(levels, i) for i in range(3000)]


@pytest.mark.parametrize("text", ["", "  a  b ", "日本語 🎉x", "▁a ▁▁b", "x" * 500, "\t\n x \n\n y", "<s> a", "   "])
def test_pieces_equal_the_library(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    units = pieces.MergeVocabulary(model).encode_units(pieces._cut(text))
    ids = np.frombuffer(b"".join(units), np.int32).tolist()
    assert ids == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)


def test_contamination(spark):
    documents = spark.createDataFrame(
        [(1, "x b c d e f g h i j K, l"), (2, "only a b"), (3, None), (4, "b c d e f g h i j")],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "b c d e f g h i j k l m"), (8, "a-b"), (9, None)],
                                      "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark).collect()}
    assert {i: r["items"] for i, r in found.items()} == {1: [7], 2: [8], 3: [], 4: []}
    assert found[1].longest == 11 and [(h.start, h.end) for h in found[1].hits] == [(1, 12)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(documents, benchmark).collect()) == [3, 4]
