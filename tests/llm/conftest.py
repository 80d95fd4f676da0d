import pytest

# Made up for the tests: short, long, null, empty, blank and repeated texts under odd ids.
WORDS = [f"w{i}" for i in range(300)]
PASSAGE = " ".join(WORDS[:60])
TEXTS = [
    (1, PASSAGE), (2, f"before it {PASSAGE} after it"), (3, None), (4, ""), (5, " \n\t "), (6, "one"),
    (7, " ".join(WORDS[100:300])), (7, " ".join(WORDS[100:300])), (8, "x" * 3000), (9, "été 🎉 日本語 " * 40),
    (None, PASSAGE), (10, "a b a b a b a b " * 20), (11, f"{PASSAGE}\n{PASSAGE}"), (12, "  two  spaces "),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts beside columns whose names the operators use themselves."""
    rows = [(text, doc_id, 1, "kept") for doc_id, text in TEXTS]
    return spark.createDataFrame(rows, "text string, doc_id long, places int, key string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
