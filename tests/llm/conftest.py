import pytest

SCHEMA = "doc_id long, text string, lang string, source string, _bucket string, n_words string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, repeats, a long text and extra columns
    named like ones that the operators add."""
    words = [f"word{i % 97}x{i % 13}" for i in range(3000)]
    rows = [
        (None, "a text without an id, long enough for a shingle"), (1, None), (2, ""), (3, " \t\n "), (4, "one"),
        (5, " ".join(words[:300])), (6, " ".join(words[:300])), (6, " ".join(words[:300])), (7, " ".join(words[:299])),
        (8, " ".join(words)), (9, "Line one.\nLine one.\nLine two."), (10, "日本語 の テキスト é İ \x00 a\x00b"), (11, "ONE"),
    ]
    return spark.createDataFrame([(i, t, "en" if t else None, None, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
