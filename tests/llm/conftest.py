import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A small documents table from (doc_id, text) or (doc_id, text, lang, source) rows made up for a test."""
    def make(rows):
        full = [(*r, None, None)[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in full], DOC_SCHEMA)
    return make


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/documents.parquet")


# Rows made up for the tests: nulls, empties, repeats, case changes, one very long text.
ODD_ROWS = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "The River"), (5, "the river"), (6, "THE RIVER"), (7, "ÉTÉ"), (8, "été"),
    (9, "one two three four five six"), (9, "one two three four five six"), (None, "no id"), (None, None),
    (10, "word " * 60_000), (11, "a b  c"), (12, "12 34 56"),
]


@pytest.fixture(scope="session")
def odd_rows(make_docs):
    return make_docs(ODD_ROWS)
