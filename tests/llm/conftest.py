import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, mix string, id long"

# Made-up rows with everything that stored documents may have: NULLs, empty, blank and very long
# texts, copies, repeated rows, and extra columns named like the operators' own.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", "b"),
    (2, "The quick  brown fox jumps over the lazy dog near the old river bank today\n", "en", "b"),
    (3, None, None, None),
    (4, "", "en", "a"),
    (5, " \t\n", None, "a"),
    (6, "word " * 9000 + "end", "en", "c"),
    (7, "word " * 9000 + "end.", "en", "c"),
    (8, "Señor, ¿dónde está la biblioteca? 🙂 <|endoftext|> fin", "es", None),
    (8, "Señor, ¿dónde está la biblioteca? 🙂 <|endoftext|> fin", "es", None),
    (9, "x", None, "a"),
    (None, "x", "en", "a"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, lang, source, 0, -1, "clash", 77) for i, t, lang, source in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def stored_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
