import pytest

LONG = "lorem ipsum dolor sit amet " * 4000
# Texts made up for the tests: copies that differ in white space, near copies, odd characters, empty and null ones.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog and runs on.", "b"),
    (2, "The  quick brown fox\tjumps over the lazy dog and runs on.", "a"),
    (3, "The quick brown fox jumps over the lazy dog and runs on.", "b"),
    (4, None, None),
    (5, "", "a"),
    (6, " \n\t", "b"),
    (7, LONG, "b"),
    (8, LONG, "a"),
    (9, LONG + "x", "a"),
    (10, "ΑΣ straße 日本語 🙂🙂 é <|endoftext|> it's", ""),
    (10, "ΑΣ straße 日本語 🙂🙂 é <|endoftext|> it's", ""),
    (None, "no id here", "c"),
    (None, None, "c"),
    (11, "one", "c"),
    (-5, "x" * 9000, "c"),
    (12, "x" * 9000 + " y", "c"),
]
SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint, "
    # Columns of other uses whose names could clash with the operators' own.
    "name string, block int, pos int, size string, count int, row string, next int, fingerprint string, copies int"
)


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, s, "en", len(t or "") or None, "n", 1, 2, "s", 3, "r", 4, "f", 5) for i, t, s in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
