from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, name string"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: empty, white, long, repeated and in several scripts."""
    long = " ".join(f"word{i % 977} and{i % 31}" for i in range(20_000))
    return [
        None, "", " \n\t ", "one", "one two", "one  two", " one two", "One Two", "one two three four five six seven", "one two three four five six seven",
        "one two three four five six eight", long, long, long + " end", long.replace("word5 ", "word6 ", 1), "Ärger über Öl fern\nÄrger über Öl fern",
        "a line that is long enough\nshort\nA line that is long enough \nanother line of its own", "a line that is long enough\nanother line of its own\n", "x" * 50_000, "你好 世界 😀",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """A row for each odd text; further columns have names that operators use themselves."""
    sources = ["b", "a", None, "b", "b", ""]
    rows = [(i * 3, t, None, sources[i % 6], None, i, "n") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, small_root):
    return spark.read.parquet(f"{small_root}/documents.parquet")


@pytest.fixture(scope="session")
def large_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
