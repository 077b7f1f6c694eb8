"""Helpers for building small test corpora from synthetic words."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "size",
        "key",
        "host",
        "kept",
        "count",
        "position",
        "numbers",
        "place",
    ),
    *("length", "start", "block", "score", "digest", "learns", "toxic", "a.b"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï çödé 😀 a b \x00 İx",
    "x" * 70_000,
)


def generate_text(seed: object, num_words: int, line_words: int | None = None) -> str:
    """Generate random text. Texts from different seeds almost never share a word bigram."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices("bdklmnoprsuz", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]
    step = line_words or num_words
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding columns to test name collisions."""
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)
    return docs_df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def add_duplicate_and_null_ids(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus two copies of the first: an exact duplicate and one with a null ID."""
    return [*rows, rows[0], (None, *rows[0][1:])]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
