"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "owner",
    "keys",
    "lines",
    "text_hash",
    "place",
    "found",
    "cell",
    "members",
    "a.b",
    "c d",
]


def generate_words(word_count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(word_count)]


def generate_text(word_count: int, seed: int, vocabulary: int = 50_000) -> str:
    return " ".join(generate_words(word_count, seed, vocabulary))


def apply_random_edits(
    words: Sequence[str], edit_count: int, rng: random.Random, vocabulary: int = 50_000
) -> list[str]:
    """Return a copy of `words` with `edit_count` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(edit_count):
        index = rng.randrange(len(result) + 1)
        delete_count, insert_count = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[index : index + delete_count] = [
            f"w{rng.randrange(vocabulary)}"
        ] * insert_count
    return result


def make_edge_case_rows(
    long_text_word_count: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank text, a very long line, duplicates, a non-unique doc_id and extreme doc_id values."""
    long_text = generate_text(long_text_word_count, seed=900)
    typical_text = generate_text(40, seed=901)
    return [
        (9_001, None),
        (9_002, None),
        (9_003, ""),
        (9_003, ""),
        (9_004, " \t\n\r\n "),
        (9_005, long_text),
        (9_006, f"{long_text} more"),
        (9_007, typical_text),
        (9_007, typical_text),
        (9_007, generate_text(30, seed=902)),
        (None, typical_text),
        (None, generate_text(25, seed=903)),
        (None, None),
        (2**63 - 2, f"ÉCOLE 雪 🌧 \x00 {typical_text.upper()}"),
        (-(2**63), "same " * 500),
        (9_008, "same " * 20),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add CONFLICTING_COLUMNS and `extra_columns`, each with its own name as its value."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
