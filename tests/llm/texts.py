"""Synthetic test data and pure Python reference implementations of tokenization and shingling."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key content text_hash spans document score label fold ids start length offset kept "
    "n_words item_id host file toxic draw"
).split()
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    seed: object, count: int, alphabet: str = "aeioulnrstdm"
) -> list[str]:
    """Generate random words that are deterministic for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def text(seed: object, count: int, alphabet: str = "aeioulnrstdm") -> str:
    return " ".join(generate_words(seed, count, alphabet))


def words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def shingles(content: str | None) -> set[tuple[str, ...]]:
    tokens = words((content or "").translate(_LOWERCASE_TABLE))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second)


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from rows, adding extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )
