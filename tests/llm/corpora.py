"""Small synthetic corpora and reference implementations shared across tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00",
    "İ ß É\u00a0é 😀\u2003x",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address row doc text_hash host term score n_words label node length draw".split()
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return edited_words


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
