"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.sources.tables import create_local_dataframe

SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po",
    "bb": "sch ung ver ber ach keit ö ß",
    "cc": "да но ми ру ска пол ен ой",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row size start count chunk score spans lines group block first keep text_key a.b".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


EDGE_CASE_ROWS = [
    (9001, None, "aa", "main"),
    (9002, "", None, None),
    (9003, " \t\r\n\x0b\x0c ", "aa", None),
    (9004, "12 34 !?", None, "main"),
    (None, generate_text(9005, 30), "aa", "main"),
    (None, None, None, None),
    (9006, generate_text(9006, 30), "aa", "side"),
    (9006, generate_text(9006, 30), "aa", "side"),
    (9006, generate_text(9007, 30), "aa", "side"),
    (-9008, "Ünï CODE 😀 \x00 İ ſ", None, "é"),
    (9009, generate_text(9009, 60_000), "aa", "main"),
    (2**62, "ka" * 50_000, "aa", "side"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, *("aa", "main")[len(row) - 2 :]) for row in rows]
    docs = create_local_dataframe(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    ).coalesce(3)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
