"""Shared helpers for corpus operators: text normalization, word patterns and document keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    struct,
    unhex,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers one full scan."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def hash_columns(*values: Column | str) -> Column:
    """Hash the values into a non-null 128-bit key. Null hashes differently from every other value."""
    digests = [
        coalesce(md5(_to_column(value).cast("string")), lit("null")) for value in values
    ]
    return unhex(md5(concat(*digests)))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def anti_join_on_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``key`` is not in the ``key`` column of ``excluded_keys``."""
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    return keyed.join(excluded_keys, "key", "left_anti").select("row.*")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per distinct ``key``, nested in a ``row`` struct to avoid column name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
