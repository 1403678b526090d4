"""Removal of lines that many documents share.

Lines are normalised, hashed and counted by distinct documents. Only hashes
and positions are exchanged between tasks; each text moves once, to meet the
positions of the lines it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import (
    WHITE_SPACE,
    bind,
    lower_ascii,
    per_salt,
    salt,
    salts_seen,
    text_of,
)

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed(key: Column) -> tuple[Column, Column]:
    """96 bits of hash, enough to tell apart the lines of any corpus."""
    return F.xxhash64(key).alias("hash_a"), F.hash(key).alias("hash_b")


def shared_lines(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """Hashes of the normalised lines found in at least ``min_documents`` rows,
    one row for each salt of the documents that hold them."""
    keys = docs.select(
        salt(F.col("doc_id")).alias("salt"),
        F.explode(F.array_distinct(F.transform(_lines(text_of()), _key))).alias("key"),
    ).where(F.char_length("key") >= min_chars)
    counted = (
        keys.select("salt", *_hashed(F.col("key")))
        .groupBy("hash_a", "hash_b")
        .agg(F.count("*").alias("n"), salts_seen().alias("seen"))
    )
    return per_salt(counted.where(F.col("n") >= min_documents).drop("n"))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text without its shared lines,
    n_lines before dropping and n_dropped.

    A line counts once per row however often the row repeats it, and a row
    that repeats another one counts as a document of its own. A null text is
    one empty line. Lines shorter than ``min_chars`` always stay.
    """
    shared = shared_lines(docs, min_documents, min_chars)
    texts = docs.select(
        "doc_id", text_of().alias("text"), F.xxhash64(text_of()).alias("text_hash")
    )
    placed = texts.select(
        "doc_id",
        "text_hash",
        salt(F.col("doc_id")).alias("salt"),
        F.posexplode(F.transform(_lines(F.col("text")), _key)).alias("at", "key"),
    ).select("doc_id", "text_hash", "salt", "at", *_hashed(F.col("key")))
    dropped = (
        placed.join(shared, ["hash_a", "hash_b", "salt"], "left_semi")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("of_hash"))
        .agg(F.collect_set("at").alias("gone"))
    )
    same = texts.doc_id.eqNullSafe(dropped.id) & (texts.text_hash == dropped.of_hash)
    gone = F.coalesce(F.col("gone"), F.array().cast("array<int>"))

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n").alias("text"),
        )

    return (
        texts.join(dropped, same, "left")
        .select("doc_id", bind(_lines(F.col("text")), rest).alias("rest"), gone.alias("gone"))
        .select("doc_id", "rest.text", "rest.n_lines", F.size("gone").cast("long").alias("n_dropped"))
    )
