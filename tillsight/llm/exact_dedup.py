"""Exact deduplication of texts by skew-safe combining.

Copies are merged where they are read, then by salted digest, then over the
salts. Every merge groups by the whole text besides its digest, so texts are
compared in full. A text that makes up a third of all rows is spread over the
salts and never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import id_key, per_salt, salt, salts_seen, text_of


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` (its largest doc_id),
    ``group_size`` and ``seen`` (the salts of its rows).

    Null texts count as empty. A null doc_id never wins over another one.
    """
    keyed = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", "text", _digest(F.col("text")).alias("digest"), salt(F.col("doc_id")).alias("salt")
    )
    salted = keyed.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    merged = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        salts_seen().alias("seen"),
    )
    return merged.drop("text")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows equal in both doc_id and text can't be told apart, so all of them
    carry the same ``kept``. An empty table gives an empty result. Other
    columns are not read.
    """
    rows = docs.select(
        "doc_id", _digest(text_of()).alias("digest"), salt(F.col("doc_id")).alias("salt")
    )
    return rows.join(per_salt(copy_groups(docs)), ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows equal in both doc_id and text, one stays.
    """
    rows = docs.select(
        F.struct("*").alias("row"), id_key().alias("id"), _digest(text_of()).alias("digest")
    )
    winners = copy_groups(docs).select(id_key("keep_id").alias("id"), "digest")
    kept = rows.join(winners, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    return kept.select("row.*")
