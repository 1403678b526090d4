"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents its predecessor
kept, and returns them with the columns of ``documents``; the last returns the
token ids. ``run`` writes every stage's result to the shared checkpoint folder
and reads it back as the next one's input, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, exact_dedup, mixing, quality_rules, simhash_dedup
from tillsight.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents, and the failing lines of the others."""
    kept = quality_rules.score_quality(docs).where("kept").select("row.*", "clean_text")
    cleaned = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumns(cleaned).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents at the target weights; some come more than once."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixture."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
