"""Jobs over the ``documents`` table of a data folder, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    bpe,
    exact_dedup,
    language_model,
    lexical_search,
    line_dedup,
    merkle_manifest,
    mixing,
    packed_ids,
    personal_data,
    quality_rules,
    repeated_passages,
    section_tokens,
    simhash_dedup,
)
from tillsight.session import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, for each document."""
    return exact_dedup.mark_copies(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the keep-or-reject verdict of every document."""
    return quality_rules.score_quality(documents(spark, data_dir)).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
    )


def texts_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's text after lines found in many documents are gone."""
    return line_dedup.drop_shared_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash_dedup.near_groups(documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return bpe.decode_ids(bpe.encode_texts(documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens.count_section_tokens(documents(spark, data_dir))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and list what they hold."""
    path = new_run_dir(spark, "token-ids")
    packed_ids.write_ids(documents(spark, data_dir), path)
    return packed_ids.read_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mixture at the target weights holds each document."""
    return mixing.plan_mixture(documents(spark, data_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a trained model and a unigram model."""
    return language_model.score_texts(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each regular kind."""
    found = personal_data.find_personal_data(documents(spark, data_dir))
    return found.withColumn("base_sha256", F.sha2("rule_spans", 256)).drop("rule_spans")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each text of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical_search.search(documents(spark, data_dir), benchmark)


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of all documents and verify each one against its root.

    Documents of a fixed seventh are changed before they are verified, which the
    manifest must notice: their n_chars is one more than when it was written.
    """
    docs = documents(spark, data_dir)
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    fields = {name: F.col(name) for name in merkle_manifest.FIELDS}
    leaf = merkle_manifest.leaf_digest(*fields.values())
    fields["n_chars"] = F.col("n_chars").cast("long") + 1
    tampered = merkle_manifest.leaf_digest(*fields.values())
    leaves = docs.select(
        merkle_manifest.branch_of("lang").alias("branch"),
        "doc_id",
        leaf.alias("leaf"),
        F.when(changed & F.col("n_chars").isNotNull(), tampered).otherwise(leaf).alias("claim"),
    )
    proofs = merkle_manifest.write_manifest(leaves, new_run_dir(spark, "manifest"))
    siblings = F.transform("steps", lambda s: F.lower(F.hex(F.concat(s.before, s.after))))
    proofs = proofs.withColumn("folded", merkle_manifest.folded(F.col("claim"), F.col("steps")))
    return proofs.select(
        "doc_id",
        *[F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")],
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        F.lower(F.hex("folded")).alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document's text after long passages found elsewhere are gone."""
    return repeated_passages.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
