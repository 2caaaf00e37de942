"""Queries that run each corpus operator with its production parameters on the full tables in a data directory.

Texts and token ids are reported as digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.llm.byte_pairs import encode_byte_pairs
from tollscope.llm.corpus import assign_fold, read_table
from tollscope.llm.cotraining import quality_scores
from tollscope.llm.license_scan import find_licenses
from tollscope.llm.merkle_manifest import MerkleManifest
from tollscope.llm.minhash import MinHash
from tollscope.llm.near_dedup import near_duplicate_groups
from tollscope.llm.neighbours import nearest_neighbours
from tollscope.llm.packing import pack_documents
from tollscope.llm.quality_rules import (
    BASE_POLICY,
    passes_policy,
    rule_ablations,
    rule_ledger,
    get_or_create_ledger,
)
from tollscope.llm.secret_scan import BASE_RULES, find_secrets
from tollscope.llm.sentence_pieces import encode_pieces
from tollscope.llm.substring_dedup import repeated_passages
from tollscope.llm.token_alignment import SIZE_COLUMNS, TokenAlignment
from tollscope.llm.toxicity import toxicity_scores

QUERY_ID_STEP = 100
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels must not be used for training."""
    return F.coalesce(assign_fold(4) == 2, F.lit(False))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; return removal counts and a digest of the remaining text."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality from its content, its metadata, and both."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = quality_scores(read_table(spark, data_dir, "documents"), train_labels)
    return scores.withColumns(
        {"kept": F.col("score") >= QUALITY_THRESHOLD, "held_out": is_held_out()}
    )


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a digest for the base rules, and spans for all rules."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("secrets", lambda span: span["rule"] < len(BASE_RULES))
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 4,096-token training sequences."""
    return with_piece_digests(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_piece_digests(pieces: DataFrame) -> DataFrame:
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return _round_trip_digests(
        encode_pieces(read_table(spark, data_dir, "documents"), decode=True), " "
    )


def _round_trip_digests(encoded: DataFrame, separator: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), separator), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base and current policies, including its metrics and failure bitmask."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_flags = (~passes_policy(BASE_POLICY)).alias(
        "base_failed"
    ), passes_policy().alias("kept")
    return ledger.select(
        *base_columns, *policy_flags, *ledger.drop(*base_columns).columns
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """For each policy and rule, count the documents kept with and without the rule.

    If ``ledger_path`` contains a ledger from a previous run, the texts are not read.
    """
    return rule_ablations(
        get_or_create_ledger(read_table(spark, data_dir, "documents"), ledger_path)
    )


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with the text windows that are evidence for and against it."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    window_columns = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *window_columns
    )


def merkle_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf, subroot, root and proof digest in a Merkle manifest grouped by language."""
    return with_proof_digest(
        MerkleManifest.build(read_table(spark, data_dir, "documents")).verify()
    )


def with_proof_digest(proofs: DataFrame) -> DataFrame:
    digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def cross_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens, and report how frequent the aligned pairs are."""
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    metrics_df = TokenAlignment(
        read_table(spark, data_dir, "documents"), digest
    ).measures()
    return metrics_df.select(
        "doc_id", *SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return _round_trip_digests(
        encode_byte_pairs(read_table(spark, data_dir, "documents"), decode=True), ","
    )
