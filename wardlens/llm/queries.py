"""Corpus queries that run each operator with production settings, given a session and data directory.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet`` and
``embeddings.parquet``. Each query processes the full table and summarizes the operator's output in
columns that are easy to compare between runs.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    signum,
    size,
    sort_array,
    transform,
)

from wardlens.llm import (
    embedding_duplicates,
    licenses,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    rule_ensemble,
    secret_scan,
    sharding,
    tokens,
)
from wardlens.operators.sizing import repartition_if_needed
from wardlens.sources.parquet import table_path
from wardlens.sources.scratch import new_scratch_path

PSEUDONYM_KEY_SETTING = "spark.wardlens.pseudonyms.secret"
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 4096
VOCABULARY = tokens.Vocabulary("word_bpe_49k.json", end_id=1, word_by_word=True)
MIN_QUALITY_SCORE = 0.3

_DEMO_KEY = "a key for trials, known to everyone"
_log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_if_needed(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus the kind and span of each replacement.

    The key is read from ``PSEUDONYM_KEY_SETTING`` in the session config. If unset, a public demo
    key is used, which lets anyone reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        _log.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return pseudonyms.pseudonymize(
        read_documents(spark, data_dir), key.encode()
    ).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        _format_spans(col("pseudonyms")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a span digest for plaintext secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    plaintext_kinds = list(secret_scan.PATTERNS)
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in plaintext_kinds
        ],
        sha2(_format_spans(filter_by_kind(*plaintext_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates.

    Documents are linked when their 4-word shingles have a Jaccard similarity of at least 0.8.
    """
    config = near_duplicates.SimilarityConfig(shingle_words=4)
    groups_df = near_duplicates.near_duplicate_groups(
        read_documents(spark, data_dir), config
    )
    return groups_df.drop("text_hash")


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards and list their rows, with each row's shard after resharding to 17.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. ``law`` names the
    sharding guarantee: the shard depends only on the key.
    """
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(read_documents(spark, data_dir), output_dir, SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.read_shards(spark, output_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, distances from natural language and filter decision."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality_rules.assess_quality(docs).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token id checksum and position in a 4096-token sequence."""
    chunks_df = tokens.tokenize_and_chunk(
        read_documents(spark, data_dir), VOCABULARY, SEQUENCE_TOKENS
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.place_pieces(checksums_df, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_copy_counts(docs, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels of 80% of the ids.

    The other 20%, selected by a checksum of the id, are marked ``held_out`` for evaluation.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    train_labels_df = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out
    )
    model = rule_ensemble.fit_rule_ensemble(
        docs, train_labels_df.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return rule_ensemble.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, license labels and match score.

    The score is 1 for a phrase match, otherwise the highest template containment, or 0 if the
    document has no labels.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.containment"), signum(size("phrases"))).alias(
            "score"
        ),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and the minimum id in its connected component.

    Vectors are neighbors when their cosine similarity is at least 0.95.
    """
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_duplicates.embedding_duplicate_groups(embeddings_df)


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
