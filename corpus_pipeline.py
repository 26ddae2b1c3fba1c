"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written to shared storage, so losing an executor never forces an earlier stage to be recomputed.
All stages except the last preserve their input columns. See the operators' docstrings for how
nulls and duplicate rows are handled. Every stage accepts an empty DataFrame.

Run as a resumable job: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from wardlens.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    queries,
    secret_scan,
)
from wardlens.session import build_session
from wardlens.sources import filesystem
from wardlens.sources.scratch import new_scratch_path, scratch_scope
from wardlens.sources.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlikely to be natural language."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping the lowest ID."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials, and recompute ``n_chars`` if present."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Copies keep the original ID."""
    return mixing.mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token IDs and sequence position."""
    packed_df = packing.pack_documents(
        docs, queries.VOCABULARY, queries.SEQUENCE_TOKENS
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    return _run_pending_stages(
        TableStore(spark, new_scratch_path(spark, "corpus")), sf_dir
    )


def prepare_corpus(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, int]:
    """Publish each stage's output and the final ``sequences`` table, and return their row counts.

    ``output_dir`` is the root of a ``TableStore``. After a failure, the job resumes from the first
    incomplete stage. Completed stages never rerun, so use a new directory if the input changes.
    """
    store = TableStore(spark, output_dir)
    source_path = filesystem.qualify_path(spark, data_dir)
    if store.marks.setdefault("source", source_path) != source_path:
        raise ValueError(f"{output_dir} holds the corpus of {store.marks['source']}")
    chunks_df = _run_pending_stages(store, data_dir)
    if "sequences" not in store:
        _publish(store, "sequences", packing.assemble_sequences(chunks_df))
    return store.marks["rows"]


def _run_pending_stages(store: TableStore, data_dir: str) -> DataFrame:
    """Run the stages not yet in the store, deleting each one's scratch tables once published."""
    docs = queries.read_documents(store.spark, data_dir)
    for name, stage in STAGES:
        if name not in store:
            with scratch_scope():
                _publish(store, name, stage(store.spark, docs, data_dir))
        docs = store.read(name)
    return docs


def _publish(store: TableStore, name: str, rows: DataFrame) -> None:
    store.marks.setdefault("rows", {})[name] = store.replace(name, rows)
    store.publish()


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="where the tables go; name it again to resume"
    )
    args = vars(parser.parse_args())
    with build_session("corpus") as spark:
        print(json.dumps(prepare_corpus(spark, **args), indent=2))


if __name__ == "__main__":
    main()
