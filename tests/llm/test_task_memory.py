"""Tests that a task's memory use outside the JVM heap does not grow with input text size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from wardlens.llm import near_duplicates, queries, secret_scan, tokens

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
OPERATORS = {
    "sketch": near_duplicates.sketch_documents,
    "find": secret_scan.find_secrets,
    "redact": secret_scan.redact_secrets,
    "cut": lambda docs: tokens.tokenize_and_chunk(docs, queries.VOCABULARY, 4096),
}


def long_documents(session):
    text = repeat(lit("word "), 2000).alias("text")
    return session.range(1000, numPartitions=1).select(col("id").alias("doc_id"), text)


@pytest.mark.parametrize("name", OPERATORS)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, name):
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_SETTING)
    docs = long_documents(session)
    OPERATORS[name](docs)
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert batch_sizes_df.agg(F.max("size")).first()[0] < 3 * 2**20


def test_configured_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, "7m")
    secret_scan.redact_secrets(long_documents(session))
    assert session.conf.get(MAX_BATCH_BYTES_SETTING) == "7m"


def test_word_cache_is_not_copied_for_new_batch(monkeypatch):
    definition = queries.VOCABULARY.definition()
    copied_bytes = []
    original_concat = pa.concat_arrays
    encoder = tokens._CachingWordEncoder(definition)
    texts = pa.array(["w7 new w49999 w7", "", "w0"])
    for start in (0, 25_000):
        encoder.encode(
            pa.array([" ".join(f"w{n}" for n in range(start, start + 25_000))])
        )

    def concat_spy(arrays):
        copied_bytes.append(sum(array.nbytes for array in arrays))
        return original_concat(arrays)

    monkeypatch.setattr(pa, "concat_arrays", concat_spy)
    actual = encoder.encode(texts)
    expected = tokens._Encoder(definition).encode(texts)
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]
    assert sum(copied_bytes) < 1000
