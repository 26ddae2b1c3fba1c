"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wardlens.llm.batches import split_batches_by_text_size, split_words
from wardlens.llm.columns import sanitized_text
from wardlens.session import limit_arrow_batch_size

# Token ids are stored as bytes: little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 * 2**20
_MAX_BATCH_TEXT_BYTES = 2 * 2**20
_ENCODE_BATCH_SIZE = 8192
_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` definition file and the end-of-document token id.

    The file is read on the driver; a relative ``path`` is resolved against ``TOKENIZER_DIR``.
    Set ``word_by_word`` if the tokenizer drops whitespace and encodes words independently. Each
    distinct word is then encoded only once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False

    def definition(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.path).read_text("utf-8")


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize documents and return one row per chunk of at most ``max_length`` tokens.

    The output has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids``. The end id is appended to every document, so a null or empty
    text yields one token. Only a document's last chunk can be shorter than ``max_length``.
    Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("the capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    # Workers reuse broadcast values across tasks, so an encoder stored here keeps its cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            encoder_cls = _CachingWordEncoder if vocabulary.word_by_word else _Encoder
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        for batch in split_batches_by_text_size(batches, _MAX_BATCH_TEXT_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            yield _build_chunk_batch(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, max_length
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - _lengths_to_offsets(chunk_counts)[doc_index]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_index] - chunk_index * max_length, max_length
    )
    offsets = (_lengths_to_offsets(chunk_lengths) * TOKEN_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_lengths), buffers),
        }
    )


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class _Encoder:
    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts[start : start + _ENCODE_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_DTYPE
        ), _lengths_to_offsets(list(map(len, encoded)))


class _CachingWordEncoder(_Encoder):
    """Encoder that caches the token ids of the first words seen, which cover the frequent ones."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # The cache grows by appending Arrow chunks, so it is never copied.
        self._known = _WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        distinct_words = words.vocabulary.cast(pa.string())
        # Look up cached words in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._known["word"], distinct_words)
        cached_ids = self._known["ids"].filter(batch_indices.is_valid())
        lookup_indices = np.full(len(distinct_words), -1)
        lookup_indices[batch_indices.drop_null().to_numpy()] = np.arange(
            len(cached_ids)
        )

        uncached_words = distinct_words.filter(lookup_indices < 0)
        lookup_indices[lookup_indices < 0] = len(cached_ids) + np.arange(
            len(uncached_words)
        )
        ids, offsets = super().encode(uncached_words)
        encoded = pa.ListArray.from_arrays(offsets, ids)
        if (
            len(uncached_words)
            and self._known.nbytes + uncached_words.nbytes + encoded.nbytes
            <= _MAX_CACHE_BYTES
        ):
            new_entries = pa.table([uncached_words, encoded], schema=_WORD_IDS_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])

        ids_per_word = pa.concat_arrays([*cached_ids.chunks, encoded]).take(
            lookup_indices[words.codes]
        )
        text_offsets = ids_per_word.offsets.to_numpy()[words.bounds]
        return ids_per_word.values.to_numpy(), text_offsets.astype(np.int64)
