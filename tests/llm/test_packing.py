"""Tests that packing plans are valid and efficient, and that packed token IDs round-trip."""

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_rows
from tests.rows import collect_records, table, values
from wardlens.llm import queries
from wardlens.llm.packing import assemble_sequences, pack_documents, place_pieces
from wardlens.llm.packing_plan import plan_packing
from wardlens.llm.tokens import TOKEN_DTYPE, tokenize_and_chunk


@pytest.fixture(scope="module")
def pieces_of():
    """Return a function that computes the expected chunks using the tokenizer directly."""
    tokenizer = Tokenizer.from_str(queries.VOCABULARY.definition())

    def chunk_documents(docs: list[tuple], capacity: int) -> Counter:
        chunks = Counter()
        for doc_id, text in docs:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
                TOKEN_DTYPE,
            )
            for chunk_index, start in enumerate(range(0, len(ids), capacity)):
                chunks[
                    doc_id, chunk_index, ids[start : start + capacity].tobytes()
                ] += 1
        return chunks

    return chunk_documents


def count_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Count sequences in (sequence, offset, length) rows, asserting no gap, overlap or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def count_planned_sequences(
    histogram: dict[int, int], capacity: int, num_groups: int, share: float
) -> int:
    placements, ranks = [], Counter()
    plan = plan_packing(histogram, capacity, num_groups, share)
    for length, rank, count, first_seq, per_seq, offset in plan:
        assert rank == ranks[length]
        ranks[length] += count
        placements += [
            (first_seq + n // per_seq, offset + n % per_seq * length, length)
            for n in range(count)
        ]
    assert ranks == histogram
    return count_sequences(placements, capacity)


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_valid_for_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 50, 300])
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 2, 9, 400]) for _ in range(seed)
    }
    num_groups = rng.choice([1, 4, 64])
    num_sequences = count_planned_sequences(
        histogram, capacity, num_groups, rng.choice([0.05, 0.3])
    )
    lower_bound = sum(length * count for length, count in histogram.items()) / capacity
    # Rounding up adds at most as many sequences as there are chunks in one group.
    assert num_sequences <= 2 * lower_bound + 1 + sum(histogram.values()) / num_groups


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_planned_sequences(histogram, 1000, 5, share=1) == 1100
    assert count_planned_sequences(histogram, 1000, 5, share=0.2) == 900


def test_plan_is_compact_and_near_optimal_for_a_trillion_chunks():
    histogram = {length: int(1e9 * 0.999**length) for length in range(1, 4097)}
    plan = plan_packing(histogram, 4096, 512, 0.3)
    num_sequences = max(
        placement.first_sequence + placement.count // placement.each
        for placement in plan
    )
    assert len(plan) < 30_000
    assert (
        num_sequences
        <= 1.002 * sum(length * count for length, count in histogram.items()) / 4096
    )


def test_token_ids_round_trip_for_edge_case_documents(odd_docs, pieces_of):
    unpacked = Counter()
    for row in collect_records(
        assemble_sequences(pack_documents(odd_docs, queries.VOCABULARY, 128))
    ):
        ids = np.frombuffer(row["ids"], TOKEN_DTYPE)
        assert len(ids) == sum(chunk["length"] for chunk in row["pieces"]) <= 128
        for offset, length, doc_id, chunk_index in map(dict.values, row["pieces"]):
            unpacked[doc_id, chunk_index, ids[offset : offset + length].tobytes()] += 1
    assert unpacked == pieces_of(
        [(*row, None)[:2] for row in make_edge_case_rows()], 128
    )


def test_full_text_and_per_word_tokenization_match(odd_docs):
    vocabularies = [queries.VOCABULARY, replace(queries.VOCABULARY, word_by_word=False)]
    by_word, by_text = (
        values(tokenize_and_chunk(odd_docs, v, 999), "ids", "start")
        for v in vocabularies
    )
    assert by_word == by_text


def test_query_uses_at_most_one_extra_sequence(spark, data_dir, pieces_of):
    result = queries.packed_pieces(spark, data_dir)
    expected = pieces_of(
        values(queries.read_documents(spark, data_dir), "doc_id", "text"), 4096
    )
    digests = [
        (d, n, 4096 * n, len(ids) // 4, zlib.crc32(ids))
        for d, n, ids in sorted(expected)
    ]
    assert values(result, "doc_id", "piece", "start", "length", "ids_crc32") == digests
    num_sequences = count_sequences(
        values(result, "sequence_id", "offset", "length"), 4096
    )
    assert num_sequences < sum(digest[3] for digest in digests) / 4096 + 2


def test_places_all_chunks_with_skewed_lengths_and_single_doc_id(spark):
    length = when(col("id") % 2 == 0, 33).otherwise(col("id") % 100 + 1)
    chunks_df = spark.range(30_000).select(
        lit(7).alias("doc_id"), length.alias("length")
    )
    placements = values(place_pieces(chunks_df, 100), "sequence_id", "offset", "length")
    assert len(placements) == 30_000
    assert (
        count_sequences(placements, 100)
        < 1.03 * sum(placement[2] for placement in placements) / 100
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark, odd_docs):
    assert pack_documents(odd_docs.limit(0), queries.VOCABULARY, 8).count() == 0
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(
            table(spark, "doc_id long, length long", [(1, 9), (2, None), (3, 8)]), 8
        )
