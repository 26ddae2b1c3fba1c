"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and exact Jaccard comparison."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlens.llm.batches import split_words

_POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct hashed shingles of ``shingle_size`` ASCII-lowercased words.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    return [
        _hash_shingles(hashes[start:end], shingle_size)
        for start, end in pairwise(words.bounds.tolist())
    ]


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_size + 1, 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles *= _POSITION_FACTOR
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def merge_similar(
    sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return new cluster labels after merging all pairs with Jaccard similarity >= ``threshold``.

    A merged cluster takes its minimum label. Sets that already share a label are not compared, so
    a cluster of near duplicates needs one pass rather than an all-pairs comparison.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitsets = _build_shared_shingle_bitsets(sets, sizes)
    labels = labels.copy()
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[i] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            merged_labels = np.append(labels[matches], labels[i])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels


def _build_shared_shingle_bitsets(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that occurs in more than one set."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    word_index, bit_index = np.divmod(
        np.cumsum(doc_freq > 1)[shingle_ids[is_shared]], 64
    )
    bitsets = np.zeros((len(sets), word_index.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        set_ids * bitsets.shape[1] + word_index,
        1 << bit_index.astype(np.uint64),
    )
    return bitsets
