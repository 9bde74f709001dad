"""Compute each text's set of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrostar.llm.words import byte_slices, mix64, sizes_to_offsets, split_words


def shingle_set(text: Column | str, width: int) -> Column:
    """Hash the distinct ``width``-word shingles of a non-null text after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """

    @F.arrow_udf("array<bigint>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            hashes
            for chunk in byte_slices(batch)
            for hashes in _hash_shingle_sets(batch[chunk], width)
        ]
        offsets = sizes_to_offsets([len(hashes) for hashes in shingle_sets]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.zeros(0, np.int64), *shingle_sets])
        )

    return hash_shingles(text)


def _hash_shingle_sets(batch: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(batch))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
    ngram_hashes = [word_hashes]
    for n in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[n:])
    for start, end in pairwise(words.bounds.tolist()):
        size = max(min(width, end - start), 1)
        hashes = np.sort(ngram_hashes[size - 1][start : end - size + 1].view(np.int64))
        yield np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
