"""Encode batches of texts to token ids using a tokenizer file from the ``tokenizers`` library.

The library repeats normalisation and merging for every occurrence of a word. If the tokenizer
treats words independently, encoding each distinct word once per batch produces the same ids several
times faster.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hydrostar.llm.words import byte_slices, sizes_to_offsets, segment_sums, split_words

# Limit the input size per call: the library uses about 100 bytes per token while encoding.
ENCODE_BYTES = 64 << 10
# Splits a word into a stem (leading Latin letters, up to punctuation or the end) and the remainder.
_STEM_AND_REST = (
    r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[.,;:!?#$%&*]|$))?(?P<rest>.*)$"
)
# Synthetic texts that detect whether case, whitespace or adjacent words affect a word's token ids.
_PROBE_TEXTS = (
    "The the THE, the. Größe ÉTÉ!! it's a-b x2 3.5 é İ. 水 <|endoftext|> it.'s done?",
    "  two\tspaced \r\n words ",
)


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.wordwise = False
        if suffix:
            self.merger = Tokenizer(self.tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
            self.merger.pre_tokenizer = pre_tokenizers.Sequence(steps)
            tokens = map(
                self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
            )
            self.ends_word = np.array(
                [(token or "").endswith(suffix) for token in tokens]
            )
            probes = pa.array(_PROBE_TEXTS)
            self.wordwise = self._by_word(probes).equals(self._whole(probes))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each non-null text."""
        return self._by_word(texts) if self.wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        id_chunks, sizes = [np.zeros(0, np.uint32)], []
        for chunk in byte_slices(texts, ENCODE_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            sizes += map(len, encodings)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), np.concatenate(id_chunks)
        )

    def _stems(self, stems: pa.Array) -> pa.LargeListArray:
        """Encode lowercase stems with BPE merges only; they need no normalisation or splitting."""
        id_chunks = [np.zeros(0, np.uint32)]
        for chunk in byte_slices(stems, ENCODE_BYTES):
            (encoding,) = self.merger.encode_batch_fast(
                [" ".join(stems[chunk].to_pylist())]
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        word_offsets = np.concatenate(([0], np.flatnonzero(self.ends_word[ids]) + 1))
        word_indices = sizes_to_offsets(pc.binary_length(stems).to_numpy() > 0)
        return pa.LargeListArray.from_arrays(
            word_offsets.take(word_indices, mode="clip"), ids
        )

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        words = split_words(texts)
        stem, punctuation, remainder = pc.extract_regex(
            words.vocabulary, _STEM_AND_REST
        ).flatten()
        remainder = pc.binary_join_element_wise(
            punctuation, remainder, pa.scalar("", remainder.type)
        )
        stems = pc.utf8_lower(stem).dictionary_encode()
        remainders = remainder.dictionary_encode()
        encoded_parts = pa.concat_arrays(
            [self._stems(stems.dictionary), self._whole(remainders.dictionary)]
        )
        part_indices = np.column_stack(
            (stems.indices, remainders.indices.to_numpy() + len(stems.dictionary))
        )
        encoded_words = _gather_and_concatenate(
            encoded_parts, part_indices.ravel(), np.arange(0, part_indices.size + 1, 2)
        )
        return _gather_and_concatenate(encoded_words, words.codes, words.bounds)


def _gather_and_concatenate(
    lists: pa.LargeListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``lists`` at ``indices`` and concatenate them within each segment of ``offsets``."""
    sizes = segment_sums(lists.value_lengths().to_numpy()[indices], offsets)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(sizes), lists.take(indices).flatten()
    )
