"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of tricks", EACL 2017).

Each word is represented by its hashed character n-grams, so an unseen misspelling shares most of
its embeddings with the original word. A text is the average of its n-gram embeddings, and a linear
softmax layer maps that to a probability. The embeddings and softmax are trained jointly on a
bounded sample of the labelled rows. Scoring is a single pass over full texts, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostar.llm.corpus import write_and_reload, text_or_empty, select_texts
from hydrostar.llm.words import (
    byte_slices,
    mix64,
    sizes_to_offsets,
    segment_sums,
    split_words,
)

NGRAM_SIZES = range(3, 7)
# Only used buckets get an embedding, so the hash space can be large enough to make collisions rare.
BUCKET_BITS = 31
DIMENSIONS = 8
# Pad each bag with this many zero vectors so a single word cannot dominate a very short text.
PADDING = 200
# Score longer texts by their most toxic window of this many words so length cannot dilute toxicity.
PASSAGE_WORDS = 384
THRESHOLD = 0.5
# Topic and language make an n-gram's frequency vary between texts by about twice its mean.
DISPERSION = 4.0
UNTRAINED_BIAS = -10.0
# Each word has dozens of n-grams, so process words in batches to bound temporary array sizes.
WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training.

    The sample is capped at ``max_examples`` texts and ``max_bytes``, split evenly between labels.
    An n-gram gets an embedding only if it is more frequent in toxic texts, with a z-score above a
    third of the highest one; ``evidence`` gives the lower and upper bounds on that cutoff.
    ``sparsity`` is the strength of the penalty that shrinks weak embeddings to zero. Training stops
    once the loss changes by less than ``tolerance`` over ten epochs.
    """

    max_examples: int = 6_000
    max_bytes: int = 12 << 20
    evidence: tuple[float, float] = (1.5, 4.5)
    sparsity: float = 0.05
    tolerance: float = 3e-4
    max_epochs: int = 2_000
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: selected n-gram ``buckets``, their ``embeddings`` and a softmax."""

    buckets: np.ndarray
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, treating null as empty."""

        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            logits = (
                self._logits(batch[chunk]) for chunk in byte_slices(batch, 2 << 20)
            )
            return pa.array(_sigmoid(np.concatenate([[], *logits])))

        return toxicity(F.coalesce(text.cast("string"), F.lit("")))

    def _logits(self, batch: pa.Array) -> np.ndarray:
        """Return the logit for each text.

        Averaging commutes with the linear layer, so each embedding is projected only once.
        """
        margins = np.append(self.embeddings @ (self.softmax[1] - self.softmax[0]), 0)
        return _NgramBags(batch, self.buckets).peak(margins, PASSAGE_WORDS) + self.bias


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Both classes get equal weight, regardless of imbalance. Null labels and labels for unknown
    documents are ignored, and conflicting labels resolve to 1. With no toxic examples, the model
    never predicts toxic.
    """
    sample = _sample(documents, labels, settings).toArrow().sort_by("doc_id")
    return _fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) per row.

    The score depends only on the text, which is never truncated. Null or empty texts are scored
    from the bias alone. Rows are scored independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows classified as toxic, preserving all columns."""
    return documents.filter(model.score(text_or_empty()) < THRESHOLD)


class _NgramBags:
    """Texts as bags of n-grams, stored in two levels: words per text and n-grams per word.

    N-grams are encoded by their index in ``buckets``, with one extra out-of-vocabulary index.
    Consecutive duplicate words count once; otherwise a page repeating one harmless word would get
    an extreme score.
    """

    def __init__(self, batch: pa.Array, buckets: np.ndarray | None = None):
        tokens = split_words(pc.utf8_lower(batch))
        repeat_indices = np.flatnonzero(tokens.codes[1:] == tokens.codes[:-1]) + 1
        _, self.words, self.text_bounds = tokens.without(
            np.setdiff1d(repeat_indices, tokens.bounds)
        )
        hashes, self.word_bounds = _ngram_buckets(tokens.vocabulary)
        del tokens
        self.buckets = pc.unique(hashes).to_numpy() if buckets is None else buckets
        bucket_indices = pc.index_in(hashes, pa.array(self.buckets))
        self.ngrams = bucket_indices.fill_null(len(self.buckets)).to_numpy()
        # Release the pool memory left by Arrow's hash tables, since NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        ngram_counts = np.diff(self.word_bounds)
        self.sizes = segment_sums(ngram_counts[self.words], self.text_bounds) + PADDING

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``ngram_values`` over each text's n-grams."""
        return segment_sums(self._by_word(ngram_values), self.text_bounds) / self.sizes

    def peak(self, ngram_values: np.ndarray, window: int) -> np.ndarray:
        """Like ``average``, but use the maximum rolling mean for texts over ``window`` words."""
        values = self._by_word(ngram_values)
        sizes = np.diff(self.word_bounds)[self.words]
        max_means = segment_sums(values, self.text_bounds) / self.sizes
        for text_index in np.flatnonzero(np.diff(self.text_bounds) > window):
            word_slice = slice(*self.text_bounds[text_index : text_index + 2])
            sums, counts = (
                np.cumsum(np.append(0, arr[word_slice])) for arr in (values, sizes)
            )
            means = (sums[window:] - sums[:-window]) / (
                counts[window:] - counts[:-window] + PADDING
            )
            max_means[text_index] = means.max()
        return max_means

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``average``, backpropagating per-text values to the n-grams."""
        contributions = np.repeat(text_values / self.sizes, np.diff(self.text_bounds))
        word_values = np.bincount(self.words, contributions, len(self.word_bounds) - 1)
        ngram_values = np.zeros(len(self.buckets))
        for start in range(0, len(word_values), WORD_BATCH_SIZE):
            offsets = self.word_bounds[start : start + WORD_BATCH_SIZE + 1]
            values = np.repeat(
                word_values[start : start + WORD_BATCH_SIZE], np.diff(offsets)
            )
            np.add.at(ngram_values, self.ngrams[offsets[0] : offsets[-1]], values)
        return ngram_values

    def restrict(self, mask: np.ndarray) -> None:
        """Keep the n-grams selected by ``mask`` and the words containing them, reindexed from 0."""
        kept_indices = np.flatnonzero(mask[self.ngrams])
        self.ngrams = (np.cumsum(mask, dtype=np.int32) - 1)[self.ngrams[kept_indices]]
        ngram_counts = np.diff(np.searchsorted(kept_indices, self.word_bounds))
        self.word_bounds = sizes_to_offsets(ngram_counts[ngram_counts > 0])
        kept_indices = np.flatnonzero((ngram_counts > 0)[self.words])
        self.words = (np.cumsum(ngram_counts > 0) - 1)[self.words[kept_indices]]
        self.text_bounds = np.searchsorted(kept_indices, self.text_bounds)
        self.buckets = self.buckets[mask]

    def _by_word(self, ngram_values: np.ndarray) -> np.ndarray:
        return segment_sums(
            ngram_values.astype(np.float64)[self.ngrams], self.word_bounds
        )[self.words]


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each space-padded word, and the per-word offsets."""
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    offsets = sizes_to_offsets(
        sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    )
    buckets = np.empty(offsets[-1], np.int32)
    for start in range(0, len(vocabulary), WORD_BATCH_SIZE):
        chunk = slice(start, start + WORD_BATCH_SIZE)
        hashes = _hash_ngrams(vocabulary[chunk], lengths[chunk])
        buckets[offsets[start] : offsets[start] + len(hashes)] = hashes
    return buckets, offsets


def _hash_ngrams(vocabulary: pa.Array, lengths: np.ndarray) -> np.ndarray:
    padded_text = f" {'  '.join(vocabulary.to_pylist())} " + " " * max(NGRAM_SIZES)
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_ends = np.cumsum(lengths, dtype=np.int32)
    remaining_chars = np.repeat(word_ends, lengths) - np.arange(
        lengths.sum(), dtype=np.int32
    )
    hashes = np.zeros(len(remaining_chars), np.uint64)
    buckets = np.empty((len(hashes), len(NGRAM_SIZES)), np.int32)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = mix64(hashes + code_points[size - 1 : size - 1 + len(hashes)])
        if size in NGRAM_SIZES:
            buckets[:, NGRAM_SIZES.index(size)] = hashes >> (64 - BUCKET_BITS)
    return buckets[remaining_chars[:, None] >= np.array(NGRAM_SIZES)]


def _sample(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample full labelled texts in ``doc_id`` hash order, up to the example or byte limit."""
    texts = select_texts(documents)
    toxic = F.col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    matched = valid_labels.join(texts.select("doc_id"), "doc_id", "semi")
    id_hash = F.xxhash64("doc_id")
    class_limit = settings.max_examples // 2
    samples = [
        matched.filter(toxic == label).orderBy(id_hash).limit(class_limit)
        for label in (0, 1)
    ]
    class_window = Window.partitionBy("toxic").orderBy(id_hash)
    eligible = texts.filter(F.octet_length("text") <= settings.max_bytes // 2)
    sampled_texts = write_and_reload(
        eligible.join(F.broadcast(samples[0].union(samples[1])), "doc_id").distinct()
    )
    with_bytes = sampled_texts.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(class_window)
    )
    return with_bytes.filter(F.col("bytes") <= settings.max_bytes // 2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the difference between the class logits."""
    return np.exp(-np.logaddexp(0, -logits))


def _fit(
    examples: pa.Array, labels: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Minimise cross-entropy with a per-embedding group lasso by accelerated proximal gradient.

    Each n-gram's step is divided by a curvature bound derived from its frequency in each bag. Rare
    toxic terms therefore converge as fast as common words, with no learning rate to tune.
    """
    softmax = np.random.default_rng(settings.seed).normal(size=(2, DIMENSIONS))
    bags = _NgramBags(examples)
    weights = 0.5 / np.bincount(labels)[labels]
    buckets, std_errors = _choose_vocabulary(bags, labels, weights, settings.evidence)
    if labels.all() or not len(buckets):
        return ToxicityModel(
            buckets[:0], np.zeros((0, DIMENSIONS)), softmax, UNTRAINED_BIAS
        )
    curvature = bags.spread(weights * bags.average(np.ones(len(buckets)))) / 4
    penalty = settings.sparsity * std_errors
    embeddings = prev_embeddings = np.zeros((len(buckets), DIMENSIONS), np.float32)
    bias, losses = 0.0, []
    for epoch in range(settings.max_epochs):
        lookahead = embeddings + epoch / (epoch + 3) * (embeddings - prev_embeddings)
        direction = (softmax[1] - softmax[0]).astype(np.float32)
        logits = bags.average(lookahead @ direction)
        bias = _fit_bias(logits, weights)
        losses.append(weights @ np.logaddexp(0, (logits + bias) * (1 - 2 * labels)))
        if epoch > 10 and np.ptp(losses[-10:]) < settings.tolerance:
            is_nonzero = lookahead.any(axis=1)
            return ToxicityModel(
                buckets[is_nonzero], lookahead[is_nonzero], softmax, bias
            )
        grad = bags.spread(weights * (_sigmoid(logits + bias) - labels))
        norm = np.linalg.norm(direction)
        updated = lookahead - np.outer(
            (grad / curvature / norm**2).astype(np.float32), direction
        )
        prev_embeddings = embeddings
        embeddings = _group_soft_threshold(updated, penalty / curvature / norm)
        softmax_curvature = curvature @ np.einsum("ij,ij->i", lookahead, lookahead) + 1
        softmax = softmax - np.outer(
            [-0.5, 0.5], grad.astype(np.float32) @ lookahead / softmax_curvature
        )
    raise RuntimeError(f"the loss was still falling after {settings.max_epochs} epochs")


def _choose_vocabulary(
    bags: _NgramBags,
    labels: np.ndarray,
    weights: np.ndarray,
    cutoff_range: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray]:
    """Restrict ``bags`` to predictive n-grams and return their buckets and standard errors."""
    count_variance = bags.spread(weights**2 / bags.sizes)
    std_errors = np.sqrt(
        count_variance + DISPERSION * bags.spread(weights) ** 2 * (weights @ weights)
    )
    z_scores = bags.spread(weights * (2 * labels - 1)) / std_errors
    is_predictive = z_scores > np.clip(z_scores.max(initial=0) / 3, *cutoff_range)
    bags.restrict(is_predictive)
    return bags.buckets, std_errors[is_predictive]


def _fit_bias(logits: np.ndarray, weights: np.ndarray) -> float:
    """Bisect for the bias whose weighted mean prediction is 0.5, matching the balanced labels."""
    low, high = -logits.max(), -logits.min()
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if weights @ _sigmoid(logits + middle) > 0.5
            else (middle, high)
        )
    return float(low)


def _group_soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each vector's L2 norm by its threshold, clamping at zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    scale = np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-30)
    return vectors * scale.astype(np.float32)[:, None]
