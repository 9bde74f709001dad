"""Corpus resampling to target domain weights, with soft domain membership.

A naive Bayes classifier, trained from a table of labelled documents, gives every document a
posterior over the domains. A document sampled at rate r then adds r * tokens * posterior to each
domain's expected tokens. Projected gradient descent fits one rate per document by least squares, so
that those totals meet the targets. Each step is one aggregation that returns a single value per
domain to the driver. Everything runs in the JVM.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostar.llm.corpus import (
    WHITESPACE,
    hash_join_on_doc_id,
    pack_row_struct,
    write_and_reload,
    select_texts,
)
from hydrostar.llm.expressions import literal_array, uniform_draw

log = logging.getLogger(__name__)

WORD_BUCKETS = 2**16
# The model has a weight per bucket and domain, so this keeps its broadcast under 70 MB.
MAX_DOMAINS = 128
UNLABELLED = "unlabelled"
# Pseudo-counts from the pooled sample, added to every domain so that no word has zero likelihood.
SMOOTHING_WORDS = 1000
CHECKPOINT_INTERVAL = 16


@dataclass(frozen=True)
class Target:
    """The target domain mixture.

    ``weights`` are relative, and unlisted domains use ``default_weight``. ``max_rate`` caps each
    document's sampling rate. ``tokens`` is the size of the mixture. It defaults to the size of the
    corpus, or to ``usable_share`` of what the scarcest domain allows if that is smaller.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    max_rate: float = 4.0
    tokens: float | None = None
    usable_share: float = 0.95

    def __post_init__(self) -> None:
        if self.max_rate <= 0 or min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("max_rate must be positive, and no weight may be negative")

    def totals(self, available: Mapping[str, float]) -> list[float]:
        """Return the target token count per domain, redistributing the share of empty domains."""
        token_counts = list(available.values())
        weights = [
            self.weights.get(d, self.default_weight) * (available[d] > 0)
            for d in available
        ]
        shares = [weight / (sum(weights) or 1) for weight in weights]
        max_size = min(
            (self.max_rate * count / s for count, s in zip(token_counts, shares) if s),
            default=0,
        )
        size = (
            min(sum(token_counts), self.usable_share * max_size)
            if self.tokens is None
            else self.tokens
        )
        return [size * share for share in shares]


class Mixture(NamedTuple):
    """The fitted ``rates``, with the target (``wanted``) and ``expected`` tokens per domain.

    ``rates`` has ``doc_id``, ``tokens``, the most likely ``domain``, the ``posteriors`` in the
    order of ``wanted``, the ``rate``, and the integer number of ``copies`` sampled at that rate.
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row of ``documents``, unchanged, once per sampled copy."""
        sampled = hash_join_on_doc_id(
            pack_row_struct(documents),
            self.rates.filter("copies > 0").select("doc_id", "copies"),
        )
        return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def fit_mixture(
    documents: DataFrame,
    labelled: DataFrame,
    target: Target = Target(),
    max_examples: int = 20_000,
    tolerance: float = 1e-3,
    max_steps: int = 500,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate for every document. Tokens are whitespace-separated words.

    ``labelled`` gives a ``domain`` for some ``doc_id``s, and the classifier trains on at most
    ``max_examples`` of them. Fitting stops when every domain is within ``tolerance`` of its target,
    as a fraction of the mixture, or when the loss stops improving on infeasible targets.

    Null or empty text has no tokens, and its posterior equals the prior. Texts are never truncated.
    Rows that share an id are treated as one document of their combined length. Labels containing a
    null are ignored, and with no labels all documents form one domain. Ties for the most likely
    domain are broken by name. Rows with a null id are dropped, other columns are ignored, and empty
    input returns no rates.
    """
    texts = select_texts(documents)
    priors, model = _train_domain_classifier(texts, labelled, max_examples)
    domains = list(priors)
    doc_posteriors = write_and_reload(
        _compute_posteriors(texts, model, list(priors.values()))
    )
    available = _expected_tokens(doc_posteriors, F.lit(1.0), len(domains))
    target_tokens = target.totals(dict(zip(domains, available)))
    with_rates, expected = _optimize_rates(
        doc_posteriors, available, target_tokens, target.max_rate, tolerance, max_steps
    )
    top_domain_pos = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    rates = with_rates.select(
        "doc_id",
        "tokens",
        F.element_at(F.lit(domains), top_domain_pos).alias("domain"),
        "posteriors",
        "rate",
        F.floor(F.col("rate") + uniform_draw("doc_id", seed))
        .cast("int")
        .alias("copies"),
    )
    return Mixture(
        rates, dict(zip(domains, target_tokens)), dict(zip(domains, expected))
    )


def _word_buckets(texts: DataFrame, key: str) -> DataFrame:
    """Hash each word to a ``bucket``, null for empty words. Every text yields at least one row."""
    words = texts.select(
        key, F.explode_outer(F.split("text", f"[{WHITESPACE}]")).alias("word")
    )
    bucket = F.when(
        F.col("word") != "", F.xxhash64("word").bitwiseAND(WORD_BUCKETS - 1)
    )
    return words.select(key, bucket.alias("bucket"))


def _train_domain_classifier(
    texts: DataFrame, labelled: DataFrame, max_examples: int
) -> tuple[dict[str, float], DataFrame]:
    """Return the domain priors and, per word ``bucket``, one log-likelihood column per domain."""
    labels = (
        labelled.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "semi")
    train_labels = write_and_reload(
        matched_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_examples)
    )
    class_counts = dict(sorted(train_labels.groupBy("domain").count().collect())) or {
        UNLABELLED: 1
    }
    if len(class_counts) > MAX_DOMAINS:
        raise ValueError(
            f"{len(class_counts)} domains are more than the {MAX_DOMAINS} supported"
        )
    words = _word_buckets(
        texts.join(F.broadcast(train_labels), "doc_id"), "domain"
    ).dropna()
    domain_cols = [f"domain_{index}" for index in range(len(class_counts))]
    count_exprs = [
        F.count_if(F.col("domain") == d).alias(name)
        for d, name in zip(class_counts, domain_cols)
    ]
    word_counts = write_and_reload(words.groupBy("bucket").agg(*count_exprs))
    totals = [total or 0 for total in word_counts.agg(*map(F.sum, domain_cols)).first()]
    pseudo_count = sum(map(F.col, domain_cols)) * (
        SMOOTHING_WORDS / max(sum(totals), 1)
    )
    log_likelihoods = [
        F.log((F.col(name) + pseudo_count) / (total + SMOOTHING_WORDS)).alias(name)
        for name, total in zip(domain_cols, totals)
    ]
    priors = {
        domain: count / sum(class_counts.values())
        for domain, count in class_counts.items()
    }
    return priors, word_counts.select("bucket", *log_likelihoods)


def _compute_posteriors(
    texts: DataFrame, model: DataFrame, priors: Sequence[float]
) -> DataFrame:
    domain_cols = model.columns[1:]
    weighted = _word_buckets(texts, "doc_id").join(F.broadcast(model), "bucket", "left")
    sums = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in domain_cols]
    scored = weighted.groupBy("doc_id").agg(F.count("bucket").alias("tokens"), *sums)
    # Words are not independent, so count n words as sqrt(n) to avoid overconfident posteriors.
    damping = F.sqrt(F.greatest("tokens", F.lit(1)))
    logits = {
        name: F.col(name) / damping + math.log(prior)
        for name, prior in zip(domain_cols, priors)
    }
    with_max_logit = scored.withColumns(logits).withColumn(
        "top", F.array_max(F.array(*domain_cols))
    )
    exp_logits = with_max_logit.withColumns(
        {name: F.exp(F.col(name) - F.col("top")) for name in domain_cols}
    )
    with_total = exp_logits.withColumn("total", sum(map(F.col, domain_cols)))
    posteriors = F.array(*[F.col(name) / F.col("total") for name in domain_cols])
    return with_total.select("doc_id", "tokens", posteriors.alias("posteriors"))


def _expected_tokens(
    doc_posteriors: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    sampled = doc_posteriors.select(
        "posteriors", (rate * F.col("tokens")).alias("drawn")
    )
    sums = [
        F.sum(F.col("drawn") * F.col("posteriors")[index])
        for index in range(num_domains)
    ]
    return [total or 0.0 for total in sampled.agg(*sums).first()]


def _optimize_rates(
    doc_posteriors: DataFrame,
    available: Sequence[float],
    target_tokens: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Minimise the sum of (expected - target)^2 / available over rates from 0 to ``max_rate``.

    Each document's gradient is divided by its token count. Since posteriors sum to one, the
    curvature is then at most one, so a step size of one always reduces the loss.
    """
    with_rates = doc_posteriors.withColumn(
        "rate", F.lit(min(sum(target_tokens) / (sum(available) or 1), max_rate))
    )
    pending_gradients: list[list[float]] = []
    previous_loss = math.inf
    for _ in range(max_steps):
        rate = _apply_gradient_steps(pending_gradients, max_rate)
        expected = _expected_tokens(with_rates, rate, len(target_tokens))
        residuals = [count - target for count, target in zip(expected, target_tokens)]
        gradient = [
            residual / count if count else 0.0
            for residual, count in zip(residuals, available)
        ]
        loss = math.sumprod(residuals, gradient)
        targets_met = max(map(abs, residuals)) <= tolerance * sum(target_tokens)
        if targets_met or loss > (1 - tolerance) * previous_loss:
            if not targets_met:
                log.warning(
                    "the targets %s cannot be met; the nearest is %s",
                    target_tokens,
                    expected,
                )
            return with_rates.withColumn("rate", rate), expected
        if len(pending_gradients) == CHECKPOINT_INTERVAL:
            with_rates = write_and_reload(with_rates.withColumn("rate", rate))
            pending_gradients = []
        pending_gradients.append(gradient)
        previous_loss = loss
    raise RuntimeError(f"the rates were still moving after {max_steps} steps")


def _apply_gradient_steps(
    gradients: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Apply pending gradients to the stored rate, clipping to [0, ``max_rate``] after each step."""

    def apply_step(rate: Column, gradient: Column) -> Column:
        terms = F.zip_with(
            "posteriors", gradient, lambda posterior, grad: posterior * grad
        )
        updated_rate = F.aggregate(terms, rate, lambda acc, term: acc - term)
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(
        literal_array(gradients, "array<double>"),
        F.col("rate").cast("double"),
        apply_step,
    )
