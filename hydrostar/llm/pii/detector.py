"""Train the span classifier, and detect and redact PII in a DataFrame of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hydrostar.llm.corpus import text_or_empty
from hydrostar.llm.pii import boosting
from hydrostar.llm.pii.candidates import extract_features, find_candidate_spans
from hydrostar.llm.pii.rules import KINDS, SPAN_TYPE, Span, find_base_spans
from hydrostar.llm.words import byte_slices

SCORING_BATCH_SIZE = 20_000

_CANDIDATES_TYPE = pa.list_(
    pa.struct({"span": SPAN_TYPE, "features": pa.list_(pa.int32())})
)
_DETECTIONS_TYPE = pa.list_(
    pa.struct([*SPAN_TYPE, ("base", pa.bool_()), ("probability", pa.float64())])
)


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with boosted ``trees``, margin ``calibration`` and per-kind thresholds."""

    trees: list[boosting.Tree]
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each feature row."""
        return boosting.sigmoid(
            np.polyval(self.calibration, boosting.predict_margins(self.trees, features))
        )


def train_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 50_000,
    num_trees: int = 60,
    max_depth: int = 5,
    learning_rate: float = 0.3,
) -> SpanModel:
    """Train a span classifier on ``text`` and its ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates``
    are sampled. Candidates from a quarter of the texts are held out to calibrate the scores and to
    select, for each kind, the lowest threshold that reaches ``precision``.
    """

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def extract_candidates(batch: pa.Array) -> pa.Array:
        def featurize(text: str) -> list[tuple]:
            return [
                (span, list(map(int, extract_features(text, span))))
                for span in find_candidate_spans(text)
            ]

        return pa.array(list(map(featurize, batch.to_pylist())), _CANDIDATES_TYPE)

    candidates_df = examples.select(
        "text", "spans", F.inline_outer(extract_candidates(text_or_empty()))
    )
    labelled_df = candidates_df.where(F.col("span").isNotNull()).select(
        "span.kind",
        "features",
        F.coalesce(F.array_contains("spans", F.col("span")), F.lit(False)).alias(
            "label"
        ),
        (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"),
        F.xxhash64("text", "span").alias("draw"),
    )
    sample = labelled_df.orderBy("draw").limit(max_candidates).toArrow()
    kinds, labels, holdout = (
        sample[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if not (labels[holdout].any() and labels[~holdout].any()):
        raise ValueError(
            "the examples hold too few annotated spans to train and calibrate on"
        )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), -1)
    )
    trees = boosting.fit_boosted_trees(
        features[~holdout], labels[~holdout], num_trees, max_depth, learning_rate
    )
    calibration = boosting.platt_scaling(
        boosting.predict_margins(trees, features[holdout]), labels[holdout]
    )
    scores = SpanModel(trees, calibration, {}).probabilities(features)
    thresholds = {
        kind: boosting.find_precision_threshold(scores[mask], labels[mask], precision)
        for kind in KINDS
        for mask in [holdout & (kinds == kind)]
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each ``doc_id`` with the PII ``spans`` in its full text and the ``redacted`` text.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``probability``.
    Strict rule matches are flagged as ``base`` and always kept. Model spans are added in descending
    probability order and may not overlap an existing span, except to extend a base span of the
    same kind. Spans are sorted by start offset, then by kind in ``KINDS`` order.

    Null text is treated as empty and has no spans. Rows are processed independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf(from_arrow_type(_DETECTIONS_TYPE))
    def detect_pii(batch: pa.Array) -> pa.Array:
        chunk_results = (
            _detect_spans(batch[chunk].to_pylist(), model)
            for chunk in byte_slices(batch)
        )
        return pa.array(
            [spans for result in chunk_results for spans in result], _DETECTIONS_TYPE
        )

    @F.arrow_udf("string")
    def redact_pii(batch: pa.Array, spans: pa.Array) -> pa.Array:
        redacted = (
            _redact(text.as_py(), doc_spans.as_py())
            for text, doc_spans in zip(batch, spans)
        )
        return pa.array(redacted, pa.string(), size=len(batch))

    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    detections_df = texts_df.withColumn("spans", detect_pii("text"))
    return detections_df.select(
        "doc_id", "spans", redact_pii("text", "spans").alias("redacted")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _detect_spans(batch: Sequence[str], model: SpanModel) -> Iterator[list[tuple]]:
    accepted: list[list[tuple[float, Span]]] = [[] for _ in batch]
    candidates = (
        (i, span) for i, text in enumerate(batch) for span in find_candidate_spans(text)
    )
    for chunk in batched(candidates, SCORING_BATCH_SIZE):
        scores = model.probabilities(
            np.array([extract_features(batch[i], span) for i, span in chunk])
        )
        for (i, span), score in zip(chunk, scores.tolist()):
            if score >= model.thresholds[span.kind]:
                accepted[i].append((score, span))
    return map(_select, batch, accepted)


def _select(text: str, accepted: Iterable[tuple[float, Span]]) -> list[tuple]:
    base_spans = find_base_spans(text)
    detections = [(*span, True, 1.0) for span in base_spans]
    span_by_offset = {
        i: span for span in base_spans for i in range(span.start, span.end)
    }
    base_set = set(base_spans)
    for score, span in sorted(accepted, key=lambda scored: (-scored[0], scored[1])):
        overlaps = {
            span_by_offset[i]
            for i in range(span.start, span.end)
            if i in span_by_offset
        }
        if span not in base_set and all(
            other in base_set and _contains_span(span, other) for other in overlaps
        ):
            detections.append((*span, False, score))
            span_by_offset.update(dict.fromkeys(range(span.start, span.end), span))
    return sorted(detections, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _contains_span(span: Span, other: Span) -> bool:
    return (
        span.kind == other.kind and span.start <= other.start and other.end <= span.end
    )


def _redact(text: str, spans: Iterable[dict]) -> str:
    """Replace each span with a ``[KIND]`` placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
