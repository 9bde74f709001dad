"""PII detection and redaction using gradient boosting over candidate spans.

``rules`` finds spans that are always treated as PII. ``candidates`` generates many more spans,
overlapping and mostly false positives, with format and context features. ``boosting`` scores them
with calibrated trees, and ``detector`` trains the model and applies it to a table. ``examples`` is
a starter training set.
"""
