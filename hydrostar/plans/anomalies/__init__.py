"""The z-score anomaly detector, its variants, and related alerting jobs."""
