"""Incremental table updates from change data capture (CDC) logs, avoiding full reloads."""
