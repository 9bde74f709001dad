"""Batch jobs. Each takes a session and a source, and those that write also take a target."""
