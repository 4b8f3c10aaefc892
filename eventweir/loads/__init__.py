"""Idempotent batch load jobs. Each can be rerun after a failure without writing duplicates."""
