"""Audit and analytics reports, written as storage-independent DataFrame transformations."""
