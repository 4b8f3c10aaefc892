"""Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame, its sinks and a checkpoint, and returns
the started queries. ``lifecycle.supervise`` then monitors them until they finish, stop or fail.
"""
