"""File and database sinks.

Every file sink writes to a hidden staging directory, publishes it with an atomic rename, and then
records it in a new manifest. Readers never see partial writes, interrupted writes have no effect,
and published files are immutable. As with streaming checkpoints, this requires a file system with
atomic renames and a single writer per sink at a time.
"""
