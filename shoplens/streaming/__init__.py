"""Structured Streaming jobs over topic records.

The transforms are the batch ones; only the source, the state and the sinks
differ.  Sinks are idempotent by micro-batch: each batch writes its own
``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its earlier output instead of adding to it, and a restart from the
checkpoint neither loses nor doubles anything.
"""
