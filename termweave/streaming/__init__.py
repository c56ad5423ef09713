"""Structured Streaming jobs: the same operators applied to data as it arrives.

Each ``start_*`` function takes a streaming DataFrame (or a folder to watch),
a sink location and a checkpoint location, and returns the running
``StreamingQuery``. Checkpoints make every job resume where it stopped;
sinks written from ``foreachBatch`` are idempotent, so a micro-batch replayed
after a failure changes nothing.
"""
