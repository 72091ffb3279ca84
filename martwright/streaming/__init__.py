"""Structured Streaming versions of the load jobs.

Each function returns a `DataStreamWriter`. Set a checkpoint location and a trigger to run it
continuously, or pass it to `running.drain` from a scheduler.

State that never expires, such as loaded keys, is stored in tables rather than in Spark's state store.
Each table records the last batch that wrote to it, which makes batch replays idempotent. This ties
a table to one checkpoint: a job started with a new checkpoint needs new tables.
"""
