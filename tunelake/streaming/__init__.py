"""Structured Streaming versions of the log jobs.

Every stream reads landed files, keeps its progress in a checkpoint folder, and writes each
micro-batch with ``foreachBatch`` to a folder named by the batch id, replacing that folder.
A batch replayed after a failure therefore rewrites the same output instead of adding to it,
and a restart resumes from the checkpoint without losing or repeating files. No watermark is
set: rows that arrive days late still update their results.
"""
