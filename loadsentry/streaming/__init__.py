"""Structured Streaming jobs built from the batch operators.

Every job is checkpointed: a restart resumes from the last committed
micro-batch, file sinks commit atomically, and ``foreachBatch`` writers
replace the partition or version of their batch id, so a replayed batch
never writes twice.
"""
