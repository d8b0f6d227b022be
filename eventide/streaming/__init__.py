"""Structured Streaming forms of the jobs: file or topic sources, checkpointed sinks.

Every query keeps its progress (source offsets, state) in its checkpoint
location, so a stopped query resumes where it stopped. Sinks are either
Spark's file sink (exactly once through its metadata log) or `foreachBatch`
writers that overwrite the output of their batch id, so a replayed batch
replaces rather than duplicates.
"""
