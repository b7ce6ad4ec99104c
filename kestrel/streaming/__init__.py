"""Structured Streaming versions of the jobs: tables read as streams, restartable.

Every job keeps its progress in a checkpoint folder, so a stopped and restarted run resumes
after the last committed micro-batch. Outputs are either Spark's file sink, which commits
each batch exactly once, or per-batch folders written with overwrite from ``foreachBatch``,
which makes a replayed batch replace its own earlier attempt instead of adding to it.
"""
