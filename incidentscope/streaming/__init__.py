"""Structured Streaming jobs over incident submission files as they arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: files already committed are neither re-read into the output
nor skipped. Sinks are either Spark's file sink (exactly-once through its
metadata log) or idempotent ``foreachBatch`` writes, so replaying a batch after
a failure cannot double a row.
"""
