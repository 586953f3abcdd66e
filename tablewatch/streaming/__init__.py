"""Structured Streaming versions of the batch jobs.

Every stream checkpoints to the store and writes micro-batches idempotently, so it can be stopped and restarted at
any point. No stream uses a Spark watermark, because rows can arrive days late and must still be processed.
By default a stream processes the available data and stops; pass a trigger interval as ``every`` (such as
"5 minutes") to keep it running.
"""
