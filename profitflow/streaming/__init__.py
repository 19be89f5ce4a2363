"""Structured Streaming jobs over arriving export files.

All of them keep their progress in a checkpoint folder and write their
results idempotently per micro-batch, so a stopped job restarted from its
checkpoint neither loses nor double-counts anything.
"""
