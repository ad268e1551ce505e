"""Structured Streaming jobs.

Log streams include an ``arrival_date``. The latest arrival date and the allowed lateness define a watermark (the
horizon). Event dates before it are final, and rows that arrive for them are excluded as late data. Every job commits
each micro-batch under a unique name, so replaying a batch after a restart is idempotent.
"""
