"""Sandbox runs of the streaming jobs: replay a snapshot's raw logs in ``n_waves`` batches and return the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.sources.sandbox import Sandbox
from sessionweave.sources.snapshot import Snapshot
from sessionweave.streaming import sessions
