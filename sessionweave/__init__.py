"""Sessionization of daily event logs with late-arriving data."""

from sessionweave.config import JobConfig, SessionRules
from sessionweave.operators.enrich import enrich_logs, trace_decisions
from sessionweave.operators.spans import find_sessions
from sessionweave.plans.daily import DailyJob
from sessionweave.plans.enrichment import enrich_files
from sessionweave.sources.landing import LandingArea
from sessionweave.sources.store import SessionStore
from sessionweave.spark import build_session

__all__ = [
    "DailyJob",
    "JobConfig",
    "LandingArea",
    "SessionRules",
    "SessionStore",
    "build_session",
    "enrich_files",
    "enrich_logs",
    "find_sessions",
    "trace_decisions",
]
