"""Configuration and defaults for the sessionization jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

MAX_LATENESS_DAYS = 5
"""Producer SLA: the maximum number of days between an event's date and its delivery."""


@dataclass(frozen=True)
class SessionRules:
    """Rules for grouping events into sessions.

    Attributes:
        gap_minutes: Maximum inactivity gap within a session. A gap of exactly this length continues the session.
        user_events: Events that start and extend sessions. All others are technical events.
        strict_clock: By default, any stored row in a session keeps it active. If true, only user events do,
            so deliveries processed in event-time order get the same ids as they would in a single run.
    """

    gap_minutes: int = 5
    user_events: tuple[str, ...] = ("a", "b", "c")
    strict_clock: bool = False

    @property
    def gap_ms(self) -> int:
        return self.gap_minutes * 60_000


DEFAULT_RULES = SessionRules()


@dataclass(frozen=True)
class JobConfig:
    """Input, output and sessionization settings for the daily job.

    Attributes:
        raw_path: Root of the CSV deliveries, partitioned by arrival date.
        store_path: Root of the Parquet session store, partitioned by event date.
        lookback_days: Number of days of event history to read before the run date.
        refuse_incomplete: Reject the whole delivery if a row is missing a field, instead of skipping that row.
        strict_lines: Parse line 1 as the header and each remaining line as one record with no empty values.
            Use for producers with unreliable quoting. If false, quoted values may contain line breaks.
        rules: The sessionization rules.
    """

    raw_path: str = "data/raw"
    store_path: str = "data/processed"
    lookback_days: int = 6
    refuse_incomplete: bool = False
    strict_lines: bool = False
    rules: SessionRules = DEFAULT_RULES

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a config from a flat mapping keyed by ``JobConfig`` and ``SessionRules`` field names.

        Missing or null settings use their defaults. Unknown settings raise ``ValueError``, since a typo
        would otherwise silently change session ids.
        """
        rule_fields = {field.name for field in fields(SessionRules)}
        job_fields = {field.name for field in fields(cls)} - {"rules"}
        if unknown := set(settings) - rule_fields - job_fields:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        if "user_events" in overrides:
            if isinstance(overrides["user_events"], str):
                raise ValueError("user_events must be a list of event names")
            overrides["user_events"] = tuple(
                sorted(set(overrides["user_events"]) - {None})
            )
        rules = SessionRules(
            **{name: overrides[name] for name in overrides.keys() & rule_fields}
        )
        return cls(
            rules=rules,
            **{name: overrides[name] for name in overrides.keys() & job_fields},
        )


def read_settings(path: str | Path) -> dict[str, Any]:
    """Read the settings for ``JobConfig.from_settings`` from a TOML file."""
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))
