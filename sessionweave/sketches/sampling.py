"""Session-level sampling, since row-level sampling would produce incomplete sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.sessions import build_session_id
from sessionweave.operators.spans import find_sessions, join_sessions
from sessionweave.schema import LOG_COLUMNS, SESSION_KEY

_N_BUCKETS = 1_000_000


def sample_sessions(
    logs: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample a ``fraction`` of the sessions and return all their rows with a ``session_id``.

    Sessions are selected by a hash of their key and start time, so the sample is deterministic and a larger
    fraction yields a superset of a smaller one.
    """
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), *SESSION_KEY, "start_ms"), F.lit(_N_BUCKETS)
    )
    sampled_sessions = find_sessions(logs, rules).filter(bucket < fraction * _N_BUCKETS)
    session_id = build_session_id(F.col("start_ms")).alias("session_id")
    return join_sessions(logs, sampled_sessions, rules).select(*LOG_COLUMNS, session_id)
