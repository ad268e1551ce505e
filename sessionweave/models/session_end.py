"""Predict whether a user event ends its session, so consumers need not wait for the inactivity gap to elapse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import MS_PER_SECOND, midnight_ms
from sessionweave.functions.sessions import is_user_event
from sessionweave.models.classifier import predict_probability
from sessionweave.operators.spans import find_sessions, join_sessions
from sessionweave.schema import LOG_COLUMNS


def score_session_ends(
    logs: DataFrame, train_before: date, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Train on user events before ``train_before`` and return the rest with ``is_last`` and its predicted ``score``.

    All features are available at event time: the event type, whether it starts its session, and the
    log-scale bucket of the session's age.
    """
    timestamp = F.col("timestamp")
    age_ms = timestamp - F.col("start_ms")
    features = {
        "opening_event": F.when(age_ms == 0, F.col("event")),
        "age_class": F.floor(F.log2(age_ms / (10 * MS_PER_SECOND) + 1)),
    }
    events = logs.filter(is_user_event(rules)).select(LOG_COLUMNS).distinct()
    dataset = join_sessions(
        events, find_sessions(logs, rules), rules, salted=False
    ).withColumns({"is_last": timestamp == F.col("last_user_ms"), **features})
    is_training = timestamp < midnight_ms(train_before)
    scored = predict_probability(
        dataset.filter(is_training),
        dataset.filter(~is_training),
        ["event", *features],
        "is_last",
    )
    return scored.select(*LOG_COLUMNS, "is_last", "score")
