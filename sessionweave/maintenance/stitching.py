"""Map the stored fragments of a logical session to a canonical id without modifying the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.sessions import has_session, is_user_event
from sessionweave.operators.components import find_connected_components
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.spans import time_bucket, find_sessions, join_sessions
from sessionweave.schema import SESSION_KEY, STORED_SESSION_KEY
from sessionweave.scratch import materialize


def stitch_fragments(
    stored: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Group stored sessions whose user events are within the inactivity gap of each other, directly or transitively.

    Returns each session in a group of two or more, with the group's ``stitched_id`` (the session id of its earliest
    row) and ``n_fragments``.

    Uses connected components to avoid pairwise comparison. Two fragments are linked if and only if they have user
    events in the same logical session, so logical sessions are the graph's nodes, and only the rare fragments that
    span several of them add edges.
    """
    labelled = stored.filter(has_session())
    fragment_buckets = (
        labelled.groupBy(*STORED_SESSION_KEY, time_bucket(rules))
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.min(F.when(is_user_event(rules), F.col("timestamp"))).alias("timestamp"),
        )
        .select(*STORED_SESSION_KEY, "first_ms", "timestamp")
    )
    links = materialize(
        join_sessions(
            fragment_buckets,
            find_sessions(labelled, rules),
            rules,
            "left",
            salted=False,
        )
        .groupBy(*STORED_SESSION_KEY, "start_ms")
        .agg(F.min("first_ms").alias("first_ms")),
        "fragment-links",
    )
    fragments = (
        links.groupBy(STORED_SESSION_KEY)
        .agg(F.min("start_ms").alias("node"), F.min("first_ms").alias("first_ms"))
        .filter(F.col("node").isNotNull())
    )
    edges = (
        lookup_join(links, fragments.drop("first_ms"), STORED_SESSION_KEY)
        .withColumnsRenamed({"start_ms": "high", "node": "low"})
        .filter(F.col("high") > F.col("low"))
    )
    with_roots = fragments.join(
        find_connected_components(edges, SESSION_KEY), [*SESSION_KEY, "node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    components = with_roots.groupBy(*SESSION_KEY, "root").agg(
        F.min(F.struct("first_ms", "session_id"))["session_id"].alias("stitched_id"),
        F.count("*").alias("n_fragments"),
    )
    stitched = lookup_join(
        with_roots, components.filter(F.col("n_fragments") > 1), [*SESSION_KEY, "root"]
    )
    return stitched.select(*STORED_SESSION_KEY, "stitched_id", "n_fragments")
