"""Tests that validate the models against brute-force labels, simple baselines and held-out days."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sessionweave.models import queries
from sessionweave.models.inactivity_gap import GaussianMixture, learn_gap
from sessionweave.models.lateness import score_late_rows
from sessionweave.models.session_end import score_session_ends
from sessionweave.models.usage_clusters import cluster_devices
from sessionweave.schema import RAW_LOG_SCHEMA
from sessionweave.sources.snapshot import Snapshot
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.model import DAY_MS, SESSION_GAP_MS
from tests.support.tables import read_table

CUTOFF = date(2021, 4, 20)
TRAINING_DAYS = (date(2021, 4, 13), date(2021, 4, 14))
SCORED_DAYS = (date(2021, 4, 15), date(2021, 4, 18))


@pytest.fixture(params=["medium", "awkward", "empty"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(snapshot):
    return model.filter_complete_rows(read_table(snapshot, "raw_logs"))


def compute_baseline_scores(train_df, test_df, feature_col, label_col):
    """Score each test row with the positive rate in the training data for its value of a single feature."""
    return (
        test_df[feature_col]
        .map(train_df.groupby(feature_col)[label_col].mean())
        .fillna(0.5)
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fit_reference_mixture(x):
    weights = np.array([0.5, 0.5])
    means = np.array([3.0, 9.0])
    stds = np.array([1.0, 1.0])
    for _ in range(2_000):
        responsibilities = (
            weights / stds * np.exp(-(((x[:, None] - means) / stds) ** 2) / 2)
        )
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = x @ responsibilities / responsibilities.sum(axis=0)
        stds = np.sqrt(
            (responsibilities * (x[:, None] - means) ** 2).sum(axis=0)
            / responsibilities.sum(axis=0)
        ).clip(min=0.01)
    return weights, means, stds


def test_learned_gap_matches_reference_fit_on_all_pauses(spark, snapshot, raw):
    pauses = [
        pause
        for values in model.pauses(raw).values()
        for pause in values
        if pause <= 6 * DAY_MS
    ]
    (fit,) = queries.learn_inactivity_gap(spark, snapshot).collect()
    assert fit.n_pauses == len(pauses)
    if len(set(pauses)) < 100:
        assert set(fit[1:]) == {None}
        return
    weights, means, stds = fit_reference_mixture(np.log(np.array(pauses) / 1000))
    assert fit[1:6] == pytest.approx(
        [weights[0], means[0], stds[0], means[1], stds[1]], rel=1e-6
    )

    def compute_log_odds(x):
        short_log_density, long_log_density = (
            np.log(weights / stds) - ((x - means) / stds) ** 2 / 2
        )
        return short_log_density - long_log_density

    if compute_log_odds(means[0]) * compute_log_odds(means[1]) > 0:
        assert fit.gap_seconds is None
    else:
        assert compute_log_odds(math.log(fit.gap_seconds)) == pytest.approx(0, abs=1e-4)


def test_recovers_known_decision_boundary(spark):
    rng = np.random.default_rng(0)
    pauses_ms = 1000 * np.exp(
        np.concatenate([rng.normal(2, 0.8, 3_000), rng.normal(10, 0.8, 3_000)])
    )
    logs = spark.createDataFrame(
        [("d", int(ts), "a", "p") for ts in pauses_ms.cumsum()], RAW_LOG_SCHEMA
    )
    assert learn_gap(logs).first().gap_seconds == pytest.approx(math.exp(6), rel=0.15)


def test_no_decision_boundary_when_one_component_dominates():
    assert (
        GaussianMixture(
            np.array([0.99, 0.01]), np.array([0.0, 1.0]), np.array([1.0, 1.0])
        ).crossing()
        is None
    )


def test_session_end_model_has_correct_labels_and_beats_event_baseline(
    spark, snapshot, raw
):
    rows = []
    for session in model.sessions(raw).values():
        events = {row[:4] for row in session if row[2] in model.USER_EVENTS}
        last_ms = max(event[1] for event in events)
        rows += [(*event, event[1] == last_ms) for event in events]
    predictions = queries.session_end_model(spark, snapshot).toPandas()
    assert to_multiset(predictions.drop(columns="score").values) == to_multiset(
        row for row in rows if model.epoch_ms_to_date(row[1]) >= CUTOFF
    )
    assert predictions.score.between(0, 1).all()
    if len(predictions) >= 1_000:
        train_df = pd.DataFrame(
            [row for row in rows if model.epoch_ms_to_date(row[1]) < CUTOFF],
            columns=predictions.columns[:5],
        )
        baseline = compute_baseline_scores(train_df, predictions, "event", "is_last")
        assert ((predictions.score - predictions.is_last) ** 2).mean() < (
            (baseline - predictions.is_last) ** 2
        ).mean()


def test_session_end_scores_do_not_leak_future_data(spark, small):
    logs = Snapshot(spark, small).complete_logs
    is_past = (
        F.col("timestamp")
        <= model.start_of_day_ms(CUTOFF) + DAY_MS + 150 * SESSION_GAP_MS
    )

    def compute_scores(df):
        return {
            row[:4]: row.score
            for row in score_session_ends(df, CUTOFF).where(is_past).collect()
        }

    assert compute_scores(logs.where(is_past)) == pytest.approx(
        compute_scores(logs), abs=1e-4
    )


def test_late_rows_model_has_correct_labels_and_beats_last_event_baseline(
    spark, snapshot, raw
):
    arrivals_by_key = defaultdict(list)
    for device, timestamp, event, product, arrival_date, _ in raw:
        event_date = model.epoch_ms_to_date(timestamp)
        arrivals_by_key[device, product, event_date].append(
            ((arrival_date - event_date).days, timestamp, event)
        )
    rows = [
        (
            *key,
            any(2 <= lag <= 5 for lag, *_ in arrivals),
            max(row for row in arrivals if row[0] == 1)[2],
        )
        for key, arrivals in arrivals_by_key.items()
        if any(lag == 1 for lag, *_ in arrivals)
    ]
    predictions = queries.late_rows_model(spark, snapshot).toPandas()
    labelled_df = pd.DataFrame(rows, columns=[*predictions.columns[:4], "last_event"])
    test_df = labelled_df[labelled_df.event_date.between(*SCORED_DAYS)]
    assert to_multiset(predictions.drop(columns="score").values) == to_multiset(
        test_df.drop(columns="last_event").values
    )
    assert predictions.score.between(0, 1).all()
    if len(predictions) >= 1_000:
        train_df = labelled_df[labelled_df.event_date.between(*TRAINING_DAYS)]
        baseline = compute_baseline_scores(
            train_df, test_df, "last_event", "gets_late_rows"
        )
        baseline_auc = roc_auc(baseline, test_df.gets_late_rows)
        assert roc_auc(predictions.score, predictions.gets_late_rows) > baseline_auc


def test_late_rows_scores_do_not_leak_future_data(spark, small):
    logs = Snapshot(spark, small).complete_logs
    day = SCORED_DAYS[1]

    def compute_scores(df):
        return {
            row[:3]: row.score
            for row in score_late_rows(df, TRAINING_DAYS, (day, day)).collect()
        }

    assert compute_scores(
        logs.where(F.datediff("arrival_date", F.lit(day)) <= 1)
    ) == pytest.approx(compute_scores(logs), abs=1e-4)


def test_device_clustering_has_correct_features_and_is_no_worse_than_quartile_baseline(
    spark, snapshot, raw
):
    session_stats = defaultdict(list)
    for (device, *_), session in model.sessions(raw).items():
        timestamps = [row[1] for row in session if row[2] in model.USER_EVENTS]
        session_stats[device].append(
            (len(timestamps), (max(timestamps) - min(timestamps)) / 1000)
        )
    devices = sorted(
        queries.device_usage_clusters(spark, snapshot).collect(),
        key=lambda row: (row[3], row[0]),
    )
    assert sorted(row.device_id for row in devices) == sorted(session_stats)
    if not devices:
        return
    for device, *features, _ in devices:
        assert features == pytest.approx(
            [len(session_stats[device]), *np.mean(session_stats[device], axis=0)]
        )

    points = np.log1p([row[1:4] for row in devices])
    clusters = np.array([row.cluster for row in devices])
    assert set(clusters) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((points - points[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert squared_distances[np.arange(len(points)), clusters].sum() <= baseline_inertia


@pytest.mark.parametrize("n_kinds", [1, 3, 4])
def test_assigns_one_cluster_per_usage_profile_when_at_most_k_profiles(spark, n_kinds):
    event_counts = [1] * 300 + [500, 501, 502][: n_kinds - 1]
    rows = [
        (f"d{i}", 0, "a", "p")
        for i, count in enumerate(event_counts)
        for _ in range(count)
    ]
    clusters = (
        cluster_devices(spark.createDataFrame(rows, RAW_LOG_SCHEMA))
        .select("mean_user_events", "cluster")
        .distinct()
    )
    assert sorted(row.cluster for row in clusters.collect()) == list(range(n_kinds))
