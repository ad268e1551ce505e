"""Predict late-arriving data for incomplete event dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, MAX_LATENESS_DAYS, SessionRules
from sessionweave.functions.epoch import lag_days, utc_date
from sessionweave.functions.sessions import is_user_event
from sessionweave.models.classifier import predict_probability
from sessionweave.schema import SESSION_KEY
from sessionweave.scratch import materialize


def score_late_rows(
    logs: DataFrame,
    training_days: tuple[date, date],
    scoring_days: tuple[date, date],
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``gets_late_rows`` label and predicted ``score`` per device, product and date with on-time rows.

    Both event date ranges are inclusive. Features use only the rows that arrived the next day: a date that
    starts or ends mid-visit, or has high volume, tends to be missing rows.
    """
    lag = F.col("lag")
    event_date = F.col("event_date")
    on_time_event = F.when(lag == 1, F.struct("timestamp", "event"))
    features = {
        "first_event": F.min(on_time_event)["event"],
        "last_event": F.max(on_time_event)["event"],
        "last_user_event": F.max(F.when(is_user_event(rules), on_time_event))["event"],
        "size_class": F.floor(F.log2(F.count(on_time_event))),
    }
    is_training = event_date.between(*training_days)
    is_scoring = event_date.between(*scoring_days)
    dataset = (
        logs.withColumns({"event_date": utc_date(), "lag": lag_days()})
        .filter(lag.between(1, MAX_LATENESS_DAYS))
        .groupBy(*SESSION_KEY, "event_date")
        .agg(
            F.bool_or(lag > 1).alias("gets_late_rows"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(F.col("last_event").isNotNull())
    )
    scored = predict_probability(
        dataset.filter(is_training),
        dataset.filter(is_scoring),
        list(features),
        "gets_late_rows",
    )
    return scored.select(*SESSION_KEY, "event_date", "gets_late_rows", "score")


def forecast_volume(
    logs: DataFrame, max_lateness_days: int = MAX_LATENESS_DAYS
) -> DataFrame:
    """Return the observed and forecast final row counts per product and incomplete event date.

    Uses the chain-ladder method: the observed count is scaled by the growth factor of the product's complete
    dates from the same age onward. The forecast is null if those dates had no rows at that age.
    """
    # Materialize so the logs are scanned only once. The result has at most products x days x lags rows.
    triangle = materialize(
        logs.filter(lag_days().between(0, max_lateness_days))
        .groupBy("product", utc_date().alias("event_date"), "arrival_date")
        .agg(F.count("*").alias("n_rows")),
        "lateness-triangle",
    )
    first_arrival, last_arrival = (
        F.lit(day).cast("date")
        for day in triangle.select(F.min("arrival_date"), F.max("arrival_date")).first()
    )
    age = F.datediff(last_arrival, "event_date")
    incomplete_days = (
        triangle.filter(age.between(1, max_lateness_days - 1))
        .groupBy("product", "event_date", age.alias("age_days"))
        .agg(F.sum("n_rows").alias("seen_rows"))
    )
    arrived_by_age = F.datediff("arrival_date", "event_date") <= F.col("age_days")
    growth_factors = (
        triangle.filter(
            (age >= max_lateness_days)
            & (F.col("event_date") >= F.date_sub(first_arrival, 1))
        )
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(1), F.lit(max_lateness_days)))
        )
        .groupBy("product", "age_days")
        .agg(
            (F.sum("n_rows") / F.sum(F.when(arrived_by_age, F.col("n_rows")))).alias(
                "factor"
            )
        )
    )
    return incomplete_days.join(growth_factors, ["product", "age_days"], "left").select(
        *incomplete_days.columns,
        (F.col("seen_rows") * F.col("factor")).alias("forecast_rows")
    )
