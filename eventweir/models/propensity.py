"""Purchase propensity: each user's probability of purchasing in the week after a cutoff.

The model trains on the weeks just before the cutoff, with features as of the start of each week and
labels from that week's purchases. Events at or after the cutoff are excluded to prevent leakage.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.measures import is_purchase
from eventweir.functions.times import DAY, micros, micros_between
from eventweir.operators.joins import with_match_flag
from eventweir.scratch import materialize

HORIZON_DAYS = 7
TRAINING_WEEKS = 4


def predict_purchase_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the next-week purchase probability of each user seen before ``cutoff``."""
    history = events.filter(F.col("event_timestamp") < cutoff)
    examples = materialize(_build_examples(history, cutoff), "examples")
    train_df = examples.filter("weeks_back > 0")
    scoring_df = examples.filter("weeks_back = 0")
    if train_df.agg(F.count_distinct("label")).first()[0] < 2:
        # Training needs both classes, so fall back to each user's historical purchase rate.
        return scoring_df.select(
            "user_id", (1 - F.exp(-F.col("expected_purchases"))).alias("score")
        )

    train_vectors = train_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(train_vectors)
    # Score manually: model.transform would serialize the model's session to the tasks, which fails
    # once that session has observed metrics on a write, as the sinks do.
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return scoring_df.select("user_id", F.round(score, 6).alias("score"))


def with_purchase_labels(
    scores: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add the label ``bought``: whether the user purchased in the week starting at ``cutoff``."""
    event_time = F.col("event_timestamp")
    horizon_end = cutoff + timedelta(days=HORIZON_DAYS)
    purchases = events.filter(
        is_purchase() & (event_time >= cutoff) & (event_time < horizon_end)
    )
    return with_match_flag(
        scores, purchases.select("user_id").distinct(), ["user_id"], "bought"
    )


def _build_examples(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per user and snapshot, taken ``weeks_back`` weeks before the cutoff."""
    days_back = F.ceil(micros_between("event_timestamp", F.lit(cutoff)) / micros(DAY))
    daily_activity = history.groupBy("user_id", days_back.alias("days_back")).agg(
        F.count("*").alias("n_events"), F.count_if(is_purchase()).alias("n_purchases")
    )
    snapshots = daily_activity.withColumn(
        "weeks_back", F.explode(F.lit(list(range(TRAINING_WEEKS + 1))))
    )
    age_days = F.col("days_back") - HORIZON_DAYS * F.col("weeks_back")

    def mask_future(values: Column) -> Column:
        return F.when(age_days > 0, values)

    def sum_with_decay(count_column: str, half_life_days: int) -> Column:
        return F.sum(
            mask_future(F.col(count_column) * F.pow(0.5, age_days / half_life_days))
        )

    n_events = F.sum(mask_future(F.col("n_events")))
    n_purchases = F.sum(mask_future(F.col("n_purchases")))
    n_active_days = F.count(mask_future(age_days))
    idle_days = F.min(mask_future(age_days))
    # Add a week of smoothing so that a new user's first day does not inflate their daily rates.
    tenure = F.max(mask_future(age_days)) + HORIZON_DAYS
    features = {
        "events_per_day": F.log(n_events / tenure),
        "share_of_days_active": F.log(n_active_days / tenure),
        "purchases_per_event": F.log((n_purchases + 1) / (n_events + 3)),
        "idle_days": F.log(idle_days),
        "usual_visits_missed": F.log1p(
            idle_days * n_active_days / (tenure - idle_days)
        ),
        "recent_events": F.log1p(sum_with_decay("n_events", half_life_days=7)),
        "recent_purchases": F.log1p(sum_with_decay("n_purchases", half_life_days=21)),
    }
    purchased_in_horizon = (
        (age_days <= 0) & (age_days > -HORIZON_DAYS) & (F.col("n_purchases") > 0)
    )
    return (
        snapshots.groupBy("user_id", "weeks_back")
        .agg(
            F.array(*features.values()).alias("features"),
            F.bool_or(purchased_in_horizon).cast("double").alias("label"),
            (HORIZON_DAYS * n_purchases / tenure).alias("expected_purchases"),
        )
        .dropna(subset="expected_purchases")
    )
