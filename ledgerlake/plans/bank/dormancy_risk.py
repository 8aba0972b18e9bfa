"""Predict account dormancy risk from historical transaction activity.

Each example holds an account's features as of a cutoff date, labelled by whether the account had
no transactions in the following horizon. Training uses the latest cutoff whose horizon ends before
the scoring day, so data from that day onward cannot leak into the model.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.times import days_until, utc_date
from ledgerlake.plans.bank.marts import AT_RISK_AFTER_DAYS
from ledgerlake.storage import pin

# Lookback windows for the recent transaction count features.
LOOKBACK_DAYS = (30, 90, 180)


def _build_features_and_label(cutoff_date: date, horizon_days: int) -> Column:
    """Build an aggregate of features before `cutoff_date` and the label for the next horizon."""
    days_ago = days_until(cutoff_date, "day")
    return F.struct(
        F.min(F.when(days_ago > 0, days_ago)).alias("days_idle"),
        F.max(F.when(days_ago > 0, days_ago)).alias("days_known"),
        F.count_if(days_ago > 0).alias("lifetime"),
        *[
            F.count_if(days_ago.between(1, days)).alias(f"last_{days}")
            for days in LOOKBACK_DAYS
        ],
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("went_quiet"),
    )


def _features() -> list[Column]:
    avg_gap = F.col("days_known") / F.col("lifetime")
    features = [
        F.col("days_idle"),
        avg_gap,
        *[F.col(f"last_{days}") for days in LOOKBACK_DAYS],
    ]
    return [F.log1p(feature) for feature in features]


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, so scoring needs no model."""
    row_count, positive_count = training_df.agg(
        F.count(F.lit(1)), F.count_if("went_quiet")
    ).first()
    if positive_count in (0, row_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((positive_count + 1) / (row_count + 2))
    features = _features()
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("went_quiet").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled_df)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = model.intercept + sum(weight * feature for weight, feature in terms)
    return 1 / (1 + F.exp(-log_odds))


def score_dormancy_risk(
    accounts: DataFrame,
    transactions: DataFrame,
    scoring_day: date,
    horizon_days: int = AT_RISK_AFTER_DAYS,
) -> DataFrame:
    """Score every account that had a transaction before `scoring_day`.

    `went_quiet` is the observed outcome over the horizon starting that day, for backtesting.
    """
    training_day = scoring_day - timedelta(days=horizon_days)
    txn_dates_df = transactions.select(
        "account_id", utc_date("transaction_date").alias("day")
    )
    features_df = txn_dates_df.groupBy("account_id").agg(
        _build_features_and_label(training_day, horizon_days).alias("training"),
        _build_features_and_label(scoring_day, horizon_days).alias("scoring"),
    )
    examples_df = pin(
        features_df.join(accounts.select("account_id"), "account_id", "left_semi")
    )
    training_df, scoring_df = (
        examples_df.select("account_id", f"{split}.*").filter(F.col("lifetime") > 0)
        for split in ("training", "scoring")
    )
    risk = _fit_risk_model(training_df)
    return scoring_df.select(
        "account_id", "days_idle", "went_quiet", risk.alias("risk")
    )
