"""County-level models: 14-day activity forecasts and magnitude-frequency distributions."""

import logging
from datetime import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import DAY, to_utc, is_in_time_range
from tremorgrid.models.linear import LinearModel, store_named_values
from tremorgrid.operators.counting import assign_to_counties
from tremorgrid.reports.trends import count_events_by_period
from tremorgrid.scratch import materialize, materialize_with_count
from tremorgrid.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Lower than any real magnitude. Small events are not scored, but still indicate seismic activity.
_NO_MAGNITUDE_THRESHOLD = -10.0


def build_forecast_features(activity: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add features for forecasting period `target`, computed from earlier periods only.

    Returns the DataFrame and the feature column names.
    """

    def prior_sum_sql(array_col: str, value_sql: str = "n") -> str:
        return f"aggregate(slice({array_col}, 1, target), 0d, (total, n) -> total + {value_sql})"

    features = {
        "usual_count": f"ln(({prior_sum_sql('counts')} + 0.25) / target)",
        "usual_tremors": f"ln(({prior_sum_sql('tremors')} + 0.25) / target)",
        "steady_tremors": f"{prior_sum_sql('tremors', 'log1p(n)')} / target",
        "active_share": f"{prior_sum_sql('counts', 'sign(n)')} / target",
        "last_count": "log1p(counts[target - 1])",
        "last_tremors": "log1p(tremors[target - 1])",
    }
    feature_exprs = (f"{sql} AS {name}" for name, sql in features.items())
    return activity.selectExpr("*", *feature_exprs), list(features)


def forecast_activity(
    warehouse: Warehouse,
    start: datetime,
    num_periods: int,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Predict the probability that each county has a qualifying event in the last period.

    The model is trained on all earlier periods, and the result includes the observed outcome.
    Writes the weights to `gold/activity_model`, and the mean squared errors of the model and of
    the best constant baseline to `gold/activity_model_quality`.
    """
    if num_periods < 3:
        raise ValueError("A forecast needs three periods: history, training and target")
    holdout_period = num_periods - 1
    targets_sql = f"sequence(1, {holdout_period})"
    quakes = warehouse.quakes.read()
    counties = warehouse.counties.read()
    activity = count_events_by_period(
        quakes, counties, start, num_periods, rule, tremors=_NO_MAGNITUDE_THRESHOLD
    )
    features_df, feature_cols = build_forecast_features(
        activity.selectExpr("*", f"explode({targets_sql}) AS target")
    )
    examples = materialize(
        features_df.selectExpr(
            "county_fips", "target", "counts[target] > 0 AS observed", *feature_cols
        )
    )
    train_df = examples.where(f"target < {holdout_period}")
    model = LinearModel.fit(train_df, feature_cols, "observed", logistic=True)
    store_named_values(warehouse, "activity_model", model.weights)

    forecast = examples.where(f"target = {holdout_period}").select(
        "county_fips", model.probability().alias("probability"), "observed"
    )
    metrics = forecast.selectExpr(
        "avg(pow(probability - int(observed), 2)) AS squared_error",
        "var_pop(int(observed)) AS constant_squared_error",
    ).first()
    store_named_values(warehouse, "activity_model_quality", metrics.asDict())
    logger.info("activity_model_quality: %s", metrics.asDict())
    return forecast


def calibrate_counts(
    quakes: DataFrame,
    counties: DataFrame,
    start: datetime,
    num_periods: int,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Map event counts to the probability of a qualifying event in the next period.

    Uses isotonic regression, so the probability is monotonic in the count.
    """
    outcomes, num_distinct_counts = materialize_with_count(
        count_events_by_period(quakes, counties, start, num_periods, rule)
        .selectExpr(
            "counts",
            f"posexplode(slice(counts, 1, {num_periods - 1})) AS (no, quakes_14d)",
        )
        .groupBy("quakes_14d")
        .agg(
            F.expr("count(*) AS example_count"),
            F.expr("count_if(counts[no + 1] > 0) AS positive_count"),
        )
    )
    examples = outcomes.selectExpr(
        "*", "double(quakes_14d) AS features", "positive_count / example_count AS label"
    )
    if not num_distinct_counts:
        return outcomes.selectExpr("*", "double(NULL) AS probability")
    isotonic = IsotonicRegression(
        weightCol="example_count", predictionCol="probability"
    )
    return isotonic.fit(examples).transform(examples).drop("features", "label")


def fit_gutenberg_richter(
    quakes: DataFrame,
    counties: DataFrame,
    start: datetime,
    end: datetime,
    min_quakes: int = 10,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Estimate each active county's Gutenberg-Richter b-value and implied annual M5+ event rate.

    The b-value is the maximum-likelihood estimate of Aki (1965).
    """
    min_mag_sql = f"{rule.min_magnitude}d"
    annualization_factor = 365.25 / ((to_utc(end) - to_utc(start)) / DAY)
    return (
        assign_to_counties(
            quakes.where(rule.is_strong() & is_in_time_range("time_utc", start, end)),
            counties,
        )
        .groupBy("county_fips")
        .agg(
            F.expr("count(*) AS quake_count"),
            F.expr(f"avg(mag - {min_mag_sql}) AS excess"),
        )
        .where(f"quake_count >= {min_quakes} AND excess > 0")
        .selectExpr(
            "county_fips",
            "quake_count",
            f"{min_mag_sql} + excess AS mean_mag",
            "1 / (ln(10) * excess) AS b_value",
            "b_value / sqrt(quake_count) AS b_error",
            f"quake_count * {annualization_factor!r}d * pow(10, ({min_mag_sql} - 5) * b_value) AS yearly_rate_m5",
        )
    )
