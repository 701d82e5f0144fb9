"""Event-level models: magnitude imputation and quarry blast classification."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.json_values import json_number, parse_json_object, json_text
from tremorgrid.functions.times import timestamp_lit
from tremorgrid.models.linear import LinearModel, store_named_values
from tremorgrid.scratch import materialize
from tremorgrid.session import repartition_if_small
from tremorgrid.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ROC_BINS = 2000


def build_magnitude_features(quakes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the events with magnitude features added, and the feature column names.

    Station count, azimuthal gap, residual and felt reports all grow or shrink geometrically with
    magnitude, so they are log-transformed.
    """
    features = {
        f"log_{name}": F.ln(json_number("feature", f"$.properties.{name}") + 0.01)
        for name in ("nst", "gap", "rms", "felt")
    }
    features["log_depth"] = F.expr("ln(abs(depth_km) + 1)")
    features["is_deep"] = F.expr("double(depth_km > 40)")
    parsed_df = quakes.withColumn("feature", parse_json_object("raw"))
    return parsed_df.withColumns(features).drop("feature"), list(features)


def estimate_magnitudes(warehouse: Warehouse, train_before: datetime) -> DataFrame:
    """Train on known magnitudes before `train_before` and estimate those of all other events.

    Writes the weights to `gold/magnitude_model` and the holdout error to
    `gold/magnitude_model_quality`. The bronze layer is not modified.
    """
    events, feature_cols = build_magnitude_features(
        repartition_if_small(warehouse.quakes.read())
    )
    is_training = F.expr("mag IS NOT NULL") & (
        F.col("time_utc") < timestamp_lit(train_before)
    )
    examples = materialize(
        events.select("quake_id", "mag", *feature_cols, is_training.alias("trains"))
    )
    model = LinearModel.fit(examples.where("trains"), feature_cols, "mag")
    store_named_values(warehouse, "magnitude_model", model.weights)

    estimates = examples.where("NOT trains").select(
        "quake_id", "mag", model.estimate().alias("estimated_mag")
    )
    metrics_df = estimates.selectExpr(
        "count(mag) AS held_out_events",
        "avg(abs(estimated_mag - mag)) AS mean_absolute_error",
    )
    _report_metrics(warehouse, "magnitude_model_quality", metrics_df.first().asDict())
    return estimates


def build_blast_features(quakes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the events with quarry blast features added, and the feature column names.

    Blasts are shallow, have low magnitudes, and occur during working hours in local solar time.
    """
    solar_phase_sql = (
        "2 * pi() * (pmod(unix_seconds(time_utc), 86400) / 86400 + lon / 360)"
    )
    valid_mag_sql = "if(abs(mag) <= 12, mag, NULL)"
    features = {
        f"sun_{trig_func}_{harmonic}": f"{trig_func}({harmonic} * {solar_phase_sql})"
        for trig_func in ("sin", "cos")
        for harmonic in (1, 2)
    }
    features |= {
        f"depth_{scale_km}": f"tanh(depth_km / {scale_km})" for scale_km in (1, 3, 10)
    }
    features |= {"size": valid_mag_sql, "size_squared": f"pow({valid_mag_sql} - 2, 2)"}
    features_df = quakes.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in features.items())
    )
    return features_df, list(features)


def classify_blasts(warehouse: Warehouse, train_before: datetime) -> DataFrame:
    """Train on reviewed events before `train_before` and predict blast probability for later ones.

    Writes the weights to `gold/blast_model` and the holdout ROC AUC to `gold/blast_model_quality`.
    """
    events, feature_cols = build_blast_features(
        repartition_if_small(warehouse.quakes.read())
    )
    event_type = json_text("feature", "$.properties.type")
    is_labelled = (
        json_text("feature", "$.properties.status") == "reviewed"
    ) & event_type.isin("quarry blast", "earthquake")
    examples = materialize(
        events.withColumn("feature", parse_json_object("raw")).select(
            "quake_id",
            F.when(is_labelled, event_type == "quarry blast").alias("is_blast"),
            *feature_cols,
            (F.col("time_utc") < timestamp_lit(train_before)).alias("is_earlier"),
        )
    )
    train_df = examples.where("is_earlier AND is_blast IS NOT NULL")
    model = LinearModel.fit(train_df, feature_cols, "is_blast", logistic=True)
    store_named_values(warehouse, "blast_model", model.weights)

    predictions = examples.where("NOT is_earlier").select(
        "quake_id", "is_blast", model.probability().alias("blast_probability")
    )
    _report_metrics(
        warehouse,
        "blast_model_quality",
        {"area_under_roc": _compute_roc_auc(predictions)},
    )
    return predictions


def _compute_roc_auc(predictions: DataFrame) -> float | None:
    """Approximate ROC AUC from binned probabilities. Return None unless both classes occur."""
    histogram = (
        predictions.groupBy(F.expr(f"floor(blast_probability * {_ROC_BINS})"))
        .agg(F.expr("count_if(is_blast)"), F.expr("count_if(NOT is_blast)"))
        .collect()
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _report_metrics(warehouse: Warehouse, table_name: str, metrics: dict) -> None:
    store_named_values(warehouse, table_name, metrics)
    logger.info("%s: %s", table_name, metrics)
