"""A self-exciting (Hawkes) model of daily county counts, used as a forward-looking score.

A county's expected daily count is a background rate plus the rate triggered by recent events in
that county and in adjacent ones. The background rate has a constant term shared by all counties
and a term proportional to the county's historical rate. Triggering grows with magnitude, as in
Ogata's ETAS model, and its decay is fitted non-parametrically over lag bands. All weights are
non-negative and are fitted by expectation-maximisation (EM) of the Poisson likelihood (Veen and
Schoenberg, 2008).

Events are pre-aggregated by county and day, so fitting cost is independent of the event count.
"""

import logging
from collections.abc import Mapping
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import DAY, to_utc, is_in_time_range, period_index
from tremorgrid.models.linear import store_named_values
from tremorgrid.operators.counting import assign_to_counties
from tremorgrid.operators.crossings import find_touching_outlines
from tremorgrid.scratch import materialize, materialize_with_metrics
from tremorgrid.session import get_default_parallelism
from tremorgrid.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each unit of magnitude multiplies the triggered count by 10^0.8, a typical value for ETAS.
PRODUCTIVITY_EXPONENT = 0.8
# No recorded earthquake has been this strong. Larger magnitudes are data errors and are capped.
MAX_MAGNITUDE = 10
# Inclusive (first, last) ranges of days after an event.
LAG_BANDS = ((1, 1), (2, 3), (4, 7), (8, 14))

_BACKGROUND_TERMS = ("everywhere", "usual_rate")
_OWN_COUNTY_TERMS = tuple(f"own_{first}_{last}" for first, last in LAG_BANDS)
_NEARBY_TERMS = tuple(f"nearby_{first}_{last}" for first, last in LAG_BANDS)
_ALL_TERMS = (*_BACKGROUND_TERMS, *_OWN_COUNTY_TERMS, *_NEARBY_TERMS)
_MIN_GAIN_PER_EVENT = 1e-3


def forecast_counts(
    warehouse: Warehouse,
    start: datetime,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Fit on the full days between `start` and `as_of`, then forecast one lookback window ahead.

    Returns each county's expected event count, its background and triggered components, the
    probability of at least one event, and the score of the expected count. Writes the weights to
    `gold/aftershock_model`.
    """
    num_days = (to_utc(as_of) - to_utc(start)) // DAY
    # The first days are a warm-up period that only provides history for the lag features.
    is_training_day = (
        f"day BETWEEN {min(LAG_BANDS[-1][1], num_days // 2)} AND {num_days - 1}"
    )
    county_days, totals = materialize_with_metrics(
        _build_county_day_features(
            warehouse, to_utc(as_of) - num_days * DAY, num_days, rule
        ),
        **{
            name: F.expr(f"coalesce(sum(if({is_training_day}, {name}, 0)), 0)")
            for name in ("quakes", *_ALL_TERMS)
        },
    )
    active_days = materialize(
        county_days.where(f"{is_training_day} AND quakes > 0").hint("rebalance")
    )
    weights, productivity = _fit_em(active_days, totals)
    store_named_values(warehouse, "aftershock_model", weights)
    logger.info("aftershock_model: %s", weights)

    cascade_sizes = _compute_cascade_sizes(weights, productivity, rule.lookback_days)
    cascade_size_sql = (
        f"array({', '.join(f'{size!r}d' for size in cascade_sizes)})[day - {num_days}]"
    )
    return (
        county_days.where(f"day >= {num_days}")
        .groupBy("county_fips")
        .agg(
            F.expr(
                f"sum({_rate_sql(weights, _BACKGROUND_TERMS)}) AS background_quakes"
            ),
            F.expr(f"sum({_rate_sql(weights, _ALL_TERMS)}) AS direct"),
            F.expr(
                f"sum({_rate_sql(weights, _ALL_TERMS)} * {cascade_size_sql}) AS expected_quakes"
            ),
        )
        .selectExpr(
            "county_fips",
            "background_quakes",
            "greatest(expected_quakes - background_quakes, 0d) AS triggered_quakes",
            "expected_quakes",
            "-expm1(-direct) AS probability",
        )
        .withColumn("forecast_score", rule.score("round(expected_quakes)"))
    )


def _build_county_day_features(
    warehouse: Warehouse, start: datetime, num_days: int, rule: ScoreRule
) -> DataFrame:
    """Return event counts and model terms for each county on each historical and forecast day."""
    counties = warehouse.counties.read()
    events = warehouse.quakes.read().where(
        rule.is_strong() & is_in_time_range("time_utc", start, start + num_days * DAY)
    )
    excess_mag_sql = f"least(mag, {MAX_MAGNITUDE}) - {rule.min_magnitude}d"
    productivity_sql = f"pow(10, {PRODUCTIVITY_EXPONENT}d * ({excess_mag_sql}))"
    daily_totals = materialize(
        assign_to_counties(events, counties)
        .groupBy(
            "county_fips", period_index("time_utc", DAY, start).cast("int").alias("day")
        )
        .agg(
            F.expr("count(*) AS quakes"),
            F.expr(f"sum({productivity_sql}) AS productivity"),
        )
    )
    adjacency = find_touching_outlines(counties, "county_fips").selectExpr(
        "stack(2, one, other, other, one) AS (county_fips, felt_in)"
    )
    nearby_productivity = daily_totals.join(adjacency, "county_fips").selectExpr(
        "felt_in AS county_fips", "day", "productivity AS nearby"
    )
    date_spine = counties.selectExpr(
        "county_fips",
        f"explode(sequence(0, {num_days + rule.lookback_days - 1})) AS day",
    )

    def lagged_sum_sql(column: str, max_lag: int | str, min_lag: int) -> str:
        frame = f"ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
        return f"coalesce(sum({column}) OVER (PARTITION BY county_fips ORDER BY day {frame}), 0)"

    term_exprs = [
        "1d",
        f"{lagged_sum_sql('quakes', 'UNBOUNDED', 1)} / greatest(least(day, {num_days}), 1)",
        *(
            lagged_sum_sql(name, last, first)
            for name in ("productivity", "nearby")
            for first, last in LAG_BANDS
        ),
    ]
    return (
        date_spine.unionByName(daily_totals, allowMissingColumns=True)
        .unionByName(nearby_productivity, allowMissingColumns=True)
        .repartition(get_default_parallelism(warehouse.spark), "county_fips")
        .groupBy("county_fips", "day")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("quakes", "productivity", "nearby")
            )
        )
        .selectExpr(
            "*",
            *(
                f"{sql} AS {name}"
                for name, sql in zip(_ALL_TERMS, term_exprs, strict=True)
            ),
        )
    )


def _fit_em(
    active_days: DataFrame, totals: Mapping[str, float]
) -> tuple[dict[str, float], float]:
    """Fit the model by EM and return the weights and the mean productivity of a triggered event.

    Each iteration attributes events to terms in proportion to their share of the rate, so days
    without events need not be scanned. The likelihood is bounded and increases with every
    iteration, so the loop runs until convergence.
    """

    def normalize_by_exposure(
        attributed_counts: Mapping[str, float],
    ) -> dict[str, float]:
        return {
            name: attributed_counts[name] / totals[name] if totals[name] else 0.0
            for name in _ALL_TERMS
        }

    weights = normalize_by_exposure(
        dict.fromkeys(_ALL_TERMS, totals["quakes"] / len(_ALL_TERMS))
    )
    prev_log_likelihood, productivity = -np.inf, 0.0
    while totals["quakes"]:
        stats = (
            active_days.selectExpr(
                "*",
                f"{_rate_sql(weights, _ALL_TERMS)} AS rate",
                f"{_rate_sql(weights, _OWN_COUNTY_TERMS)} / rate AS own",
            )
            .selectExpr(
                "sum(quakes * ln(rate)) AS likelihood",
                "try_divide(sum(own * productivity), sum(own * quakes)) AS productivity",
                *(f"sum(quakes * {name} / rate) AS {name}" for name in _ALL_TERMS),
            )
            .first()
        )
        weights = normalize_by_exposure(
            {name: weights[name] * stats[name] for name in _ALL_TERMS}
        )
        productivity = stats.productivity or 0.0
        if (
            not stats.likelihood - prev_log_likelihood
            >= _MIN_GAIN_PER_EVENT * totals["quakes"]
        ):
            break
        prev_log_likelihood = stats.likelihood
    return weights, productivity


def _compute_cascade_sizes(
    weights: Mapping[str, float], productivity: float, horizon_days: int
) -> list[float]:
    """Return the expected cascade size for an event on each forecast day.

    A cascade is the event itself plus its descendants in the same county within the horizon.
    """
    offspring_by_lag = np.zeros(max(horizon_days, LAG_BANDS[-1][1]) + 1)
    for name, (first, last) in zip(_OWN_COUNTY_TERMS, LAG_BANDS, strict=True):
        offspring_by_lag[first : last + 1] = weights[name] * productivity
    sizes = np.ones(horizon_days)
    for day in reversed(range(horizon_days)):
        sizes[day] += offspring_by_lag[1 : horizon_days - day] @ sizes[day + 1 :]
    return sizes.tolist()


def _rate_sql(weights: Mapping[str, float], terms: tuple[str, ...]) -> str:
    return f"({' + '.join(f'{weights[name]!r}d * {name}' for name in terms)})"
