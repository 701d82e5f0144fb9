"""Rule-based URL classification, with two character-level language models as a fallback.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's
score is the per-character log-likelihood ratio between them. The models are stored as tables,
and everything runs as DataFrame operations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.frames import ascii_lower, broadcast_if_small
from tremorgrid.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_ORDER = 5
MIN_CONTEXT_COUNT = 5

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_IS_HELD_OUT = "pmod(xxhash64(url), 5) = 0"
_MIN_VARIANCE = 1e-6
# Log ratios are summed in fixed point with this unit, so results do not depend on row order.
_RATIO_UNIT = 1e-9


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    allow: bool
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram counts and a linear calibration from score to log-odds of acceptance."""

    symbols: DataFrame
    contexts: DataFrame
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Return `score` and `accept_probability` per distinct `url`. Null is scored as empty."""
        indexed_urls = materialize(
            urls.select("url")
            .distinct()
            .withColumn("number", F.monotonically_increasing_id())
        )
        ngrams = indexed_urls.select("number", _extract_ngrams(self.max_order))
        log_ratios, ngram_count = materialize_with_count(
            self._log_ratios(ngrams.select("gram").distinct())
        )
        return (
            ngrams.join(broadcast_if_small(log_ratios, ngram_count), "gram")
            .groupBy("number")
            .agg((F.sum("ratio") / F.count("*") * _RATIO_UNIT).alias("score"))
            .join(indexed_urls, "number")
            .select("url", "score", self.probability())
        )

    def probability(self) -> Column:
        """Return an expression that computes `accept_probability` from the `score` column."""
        log_odds = self.slope * F.col("score") + self.intercept
        return (1 / (1 + F.exp(-log_odds))).alias("accept_probability")

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute each n-gram's log-likelihood ratio with interpolated Witten-Bell smoothing."""
        accepted_prob, rejected_prob = (
            f"""aggregate(orders, {_UNSEEN_PROBABILITY}D, (shorter, o) -> coalesce(try_divide(
                coalesce(o.{name}, 0) + o.{name}_kinds * shorter, o.{name}_total + o.{name}_kinds
            ), shorter))"""
            for name in _CLASSES
        )
        count_columns = ", ".join(
            f"{name}, {name}_total, {name}_kinds" for name in _CLASSES
        )
        return (
            _explode_contexts(ngrams, self.max_order)
            .join(self.contexts, "context", "left")
            .join(self.symbols, ["context", "symbol"], "left")
            .groupBy("gram")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(length(context), {count_columns}))) AS orders"
                )
            )
            .selectExpr(
                "gram",
                f"bigint(ln({accepted_prob} / {rejected_prob}) / {_RATIO_UNIT}) AS ratio",
            )
        )


def fit_url_model(
    labelled: DataFrame,
    max_order: int = MAX_ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> UrlModel:
    """Fit on the distinct (url, accepted) rows, ignoring rows with a null label.

    A context of up to `max_order` characters is used if it occurs at least `min_context_count`
    times. 20% of the URLs are held out to calibrate the score. If either class has no training
    URLs, every probability is 0.5.
    """
    model = _fit_ngram_counts(labelled, max_order, min_context_count)
    return _calibrate_model(
        model,
        labelled,
        model.score(_get_training_examples(labelled).where(_IS_HELD_OUT)),
    )


def _get_training_examples(labelled: DataFrame) -> DataFrame:
    return labelled.where("accepted IS NOT NULL").select("url", "accepted").distinct()


def _fit_ngram_counts(
    labelled: DataFrame, max_order: int, min_context_count: int
) -> UrlModel:
    ngram_counts = (
        _get_training_examples(labelled)
        .where(f"NOT {_IS_HELD_OUT}")
        .select("accepted", _extract_ngrams(max_order))
        .groupBy("gram")
        .agg(
            F.expr("count_if(accepted) AS accepted"),
            F.expr("count_if(NOT accepted) AS rejected"),
        )
    )
    symbols, class_totals = materialize_with_metrics(
        _explode_contexts(ngram_counts, max_order)
        .groupBy("context", "symbol")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES)),
        **{name: F.sum(name) for name in _CLASSES},
    )
    contexts = materialize(
        symbols.groupBy("context")
        .agg(
            *(F.expr(f"sum({name}) AS {name}_total") for name in _CLASSES),
            *(F.expr(f"count_if({name} > 0) AS {name}_kinds") for name in _CLASSES),
        )
        .where(f"accepted_total + rejected_total >= {min_context_count}")
    )
    return UrlModel(
        symbols, contexts, max_order, slope=1.0 if all(class_totals.values()) else 0.0
    )


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify the `url` column, adding host, path, rule, verdict, score and accept_probability.

    The longest matching rule sets the verdict, `allow` or `block`; ties resolve to `block`.
    Unmatched URLs are allowed if their predicted probability is at least `min_probability`. If no
    `model` is given, one is fitted on the URLs that match a rule.

    A URL that is null or lacks `://` has an empty host and path. All rows are preserved, including
    duplicates. Existing columns with the output names are replaced; all others are preserved.
    """
    parsed_df = df.withColumns(
        {
            "host": ascii_lower(_extract_url_part("://([^/?#]*)")),
            "path": _extract_url_part("://[^/?#]*([^?#]*)"),
        }
    )
    rule = _match_longest_rule(rules)
    if model:
        scores = materialize(model.score(df))
    else:
        labelled = parsed_df.select("url", rule["allow"].alias("accepted"))
        model = _fit_ngram_counts(labelled, MAX_ORDER, MIN_CONTEXT_COUNT)
        scores = materialize(model.score(df))
        scores = scores.select(
            "url", "score", _calibrate_model(model, labelled, scores).probability()
        )
    parsed_df = parsed_df.drop("score", "accept_probability")
    is_allowed = F.coalesce(
        rule["allow"], F.col("accept_probability") >= min_probability
    )
    return (
        parsed_df.join(scores, parsed_df["url"].eqNullSafe(scores["url"]))
        .drop(scores["url"])
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.when(is_allowed, "allow").otherwise("block"),
            }
        )
    )


def _extract_url_part(pattern: str) -> Column:
    return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.allow).alias("allow"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, allow: boolean>")
    )


def _extract_ngrams(order: int) -> Column:
    """Emit one `gram` per `url` character and end marker, with `order` characters of context."""
    padded = F.concat_ws("", F.lit(_START * order), "url", F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into its last `symbol` and each preceding `context`, up to `order`."""
    contexts_expr = (
        f"transform(sequence(0, {order}), n -> substring(gram, {order + 1} - n, n))"
    )
    return ngrams.selectExpr(
        "*", "right(gram, 1) AS symbol", f"explode({contexts_expr}) AS context"
    )


def _calibrate_model(
    model: UrlModel, labelled: DataFrame, scores: DataFrame
) -> UrlModel:
    """Calibrate the log-odds, assuming both classes' scores are normal with equal variance.

    Returns the model unchanged if the holdout set lacks a class, or if accepted URLs do not have
    a higher mean score than rejected ones.
    """
    if not model.slope:
        return model
    class_stats = (
        _get_training_examples(labelled)
        .where(_IS_HELD_OUT)
        .join(
            scores.withColumnRenamed("url", "scored_url"), F.expr("url <=> scored_url")
        )
        .groupBy("accepted")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n", "avg(score) AS mean", "var_pop(score) AS variance"),
            )
        )
        .collect()
    )
    if len(class_stats) < 2:
        return model
    rejected, accepted = sorted(class_stats)
    if accepted.mean <= rejected.mean:
        return model
    pooled_variance = (
        accepted.n * accepted.variance + rejected.n * rejected.variance
    ) / (accepted.n + rejected.n)
    slope = (accepted.mean - rejected.mean) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(accepted.n / rejected.n) - slope * (accepted.mean + rejected.mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)
