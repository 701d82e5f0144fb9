"""Linear and logistic models that are fitted with MLlib, stored as tables and evaluated in SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse

_INTERCEPT = "1"
_REGULARIZATION = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """Model weights keyed by term, a non-null SQL expression over the feature columns."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        logistic: bool = False,
    ) -> "LinearModel":
        """Fit a model, using mean imputation and a missing-value indicator for null features."""
        row_count, *feature_stats = train_df.selectExpr(
            "count(*)",
            *(f"struct(avg({name}), count({name}))" for name in feature_cols),
        ).first()
        if not row_count:
            return cls({_INTERCEPT: 0.0})
        terms = []
        for name, (mean, non_null_count) in zip(
            feature_cols, feature_stats, strict=True
        ):
            terms.append(f"coalesce({name}, {mean or 0:.6g}d)")
            if non_null_count < row_count:
                terms.append(f"int({name} IS NULL)")
        vectors_df = train_df.select(
            array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features"),
            F.expr(f"double({label_col}) AS label"),
        )
        # With few terms, reweighted least squares needs far fewer passes than gradient descent.
        glm_model = GeneralizedLinearRegression(
            family="binomial" if logistic else "gaussian",
            regParam=_REGULARIZATION,
            tol=1e-3,
        ).fit(vectors_df)
        weights = zip(terms, glm_model.coefficients.toArray().tolist(), strict=True)
        return cls({_INTERCEPT: glm_model.intercept, **dict(weights)})

    def estimate(self) -> Column:
        return F.expr(
            " + ".join(f"{weight!r}d * {term}" for term, weight in self.weights.items())
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.estimate()))


def store_named_values(
    warehouse: Warehouse, table_name: str, values: Mapping[str, float | None]
) -> None:
    """Overwrite a gold table with (name, value) rows, such as model weights or holdout metrics."""
    arrow_table = pa.table(
        {"name": list(values), "value": pa.array(values.values(), pa.float64())}
    )
    _get_named_values_table(warehouse, table_name).replace(
        warehouse.spark.createDataFrame(arrow_table).coalesce(1)
    )


def load_named_values(warehouse: Warehouse, table_name: str) -> dict[str, float | None]:
    return dict(_get_named_values_table(warehouse, table_name).read().collect())


def _get_named_values_table(warehouse: Warehouse, table_name: str) -> Table:
    return warehouse.table("gold", table_name)
