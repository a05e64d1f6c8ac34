"""Linear models stored as tables of named coefficients and scored with column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledger_metrics.scaling.scratch import create_small_table
from ledger_metrics.sources.warehouse import Table

_INTERCEPT = "(intercept)"
# Further digits are floating-point noise from the order in which partitions are summed.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient for each feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, training_data: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        """Fit an MLlib linear estimator on a DataFrame with the feature columns and a `label`."""
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        fitted = estimator.fit(assembler.transform(training_data))
        coefficients = fitted.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(
            round(fitted.intercept, _DECIMALS), dict(zip(features, coefficients))
        )

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        terms = (
            col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))

    def save(self, table: Table) -> None:
        rows = [(_INTERCEPT, self.intercept), *self.coefficients.items()]
        table.replace(
            create_small_table(
                table.location.spark, rows, "term string, coefficient double"
            )
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        terms = dict(sorted(table.read().collect()))
        return cls(terms.pop(_INTERCEPT), terms)
