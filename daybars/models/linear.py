"""What the models share: training vectors and fitted linear formulas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Numeric columns as the ``features`` vector that MLlib trains on."""
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


@dataclass(frozen=True)
class LinearFormula:
    """An intercept and a weight per feature column. As plain arithmetic it scores in generated code."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
