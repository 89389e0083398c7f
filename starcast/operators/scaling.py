"""Min-max scaling that preserves nulls and shifts a constant feature instead of mapping it to a fixed value.

MLlib's scaler does neither: it rejects nulls and maps every value of a constant feature to 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.values import sql_number
from starcast.schemas import MODEL_INPUTS

BOUNDS_SCHEMA = {
    "feature": "string",
    "n_values": "bigint",
    "min_value": "double",
    "max_value": "double",
}


def compute_input_bounds(
    features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the non-null count, minimum and maximum of each feature."""
    structs = [
        f"struct('{name}', count({name}), double(min({name})), double(max({name})))"
        for name in inputs
    ]
    return features.selectExpr(f"inline(array({', '.join(structs)}))").toDF(
        *BOUNDS_SCHEMA
    )


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler with each feature's training bounds, in input order. Both bounds are None if it has no values."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> "Scaler":
        return cls.from_bounds(compute_input_bounds(features, inputs), inputs)

    @classmethod
    def from_bounds(
        cls, bounds: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
    ) -> "Scaler":
        """Build a scaler from a stored result of ``compute_input_bounds``."""
        bounds_by_feature = {
            row.feature: (row.min_value, row.max_value) for row in bounds.collect()
        }
        return cls(bounds_by_feature).restricted_to(inputs)

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(self.bounds)

    def restricted_to(self, inputs: Sequence[str]) -> "Scaler":
        return Scaler({name: self.bounds[name] for name in inputs})

    def scaled(self, name: str) -> str:
        """Return a SQL expression that maps the feature's training range to [0, 1], without clipping."""
        low, high = self.bounds[name]
        if low is None:
            return "double(NULL)"
        return f"({name} - {sql_number(low)}) / {sql_number(high - low or 1.0)}"

    def transform(self, features: DataFrame) -> DataFrame:
        return features.withColumns(
            {name: F.expr(self.scaled(name)) for name in self.inputs}
        )

    def packed(self) -> Column:
        """Return all scaled features as one array column, in input order."""
        return F.expr(f"array({', '.join(map(self.scaled, self.inputs))})")
