"""Assign values to bins using sorted boundaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from tableloupe.functions.constants import constant_array


def add_bin_index(
    df: DataFrame,
    value_col: str,
    boundaries: Column,
    max_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the number of entries in the sorted array ``boundaries`` that are <= ``value_col``.

    Uses a binary search with one projection per step, which Spark fuses into generated code. Comparing directly
    with the boundaries means a value exactly on one is never misbinned by rounding, as it can be with
    ``width_bucket`` or division. A null value or a null array yields 0.
    """
    df = df.withColumn(output_col, lit(0))
    index, value = col(output_col), col(value_col)
    for power in reversed(range(max_boundaries.bit_length())):
        step = 1 << power
        df = df.withColumn(
            output_col,
            index
            + when(get(boundaries, index + (step - 1)) <= value, step).otherwise(0),
        )
    return df


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``. Bins are left-closed; the last also includes ``high``."""

    low: float
    high: float
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"A histogram needs at least one bin, not {self.count}")
        if not self.high - self.low < float("inf"):
            raise ValueError(
                f"Cannot divide the range from {self.low} to {self.high} into bins: it is not finite"
            )

    @classmethod
    def spanning(cls, low: float | None, high: float | None, count: int) -> "Bins":
        """Create bins from the data's min and max, using [0, 1] for empty data and +/- 0.5 around a constant."""
        if low is None or high is None:
            return cls(0.0, 1.0, count)
        return (
            cls(low - 0.5, high + 0.5, count) if low == high else cls(low, high, count)
        )

    @property
    def edges(self) -> list[float]:
        width = (self.high - self.low) / self.count
        return [self.low + i * width for i in range(self.count)] + [self.high]

    @property
    def edge_array(self) -> Column:
        return constant_array(self.edges, "double")

    def assign(
        self, df: DataFrame, value_col: str, output_col: str = "bin"
    ) -> DataFrame:
        """Add each value's bin index. Out-of-range values are clamped to the first or last bin."""
        return add_bin_index(
            df,
            value_col,
            constant_array(self.edges[1:-1], "double"),
            self.count - 1,
            output_col,
        )
