"""Exact integer arithmetic with overflow checks."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

WIDE_DECIMAL = "decimal(38,0)"


def require_positive(**params: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in params.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, e.g. -7 divided by 2 is -3."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round down, e.g. -7 divided by 2 is -4."""
    return truncating_divide(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def to_long_checked(value: Column) -> Column:
    """Cast ``value`` to ``bigint``, failing the job on overflow regardless of ANSI mode."""
    long_value = value.try_cast("bigint")
    overflow_error = F.raise_error(F.lit("a total does not fit in 64 bits"))
    return F.when(value.isNotNull(), F.coalesce(long_value, overflow_error))


def checked_product(factors: Iterable[Column]) -> Column:
    """Multiply the non-null ``factors``, failing the job if the product exceeds 38 digits."""
    product = reduce(
        mul,
        (F.coalesce(factor, F.lit(1)) for factor in factors),
        F.lit(1).cast(WIDE_DECIMAL),
    )
    return F.coalesce(
        product, F.raise_error(F.lit("a product does not fit in 38 digits"))
    )


@dataclass(frozen=True)
class Addend:
    """A column wrapper for summing without intermediate overflow.

    Spark merges partial sums in arbitrary order, and a partial sum of ``bigint`` values can
    overflow even when the final total fits. These columns are therefore summed as decimals and
    cast back afterwards. Other types are summed without casting.
    """

    value: Column
    widened: bool

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> "Addend":
        if isinstance(df.schema[value_col].dataType, LongType):
            return cls(F.col(value_col).cast(WIDE_DECIMAL), widened=True)
        return cls(F.col(value_col), widened=False)

    def narrow(self, total: Column) -> Column:
        """Cast a final sum back to ``bigint`` if the column was widened to decimal."""
        return to_long_checked(total) if self.widened else total

    def total(self) -> Column:
        """Return the aggregate expression that sums this column."""
        return self.narrow(F.sum(self.value))
