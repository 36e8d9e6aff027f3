"""Exact sums of decimal columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlake.functions.sql import quoted
from emberlake.schema import NUMBER


def exact_sum(*columns: str, empty: int | None = None) -> Column:
    """Return the aggregate sum of all non-null values in the columns, or `empty` if there are none.

    When adding two 38-digit decimals, Spark reduces the scale by one to allow for a carry. To avoid
    losing precision, the column sums are added as unscaled integers (units of 1e-9), obtained by
    removing the decimal point.
    """
    sums = [f"sum(CAST({quoted(name)} AS {NUMBER}))" for name in columns]
    unscaled_sums = (
        f"CAST(replace(try_cast({expr} AS string), '.') AS decimal(38))"
        for expr in sums
    )
    total = " + ".join(f"coalesce({expr}, 0)" for expr in unscaled_sums)
    all_null = " AND ".join(f"{expr} IS NULL" for expr in sums)
    total_str = f"if({all_null}, string({'NULL' if empty is None else empty}), concat({total}, 'e-9'))"
    return F.expr(f"CAST({total_str} AS {NUMBER})")
