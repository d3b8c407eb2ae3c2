"""Column expressions for click counts and other numeric values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_like,
    when,
)

_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"


def parse_click_count(count_col: str = "n") -> Column:
    """Parse a click count string as a 32-bit integer; return null for invalid values such as ``12.5`` or ``n/a``."""
    return when(regexp_like(count_col, lit(_INTEGER)), col(count_col).try_cast("int"))


def rounded_mean(total: str, count: str) -> Column:
    """Round ``total / count`` half up to two places. Uses decimals so floating-point error cannot round ties down."""
    return expr(
        f"double(round(CAST({total} AS decimal(19, 0)) / CAST({count} AS decimal(19, 0)), 2))"
    )


def cast_totals_to_bigint(*total_cols: str, stored_at: str) -> dict[str, Column]:
    """Cast decimal totals to bigint for ``withColumns``. Overflow errors name the table holding the exact value."""

    def cast_or_raise(name: str) -> Column:
        message = format_string(
            "%s is %s, beyond 64 bits; it is stored at %s",
            lit(name),
            name,
            lit(stored_at),
        )
        overflows = isnotnull(name) & isnull(col(name).try_cast("bigint"))
        return when(overflows, raise_error(message)).otherwise(
            col(name).try_cast("bigint")
        )

    return {name: cast_or_raise(name) for name in total_cols}


def power_of_two_floor(value: str) -> Column:
    """Round a 32-bit value down to the nearest power of two; 0 stays 0."""
    return expr(f"if({value} = 0, 0, shiftleft(1, length(bin({value})) - 1))")
