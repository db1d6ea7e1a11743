"""Money arithmetic.

Double sums depend on the order of addition, so totals are summed as
decimals and turned back into doubles at the end: the same input then gives
the same bits whatever the partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums of amounts (amounts carry at most 6 decimals).
MONEY_SCALE = 6
MONEY_TYPE = f"decimal(24,{MONEY_SCALE})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount, scale: int = MONEY_SCALE) -> Column:
    """An amount as an exact decimal with ``scale`` places (half away from zero).

    NaN, infinite or out-of-range amounts become NULL instead of failing the
    job, so one broken row cannot stop a run; sums then leave them out.
    """
    return _col(amount).try_cast(f"decimal({18 + scale},{scale})")


def exact_sum(amount, scale: int = MONEY_SCALE) -> Column:
    """Order-independent sum of amounts, returned as double."""
    return F.sum(money(amount, scale)).cast("double")


def round_half_away(amount, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, as double.

    The rounding starts from all digits of the amount: going through fewer
    places first would lift 1.00499999 to 1.01.
    """
    return F.round(money(amount, 18), places).cast("double")
