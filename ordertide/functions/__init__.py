"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from ordertide.functions.ids import stable_uuid
from ordertide.functions.money import exact_sum, money, round_half_away
from ordertide.functions.times import (
    epoch_micros,
    from_epoch_micros,
    iso_text,
    is_iso_time,
    month_key,
    parse_time,
)

__all__ = [
    "epoch_micros",
    "exact_sum",
    "from_epoch_micros",
    "is_iso_time",
    "iso_text",
    "money",
    "month_key",
    "parse_time",
    "round_half_away",
    "stable_uuid",
]
