"""Column expressions shared by the operators, all built from Spark's own functions."""

from shelfwatch.functions.columns import (
    bounded_broadcast,
    clip,
    exact_mean,
    exact_parts,
    exact_sum,
    file_date,
    from_parts,
    keyed_unit,
    lower_quantile,
    normalize_code,
    round_half_up,
    utc_date,
    weekday_label,
)

__all__ = [
    "bounded_broadcast",
    "clip",
    "exact_mean",
    "exact_parts",
    "exact_sum",
    "file_date",
    "from_parts",
    "keyed_unit",
    "lower_quantile",
    "normalize_code",
    "round_half_up",
    "utc_date",
    "weekday_label",
]
