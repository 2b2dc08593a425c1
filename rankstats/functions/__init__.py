"""Column expressions shared by the operators and jobs (pure ``pyspark.sql.functions``)."""

from rankstats.functions.values import (
    clean_metric,
    is_usable,
    normalize_zero,
    utc_day,
    utc_month,
)
from rankstats.functions.numbers import is_number, parse_number, strip_line
from rankstats.functions.draws import keyed_uniform, keyed_noise, check_noise_params

__all__ = [
    "clean_metric",
    "is_usable",
    "normalize_zero",
    "utc_day",
    "utc_month",
    "is_number",
    "parse_number",
    "strip_line",
    "keyed_uniform",
    "keyed_noise",
    "check_noise_params",
]
