"""Reproducible uniform draws and the keyed noise rule.

A draw for (seed, tag, key) is the integer value of the first 13 hex digits of
``md5('<seed>:<tag>:<key>')`` divided by 2^52, a uniform number in [0, 1) that depends
only on its inputs: not on row order, partitioning or which copy of a row was read.
Noise uses two draws per key: ``gate`` decides whether a value changes (g < p) and
``delta`` gives the change (2u - 1) * m, uniform on (-m, m).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits are 52 bits; dividing by 2^52 maps them onto [0, 1).
HEX_DIGITS = 13
SCALE = float(2**52)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _digest(seed, tag: str, key) -> Column:
    if isinstance(seed, int):
        seed_s = F.lit(str(seed))
    else:
        seed_s = _col(seed).cast("string")
    key_s = _col(key).cast("string")
    return F.md5(F.concat(seed_s, F.lit(f":{tag}:"), key_s))


def keyed_uniform(seed, tag: str, key) -> Column:
    """Uniform [0, 1) draw from md5('<seed>:<tag>:<key>'); seed and key may be columns."""
    return F.conv(F.substring(_digest(seed, tag, key), 1, HEX_DIGITS), 16, 10).cast("long") / F.lit(SCALE)


def _draw_below(p, seed, tag: str, key) -> Column:
    """Whether the draw is below ``p``; for a fixed ``p`` by comparing hex digits, which order like their numbers."""
    if not isinstance(p, (int, float)):
        return keyed_uniform(seed, tag, key) < _col(p)
    bound = "g" if p >= 1 else f"{math.ceil(p * SCALE):0{HEX_DIGITS}x}"
    return _digest(seed, tag, key) < F.lit(bound)


def keyed_noise(value, key, seed, p, m) -> Column:
    """value + (2u - 1) * m when the gate draw g < p, else value.

    NULL, NaN and infinite values are returned unchanged. ``seed``, ``p`` and ``m`` may
    be Python numbers or columns (for per-row plans).
    """
    v = _col(value)
    m_c = F.lit(float(m)) if isinstance(m, (int, float)) else _col(m)
    u = keyed_uniform(seed, "delta", key)
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite & _draw_below(p, seed, "gate", key), v + (F.lit(2.0) * u - F.lit(1.0)) * m_c).otherwise(v)


def noise_plan_problem(p: Column, m: Column) -> Column:
    """Why a (p, m) pair cannot be used, or NULL when it is valid."""
    return (
        F.when(p.isNull(), F.lit("p is null"))
        .when(F.isnan(p) | (p < 0) | (p > 1), F.lit("p outside [0, 1]"))
        .when(m.isNull(), F.lit("m is null"))
        .when(F.isnan(m) | (F.abs(m) == F.lit(float("inf"))), F.lit("m not finite"))
        .when(m < 0, F.lit("m negative"))
    )


def check_noise_params(p: float, m: float) -> None:
    """Reject a share outside [0, 1] or a largest change that is negative or not finite."""
    if p is None or not (0.0 <= float(p) <= 1.0):
        raise ValueError(f"p must lie in [0, 1], got {p!r}")
    if m is None or not math.isfinite(float(m)) or float(m) < 0:
        raise ValueError(f"m must be finite and >= 0, got {m!r}")
