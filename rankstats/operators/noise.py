"""Uniform noise on a share of rows, keyed (reproducible) or unkeyed, and its audit.

With probability p a value changes by a uniform amount in (-m, m); otherwise it stays.
Over all rows the change has mean 0 and variance p m^2 / 3. NULL, NaN and infinities
never change, and the row count is preserved.

Keyed noise is a pure function of (seed, key) through md5 draws (see
``rankstats.functions.draws``), so it survives recomputation, retries and repartitioning.
Unkeyed noise uses ``F.rand`` and is not reproducible; a DataFrame holding it changes when
recomputed, so persist or write it before reading it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.draws import check_noise_params, keyed_noise
from rankstats.functions.values import is_finite


def noise_column(value: str, p: float, m: float, *, seed: int | None = None, key=None) -> Column:
    """The noised value as a column (keyed when ``key`` is given)."""
    check_noise_params(p, m)
    if key is not None:
        if seed is None:
            raise ValueError("keyed noise needs a seed")
        return keyed_noise(value, key, seed, p, m)
    v = F.col(value)
    gate = F.rand() if seed is None else F.rand(seed)
    delta = F.rand() if seed is None else F.rand(seed + 7_919_000_003)
    change = (F.lit(2.0) * delta - F.lit(1.0)) * F.lit(float(m))
    return F.when(is_finite(value) & (gate < F.lit(float(p))), v + change).otherwise(v)


def add_noise(
    df: DataFrame,
    value: str,
    p: float,
    m: float,
    *,
    seed: int | None = None,
    key=None,
    output: str = "noisy",
) -> DataFrame:
    """Add column ``output`` holding the noised ``value``."""
    return df.withColumn(output, noise_column(value, p, m, seed=seed, key=key).cast("double"))


def changed_flag(value: Column, noisy: Column) -> Column:
    """True when the values differ; NULL equals NULL and NaN equals NaN."""
    return ~value.eqNullSafe(noisy)


def noise_audit(
    df: DataFrame,
    value: str,
    p: float,
    m: float,
    *,
    seed: int | None = None,
    key=None,
) -> DataFrame:
    """Input plus ``noisy``, ``change`` (NULL unless finite) and ``changed``."""
    out = add_noise(df, value, p, m, seed=seed, key=key, output="noisy")
    diff = F.col("noisy") - F.col(value)
    return out.withColumns(
        {
            "change": F.when(is_finite(diff), diff),
            "changed": changed_flag(F.col(value), F.col("noisy")),
        }
    )
