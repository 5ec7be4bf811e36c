"""Statistical column expressions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _chi2_sf(x: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-square distribution for whole degrees of freedom.

    Uses the closed forms of the regularised upper incomplete gamma function
    Q(k/2, x/2): a finite Poisson sum for even k and erfc plus a finite sum for
    odd k, with terms in log space so large statistics do not overflow.
    """
    out = np.full(len(x), np.nan)
    for idx in range(len(x)):
        xv, kv = x[idx], dof[idx]
        if xv is None or kv is None or np.isnan(xv) or np.isnan(kv) or kv < 1:
            continue
        k = int(kv)
        h = xv / 2.0
        if xv <= 0:
            out[idx] = 1.0
            continue
        log_h = math.log(h)
        if k % 2 == 0:
            total = 0.0
            for j in range(k // 2):
                total += math.exp(-h + j * log_h - math.lgamma(j + 1))
            out[idx] = min(1.0, total)
        else:
            total = math.erfc(math.sqrt(h))
            for j in range((k - 1) // 2):
                total += math.exp(-h + (j + 0.5) * log_h - math.lgamma(j + 1.5))
            out[idx] = min(1.0, total)
    return out


@pandas_udf(T.DoubleType())
def _chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    values = _chi2_sf(stat.astype("float64").to_numpy(), dof.astype("float64").to_numpy())
    return pd.Series(values).where(~np.isnan(values), None)


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom; null if either is null."""
    return F.when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double")).otherwise(
        _chi2_upper_tail(statistic.cast("double"), dof.cast("double"))
    )


def binary_entropy(p: Column) -> Column:
    """-p log2 p - (1 - p) log2 (1 - p), 0 at p = 0 or 1, null for null."""
    return (
        F.when(p.isNull(), F.lit(None).cast("double"))
        .when((p <= 0) | (p >= 1), F.lit(0.0))
        .otherwise(-p * F.log2(p) - (1 - p) * F.log2(1 - p))
    )


def yates_chi2_term(observed: Column, expected: Column, correct: Column) -> Column:
    """(|O - E| - y)^2 / E with y = min(0.5, |O - E|) when ``correct`` holds, else y = 0."""
    diff = F.abs(observed - expected)
    adj = F.when(correct, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    return F.try_divide(F.pow(diff - adj, 2), expected)
