"""Tail probabilities used by the rank tests, as a vectorised pandas UDF.

Spark has no incomplete gamma function, so the chi-square upper tail is
computed in Python on Arrow batches.  It runs only on the few result rows of
a test (one per factor or group), never on fact rows.  The module is shipped
to the Python workers by value, so it works without installing the library
on every executor.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x), the regularised upper incomplete gamma function.

    Series for ``x < a + 1``, Lentz's continued fraction otherwise.
    """
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(100_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-17:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-17:
            break
    return math.exp(log_front) * h


def chi2_sf(x: float, dof: float) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return float("nan")
    return gamma_upper_regularized(dof / 2.0, max(x, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(h: pd.Series, dof: pd.Series) -> pd.Series:
    """Chi-square survival function P(X > h) with ``dof`` degrees of freedom."""
    hs = h.to_numpy(dtype=float)
    ks = dof.to_numpy(dtype=float)
    return pd.Series(np.array([chi2_sf(a, b) for a, b in zip(hs, ks)], dtype=float))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
