"""Least squares for many targets from one pass of second moments.

One aggregation per group (for example per split) yields the means and population
covariances of all inputs and targets; every fit, every drop-one refit and every
R2, on the fitted rows or on other rows, is then a small p x p solve on those
moments.  The data is scanned once however many targets and refits there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    mean: dict[str, float]
    cov: dict[tuple[str, str], float]

    def vector(self, names):
        return np.array([self.mean[a] for a in names], dtype=float)

    def matrix(self, rows, cols):
        return np.array([[self.cov[(a, b)] for b in cols] for a in rows], dtype=float)


def _pair(a: str, b: str) -> tuple[str, str]:
    return (a, b) if a <= b else (b, a)


def moments(df: DataFrame, columns: list[str], by: str | None = None) -> dict:
    """Count, means and population covariances of ``columns``, per value of ``by``."""
    pairs = sorted({_pair(a, b) for a in columns for b in columns})
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_m_{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(a, b).alias(f"_c_{k}") for k, (a, b) in enumerate(pairs)]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    out = {}
    for row in grouped.collect():
        cov = {}
        for k, (a, b) in enumerate(pairs):
            cov[(a, b)] = cov[(b, a)] = row[f"_c_{k}"]
        out[row[by] if by else None] = Moments(
            n=row["_n"], mean={c: row[f"_m_{i}"] for i, c in enumerate(columns)}, cov=cov
        )
    return out


@dataclass
class Fit:
    intercept: float
    weights: dict[str, float]


def fit(m: Moments, inputs: list[str], target: str) -> Fit:
    """Least-squares intercept and weights of ``target`` on ``inputs``; pseudo-inverse for
    collinear inputs."""
    if not inputs:
        return Fit(m.mean[target], {})
    sxx = m.matrix(inputs, inputs)
    sxy = m.matrix(inputs, [target])[:, 0]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    intercept = m.mean[target] - float(beta @ m.vector(inputs))
    return Fit(intercept, dict(zip(inputs, beta.tolist())))


def r2(m: Moments, f: Fit, target: str) -> float | None:
    """R2 of fit ``f`` on the rows summarised by ``m``, using their own mean and variance;
    None for a constant target."""
    syy = m.cov[(target, target)]
    if m.n == 0 or syy is None or syy <= 0:
        return None
    names = list(f.weights)
    beta = np.array([f.weights[a] for a in names])
    if names:
        mean_err = m.mean[target] - f.intercept - float(beta @ m.vector(names))
        var_err = syy - 2 * float(beta @ m.matrix(names, [target])[:, 0]) + float(beta @ m.matrix(names, names) @ beta)
    else:
        mean_err, var_err = m.mean[target] - f.intercept, syy
    return 1.0 - (max(var_err, 0.0) + mean_err**2) / syy  # rounding may push a perfect fit's residual below zero
