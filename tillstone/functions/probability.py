"""Distribution functions as JVM-side expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atanh,
    exp,
    lit,
    log1p,
    sequence,
    signum,
    sinh,
    sqrt,
    tanh,
    when,
)

SQRT_TWO_PI = math.sqrt(2 * math.pi)

_NODES, _NODE_SPACING = 48, 1 / 12

# Hart's (1968) rational approximation of the normal tail, lowest power first.
_TAIL_NUMERATOR = (
    220.206867912376,
    221.213596169931,
    112.079291497871,
    33.912866078383,
    6.37396220353165,
    0.700383064443688,
    0.0352624965998911,
)
_TAIL_DENOMINATOR = (
    440.413735824752,
    793.826512519948,
    637.333633378831,
    296.564248779674,
    86.7807322029461,
    16.064177579207,
    1.75566716318264,
    0.0883883476483184,
)


def polynomial(x: Column, coefficients: Sequence[Column | float]) -> Column:
    """Evaluate a polynomial using Horner's rule. Coefficients are ordered lowest power first."""
    *lower_coeffs, leading_coeff = coefficients
    return reduce(
        lambda acc, coeff: acc * x + coeff, reversed(lower_coeffs), lit(leading_coeff)
    )


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values whose magnitude is below `threshold` with 0, preserving nulls."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def signed_log(value: Column) -> Column:
    """Apply the signed log transform: sign(value) * ln(1 + |value|)."""
    return signum(value) * log1p(F.abs(value))


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    z = (x - mean) / stddev
    return exp(-z * z / 2) / (stddev * SQRT_TWO_PI)


def _normal_tail(abs_z: Column) -> Column:
    ratio = polynomial(abs_z, _TAIL_NUMERATOR) / polynomial(abs_z, _TAIL_DENOMINATOR)
    return exp(-abs_z * abs_z / 2) * ratio


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, with an absolute error below 1e-14."""
    return 0.5 + signum(z) * (0.5 - _normal_tail(F.abs(z)))


def _sech_power_tail(start: Column, power: Column) -> Column:
    """Integrate sech(z) ** power from `start` to infinity using double-exponential quadrature.

    The nodes are scaled to the integrand's decay length, so the same grid works for every power.
    """
    scale = 1 / (power * tanh(start) + sqrt(power))

    def add_term(acc: Column, node: Column) -> Column:
        t = node * _NODE_SPACING
        offset = scale * exp(t - exp(-t))
        log_cosh = log1p(2 * sinh((start + offset) / 2) ** 2)
        return acc + _NODE_SPACING * offset * (1 + exp(-t)) * exp(-power * log_cosh)

    return aggregate(sequence(lit(-_NODES), lit(_NODES)), lit(0.0), add_term)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided t-test p-value for a correlation or regression slope.

    The test has n - 2 degrees of freedom. Under the null hypothesis, the density of atanh(r) is
    proportional to sech ** (n - 2). The tail is integrated numerically, so this is intended for
    aggregated data with one row per group. Returns null when n < 3.
    """
    dof = when(n > 2, n - lit(2.0))
    return _sech_power_tail(atanh(F.abs(r)), dof) / _sech_power_tail(lit(0.0), dof)
