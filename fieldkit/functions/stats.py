"""Normal-distribution functions as Column expressions, plus scalar helpers.

PySpark has no ``erf``, ``erfinv`` or normal quantile function, so these are
written as arithmetic expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), algorithm AS 241 (PPND16): rational approximations of the
# normal quantile, highest power first. Central region |p - 0.5| <= 0.425.
_AS241_CENTRAL_NUM = [2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
                      4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
                      1.3314166789178437745e+2, 3.3871328727963666080e+0]
_AS241_CENTRAL_DEN = [5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
                      2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
                      4.2313330701600911252e+1, 1.0]
# Intermediate tail, r = sqrt(-ln(min(p, 1-p))) <= 5, polynomial in r - 1.6.
_AS241_MID_NUM = [7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
                  1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
                  4.63033784615654529590e+0, 1.42343711074968357734e+0]
_AS241_MID_DEN = [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
                  1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
                  2.05319162663775882187e+0, 1.0]
# Far tail, r > 5, polynomial in r - 5.
_AS241_FAR_NUM = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
                  2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
                  5.46378491116411436990e+0, 6.65790464350110377720e+0]
_AS241_FAR_DEN = [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
                  7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
                  5.99832206555887937690e-1, 1.0]


def _horner(coeffs: list[float], x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_ppf(p: Column, tail: Column | None = None) -> Column:
    """Standard normal quantile of ``p`` (AS 241, about 1e-16 relative error).

    ``tail`` may give min(p, 1 - p) computed without cancellation, for
    probabilities close to 0 or 1; by default it is taken from ``p``.
    """
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _horner(_AS241_CENTRAL_NUM, r_central) / _horner(_AS241_CENTRAL_DEN, r_central)
    small = tail if tail is not None else F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(small))
    mid = _horner(_AS241_MID_NUM, r - F.lit(1.6)) / _horner(_AS241_MID_DEN, r - F.lit(1.6))
    far = _horner(_AS241_FAR_NUM, r - F.lit(5.0)) / _horner(_AS241_FAR_DEN, r - F.lit(5.0))
    outer = F.when(r <= F.lit(5.0), mid).otherwise(far)
    outer = F.when(q < F.lit(0.0), -outer).otherwise(outer)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(outer)


def erfinv_from_halves(lower: Column, upper: Column) -> Column:
    """erfinv(y) given lower = (1 + y)/2 and upper = (1 - y)/2, both computed
    by the caller without cancellation. erfinv(y) = ppf((1 + y)/2)/sqrt(2)."""
    return norm_ppf(lower, F.least(lower, upper)) / F.lit(math.sqrt(2.0))


def erfinv(y: Column) -> Column:
    """Inverse error function on (-1, 1)."""
    return erfinv_from_halves((F.lit(1.0) + y) / F.lit(2.0), (F.lit(1.0) - y) / F.lit(2.0))


_ERF_TERMS = 110
_ERF_LIMIT = 6.0


def erf(x: Column) -> Column:
    """Error function with about 1e-16 absolute error.

    Uses erf(z) = 2/sqrt(pi) * exp(-z^2) * sum_n (2z^2)^n z / (1*3*...*(2n+1)),
    a series of positive terms (no cancellation), evaluated by Horner's rule;
    beyond |z| = 6 erf is +-1 to double precision.
    """
    z = F.least(F.abs(x), F.lit(_ERF_LIMIT))
    z2 = F.lit(2.0) * z * z
    acc = F.lit(1.0)
    for n in range(_ERF_TERMS, 0, -1):
        acc = F.lit(1.0) + z2 / F.lit(2.0 * n + 1.0) * acc
    value = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-z * z) * z * acc
    value = F.least(value, F.lit(1.0))
    return F.when(x < F.lit(0.0), -value).otherwise(value)


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) + F.lit(0.5) * erf(x / F.lit(math.sqrt(2.0)))


def kolmogorov_sf(lam: float) -> float:
    """Asymptotic Kolmogorov survival function Q(lam) = 2 sum (-1)^(k-1) exp(-2 k^2 lam^2)."""
    if lam <= 0.0:
        return 1.0
    if lam < 0.2:
        # The alternating series converges slowly here; use the dual (theta) form.
        total = 0.0
        for k in range(1, 60):
            total += math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8.0 * lam * lam))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2.0 * math.pi) / lam * total))
    total = 0.0
    for k in range(1, 200):
        term = 2.0 * ((-1) ** (k - 1)) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
    return max(0.0, min(1.0, total))
