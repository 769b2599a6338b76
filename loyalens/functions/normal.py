"""Normal distribution functions as column expressions, since Spark has no built-in error function."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loyalens.functions.numeric import double_literal, quoted

_STEP = 0.5
_TERMS = 12
_SERIES_THRESHOLD = 0.01


def _erfc_sql(x: str) -> str:
    """Build SQL for erfc(x), x >= 0, using the pole-corrected trapezoidal rule of Matta and Reichel (1971).

    The relative error stays near 1e-13 far into the tail, where 1 - erf(x) would round to 0. Near zero,
    a Taylor series is used instead to avoid catastrophic cancellation between two large terms.
    """
    nodes = [(k * _STEP) ** 2 for k in range(1, _TERMS + 1)]
    terms = " + ".join(
        f"{double_literal(2 * math.exp(-node))} / ({x} * {x} + {double_literal(node)})"
        for node in nodes
    )
    quadrature = f"{double_literal(_STEP)} / pi() * {x} * exp(-{x} * {x}) * (1 / ({x} * {x}) + {terms})"
    pole_limit = double_literal(math.pi / _STEP)
    pole_correction = f"IF({x} < {pole_limit}, 2 / expm1(2 * {pole_limit} * {x}), 0)"
    taylor_series = f"1 - 2 / sqrt(pi()) * ({x} - pow({x}, 3) / 3 + pow({x}, 5) / 10)"
    return f"IF({x} < {double_literal(_SERIES_THRESHOLD)}, {taylor_series}, {quadrature} - {pole_correction})"


def two_sided_p_value(z_column: str) -> Column:
    """Return the two-sided p-value of a z-score under the standard normal distribution."""
    return F.expr(
        _erfc_sql(f"(abs({quoted(z_column)}) * {double_literal(math.sqrt(0.5))})")
    )


def normal_cdf(z_column: str) -> Column:
    tail_probability = two_sided_p_value(z_column) / 2
    return F.when(F.col(z_column) < 0, tail_probability).otherwise(1 - tail_probability)
