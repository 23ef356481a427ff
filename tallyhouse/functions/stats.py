"""Normal tail probability as a Spark expression, since Spark SQL has no error function (erf)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TERMS = 50
_SERIES_LIMIT = 3


def two_sided_p_value(z: str) -> Column:
    """Compute P(|Z| >= |z|) for column `z` to about twelve significant digits, even for very small p-values.

    Near zero this sums the power series of Abramowitz and Stegun 26.2.11. In the tails, where subtracting
    from one would cause catastrophic cancellation, it evaluates their continued fraction 26.2.14.
    """
    x = f"abs({z})"
    twice_density = f"sqrt(2 / pi()) * exp(-{x} * {x} / 2)"
    terms = f"sequence({_TERMS}, 1)"
    series = (
        f"{x} * aggregate({terms}, 1D, (tail, k) -> 1 + tail * {x} * {x} / (2 * k + 1))"
    )
    fraction = f"aggregate({terms}, {x}, (tail, k) -> {x} + k / tail)"
    return expr(
        f"if({x} < {_SERIES_LIMIT}, 1 - {twice_density} * {series}, {twice_density} / {fraction})"
    )
