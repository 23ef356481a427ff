"""Half-to-even rounding of ratios with exact tie handling.

Published shares and indices often fall on a rounding tie (1/8 is 12.5%). Floating-point error can shift a tie
in either direction, and Spark's decimal division keeps as few as six places, so both can round incorrectly.
This module rounds a double estimate when it is far from a tie and falls back to integer arithmetic otherwise.

Operands are column names or SQL expressions over decimal columns.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER_TYPE = "decimal(38,0)"
_LIMB_BASE = 10**19
# Conservative bound on the relative error of the few floating-point operations in an estimate.
_ESTIMATE_ERROR = 1e-12


class Ratio(NamedTuple):
    """SQL for an integer numerator and denominator, plus a double estimate that is null on division by zero."""

    num: str
    den: str
    estimate: str


def quotient(dividend: str, divisor: str = "1", places: int = 2) -> Ratio:
    """Return `dividend / divisor` for operands with at most `places` decimal places."""
    num, den = (
        f"cast(({operand}) * {10**places}BD as {_INTEGER_TYPE})"
        for operand in (dividend, divisor)
    )
    return Ratio(num, den, f"try_divide(double({dividend}), double({divisor}))")


def percent(part: str, total: str, places: int = 2) -> Ratio:
    """Return `part / total * 100`."""
    fraction = quotient(part, total, places)
    return Ratio(f"{fraction.num} * 100", fraction.den, f"{fraction.estimate} * 100")


def percent_change(current: str, base: str, places: int = 2) -> Ratio:
    """Return `(current - base) / base * 100`."""
    return percent(f"({current}) - ({base})", base, places)


def percent_index(value: Ratio, base: Ratio) -> Ratio:
    """Return `value / base * 100`."""
    return Ratio(
        f"{value.num} * {base.den} * 100",
        f"{value.den} * {base.num}",
        f"try_divide({value.estimate}, {base.estimate}) * 100",
    )


def steps(value: Ratio, digits: int, minus: Ratio | None = None) -> Column:
    """Round `(value - minus) * 10 ** digits` half to even and return the integer result as a double."""
    estimates = f"named_struct('value', {value.estimate}, 'minus', {minus.estimate if minus else '0D'})"
    scaled = f"(e.value - e.minus) * {10**digits}"
    tolerance = f"{_ESTIMATE_ERROR * 10**digits}D * (abs(e.value) + abs(e.minus))"
    is_near_tie = f"abs(abs({scaled}) % 1 - 0.5D) <= {tolerance}"
    # Adding zero normalizes -0.0 to 0.0.
    rounded = f"if({is_near_tie}, double({_exact_round_sql(value, digits, minus)}), rint({scaled}) + 0D)"
    return expr(_let("e", estimates, rounded))


def round_half_even(value: Ratio, digits: int, minus: Ratio | None = None) -> Column:
    """Round `value - minus` half to even at `digits` decimal places and return a double."""
    return steps(value, digits, minus) / 10**digits


def round_to_integer(value: Ratio, minus: Ratio | None = None) -> Column:
    """Round `value - minus` half to even and return a bigint."""
    return steps(value, 0, minus).try_cast("bigint")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _exact_round_sql(value: Ratio, digits: int, minus: Ratio | None) -> str:
    """Build SQL that rounds `(value - minus) * 10 ** digits` exactly.

    The result depends only on which multiple of 0.5 the value equals or is adjacent to. Integer division finds
    that multiple, which is then offset by 0.25 towards the value, unless they are equal, and rounded.
    """
    if minus is None:
        quarters = "2 * a.halves + int(sign(a.rest))"
    else:
        offset_sign = _compare_products("a.rest", "b.den", "b.rest", "a.den")
        quarters = _let(
            "b",
            _divmod_halves(minus, digits),
            f"2 * (a.halves - b.halves) + {offset_sign}",
        )
    return f"bround({_let('a', _divmod_halves(value, digits), quarters)} / 4)"


def _divmod_halves(value: Ratio, digits: int) -> str:
    """Build SQL for a struct where `2 * value * 10 ** digits = halves + rest / den` and `0 <= rest < den`."""
    signed = f"named_struct('num', {value.num} * {2 * 10**digits}, 'den', {value.den})"
    normalized = "named_struct('num', if(s.den < 0, 0 - s.num, s.num), 'den', if(s.den < 0, 0 - s.den, s.den))"
    halves = f"cast((p.num - pmod(p.num, p.den)) / p.den as {_INTEGER_TYPE})"
    result = (
        f"named_struct('halves', {halves}, 'rest', pmod(p.num, p.den), 'den', p.den)"
    )
    return _let("p", _let("s", signed, normalized), result)


def _compare_products(a: str, b: str, c: str, d: str) -> str:
    """Build SQL for `sign(a * b - c * d)`. Operands are split into two limbs, as products may overflow 38 digits."""

    def low(operand: str) -> str:
        return f"({operand} % {_LIMB_BASE})"

    def high(operand: str) -> str:
        return f"cast(({operand} - {low(operand)}) / {_LIMB_BASE} as {_INTEGER_TYPE})"

    def product_diff(left_limb, right_limb) -> str:
        return f"({left_limb(a)} * {right_limb(b)} - {left_limb(c)} * {right_limb(d)})"

    mid_term = f"{product_diff(high, low)} + {product_diff(low, high)} + {high('lo')}"
    high_term = f"{product_diff(high, high)} + {high('mid')}"
    leading_sign = (
        f"int(sign(4 * sign({high_term}) + 2 * sign({low('mid')}) + sign({low('lo')})))"
    )
    return _let("lo", product_diff(low, low), _let("mid", mid_term, leading_sign))
