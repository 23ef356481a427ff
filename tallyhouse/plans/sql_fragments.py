"""DuckDB SQL fragments shared by the workloads' `sql` modules."""


def divide_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides two HUGEINT values and rounds to the nearest integer, with ties to even."""
    n = f"abs({numerator})"
    d = f"abs(nullif({denominator}, 0))"
    should_round_up = f"2 * ({n} % {d}) + ({n} // {d}) % 2 > {d}"
    return f"(sign({numerator}) * sign({denominator}) * ({n} // {d} + ({should_round_up})::INTEGER))"


def round_ratio(numerator: str, denominator: str, digits: int) -> str:
    return f"({divide_half_even(f'({numerator}) * {10**digits}', denominator)}::DOUBLE / {10**digits})"


def with_ztest(counts_sql: str) -> str:
    """Add two-proportion z-test columns to a query that returns `x1`, `n1`, `x2` and `n2`."""
    return with_significance(f"""
    SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2, (x1 + x2) / nullif(n1 + n2, 0) AS pooled,
           sqrt(CASE WHEN n1 > 0 AND n2 > 0 AND pooled > 0 AND pooled < 1
                     THEN pooled * (1 - pooled) * (1 / n1 + 1 / n2) END) AS se,
           (p1 - p2) / se AS z
    FROM ({counts_sql})""")


def with_significance(scores_sql: str) -> str:
    """Add `p_value` and `reject` columns to a query that returns `z`.

    The two-sided normal tail probability is approximated by Craig's integral using the midpoint rule,
    or by a Taylor series when `z` is near zero.
    """
    taylor_series = "1 - sqrt(2 / pi()) * abs(z - z ** 3 / 6 + z ** 5 / 40)"
    integral = "list_avg([exp(-z * z / 2 / sin((k + 0.5) * pi() / 4000) ** 2) FOR k IN range(2000)])"
    return f"""
    SELECT * EXCLUDE (tail), if(tail < 1e-12, 0, tail) AS p_value, tail < 0.05 AS reject
    FROM (SELECT *, if(abs(z) < 0.05, {taylor_series}, {integral}) AS tail FROM ({scores_sql}))"""
