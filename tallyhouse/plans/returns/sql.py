"""DuckDB SQL equivalents of the return rate tests, run against the raw table."""

from tallyhouse.plans.sql_fragments import with_significance, with_ztest

_RECORDS_SQL = "(SELECT * FROM product_returns WHERE units_returned IS NOT NULL)"


def _build_cohort_counts_sql(cohort1_predicate: str, cohort2_predicate: str) -> str:
    return ", ".join(
        f"coalesce(sum({units_expr}) FILTER ({predicate}), 0)::BIGINT AS {prefix}{cohort}"
        for cohort, predicate in enumerate((cohort1_predicate, cohort2_predicate), 1)
        for prefix, units_expr in (("x", "-units_returned"), ("n", "units_sold"))
    )


def _build_within_product_counts_sql(group_col: str, comparison_op: str) -> str:
    return f"""
    SELECT product, own.{group_col}, {_build_cohort_counts_sql(f"rest.{group_col} = own.{group_col}", f"rest.{group_col} {comparison_op} own.{group_col}")}
    FROM (SELECT DISTINCT product, {group_col} FROM {_RECORDS_SQL} WHERE {group_col} IS NOT NULL) own
    JOIN {_RECORDS_SQL} rest USING (product) GROUP BY ALL"""


_COUNTS_BY_RULE = f"""
SELECT 'threshold' AS cohort_rule, {_build_cohort_counts_sql("units_returned > -50", "units_returned < -50")} FROM {_RECORDS_SQL}
UNION ALL SELECT 'install_support', {_build_cohort_counts_sql("install_support", "NOT install_support")} FROM {_RECORDS_SQL}"""
RETURN_RATE_TEST = with_ztest(_COUNTS_BY_RULE)

_COUNTS_BY_FACTOR = " UNION ALL ".join(
    f"""SELECT product, '{factor}' AS factor, {_build_cohort_counts_sql(factor, f"NOT {factor}")}
        FROM {_RECORDS_SQL} WHERE product IS NOT NULL GROUP BY product"""
    for factor in ("install_support", "on_promotion", "home_delivery")
)
RETURN_CAUSE_SCREEN = f"SELECT product, factor, x1, n1, x2, n2, z, p_value, reject FROM ({with_ztest(_COUNTS_BY_FACTOR)})"

_STRATIFIED_SCORES = f"""
SELECT factor, count(*) AS n_products, sum(x1 - n1 * p) AS excess_returns,
       excess_returns / sum(n1 / (n1 + n2) * n2) AS rate_difference,
       excess_returns / sqrt(sum(p * (1 - p) * n1 * n2 / (n1 + n2))) AS z
FROM (SELECT *, (x1 + x2) / (n1 + n2) AS p FROM ({_COUNTS_BY_FACTOR}))
WHERE n1 > 0 AND n2 > 0 AND p > 0 AND p < 1 GROUP BY factor"""
RETURN_STRATIFIED_TEST = with_significance(_STRATIFIED_SCORES)

RETURN_BATCH_TEST = f"""
SELECT product, batch_code, x1, n1, x2, n2, z, p_value, reject
FROM ({with_ztest(_build_within_product_counts_sql("batch_code", "!="))})"""

WEEKLY_RETURN_ALERTS = f"""
SELECT product, week_end, x1, n1, x2, n2, p1 AS return_rate, z, coalesce(z > 1.959963984540054, false) AS alert
FROM ({with_ztest(_build_within_product_counts_sql("week_end", "<"))})"""

_COUNTS_BY_OUTLET = f"""
SELECT product, outlet, {_build_cohort_counts_sql("install_support", "NOT install_support")}, max(week_end) AS last_week
FROM {_RECORDS_SQL} WHERE product IS NOT NULL AND outlet IS NOT NULL AND install_support IS NOT NULL GROUP BY ALL"""
SUPPORT_TEST_BY_OUTLET = f"""
SELECT product, outlet, x1, n1, x2, n2, last_week, z, p_value, reject FROM ({with_ztest(_COUNTS_BY_OUTLET)})"""
