"""Row-wise two-proportion z-tests on a table of counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.stats import two_sided_p_value

ALPHA = 0.05
SMALLEST_P_VALUE = 1e-12


def two_proportion_ztest(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compare `x1` events in `n1` trials with `x2` events in `n2` trials.

    Adds the rates `p1`, `p2` and `pooled`, the pooled standard error `se`, `z`, the two-sided `p_value`
    and `reject`. The last four are null unless both samples are non-empty and the pooled rate is strictly
    between 0 and 1.
    """
    is_testable = "n1 > 0 and n2 > 0 and pooled > 0 and pooled < 1"
    rates = counts.selectExpr(
        "*",
        "try_divide(x1, n1) as p1",
        "try_divide(x2, n2) as p2",
        "try_divide(x1 + x2, n1 + n2) as pooled",
    )
    std_errors = rates.selectExpr(
        "*",
        f"if({is_testable}, sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2)), null) as se",
    )
    return with_significance(std_errors.selectExpr("*", "(p1 - p2) / se as z"), alpha)


def with_significance(z_scores: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the two-sided `p_value` of `z` (0 if negligible) and a `reject` flag at significance level `alpha`."""
    if not 0 < alpha < 1:
        raise ValueError(
            f"the significance level must lie between 0 and 1, not {alpha}"
        )
    return (
        z_scores.withColumn("p_value", two_sided_p_value("z"))
        .withColumn("reject", col("p_value") < alpha)
        .withColumn("p_value", expr(f"if(p_value < {SMALLEST_P_VALUE}, 0D, p_value)"))
    )
