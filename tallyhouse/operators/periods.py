"""Period-over-period comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Column suffix -> lag interval, for weekly and monthly comparisons.
WEEK_LAGS = {"lw": "7 days", "ly": "364 days"}
MONTH_LAGS = {"lm": "1 month", "ly": "12 months"}


def with_lagged_measures(
    totals: DataFrame, period: str, measures: Sequence[str], lags: Mapping[str, str]
) -> DataFrame:
    """Sum the measures by all other columns, and add a `<measure>_<suffix>` column for each lag interval.

    Each row is exploded into the later periods that compare against it, so a missing period yields null
    where `lag()` would pick the wrong one. A key with sales only in the earlier period still gets a row with
    null current measures, so summing across keys gives the earlier period's full market total.
    """
    keys = [name for name in totals.columns if name not in (period, *measures)]
    targets = [period, *(f"date({period} + interval {lag})" for lag in lags.values())]
    suffixes = ["", *(f"_{suffix}" for suffix in lags)]
    exploded = totals.selectExpr(
        *keys, *measures, f"posexplode(array({', '.join(targets)})) as (_lag, {period})"
    )
    sum_exprs = (
        expr(f"sum(if(_lag = {lag_index}, {measure}, null)) as {measure}{suffix}")
        for lag_index, suffix in enumerate(suffixes)
        for measure in measures
    )
    return exploded.groupBy(period, *keys).agg(*sum_exprs)
