"""Unit sales by outlet for a single TV platform."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse.functions.parsing import recode
from tallyhouse.operators.ordering import mean_sort_key, number_rows
from tallyhouse.plans.market.settings import OUTLET_ALIASES


def consolidate_outlets(
    units: DataFrame, aliases: Mapping[str, str] = OUTLET_ALIASES
) -> DataFrame:
    """Aggregate units by week label and outlet, mapping online stores to their parent retailer.

    Brand and platform take the first non-null value in each group. `report_order` preserves the source order by
    sorting groups on their mean `row_id`.
    """
    keys = ["time_period", "outlet"]
    attribute_cols = ("brand", "software_service")
    aggregated = (
        units.dropna(subset=keys)
        .withColumn("outlet", recode("outlet", aliases))
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(nanvl(units_total, 0D)), 0D) as units_total"),
            *(
                expr(
                    f"min_by({name}, row_id) filter (where {name} is not null) as {name}"
                )
                for name in attribute_cols
            ),
            expr("sum(cast(row_id as decimal(28,0))) as row_id_sum"),
            count("*").alias("n_rows"),
        )
        .select(
            *keys,
            "units_total",
            *attribute_cols,
            mean_sort_key("row_id_sum", "n_rows").alias("mean_row_id"),
        )
    )
    return number_rows(aggregated, ["mean_row_id", *keys], "report_order").drop(
        "mean_row_id"
    )
