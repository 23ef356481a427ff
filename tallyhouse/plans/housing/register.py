"""Filter and profile the property sales register, and prepare input for the price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    percentile_approx,
    trim,
    upper,
    when,
    year,
)

from tallyhouse.operators.ordering import split_into_shards, number_rows
from tallyhouse.operators.profile import profile_columns

CAPITAL = "LONDON"
CITIES = ("LONDON", "BIRMINGHAM", "MANCHESTER", "LIVERPOOL", "LEEDS")
CAPITAL_REGION = "London"
OTHER_REGION = "Non_London"
REGIONS = (CAPITAL_REGION, OTHER_REGION)
N_SHARDS = 25

# Lineage metadata for each row; the other sixteen columns come from the source register.
LINEAGE_COLUMNS = ("line_id", "release_month")

_REQUIRED_COLUMNS = (
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "old_new",
    "tenure",
)
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def filter_cities(transfers: DataFrame, cities: Sequence[str] = CITIES) -> DataFrame:
    """Return rows whose `town_city` exactly matches one of `cities`."""
    return transfers.filter(col("town_city").isin(*cities))


def assign_screening_shards(
    transfers: DataFrame, n_shards: int = N_SHARDS
) -> DataFrame:
    """Split the urban rows into consecutive shards in file order."""
    return split_into_shards(filter_cities(transfers), "line_id", n_shards)


def prepare_model_input(transfers: DataFrame) -> DataFrame:
    """Select urban rows with no nulls in the required columns, and derive their region, location and month."""
    return (
        filter_cities(transfers)
        .filter(" and ".join(f"{name} is not null" for name in _REQUIRED_COLUMNS))
        .selectExpr(
            "line_id",
            f"if(town_city = '{CAPITAL}', '{CAPITAL_REGION}', '{OTHER_REGION}') as region",
            "release_month",
            "transaction_id",
            *(name for name in _REQUIRED_COLUMNS if name != "postcode"),
            "town_city",
            "substring_index(postcode, ' ', 1) as location",
            "trunc(date(transfer_date), 'month') as transfer_month",
        )
    )


def find_incomplete_rows(transfers: DataFrame) -> DataFrame:
    """Return the urban rows dropped by `prepare_model_input`, listing their null required columns in `missing`."""
    missing_cols = concat_ws(
        " ", *(when(isnull(name), name) for name in _REQUIRED_COLUMNS)
    )
    return (
        filter_cities(transfers)
        .withColumn("missing", missing_cols)
        .filter("missing != ''")
    )


def profile_register(transfers: DataFrame) -> DataFrame:
    """Count rows, nulls and distinct values for each register column, before and after the city filter."""
    columns = [name for name in transfers.columns if name not in LINEAGE_COLUMNS]
    return profile_columns(
        transfers, columns, {"all": lit(True), "urban": col("town_city").isin(*CITIES)}
    )


def build_town_directory(transfers: DataFrame) -> DataFrame:
    """List every town spelling with its first-seen order and city filter status (kept, near miss or dropped)."""
    towns = (
        transfers.filter("town_city is not null")
        .groupBy("town_city")
        .agg(
            F.min("line_id").alias("first_line"),
            count("*").alias("n_rows"),
            count_distinct("transaction_id").alias("n_transactions"),
            avg("price").alias("mean_price"),
        )
    )
    filter_status = (
        when(col("town_city").isin(*CITIES), "kept")
        .when(upper(trim("town_city")).isin(*CITIES), "near_miss")
        .otherwise("dropped")
    )
    return (
        number_rows(towns, ["first_line"], "seen_order")
        .selectExpr(
            "town_city", "int(seen_order)", "n_rows", "n_transactions", "mean_price"
        )
        .withColumn("screening", filter_status)
    )


def estimate_price_quantiles(
    transfers: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Compute exact count, min and max, and quantiles within `relative_error` of true rank, per town and year."""
    quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        transfers.filter(
            "town_city is not null and transfer_date is not null and price is not null"
        )
        .groupBy("town_city", year("transfer_date").alias("transfer_year"))
        .agg(
            count("*").alias("n_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
