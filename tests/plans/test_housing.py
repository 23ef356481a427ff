import math
from datetime import date

import pytest

from tallyhouse.plans.housing import queries, sql
from tests.awkward_tables import write_parquet
from tests.helpers import collect_by_key, run_sql


def test_approx_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    prices_sql = """SELECT town_city, year(transfer_date), list(price ORDER BY price) FROM property_transfers
                WHERE town_city IS NOT NULL AND transfer_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
    prices_by_group = {
        (town, year): prices for town, year, prices in run_sql(prices_sql, data_dir)[1]
    }
    estimates = collect_by_key(
        queries.approx_price_quantiles(spark, data_dir), "town_city", "transfer_year"
    )
    assert estimates.keys() == prices_by_group.keys()
    for key, prices in prices_by_group.items():
        row, n = estimates[key], len(prices)
        assert (row.n_rows, row.min_price, row.max_price) == (n, prices[0], prices[-1])
        for estimate, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert (
                estimate
                in prices[
                    max(math.floor((q - 0.01) * n) - 1, 0) : math.ceil((q + 0.01) * n)
                ]
            )


def write_releases(path, lines_by_month):
    lines = [
        (month, *line)
        for month, lines in lines_by_month.items()
        for line in lines.split()
    ]
    records = [
        {
            "line_id": line_id,
            "release_month": date(2023, month, 1),
            "record_status": status,
            "transaction_id": txn_id,
        }
        for line_id, (month, status, txn_id) in enumerate(lines, 1)
    ]
    return write_parquet(path, "property_transfers", records)
