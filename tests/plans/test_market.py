import csv
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import unhex

from tallyhouse.plans.market import (
    brief,
    history,
    jobs,
    outlets,
    queries,
    sales,
    sql,
    trends,
    value_map,
    workbooks,
)
from tallyhouse.plans.market.value_map import Scope
from tallyhouse.sources import folders
from tallyhouse.sources.tables import read_table, table_path
from tests.awkward_tables import week_label
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    read_csv_records,
    run_sql,
    stopping_at,
    create_table_df,
)

WEEK = date(2023, 7, 22)
RUN_DATE = date(2023, 7, 25)


def make_export_line(size, brand, outlet, price_band, dollars, units, week=WEEK):
    """Build an export record with its ten columns in file order."""
    return {
        "time_period": week_label(week),
        "size_cluster": size,
        "quantum_dot": "no",
        "tv_series": "Série™",
        "brand": brand,
        "outlet": outlet,
        "price_cluster": price_band,
        "software_service": "os",
        "dollars": dollars,
        "units": units,
    }


def export(spark, lines):
    records = (
        {**fields, "line_id": line_id, "export_date": RUN_DATE}
        for line_id, fields in enumerate(lines, 1)
    )
    return create_table_df(spark, "pos_weekly", records)


ONE_WEEK_LINES = [
    make_export_line("55", "Aurvex", "Remaining Retail", "300$-500$", "$4,000", "10"),
    make_export_line("58", "Brelio", "Club", "500$-700$", "$6,000", "10"),
    make_export_line("65", "Aurvex", "Club", "1000$-1500$", "$6,000", "5"),
    make_export_line(
        "65", "Brelio", "Remaining Retail", "1000$-1500$", "($1,000)", "-1"
    ),
    make_export_line("24", "Aurvex", "Club", "<200$", "$5,000", "26"),
]


def block(last_year, last_week, this_week, year_to_date):
    return [None, last_year, last_week, this_week, None, year_to_date]


SHARES = [*block("7.0", "7.5", "8.14", "7.7"), *block("10.0", "12.5", "9.96", "11.0")]
WORKBOOK = {
    "summary": [
        ["Weekly brand summary"],
        [],
        [],
        [
            "Brand",
            *block(None, None, week_label(WEEK), "YTD 2023 (Jan 1 2023 - Jul 22 2023)"),
        ],
        [
            "Aurvex",
            *block("$80", "$100", "$110", "$2,900"),
            *block("0", "-", "5", "9"),
            *SHARES,
        ],
        ["Source: a footnote"],
    ],
    "by_size": [["Share by size"], [], [], [], ["Aurvex", "55 inches", *SHARES]],
    "500+": [
        ["Title"],
        [],
        [None, "Dollar Share", "Brands", "Dollar Share LW"],
        [None, "0.1225", "Brelio", "0.1225"],
    ],
}


def create_sheet_rows_df(spark):
    rows = (
        {"workbook_id": 1, "sheet": sheet, "row_no": row_no, "cells": cells}
        for sheet, content in WORKBOOK.items()
        for row_no, cells in enumerate(content, 1)
    )
    return create_table_df(spark, "report_sheets", rows)


def write_csv(path, rows, encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def write_export(path, lines):
    return write_csv(
        path,
        [
            list(ONE_WEEK_LINES[0]),
            ["A title line"],
            *(fields.values() for fields in lines),
        ],
        "cp1252",
    )


def write_workbooks(output_dir, sheets_by_workbook):
    for workbook_id, sheets in sheets_by_workbook.items():
        for sheet, content in sheets.items():
            write_csv(output_dir / f"{workbook_id}_{sheet}.csv", content)
    return str(output_dir)


def test_value_map_matches_known_values(spark):
    report_df = value_map.value_map(export(spark, ONE_WEEK_LINES))
    cells = collect_by_key(
        report_df.filter("period = '23W1'"), "report", "segment", "entity"
    )
    expected = {
        ("dollar_share", "55-58", "Industry"): 50,
        ("dollar_share", "32", "Industry"): 0,
        ("dollar_share", "65", "Aurvex"): 120,
        ("dollar_share", "65", "Brelio"): 0,
        ("dollar_share", "32", "Aurvex"): None,
        ("dollar_share", "Total", "Aurvex"): 75,
        ("channel_share", "Total", "Aurvex"): 111.11,
        ("price_band_share", "500$+", "Industry"): 55,
        ("price_band_share", "500$+", "Aurvex"): 54.55,
        ("price_index", "55-58", "Aurvex"): 80,
        ("price_index", "Total", "Aurvex"): 91,
        ("price_index", "32", "Aurvex"): 0,
        ("units", "Total", "Industry"): 24,
        ("average_price", "Total", "Industry"): 625,
    }
    assert {key: cells[key].cell_value for key in expected} == expected
    wide_row = collect_by_key(value_map.to_wide(report_df), "report", "segment")[
        "average_price", "Total"
    ]
    assert (wide_row.industry_ytd, wide_row.industry_w3, wide_row.industry_w4) == (
        "$625",
        None,
        "$625",
    )


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (Scope(), {"2023YTD": 28, "23W1": 4, "23W2": 8, "23W3": 16}),
        (Scope(as_of=date(2023, 1, 1)), {"2022YTD": 3, "22W1": 1, "22W2": 2}),
        (Scope(year_size=3), {"2023YTD": 24, "23W1": 8, "23W2": 16}),
    ],
)
def test_scope_determines_reporting_periods(spark, scope, expected):
    weeks = [date(2022, 12, 24) + timedelta(weeks=i) for i in range(5)]
    lines = [
        make_export_line("50", "Aurvex", "Club", "<200$", "1", str(2**i), week)
        for i, week in enumerate(weeks)
    ]
    totals_df = value_map.build_volume_price_map(export(spark, lines), scope).filter(
        "segment = 'Total' and entity = 'Industry'"
    )
    assert dict(totals_df.select("period", "units").collect()) == expected


def test_week_over_week_change_is_null_when_previous_week_is_missing(spark):
    brand_weeks = [("Aurvex", 0), ("Brelio", 0), ("Brelio", 1), ("Aurvex", 3)]
    lines = [
        make_export_line(
            "50", brand, "Club", "<200$", "10", "1", WEEK - timedelta(weeks=offset)
        )
        for brand, offset in brand_weeks
    ]
    share_changes = collect_by_key(
        trends.compute_share_movement(
            sales.weekly_totals(export(spark, lines), "brand")
        ),
        "week_end",
        "brand",
    )
    assert share_changes[WEEK, "Aurvex"].dollar_share_wow == 50
    assert share_changes[WEEK - timedelta(7), "Brelio"].dollar_share_wow is None


def test_growth_is_decomposed_into_volume_mix_and_price(spark):
    last_year = WEEK - timedelta(364)
    sales_rows = [
        ("50", "800", "8", last_year),
        ("75", "1200", "2", last_year),
        ("50", "900", "10", WEEK),
    ]
    sales_rows += [("75", "5400", "9", WEEK), (">75", "1000", "1", WEEK)]
    lines = [
        make_export_line(size, "Aurvex", "Club", "<200$", *sale)
        for size, *sale in sales_rows
    ]
    totals_df = sales.weekly_totals(export(spark, lines), "brand", "size_cluster")
    assert trends.decompose_growth(totals_df).collect() == [
        (WEEK, "Aurvex", 5300, 2000, 3400, -100)
    ]


def test_growth_decomposition_matches_python_reference(spark, data_dir):
    statement = f"""SELECT week_end, brand, size_cluster, sum(dollars)::DOUBLE, sum(units)::DOUBLE
                    FROM ({sql.MARKET_TOTALS}) GROUP BY ROLLUP ((week_end, brand), size_cluster)
                    HAVING sum(units) > 0 AND brand IS NOT NULL"""
    totals, expected = defaultdict(dict), {}
    for week, brand, size, *amounts in run_sql(statement, data_dir)[1]:
        totals[week, brand][size or "all"] = amounts
    for (week, brand), current in totals.items():
        prior = totals.get((week - timedelta(364), brand), {})
        price_effects = {
            size: current[size][0] - current[size][1] * prior[size][0] / prior[size][1]
            for size in current
            if size in prior
        }
        if "all" in price_effects:
            change = current["all"][0] - prior["all"][0]
            mix_and_price = price_effects.pop("all")
            price = sum(price_effects.values())
            expected[week, brand] = pytest.approx(
                (change - mix_and_price, mix_and_price - price, price), abs=1e-6
            )
    effects = collect_by_key(
        queries.growth_breakdown(spark, data_dir), "week_end", "brand"
    )
    assert {key: row[3:] for key, row in effects.items()} == expected


def test_totals_stay_exact_beyond_bigint_range(spark):
    max_amount_df = export(
        spark,
        [
            make_export_line(
                "50", "Aurvex", "Club", "<200$", "$999,999,999,999.99", "(0.01)"
            )
        ],
    )
    lines_df = max_amount_df.selectExpr("*", "explode(sequence(1, 200000)) as copy")
    [total] = sales.weekly_totals(lines_df).collect()
    assert (total.dollars, total.units) == (Decimal("999999999999.99") * 200_000, -2000)


def test_only_overall_price_index_uses_rounded_shares(spark):
    chart = collect_by_key(
        workbooks.build_price_index_chart(create_sheet_rows_df(spark)), "segment"
    )
    assert chart["Overall"][2:] == (1, 67, 81, 21, 11, 70, None, None, None, None)
    assert (chart["55 inches"].own_bpi, chart["65 inches"].own_bpi) == (82, None)


def test_brief_formats_metrics_as_sentences(spark):
    sentences = collect_by_key(
        brief.build_workbook_brief(create_sheet_rows_df(spark)), "topic", "language"
    )
    assert sentences["growth", "en"].sentence == (
        "At Week 29, Aurvex dollar sales YOY: +37.5%, WOW: +10.0%; Aurvex unit sales YOY: n/a%, WOW: n/a%."
    )
    assert (
        sentences["500$+", "zh"].sentence
        == "第29周Brelio 500$+ 额占率: 12.2%，同比: n/a，环比: 0.0。"
    )


def test_outlets_are_ordered_by_mean_position(spark, tmp_path):
    header = ["time_period", "outlet", "units_total", "brand", "software_service"]
    rows = [
        ["w", "martovia.example", 5, None, "os"],
        ["w", "Club", 3, "A", "os"],
        ["w"],
        ["w", "Martovia", 7, "B"],
    ]
    jobs.publish_outlet_summary(
        spark, write_csv(tmp_path / "in.csv", [["Title"], header, *rows]), str(tmp_path)
    )
    output_rows = [
        list(record.values())
        for record in read_csv_records(tmp_path / "outlet_summary")
    ]
    assert output_rows == [
        ["w", "Club", "3.0", "A", "os", "1"],
        ["w", "Martovia", "12.0", "B", "os", "2"],
    ]


def test_outlet_aliases_can_be_overridden(spark):
    units_df = create_table_df(
        spark,
        "outlet_units",
        [{"row_id": 1, "time_period": "w", "outlet": "shop.example"}],
    )
    assert outlets.consolidate_outlets(
        units_df, {"shop.example": "Shop"}
    ).collect() == [("w", "Shop", 0, None, None, 1)]


def test_value_map_job_overwrites_only_its_run_date_partition(spark, tmp_path):
    def publish(lines, run_date):
        path = write_export(tmp_path / "export.csv", lines)
        return jobs.publish_value_map(
            spark, path, str(tmp_path), run_date, export_date=run_date, wide=True
        )

    earlier_output = publish(ONE_WEEK_LINES, WEEK)
    wide_rows = read_csv_records(tmp_path / f"value_map_wide/run_date={WEEK}")
    assert [record["segment"] for record in wide_rows[:2]] == [
        "Total",
        "77+",
    ] and wide_rows[0]["aurvex_w4"] == "75.0%"
    publish(ONE_WEEK_LINES, RUN_DATE)
    assert publish([], RUN_DATE).read().isEmpty()
    assert_same_rows(
        earlier_output.read().collect(),
        value_map.value_map(export(spark, ONE_WEEK_LINES)).collect(),
    )


def test_sales_load_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    invalid_lines = [
        {**ONE_WEEK_LINES[0], "time_period": "Total"},
        {**ONE_WEEK_LINES[0], "units": "3 pcs"},
    ]
    path = write_export(tmp_path / "export.csv", [*ONE_WEEK_LINES, *invalid_lines])
    for _ in range(2):
        jobs.load_sales_facts(spark, path, str(tmp_path), export_date=RUN_DATE)
    week_df = spark.read.parquet(f"{tmp_path}/sales_facts/week_end={WEEK}")
    position_expr = f"line_id % {10**jobs.LINE_DIGITS}"
    assert sorted(week_df.selectExpr(position_expr, "tv_series").collect()) == [
        (n, "Série™") for n in range(2, 7)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/sales_quarantine").selectExpr(
        position_expr, "reject_reason"
    )
    assert sorted(quarantine_df.collect()) == [
        (1, "incomplete"),
        (7, "bad_period"),
        (8, "bad_amount"),
    ]


def test_reloading_export_replaces_all_its_rows_and_preserves_other_exports(
    spark, tmp_path
):
    def load(export_date, *week_offsets):
        lines = [
            make_export_line(
                "50",
                "Aurvex",
                "Club",
                "<200$",
                "1",
                "1",
                WEEK - timedelta(weeks=offset),
            )
            for offset in week_offsets
        ]
        path = write_export(tmp_path / "export.csv", lines)
        rows = collect_by_key(
            jobs.load_sales_facts(
                spark, path, str(tmp_path), export_date=export_date
            ).read(),
            "line_id",
        )
        return sorted(
            (row.export_date, (WEEK - row.week_end).days // 7) for row in rows.values()
        )

    load(WEEK, 1)
    assert load(RUN_DATE, 0, 1) == [(WEEK, 1), (RUN_DATE, 0), (RUN_DATE, 1)]
    assert load(RUN_DATE, 0) == [(WEEK, 1), (RUN_DATE, 0)]


def test_dashboard_job_overwrites_only_its_week_partition(spark, tmp_path):
    input_path = f"{tmp_path}/lines"
    prior_week_line = make_export_line(
        "50", "Aurvex", "Club", "<200$", "1", "1", WEEK - timedelta(7)
    )
    export(spark, [*ONE_WEEK_LINES, prior_week_line]).write.parquet(input_path)

    def publish(**options):
        return jobs.publish_brand_dashboard(spark, input_path, str(tmp_path), **options)

    assert publish(as_of=date(2020, 1, 1)).isEmpty()
    publish(as_of=WEEK - timedelta(1))
    publish()
    latest_df = publish(brands=["Brelio"], own_brand="Brelio", targets={"58": 99})
    assert latest_df.filter("annual_target > 0").collect() == [
        (WEEK, "Brelio", "58", "bpi", 100, None, None, 100, 99)
    ]
    counts_df = (
        spark.read.parquet(f"{tmp_path}/brand_dashboard").groupBy("week").count()
    )
    assert dict(counts_df.collect()) == {WEEK - timedelta(7): 68, WEEK: 14}


def test_sales_load_raises_when_lines_are_dropped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales, "rejected_lines", lambda df: df.limit(0))
    with pytest.raises(RuntimeError, match="differ"):
        jobs.load_sales_facts(
            spark,
            write_export(tmp_path / "export.csv", ONE_WEEK_LINES),
            str(tmp_path),
            export_date=WEEK,
        )


def test_workbook_jobs_write_to_run_date_partition(spark, tmp_path):
    sheets_dir = write_workbooks(
        tmp_path / "sheets", {1: WORKBOOK, 2: {"summary": [["Only a title"]]}}
    )
    brief_output = jobs.publish_weekly_brief(spark, sheets_dir, str(tmp_path), RUN_DATE)
    assert_same_rows(
        brief_output.read().collect(),
        brief.build_workbook_brief(create_sheet_rows_df(spark)).collect(),
    )
    validation_errors = read_csv_records(
        tmp_path / f"workbook_problems/run_date={RUN_DATE}"
    )
    assert_same_rows(
        map(dict.values, validation_errors),
        [("1", "1000+", "true"), ("2", "by_size 500+ 1000+", "false")],
    )
    jobs.publish_price_index_chart(spark, sheets_dir, str(tmp_path), RUN_DATE)
    chart = read_csv_records(tmp_path / f"price_index_chart/run_date={RUN_DATE}")
    assert [record["row_order"] for record in chart] == list("1234512345")


def test_reloading_workbook_replaces_its_rows(spark, tmp_path):
    initial_dir = write_workbooks(
        tmp_path / "first", dict.fromkeys([1, 2, 3], WORKBOOK)
    )
    updated_dir = write_workbooks(
        tmp_path / "again",
        {2: {"by_size": WORKBOOK["by_size"]}, 3: {"summary": [["Title"]]}},
    )
    for sheets_dir in (initial_dir, updated_dir):
        grid = jobs.load_report_grid(spark, sheets_dir, str(tmp_path / "grid"))
    assert dict(grid.read().groupBy("workbook_id").count().collect()) == {1: 6, 2: 2}


def test_export_merge_resumes_after_interruption(spark, awkward_dir, tmp_path):
    input_path = table_path(awkward_dir, "pos_weekly")
    with stopping_at(folders, "write_note", call=2):
        jobs.merge_market_totals(spark, input_path, str(tmp_path), exports_per_batch=2)
    assert len(history.market_totals_table(spark, str(tmp_path)).applied.names) == 2
    for _ in range(2):
        totals = jobs.merge_market_totals(
            spark, input_path, str(tmp_path), exports_per_batch=1
        )
    assert_matches_sql(totals.read(), sql.MARKET_TOTALS, awkward_dir)


def test_backfill_writes_only_missing_and_requested_partitions(
    spark, awkward_dir, tmp_path
):
    def list_partition_files():
        return {
            partition.name[-10:]: set(partition.iterdir())
            for partition in (tmp_path / "share_reports").glob("run_date=*")
        }

    early_exports_df = read_table(spark, awkward_dir, "pos_weekly").filter(
        "export_date <= '2023-01-03'"
    )
    early_exports_df.write.parquet(f"{tmp_path}/early")
    initial_reports = jobs.backfill_share_reports(
        spark, f"{tmp_path}/early", str(tmp_path)
    ).read()
    initial_reports = initial_reports.drop("final_dollars", "final_share").collect()
    initial_files = list_partition_files()
    input_path = table_path(awkward_dir, "pos_weekly")
    reports_df = jobs.backfill_share_reports(
        spark, input_path, str(tmp_path), rebuild=date(2023, 1, 3)
    ).read()
    assert [
        day
        for day, files in list_partition_files().items()
        if initial_files.get(day) == files
    ] == ["2022-02-01"]
    assert len(list_partition_files()) == 5
    assert set(initial_reports) < set(
        reports_df.drop("final_dollars", "final_share").collect()
    )
    assert_matches_sql(reports_df, sql.SHARE_REPORT_HISTORY, awkward_dir)


def test_audit_counts_only_identical_lines_as_duplicates(spark):
    # Synthetic malformed brand and outlet names.
    names = [
        None,
        "",
        " ",
        "a",
        "A",
        "\t",
        "a\t",
        "\ta",
        "%",
        "%09",
        "%25",
        "%2509",
        "\n",
        "\0",
    ]
    lines = [
        make_export_line("55", brand, outlet, "<200$", "$1", "1")
        for brand in names
        for outlet in names
    ]
    n_complete = (len(names) - 1) ** 2
    n_incomplete = 2 * len(names) - 1
    counts = (2 * len(lines), 2 * n_incomplete, 0, 0, 2 * n_complete, 0, n_complete)
    audit_df = sales.audit_exports(export(spark, 2 * lines))
    assert_same_rows(
        audit_df.collect(), [(RUN_DATE, *counts, 2 * n_complete, 2 * n_incomplete)]
    )


def test_audit_distinguishes_invalid_utf8_values_and_rejects_empty_strings(spark):
    # The tv_series values are synthetic bytes that are not valid UTF-8.
    lines = [
        {**ONE_WEEK_LINES[0], "tv_series": series}
        for series in ("E8", "E9", "E9", "F0")
    ]
    lines += [
        {**lines[0], **overrides}
        for overrides in ({"units": ""}, {"units": "1\t"}, {"time_period": ""})
    ]
    audit_df = sales.audit_exports(
        export(spark, lines).withColumn("tv_series", unhex("tv_series").cast("string"))
    )
    assert_same_rows(
        audit_df.collect(), [(RUN_DATE, 7, 0, 1, 2, 4, 0, 1, 16000, 12000)]
    )


def test_audit_counts_lines_with_null_or_duplicate_keys(spark):
    keys = [(1, RUN_DATE), (1, RUN_DATE), (None, RUN_DATE), (2, None), (3, None)]
    lines = [
        {**ONE_WEEK_LINES[0], "line_id": line_id, "export_date": export_date}
        for line_id, export_date in keys
    ]
    audit_df = sales.audit_exports(
        create_table_df(
            spark,
            "pos_weekly",
            [*lines, {**ONE_WEEK_LINES[1], "export_date": RUN_DATE}],
        )
    )
    expected = [
        (RUN_DATE, 4, 1, 0, 0, 3, 0, 2, 12000, 6000),
        (None, 2, 2, 0, 0, 0, 0, 0, 0, 8000),
    ]
    assert_same_rows(audit_df.collect(), expected)
