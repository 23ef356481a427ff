from tallyhouse.plans.returns import jobs, rates
from tests.helpers import collect_by_key, read_csv_records, create_table_df


def test_job_reports_statistics_and_decision_text_for_known_input(spark, tmp_path):
    sales = [(-10, 400), (-20, 600), (-60, 900), (-80, 1100), (-50, 500)]
    lines = (
        f"{row_id},,,,,,,,{returned},{sold}\n"
        for row_id, (returned, sold) in enumerate(sales)
    )
    (tmp_path / "returns.csv").write_text("a header\n" + "".join(lines))
    jobs.publish_return_test(spark, str(tmp_path / "returns.csv"), str(tmp_path))
    threshold_row, support_row = (
        list(record.values())
        for record in read_csv_records(tmp_path / "return_test_report")
    )
    assert threshold_row[:-1] == [
        "threshold",
        "0.0300",
        "0.0700",
        "0.0567",
        "0.0090",
        "-4.4670",
        "0.0000",
    ]
    assert "reject the null hypothesis" in threshold_row[-1]
    assert support_row == [
        "install_support",
        *["n/a"] * 6,
        "The cohorts cannot be tested.",
    ]


def test_stratified_test_controls_for_product_mix(spark):
    # Product is a confounder: support is mostly sold with the high-return product, but affects neither product's rate.
    sales = [
        ("bar", True, -900, 9000),
        ("bar", False, -100, 1000),
        ("tv", True, -10, 1000),
        ("tv", False, -90, 9000),
    ]
    columns = ("product", "install_support", "units_returned", "units_sold")
    returns_df = create_table_df(
        spark, "product_returns", (dict(zip(columns, row)) for row in sales)
    )
    assert collect_by_key(rates.run_cohort_tests(returns_df), "cohort_rule")[
        "install_support"
    ].reject
    assert rates.run_stratified_tests(returns_df).collect() == [
        ("install_support", 2, 0, 0, 0, 1, False)
    ]
