from datetime import date

import pytest

from tallyhouse import cli
from tests.helpers import read_csv_records


def test_job_arguments_are_derived_from_signature():
    argv = "job publish_value_map in out 2023-07-25 --as-of 2023-07-01 --year-size 52 --multiline".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.export, args.run_date, args.as_of) == (
        "in",
        date(2023, 7, 25),
        date(2023, 7, 1),
    )
    assert (args.year_size, args.multiline, args.export_date) == (52, True, None)


def test_parses_list_and_mapping_arguments():
    argv = "job publish_brand_dashboard in out --brands A,B --targets Overall=70,55=80".split()
    args = cli.build_parser().parse_args(argv)
    assert (args.brands, args.targets, args.as_of) == (
        ["A", "B"],
        {"Overall": 70, "55": 80},
        None,
    )


@pytest.mark.parametrize("kind", ["job", "query"])
def test_help_lists_commands(kind, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([kind, "--help"])
    assert "value_map" in capsys.readouterr().out


def test_job_command_writes_report(spark, tmp_path):
    (tmp_path / "returns.csv").write_text(
        "header\n1,,,,,true,,,-10,100\n2,,,,,false,,,-20,100\n"
    )
    cli.main(
        [
            "job",
            "publish_return_test",
            f"{tmp_path}/returns.csv",
            str(tmp_path),
            "--alpha",
            "0.01",
        ]
    )
    assert (
        "keep the null hypothesis"
        in read_csv_records(tmp_path / "return_test_report")[1]["decision"]
    )


def test_query_command_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    cli.main(["query", "return_rate_test", sample_dir])
    assert "install_support" in capsys.readouterr().out
    cli.main(["query", "return_rate_test", sample_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/return_rate_test").count() == 2
