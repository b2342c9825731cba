"""End-to-end tests for the CLI commands."""

import pytest

from tests.shop_data import B1, B2, write_valid_batch, write_csv_file
from tillstone.cli import EXIT_CHECKS_FAILED, EXIT_FAILURE, main
from tillstone.feeds import ORDERS


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the exit code and combined stdout and stderr."""

    def invoke_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return invoke_cli


def test_runs_each_pipeline_stage_on_generated_batch(run, tmp_path):
    watched_dir = tmp_path / "watched"
    lake_args = (tmp_path / "lake", "--name", "staged_shop")
    assert run("generate", watched_dir, "--batch", B1, "--orders", 300)[0] == 0
    assert run("generate", watched_dir, "--batch", B1)[0] == EXIT_FAILURE
    assert run("inspect", watched_dir) == (0, "All files are sound\n")
    assert run("check", *lake_args)[0] == EXIT_FAILURE
    assert run("land", watched_dir, *lake_args)[0] == 0
    assert "300" in run("refine", *lake_args, "--strict")[1]
    assert "300" in run("load", *lake_args)[1]
    assert run("build", *lake_args) == (0, "All checks passed\n")
    assert run("replay", lake_args[0], B2, *lake_args[1:]) == (
        EXIT_FAILURE,
        f"error: No batch {B2} has landed\n",
    )


def test_exit_code_distinguishes_failed_checks_from_failed_run(run, tmp_path):
    watched_dir = tmp_path / "watched"
    lake_args = (tmp_path / "lake", "--name", "whole_shop")
    assert "no watched folder" in run("run", watched_dir, *lake_args)[1]
    write_valid_batch(watched_dir, B1, "O1", "O1")
    exit_code, output = run("run", watched_dir, *lake_args)
    assert (
        exit_code == EXIT_CHECKS_FAILED and "fact_orders.order_key unique: 1" in output
    )

    write_csv_file(watched_dir, ORDERS, B2)
    exit_code, output = run("run", watched_dir, *lake_args)
    assert exit_code == EXIT_FAILURE and f"Stage silver failed for batch {B2}" in output
    assert "customers,products" in run("status", *lake_args)[1]


def test_job_command_accepts_parameters_and_saves_result(
    run, spark, small_dir, tmp_path
):
    assert "stock_cover(report_day)" in run("jobs")[1]
    assert run("job", "stock_cover", small_dir, "report_day=someday")[0] == EXIT_FAILURE
    output_path = tmp_path / "cover"
    assert (
        run(
            "job",
            "stock_cover",
            small_dir,
            "report_day=2024-06-30",
            "--save",
            output_path,
        )[0]
        == 0
    )
    latest_sale_date = (
        spark.read.parquet(str(output_path))
        .selectExpr("string(max(last_sale_date))")
        .first()[0]
    )
    assert latest_sale_date == "2024-06-30"


def test_loads_single_batch_from_stage_and_runs_maintenance_commands(
    run, spark, tmp_path
):
    watched_dir = tmp_path / "watched"
    root = tmp_path / "lake"
    name_args = ("--name", "kept_shop")
    date_args = "--first-day", "2030-05-01", "--last-day", "2030-05-01"
    for batch_id in (B1, B2):
        assert (
            run(
                "generate", watched_dir, "--batch", batch_id, "--orders", 40, *date_args
            )[0]
            == 0
        )
    assert (
        run("land", watched_dir, root, *name_args, "--batch", "today")[0]
        == EXIT_FAILURE
        and not root.exists()
    )
    assert run("land", watched_dir, root, *name_args, "--batch", B1)[0] == 0
    assert "2030-05-01|2030-05-01" in run("refine", root, *name_args)[1]
    assert run("compact", root / "silver")[0] == 0
    assert run("load", root, *name_args, "--stage", "cleaned")[0] == EXIT_FAILURE
    assert (
        B1
        in run("stage", root, "cleaned", *name_args, "--location", root / "silver")[1]
    )
    assert " 80|" in run("load", root, *name_args, "--stage", "cleaned")[1]
    assert "Archived 40 row(s) of orders" in run("expire", root, B2, *name_args)[1]
    spark.sql("SELECT 'CUST_0007' AS customer_id").write.parquet(str(tmp_path / "ids"))
    assert (
        "Erased 2 row(s) in silver"
        in run("erase", root, tmp_path / "ids", *name_args)[1]
    )
