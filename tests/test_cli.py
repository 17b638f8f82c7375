import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from meterlens import cli
from meterlens.plans import profiles
from meterlens.plans.catalog import PATH_JOBS, discover_jobs
from tests.odd_tables import make_daily_profile
from tests.support import assert_same_rows, to_sorted_pandas


@pytest.fixture(autouse=True)
def restored_log_level(caplog: pytest.LogCaptureFixture) -> None:
    """Have pytest restore the log level after each test, since the CLI enables INFO logging."""
    caplog.set_level(logging.INFO, "meterlens")


def test_options_map_to_job_parameters(spark, odd_dir, tmp_path):
    options = [
        "--after",
        "",
        "--before",
        "2016-07-05",
        "--meter-id",
        "faults",
        "--valid",
        "false",
    ]
    cli.main(["filter_profiles", odd_dir, *options, "--save", f"{tmp_path}/result"])
    expected_df = profiles.filter_profiles(
        spark, odd_dir, None, date(2016, 7, 5), "faults", False
    )
    assert expected_df.count() == 7
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected_df)


def test_prints_preview_without_save_option(spark, odd_dir, capsys):
    cli.main(["days_per_meter", odd_dir])
    assert "regular" in capsys.readouterr().out


def test_years_option_filters_input_directories(spark, tmp_path):
    for year in (2016, 2023, 2024):
        (tmp_path / str(year)).mkdir()
        (tmp_path / str(year) / f"Apt{year}.csv").write_text(
            "2024-01-01 00:00:00,1.0\n"
        )
    cli.main(
        [
            "load_meter_files",
            str(tmp_path),
            "--years",
            "2023",
            "2024",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/result"), "meter_id"
    ).meter_id.tolist() == ["Apt2023", "Apt2024"]


def test_end_to_end_pipeline_from_meter_files_to_reports(spark, tmp_path):
    rng = np.random.default_rng(0)
    work_dir = str(tmp_path / "work")
    (tmp_path / "2016").mkdir()
    for meter in ("Apt1", "Apt2"):
        power = [
            value
            for day in range(80)
            for value in make_daily_profile(rng, (7, 20)[day % 2])
        ]
        lines = (
            f"{datetime(2016, 5, 1) + timedelta(hours=hour)},{value}\n"
            for hour, value in enumerate(power)
        )
        (tmp_path / "2016" / f"{meter}_2016.csv").write_text("".join(lines))

    cli.main(["load_meter_files", str(tmp_path), "--output", work_dir])
    cli.main(["load_profile_csv", f"{work_dir}/profiles_csv", "--output", work_dir])
    for job in (
        "cluster_meters",
        "evaluate_trees",
        "evaluate_clustered_trees",
        "score_new_days",
    ):
        cli.main([job, work_dir, "--output", work_dir])
    cli.main(["best_of_metrics", work_dir, "--save", f"{work_dir}/best"])
    cli.main(["saved_cluster_sizes", work_dir, "--save", f"{work_dir}/sizes"])
    cli.main(
        [
            "score_with_saved_forests",
            f"{work_dir}/day_profiles",
            f"{work_dir}/forests",
            "--save",
            f"{work_dir}/rescored",
        ]
    )

    best_metrics = to_sorted_pandas(
        spark.read.parquet(f"{work_dir}/best"), "meter_id", "metric"
    )
    assert len(best_metrics) == 18 and (
        best_metrics[["unclustered_value", "clustered_value"]] > 0.75
    ).all(axis=None)
    assert (
        to_sorted_pandas(
            spark.read.parquet(f"{work_dir}/sizes"), "meter_id"
        ).n_days.tolist()
        == [40] * 4
    )
    rescored_df = spark.read.parquet(f"{work_dir}/rescored").where(
        "profile_day >= DATE '2016-07-01'"
    )
    assert_same_rows(rescored_df, spark.read.parquet(f"{work_dir}/scores"))


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job", "data"],
        ["filter_profiles", "data", "--valid", "maybe"],
        ["days_per_meter", "data", "--conf", "spark.master"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_help_and_documentation_list_every_job():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    help_text = cli.build_parser().format_help()
    for job in (*PATH_JOBS, *discover_jobs().values()):
        assert job.__name__ in help_text and f"`{job.__name__}`" in docs_text
