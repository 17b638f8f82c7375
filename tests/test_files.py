"""Tests for file ingestion and the on-disk output of load and export jobs."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from meterlens.plans import exports, ingest, profiles
from meterlens.plans.ingest_sql import CODED_FILES_TO_PROFILES, METER_FILES_TO_PROFILES
from meterlens.plans.inputs_sql import IS_ACCEPTED_CODED_LINE, IS_VALID, METER_READINGS
from meterlens.sources import raw_files
from meterlens.sources.tables import load_table
from meterlens.storage import get_shared_dir
from tests.support import assert_same_rows, plans_written_to, run_sql


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    """Return the CSV records of each part file under a directory, sorted by path."""
    files = []
    for path in sorted(folder.rglob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def test_load_coded_files_builds_profiles_and_rejects_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "File1.txt").write_text(
        "7 19941 1.0\n7 19940 3.0\nmeter code power\n7 48 1.0\n7 48 1.0\n7 20048 x\n"
    )
    (tmp_path / "File1.txt.bak").write_text("8 19941 1.0\n")
    output_dir = tmp_path / "out"
    profile_rows = ingest.load_coded_files(
        spark, [str(tmp_path)], str(output_dir)
    ).collect()
    assert {
        (row.meter_id, str(row.profile_day)): row.power for row in profile_rows
    } == {
        (7, "2009-07-18"): [None] * 20 + [2.0] + [None] * 3,
        (7, "2009-07-19"): [None] * 24,
        (7, "2009-07-20"): [None] * 24,
    }
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "reason", "raw_line", "file_name", "n_lines"
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        ("bad_slot_code", None, "File1.txt", 2),
        ("no_meter", "meter code power", "File1.txt", 1),
    ]


def test_load_coded_files_fills_longest_gap_with_single_shuffle(spark, tmp_path):
    # The duplicate and incomplete lines are synthetic test data.
    (tmp_path / "File1.txt").write_text(
        "7 100 1.0\n7 100 1.0\n7 99999 2.0\n8 200 NA\nNA 200 1.0\n9 NA 1.0\n"
    )
    with plans_written_to(tmp_path / "out/profiles") as plans:
        profile_rows = ingest.load_coded_files(
            spark, [str(tmp_path)], f"{tmp_path}/out"
        ).collect()
    assert Counter(row.meter_id for row in profile_rows) == {7: 1001, 8: 1}
    assert {
        (row.meter_id, str(row.profile_day)): row.power
        for row in profile_rows
        if row.power != [None] * 24
    } == {
        (7, "2009-01-01"): [1.0] + [None] * 23,
        (7, "2011-09-28"): [None, 2.0] + [None] * 22,
    }
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 2
    assert [(plan.count(" Window "), plan.count(" Exchange ")) for plan in plans] == [
        (1, 1)
    ]


def test_load_meter_files_reads_year_directories(spark, tmp_path):
    files = {
        "2015/Apt7_2015.csv": "date,power\r\n2015-12-31 00:00:00,1\r\n",
        "2016/Apt7.csv": "2015-12-31 00:59:59,3\n",
        "2016/Apt100%.csv": "2016-01-01 02:00:00,5\n",
        "2016/old/Apt8.csv": "2016-02-01 00:00:00,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    profile_rows = ingest.load_meter_files(
        spark, [str(tmp_path)], f"{tmp_path}/out"
    ).collect()
    assert {
        (row.meter_id, str(row.profile_day)): row.power[:3] for row in profile_rows
    } == {
        ("Apt7", "2015-12-31"): [2.0, None, None],
        ("Apt7", "2016-01-01"): [None, None, None],
        ("Apt100%", "2015-12-31"): [None, None, None],
        ("Apt100%", "2016-01-01"): [None, None, 5.0],
    }
    (rejected,) = spark.read.parquet(f"{tmp_path}/out/rejected").collect()
    assert (rejected.file_path, rejected.time_text, rejected.reason) == (
        "2015/Apt7_2015.csv",
        "date",
        "bad_time",
    )


def test_write_meter_files_writes_only_inside_output_directories(
    spark, odd_dir, tmp_path
):
    output_dirs = raw_files.write_meter_files(
        load_table(spark, odd_dir, "meter_file_rows"), f"{tmp_path}/a b/files"
    )
    written_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert (
        len(written_files)
        == run_sql("SELECT DISTINCT file_path FROM meter_file_rows", odd_dir).num_rows
    )
    assert all(
        any(path.is_relative_to(output_dir) for output_dir in output_dirs)
        for path in written_files
    )


@pytest.mark.parametrize(
    "job", [ingest.coded_files_to_profiles, ingest.prepare_profiles]
)
def test_load_leaves_no_temp_files_in_shared_directory(spark, odd_dir, tmp_path, job):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    assert job(spark, odd_dir, str(tmp_path)).count() > 0
    assert set(shared_dir.iterdir()) == paths_before


def test_coded_load_overwrites_previous_output(spark, odd_dir, tiny_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    ingest.coded_files_to_profiles(spark, tiny_dir, str(tmp_path))
    stored_df = ingest.coded_files_to_profiles(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored_df, run_sql(CODED_FILES_TO_PROFILES, odd_dir))
    rejected_sql = f"FROM coded_readings WHERE file_name LIKE 'File%.txt' AND NOT {IS_ACCEPTED_CODED_LINE}"
    rejected_rows = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert (
        sum(row.n_lines for row in rejected_rows)
        == run_sql(rejected_sql, odd_dir).num_rows
    )
    assert (tmp_path / "notes.txt").exists()


def test_meter_load_exports_sorted_csv_that_round_trips(
    spark, odd_dir, as_if_large, tmp_path
):
    for _ in range(2):
        ingest.meter_files_to_profiles(spark, odd_dir, str(tmp_path))
    files = read_csv_files(tmp_path / "profiles_csv")
    assert len(files) > 1 and all(
        records[0] == ["", "date", "variable", "power"] for records in files
    )
    expected = run_sql(f"{METER_FILES_TO_PROFILES} ORDER BY 2, 1", odd_dir).to_pylist()
    assert [record[:3] for records in files for record in records[1:]] == [
        [str(row_no), str(row["profile_day"]), row["meter_id"]]
        for row_no, row in enumerate(expected)
    ]
    loaded_rows = ingest.load_profile_csv(spark, f"{tmp_path}/profiles_csv").collect()
    assert (
        len(loaded_rows)
        == run_sql(
            f"FROM ({METER_FILES_TO_PROFILES}) WHERE {IS_VALID}", odd_dir
        ).num_rows
        > 0
    )
    assert all(
        row.power == pytest.approx(expected[row.row_no]["power"]) for row in loaded_rows
    )


def test_number_profiles_adds_row_numbers_to_coded_load_output(
    spark, odd_dir, tmp_path
):
    ingest.coded_files_to_profiles(spark, odd_dir, str(tmp_path))
    ingest.number_profiles(spark, f"{tmp_path}/profiles", str(tmp_path))
    expected_sql = f"""
        SELECT row_number() OVER (ORDER BY profile_day, meter_id::VARCHAR) - 1 AS row_no,
               * REPLACE (meter_id::VARCHAR AS meter_id)
        FROM ({CODED_FILES_TO_PROFILES})"""
    assert_same_rows(
        load_table(spark, str(tmp_path), "day_profiles"), run_sql(expected_sql, odd_dir)
    )


def test_time_split_rerun_overwrites_all_three_tables(spark, odd_dir, tmp_path):
    for _ in range(2):
        n_days = profiles.store_time_split(spark, odd_dir, str(tmp_path)).count()
    n_full, n_train, n_test = (
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("full", "train", "test")
    )
    assert n_train and n_test and n_full == n_train + n_test == n_days


def test_json_export_writes_valid_json_lines(spark, odd_dir, tmp_path):
    exports.export_profile_json(spark, odd_dir, str(tmp_path))
    lines = [
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert {tuple(json.loads(line, parse_constant=pytest.fail)) for line in lines} == {
        ("id", "power", "date")
    }


def test_wide_export_pivots_all_values_by_meter(spark, varied_dir, tmp_path):
    manifest = exports.export_wide_tables(
        spark, varied_dir, str(tmp_path), meters_per_sheet=4
    ).collect()

    def read_cells(table_name: str) -> dict[tuple[str, str], str]:
        cells = {}
        files = read_csv_files(tmp_path / table_name)
        table_entries = [row for row in manifest if row.source_table == table_name]
        assert sorted((len(file) - 1, len(file[0]) - 1) for file in files) == sorted(
            (row.n_lines, row.n_meters) for row in table_entries
        )
        for (index_col, *meters), *records in files:
            assert (
                index_col == "date" and len(meters) <= 4 and records == sorted(records)
            )
            for row_key, *values in records:
                cells |= {
                    (meter, row_key): value
                    for meter, value in zip(meters, values, strict=True)
                    if value
                }
        return cells

    means_sql = f"SELECT meter_id, ts, avg(power) FROM ({METER_READINGS}) WHERE power IS NOT NULL GROUP BY 1, 2"
    expected = {
        (meter, str(ts)): mean
        for meter, ts, mean in map(
            dict.values, run_sql(means_sql, varied_dir).to_pylist()
        )
    }
    assert {
        key: float(value) for key, value in read_cells("readings").items()
    } == pytest.approx(expected)

    profile_cells = read_cells("profiles")
    expected_profiles = run_sql(METER_FILES_TO_PROFILES, varied_dir).to_pylist()
    assert len(profile_cells) == len(expected_profiles)
    for meter, day, power in map(dict.values, expected_profiles):
        assert json.loads(
            profile_cells[meter, str(day)].replace("nan", "null")
        ) == pytest.approx(power)
