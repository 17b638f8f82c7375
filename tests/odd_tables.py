"""Small input tables covering edge cases. All rows, including the corrupted text, are synthetic test data."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meterlens.schemas import SCHEMAS, TREE_METRICS
from meterlens.sources.tables import table_path

RAMP_PROFILE = [float(hour) for hour in range(1, 25)]
EDGE_CASE_IDS = [
    "Apt1",
    "Apt1 ",
    " Apt1",
    "apt1",
    "Apt1-1",
    "Apt101",
    'Apt2, "rear"',
    "Apt3-Süd",
    "two\nlines",
    "a\\b",
    "",
]
EDGE_CASE_PROFILES = [
    None,
    [],
    RAMP_PROFILE,
    RAMP_PROFILE[:23],
    [*RAMP_PROFILE, 25.0],
    RAMP_PROFILE * 60,
    [0.0, -0.0, *RAMP_PROFILE[2:]],
    [0.0, *RAMP_PROFILE[1:22], -0.0, 0.0],
    [-1.0, *RAMP_PROFILE[1:]],
    [nan, *RAMP_PROFILE[1:]],
    [*RAMP_PROFILE[:23], None],
    [inf, *RAMP_PROFILE[1:]],
    [-inf, *RAMP_PROFILE[1:]],
    [None] * 24,
    [0.1] * 24,
    [7.5e-05, 1e-300, 1 / 3, *RAMP_PROFILE[3:]],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


def build_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    days = _make_day_profiles(rng)
    rows_by_table = {
        "coded_readings": _make_coded_readings(rng),
        "meter_file_rows": _make_meter_file_rows(rng),
        "profile_csv_rows": _make_profile_csv_rows(),
        "day_profiles": [(row_no, *day) for row_no, day in enumerate(days)],
        "wide_profiles": [
            (7, date(2016, 2, 29), *EDGE_CASE_PROFILES[start : start + 6])
            for start in (0, 0, 5, 10)
        ],
        "labelled_days": _make_labelled_days(days),
        "saved_models": _make_saved_models(),
        "scored_days": _make_scored_days(rng),
        "tree_results": _make_tree_results(rng),
        "cluster_results": _make_cluster_results(rng),
        "metric_fixes": _make_metric_fixes(),
        "form_requests": _make_form_requests(),
    }
    return {name: to_arrow_table(name, rows) for name, rows in rows_by_table.items()}


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema((column, _arrow_type(data_type)) for column, data_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def make_daily_profile(rng: np.random.Generator, peak_hour: int) -> list[float]:
    shape = 0.4 + 2.0 * np.exp(-((np.arange(24) - peak_hour) ** 2) / 6)
    return (shape * rng.uniform(0.9, 1.1, 24)).tolist()


def _arrow_type(name: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(name[6:-1]))
        if name.startswith("array<")
        else _ARROW_TYPES[name]
    )


def _make_day_profiles(rng: np.random.Generator) -> list[tuple]:
    """Build (meter, day, power) rows. `regular` has three daily patterns; other meter IDs describe their edge case."""
    june, july = date(2016, 6, 1), date(2016, 7, 1)
    days = [
        (
            "regular",
            june + timedelta(n - 30),
            make_daily_profile(rng, (7, 15, 20)[n % 3]),
        )
        for n in range(75)
    ]
    days += [("stuck", june + timedelta(n * 4), [0.3] * 24) for n in range(12)]
    days += [
        ("two kinds", june + timedelta(n * 5), RAMP_PROFILE if n % 2 else [0.5] * 24)
        for n in range(9)
    ]
    days += [
        ("one day", june, RAMP_PROFILE),
        ("only new", july, RAMP_PROFILE),
        ("only new", july, RAMP_PROFILE),
        ("dead", june, [0.0] * 24),
    ]
    days += [
        ("faults", july + timedelta(n - 4), power)
        for n, power in enumerate(EDGE_CASE_PROFILES)
    ]
    days += [
        ("faults", july - timedelta(2), None),
        ("faults", date(2016, 1, 1), RAMP_PROFILE),
    ]
    days += [
        (meter, day, make_daily_profile(rng, 19))
        for meter in EDGE_CASE_IDS
        for day in (june, june, date(2016, 9, 30))
    ]
    return days


def _make_labelled_days(days: list[tuple]) -> list[tuple]:
    normal = [(*day, True) for day in days]
    tampered = [
        (meter, day, [value / 2 for value in power], False)
        for meter, day, power in days
        if meter == "regular"
    ]
    edge_cases = [
        ("all tampered", date(2016, month, 1), RAMP_PROFILE, False)
        for month in (5, 6, 7)
    ]
    edge_cases.append(("unlabelled", date(2016, 7, 1), RAMP_PROFILE, None))
    return [
        (sample_id, *row)
        for sample_id, row in enumerate(normal + tampered + edge_cases)
    ]


def _make_coded_readings(rng: np.random.Generator) -> list[tuple]:
    def make_day(
        meter: int, day_no: int, delivery: int, overrides: Mapping[int, float | None]
    ) -> list[tuple]:
        power = (
            dict(enumerate(np.repeat(make_daily_profile(rng, 19), 2).tolist()))
            | overrides
        )
        return [
            (meter, day_no * 100 + slot, power[slot], f"File{delivery}.txt", delivery)
            for slot in range(48)
        ]

    rows = [
        row
        for day_no in range(250, 262)
        for row in make_day(1000, day_no, 2 + day_no // 256 * 8, {})
    ]
    rows += make_day(2**40, 250, 2, {0: -1.0, 1: 0.5}) + make_day(
        2**40, 251, 2, dict.fromkeys(range(6), 0.0)
    )
    rows += make_day(2**40, 254, 10, {4: None, 5: nan}) + make_day(
        2**40, 255, 10, dict.fromkeys(range(4), 0.0)
    )
    rows += [(1000, 25001, 9.0, "File10.txt", 10)] * 3 + [
        (1000, 25002, 5.0, "File2.txt.bak", -1)
    ]
    rows += [
        (-5, code, 1.0, "File: a+b%41 ü.txt", 3) for code in (100, 101, 148, 150, 199)
    ]
    rows += [
        (6, 99_999, inf, "File.txt", 3),
        (6, 99_900, -inf, "File[*].txt", 3),
        (8, 25_000, 1.0, "file1.txt", 3),
    ]
    rows += [
        (7, code, 1.0, "File3.txt", 4)
        for code in (None, -1, 0, 99, 100_000, 2**31 - 1, -(2**31))
    ]
    rows += [(None, 25_001, 1.0, "File3.txt", 4), (None, None, None, "File3.txt", 4)]
    return rows + [
        (9, 25_000, 1.0, name, 3) for name in ("../File1.txt", "", ".", "File1.TXT")
    ]


def _make_meter_file_rows(rng: np.random.Generator) -> list[tuple]:
    times = [str(datetime(2016, 3, 12) + timedelta(minutes=15 * n)) for n in range(200)]
    rows = [
        ("2016/Apt1_2016.csv", time, float(rng.uniform(0.1, 2.0))) for time in times
    ]
    rows += [
        ("2014/Apt1.csv", times[0], -7.0),
        ("2015/Apt1_1999.csv", times[99], 0.0),
        *rows[:3],
    ]
    power_with_gaps = [1.0, None, 3.0, nan, inf, 2.0, None, None, nan]
    rows += [
        ("2016/Apt2.csv", time, power) for time, power in zip(times, power_with_gaps)
    ]
    valid_names = [
        "Apt.csv",
        "Apt_2015_2016.csv",
        "Apt3_201.csv",
        'Apt2, "rear".csv',
        "Apt4 ü:+%41[*].csv",
        "Apt1 .csv",
    ]
    rows += [(f"2015/{name}", "2016-03-17 23:59:59", 1.0) for name in valid_names]
    invalid_paths = [
        "2017/Apt1.csv",
        "2016/old/Apt1.csv",
        "old/2016/Apt1.csv",
        "2016/Apt9/x.csv",
        "2016/apt1.csv",
    ]
    invalid_paths += [
        "2016/Apt1.CSV",
        "2016/Apt1.csv\n",
        "Apt1.csv",
        "/2016/Apt1.csv",
        "../2016/Apt1.csv",
        "2016//Apt1.csv",
    ]
    rows += [(path, "2020-01-01 00:00:00", 1.0) for path in invalid_paths]
    invalid_times = [
        None,
        "",
        "date",
        "2016-02-30 00:00:00",
        "2016-03-12 24:00:00",
        "2016-03-12 00:00:60",
        "#" * 3000,
    ]
    invalid_times += [
        "2016-3-12 00:00:00",
        " 2016-03-12 00:00:00",
        "2016-03-12 00:00:00\n",
        "2016-03-12T00:00:00",
    ]
    invalid_times += [
        "0000-01-01 00:00:00",
        "x\n2016-03-12 00:00:00,5\n",
        '"2016-03-12 00:00:00"',
        "2016-03-12 00:00:00,",
    ]
    return rows + [("2016/Apt5.csv", time, 1.0) for time in invalid_times]


def _make_profile_csv_rows() -> list[tuple]:
    valid_profile = str(RAMP_PROFILE)
    tail = str(RAMP_PROFILE[1:])[1:]
    texts = [None, "", "[]", "[ ]", "[", ",", valid_profile[1:-1], f"[{valid_profile}]"]
    texts += [valid_profile.replace(", ", ","), valid_profile.replace(",", " , ")]
    first_values = [
        "nan",
        "inf",
        "-Infinity",
        "ERR",
        "",
        "e",
        "0x1p3",
        "2f",
        "1d",
        "1 2",
        "1,5",
    ]
    first_values += ["-1", "+1", "1.", ".5", "7.5E-05"]
    texts += [f"[{value}, {tail}" for value in first_values]
    dates = [
        None,
        "",
        "NaT",
        "2015-02-30",
        "2015-1-7",
        "2015-01-07 00:00:00",
        "2015-01-07 00:00:01",
        " 2015-01-07",
    ]
    lines = [(f"2015-01-{n % 5 + 1:02}", "Apt1", text) for n, text in enumerate(texts)]
    lines += [(text, "Apt1", valid_profile) for text in dates] + [
        ("2014-12-31", meter, valid_profile) for meter in (*EDGE_CASE_IDS, None)
    ]
    rows = [(row_no, *line) for row_no, line in enumerate(lines)]
    return rows[::-1] + rows[-4:]


def _make_saved_models() -> list[tuple]:
    def make_centroid(peak_hour: int) -> list[float]:
        return [
            *make_daily_profile(np.random.default_rng(peak_hour), peak_hour),
            0.8,
            0.6,
            0.4,
            2.4,
        ]

    valid_models = {
        "regular": [
            make_centroid(8),
            make_centroid(8),
            [1e6] * 28,
            make_centroid(14),
            make_centroid(21),
        ],
        "stuck": [make_centroid(8), make_centroid(20)],
        "two kinds": [[0.0] * 28, [10.0] * 28],
        "faults": [[float(level)] * 28 for level in range(0, 20, 2)],
        "one day": [make_centroid(8)],
        "no days": [make_centroid(8), make_centroid(20)],
    }
    invalid_models = [
        None,
        [],
        [None],
        [[]],
        [make_centroid(8)[:24]],
        [make_centroid(8), [nan] * 28],
        [[None] * 28],
        [[inf] * 28],
    ]
    return [*valid_models.items(), *zip(EDGE_CASE_IDS, invalid_models)]


def _make_scored_days(rng: np.random.Generator) -> list[tuple]:
    day = date(2016, 7, 1)
    rows = []
    for meter, model, n in product(EDGE_CASE_IDS[:3], ("dtc", "rfc", "RFC"), range(30)):
        score = float(rng.integers(8) + 3 * (n % 2)) / 10
        cluster_no = (None, 0, 5)[n % 3] if model == "dtc" else 0
        rows.append(
            (
                meter,
                day + timedelta(n % 4),
                n % 7,
                cluster_no,
                model,
                n % 2,
                score,
                int(score > 0.5),
            )
        )
    for label, score, prediction in product(
        (None, 0, 1, 2), (None, nan, inf, 0.0, -0.0, -3.5), (None, 1, -1)
    ):
        rows.append(
            (
                "dirty",
                day,
                (None, 7, 3)[len(rows) % 3],
                1,
                "gbt",
                label,
                score,
                prediction,
            )
        )
    return [
        *rows,
        ("one class", day, 1, None, "mlp", 1, 0.9, 1),
        ("nothing", day, None, 2, "svm", None, None, None),
    ]


def _make_tree_results(rng: np.random.Generator) -> list[tuple]:
    rows = [(meter, *rng.integers(5, 10, 8) / 10, None) for meter in EDGE_CASE_IDS]
    return [
        *rows,
        ("failed", *[nan] * 9),
        ("mixed", inf, -inf, None, *[0.5] * 5, nan),
        ("alone", *[0.7] * 8, None),
    ]


def _make_cluster_results(rng: np.random.Generator) -> list[tuple]:
    def make_metric_arrays() -> list[list[float]]:
        return (rng.integers(5, 10, (10, 2)) / 10).tolist()

    sizes = [
        [30, 10],
        [1, 1],
        [0, 0],
        [5, 0],
        None,
        [],
        [3],
        [3, None],
        [2**31 - 1] * 2,
    ]
    rows = [
        (meter, 2 + index % 2, 0.5, size, *make_metric_arrays())
        for index, (meter, size) in enumerate(zip(EDGE_CASE_IDS, sizes))
    ]
    rows.append(("failed", 2, nan, [5, 0], [0.9, nan], *make_metric_arrays()[1:]))
    rows.append(
        (
            "mixed",
            2,
            None,
            [3, 1],
            [0.9, 0.5],
            None,
            [0.5],
            [None, 0.5],
            [inf, 0.5],
            *[[0.5, 0.5]] * 4,
            None,
        )
    )
    return [*rows, ("only clustered", 3, 0.2, [1, 2], None, *make_metric_arrays()[1:])]


def _make_metric_fixes() -> list[tuple]:
    metrics = (TREE_METRICS[0], "rfc_auroc", "dtc_acc_agg", "DTC_ACC", "gbt_acc ", None)
    fixes = product(
        ("Apt1", "failed", "alone", "only clustered", "unknown", None),
        metrics,
        (0.99, 0.11, nan, None),
    )
    return [(fix_id, *fix) for fix_id, fix in enumerate(fixes)][::-1]


def _make_form_requests() -> list[tuple]:
    patterns = [
        None,
        "Normal Usage",
        "Normal Usage + All Attacks",
        *(f"Normal Usage + Attack {n}" for n in range(8)),
    ]
    dates = [
        ("2016", "06", "01"),
        ("2016", "6", "1"),
        ("2016", "02", "30"),
        ("16", "06", "01"),
        (None, "06", "01"),
    ]
    dates += [
        ("2016", "06", " 1"),
        ("2016", "006", "01"),
        ("2016-06", "01", ""),
        ("٢٠١٦", "06", "01"),
    ]
    lookup_keys = [("Apt1", *parts) for parts in dates] + [
        (meter, *dates[0]) for meter in (*EDGE_CASE_IDS, None, "x" * 5000)
    ]
    lookup_keys += [
        ("faults", "2016", month, str(day))
        for month, day in product("67", range(1, 31))
    ]
    show_requests = [
        ("Show", *key, patterns[n % len(patterns)], None, None)
        for n, key in enumerate(lookup_keys)
    ]
    meters = (*EDGE_CASE_IDS, "failed", "mixed", "alone", "only clustered", None)
    classifiers = ("Decision Tree", "Random Forest", "Gradient Boosting", "dtc", None)
    choices = product(meters, ("None", "K-Means", None), classifiers)
    run_requests = [
        ("Run", meter, None, None, None, None, *choice) for meter, *choice in choices
    ]
    invalid_requests = [("show", "Apt1", *dates[0], None, "None", "Decision Tree")]
    return [
        (request_id, *request)
        for request_id, request in enumerate(
            show_requests + run_requests + invalid_requests
        )
    ]
