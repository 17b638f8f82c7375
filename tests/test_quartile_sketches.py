import numpy as np

from meterlens.operators.profiles import estimate_hourly_quartiles


def test_quartiles_within_rank_error_on_skewed_partitions(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=8).filter(
        "id % (1 + id div 2000) = 0"
    )
    power_expr = "transform(sequence(1, 24), hour -> double(id div (hour * hour * hour))) AS power"
    days_df = skewed_df.selectExpr("DATE '2016-05-03' AS profile_day", power_expr)
    values = np.array(days_df.toArrow()["power"].to_pylist())
    quartile_rows = estimate_hourly_quartiles(days_df).collect()
    assert sorted((row.hour_no, row.n_days) for row in quartile_rows) == [
        (hour, len(values)) for hour in range(24)
    ]
    for row in quartile_rows:
        hour_values = values[:, row.hour_no]
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (hour_values < estimate).mean() <= quantile + 0.005 and (
                hour_values <= estimate
            ).mean() >= quantile - 0.005
