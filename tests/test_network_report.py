import pytest

from meterlens.plans import experiments
from tests.support import assert_same_rows, to_sorted_pandas, load_labelled_features


def test_report_evaluates_each_architecture_on_same_split(spark, data_dir):
    narrow_row, wide_row = (
        experiments.network_results_report(spark, data_dir).orderBy("layers").collect()
    )
    samples = load_labelled_features(data_dir)
    assert (narrow_row.layers, narrow_row.n_rows, narrow_row.n_meters) == (
        "28-50-10-2",
        len(samples),
        samples.meter_id.nunique(),
    )
    assert narrow_row[1:5] == wide_row[1:5]
    metrics_pdf = to_sorted_pandas(
        experiments.evaluate_mlp(spark, data_dir, hidden=(50, 10)), "meter_id"
    )
    assert narrow_row.n_test == metrics_pdf.n_test.sum()
    assert narrow_row[4:] == pytest.approx(
        tuple(metrics_pdf.query("n_train > 0 and n_test > 0").accuracy.describe())
    )


def test_stored_results_accumulate_and_are_summarised_without_retraining(
    spark, tiny_dir, tmp_path, monkeypatch
):
    first_df, second_df = (
        experiments.network_results_report(
            spark, tiny_dir, str(tmp_path), layers=architectures
        )
        for architectures in (["28-5-2"], ["28-2", "28-8-4-4-2", "28-2"])
    )
    monkeypatch.delattr(experiments, "fit_and_measure")
    summary_df = experiments.summarise_stored_networks(
        spark, f"{tmp_path}/network_results_by_layers"
    )
    assert summary_df.where("n_values > 0").count() == 3
    assert_same_rows(summary_df, first_df.union(second_df))


@pytest.mark.parametrize(
    "layers", [[], ["60-10"], ["28-0-2"], ["28-60-3"], ["28-60-2/.."]]
)
def test_rejects_invalid_layer_specs(spark, tiny_dir, layers):
    with pytest.raises(ValueError, match="(?i)layers"):
        experiments.network_results_report(spark, tiny_dir, layers=layers)
