"""Input table schemas and the model and metric names they share."""

# Decision tree, random forest and gradient-boosted trees.
TREE_MODELS = ("dtc", "rfc", "gbt")
# Maps each result column suffix to its metric name.
METRIC_NAMES_BY_SUFFIX = {"acc": "accuracy", "auroc": "auroc", "auprc": "auprc"}
TREE_METRICS = tuple(
    f"{model}_{suffix}" for model in TREE_MODELS for suffix in METRIC_NAMES_BY_SUFFIX
)
CLUSTER_METRICS = (*TREE_METRICS, "mlp_acc")
FLATS = tuple(f"apt{number}" for number in range(1, 7))

# Display names that analysts use to select a clustering method and a classifier.
UNCLUSTERED, CLUSTERED = "None", "K-Means"
CLASSIFIERS = {
    "Decision Tree": "dtc",
    "Random Forest": "rfc",
    "Gradient Boosting": "gbt",
}


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "coded_readings": "meter_id bigint, slot_code int, power double, file_name string, delivery_no int",
    "meter_file_rows": "file_path string, time_text string, power double",
    "profile_csv_rows": "row_no bigint, date_text string, meter_id string, power_text string",
    "day_profiles": "row_no bigint, meter_id string, profile_day date, power array<double>",
    "wide_profiles": f"building_id bigint, profile_day date, {_columns_ddl(FLATS, 'array<double>')}",
    "labelled_days": "sample_id bigint, meter_id string, profile_day date, power array<double>, is_normal boolean",
    "saved_models": "meter_id string, centres array<array<double>>",
    "scored_days": (
        "meter_id string, profile_day date, attack int, cluster_no int, model string, "
        "true_label int, score double, prediction int"
    ),
    "tree_results": f"meter_id string, {_columns_ddl(TREE_METRICS, 'double')}",
    "cluster_results": (
        "meter_id string, k int, silhouette double, n_per_k array<bigint>, "
        + _columns_ddl(CLUSTER_METRICS, "array<double>")
    ),
    "metric_fixes": "fix_id bigint, meter_id string, metric string, new_value double",
    "form_requests": (
        "request_id bigint, button string, meter_id string, year_text string, month_text string, "
        "day_text string, pattern_name string, clustering string, classification string"
    ),
}
