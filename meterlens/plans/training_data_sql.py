"""DuckDB SQL for the `training_data` results that involve no randomness."""

from meterlens.plans.inputs_sql import FEATURES, IS_COMPLETE, VALID_DAYS

ATTACK_FLAT_MEAN = (
    f"SELECT * REPLACE ([list_avg(power) FOR x IN power] AS power) FROM ({VALID_DAYS})"
)

ATTACK_REVERSE = f"SELECT * REPLACE (list_reverse(power) AS power) FROM ({VALID_DAYS})"

ASSEMBLE_FEATURES = f"""
    SELECT sample_id, meter_id, profile_day, {FEATURES} AS features, (NOT is_normal)::INTEGER AS true_label
    FROM labelled_days WHERE is_normal IS NOT NULL AND {IS_COMPLETE}"""
