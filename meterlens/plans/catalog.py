"""Registry of the jobs exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlens.plans import (
    clustering,
    detection,
    experiments,
    exports,
    ingest,
    profiles,
    quality,
    readings,
    requests,
    results,
    streams,
    training_data,
)

_JOB_MODULES = (
    ingest,
    readings,
    profiles,
    exports,
    training_data,
    clustering,
    experiments,
    detection,
    quality,
    results,
    requests,
    streams,
)

# Jobs that take explicit input paths instead of the input data directory.
PATH_JOBS = (
    ingest.load_coded_files,
    ingest.load_meter_files,
    ingest.load_profile_csv,
    ingest.number_profiles,
    experiments.run_in_stages,
    experiments.summarise_stored_networks,
    detection.score_with_saved_forests,
    requests.chart_day,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
