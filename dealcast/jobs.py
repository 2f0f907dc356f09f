"""Registry of built-in jobs, plus independent reference SQL for those with exact results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from dealcast.plans import (
    baselines,
    deliveries,
    experiments,
    exports,
    features,
    forecast_log,
    histories,
    predictions,
    reports,
    samples,
    training_sets,
)
from dealcast.streaming import backfills

_MODULES = (
    exports,
    deliveries,
    histories,
    training_sets,
    samples,
    features,
    predictions,
    experiments,
    baselines,
    forecast_log,
    reports,
    backfills,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}


def run_job(name: str, spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the job called ``name``, passing ``output`` if the job accepts it."""
    job = JOBS[name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, data_dir, output)
    return job(spark, data_dir)


def load_sql_statements() -> dict[str, str]:
    """Return the statements in the ``sql`` directories by name, each ready to run in DuckDB.

    Statements reference input tables by name. They may also depend on other statements,
    declared in a ``-- uses:`` line, which are prepended as CTEs.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("dealcast.plans", "dealcast.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }

    def resolve_deps(name: str) -> list[str]:
        match = re.search(r"^-- uses: (.+)$", queries[name], re.MULTILINE)
        direct_deps = match.group(1).split(", ") if match else []
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_deps(dep), dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})" for cte in (*resolve_deps(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(queries)}
