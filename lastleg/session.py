"""SparkSession creation and default configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(
    app_name: str = "lastleg", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. All jobs also run on a session created elsewhere."""
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column expression makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Multi-step jobs repeat their plans, so reuse generated code and keep plan descriptions short.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Optimize skewed joins even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings without overriding values already set by the cluster or the caller."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
