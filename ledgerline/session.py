"""SparkSession factory and default configuration for the ledgerline jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with your own SparkSession.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs to their session. Without a per-session class loader, generated code
    # compiles faster, and repeated runs and streaming micro-batches hit the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("ledgerline").config(
        map=SETTINGS | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
