"""Create and configure Spark sessions for loads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key instead of rejecting the document. Disable variant shredding
# into inferred Parquet columns, which would turn 5 into a decimal when another row holds 5.5.
EXACT_JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **EXACT_JSON_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_exact_json_settings(spark: SparkSession) -> None:
    """Apply `EXACT_JSON_SETTINGS`. They are not reset afterwards, because Spark only reads them at execution time."""
    for key, value in EXACT_JSON_SETTINGS.items():
        spark.conf.set(key, value)
