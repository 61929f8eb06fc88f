"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied unless overridden by spark-submit or spark-defaults.conf.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once no DataFrame references them. Long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Chained, iterative and streaming jobs reuse the same plans. A larger cache avoids recompiling generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "tagtide") -> SparkSession:
    """Return the active session, or create one with this module's defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # The spark-submit configuration is only visible once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
