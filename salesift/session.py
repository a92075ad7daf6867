"""SparkSession builders. Results don't depend on these settings, so any session can be used."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs build many small query plans, so these settings reduce per-plan overhead.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster specified by ``spark-submit``."""
    builder = SparkSession.builder.appName("salesift")
    return builder.config(map={**_DEFAULT_CONF, **(extra_conf or {})}).getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, with small buffers because its tasks are short."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session({**local_conf, **(extra_conf or {})})
