"""Side outputs of jobs: summary metrics and quarantined rows."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dewline.folders import new_version
from dewline.sinks.tables import replace_table

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log ``metrics`` and write them as a single JSON line to ``<output_dir>/reports/<name>``."""
    report_json = json.dumps(metrics)
    logger.info("%s: %s", name, report_json)
    with new_version(spark, f"{output_dir}/reports/{name}") as version_dir:
        spark.range(1, numPartitions=1).select(lit(report_json)).write.text(version_dir)


def quarantine_rows(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write rejected rows to ``<output_dir>/<name>``, warn if there are any, and return them."""
    path = f"{output_dir}/{name}"
    quarantined = replace_table(df, path)
    if count := quarantined.count():
        logger.warning("%d rows set aside in %s", count, path)
    return quarantined
