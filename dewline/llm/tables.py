"""Helpers for corpus tables and for intermediate tables in the cluster's shared storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from dewline.folders import create_scratch_dir
from dewline.runtime import setting

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if there are too few partitions for the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that survives executor loss until the application ends.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
