"""Feature drift between the training data and the readings that the models score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    collect_list,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from dewline.functions.numbers import is_finite
from dewline.operators.frames import explode_variants

# Calendar features are excluded: a single day always differs from the training distribution.
FEATURES = (
    "temperature",
    "humidity",
    "temp_change_rate",
    "humidity_change_rate",
    "avg_temp_last_5min",
)
NUM_BINS = 10
# Values are quantized to ticks of 0.01, the precision that devices report. Clamping the ticks
# bounds the histogram size and is safe because the outer bins are open-ended.
TICKS_PER_UNIT = 100
MAX_ABS_TICK = 100_000
# Lower bound on bin proportions, so that the index stays finite when a bin is empty.
MIN_BIN_PROPORTION = 1e-4
# Conventional population stability index (PSI) levels and their inclusive lower bounds.
DRIFT_LEVELS = {"major": 0.25, "moderate": 0.1, "none": 0.0}


def compute_daily_drift(samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the population stability index of ``readings`` per feature and ``arrival_date``.

    Bins are the deciles of ``samples``. Only finite values are binned; the rest count towards
    ``missing_share``. The index and drift level are null if either input has no finite values.
    """
    bin_index = size(F.filter("edges", lambda edge: edge < F.col("tick")))
    bin_counts = (
        F.sum(when(F.col("bin_no") == i, F.col("n"))) for i in range(NUM_BINS)
    )
    finite_count = F.sum(when(isnotnull("tick"), F.col("n")))
    psi_terms = zip_with("shares", "learned", _psi_term)
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    levels = (
        when(F.col("stability_index") >= bound, level)
        for level, bound in DRIFT_LEVELS.items()
    )
    return (
        _count_ticks(readings, ["arrival_date"])
        .join(broadcast(_compute_baseline_deciles(samples)), "feature", "left")
        .withColumn("bin_no", when(isnotnull("tick"), bin_index))
        .groupBy("arrival_date", "feature", "learned")
        .agg(
            F.sum("n").alias("reading_count"),
            (1 - zeroifnull(finite_count) / F.sum("n")).alias("missing_share"),
            array(*(count / finite_count for count in bin_counts)).alias("shares"),
        )
        .withColumn("stability_index", when(F.col("missing_share") < 1, psi))
        .withColumn("drift", coalesce(*levels))
        .drop("learned", "shares")
    )


def _psi_term(share: Column, learned: Column) -> Column:
    share, learned = (
        greatest(col, lit(MIN_BIN_PROPORTION)) for col in (share, learned)
    )
    return (share - learned) * log(share / learned)


def _count_ticks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key, feature and ``tick``. Missing or non-finite values get a null tick."""
    values = {name: {"value": F.col(name)} for name in FEATURES}
    scaled = least(F.col("value") * TICKS_PER_UNIT + 0.5, lit(MAX_ABS_TICK))
    tick = when(is_finite("value"), floor(greatest(scaled, lit(-MAX_ABS_TICK))))
    unpivoted = df.select(*keys, explode_variants("feature", values))
    return unpivoted.groupBy(*keys, "feature", tick.alias("tick")).agg(
        F.count("*").alias("n")
    )


def _compute_baseline_deciles(samples: DataFrame) -> DataFrame:
    """Return one row per feature with its bin ``edges`` and baseline proportions (``learned``).

    Equal values stay in one bin, so a feature with many ties has fewer bins.
    """
    window = Window.partitionBy("feature")
    below = F.sum("n").over(window.orderBy("tick")) - F.col("n")
    total = F.sum("n").over(window)
    return (
        _count_ticks(samples, [])
        .dropna()
        .withColumns({"decile": floor(NUM_BINS * below / total), "total": total})
        .groupBy("feature", "decile")
        .agg(F.max("tick").alias("edge"), (F.sum("n") / F.max("total")).alias("share"))
        .groupBy("feature")
        .agg(sort_array(collect_list(struct("edge", "share"))).alias("bins"))
        .selectExpr(
            "feature",
            "slice(bins.edge, 1, size(bins) - 1) AS edges",
            "bins.share AS learned",
        )
    )
