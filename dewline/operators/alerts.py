"""Evaluate configured alert rules against the index and add context to anomalous readings."""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    row_number,
    when,
)

from dewline.functions.numbers import finite_or_null, indicator
from dewline.functions.thresholds import is_anomalous
from dewline.functions.times import MINUTE
from dewline.operators.documents import clean_documents
from dewline.operators.frames import lookup_join
from dewline.operators.rolling import Span, with_rolling_stats
from dewline.operators.sequences import (
    SLICE,
    Sequences,
    first_after,
    last_before,
    sum_before,
)
from dewline.runtime import materialize

ALERT_METRICS = ("temperature", "humidity", "anomaly_prediction")
COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}
EPISODE_KEY = ("rule_id", "sensor_id")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Return the enabled rules, with an error code in ``problem`` for invalid ones."""
    is_known_metric = col("metric").isin(*ALERT_METRICS).eqNullSafe(True)
    is_known_comparison = col("comparison").isin(*COMPARISONS).eqNullSafe(True)
    error_code = (
        when(~is_known_metric, "unknown_metric")
        .when(~is_known_comparison, "unknown_comparison")
        .when(finite_or_null("threshold").isNull(), "no_threshold")
    )
    return rules.filter("enabled").withColumn("problem", error_code)


def _match_rules(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per document and triggered rule, with the triggering ``value``.

    Each document is exploded into two join keys, its sensor's scope and the fleet scope, so this
    stays an equi-join regardless of how many sensors have their own rules.
    """
    scopes = concat(lit("sensor "), "sensor_id"), lit("fleet")
    thresholds = rules.select(
        "rule_id", "metric", "comparison", "threshold", "sensor_id"
    )
    value = coalesce(
        *(when(col("metric") == name, col(name)) for name in ALERT_METRICS)
    )
    conditions = (
        when(col("comparison") == symbol, compare(value, col("threshold")))
        for symbol, compare in COMPARISONS.items()
    )
    joined = lookup_join(
        documents.withColumn("scope", explode(array(*scopes))),
        thresholds.withColumn("scope", coalesce(*scopes)).drop("sensor_id"),
        ["scope"],
        salt_by="position",
    )
    return joined.filter(coalesce(*conditions)).withColumns(
        {"value": value, "upwards": col("comparison").startswith(">")}
    )


def _build_partial_episodes(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the episodes within each slice of a sensor's documents, with their start positions.

    Documents are sorted once for all rules. Grouping uses gaps and islands: matches belong to the
    same episode when the same number of non-matching documents precede them.
    """
    cleaned = clean_documents(documents).select(
        "sensor_id", "event_time", "row_id", *ALERT_METRICS
    )
    by_sensor = Sequences.of(cleaned, ["sensor_id"], ["event_time", "row_id"])
    slice_window = Window.partitionBy(*EPISODE_KEY, SLICE).orderBy("position")
    return (
        _match_rules(by_sensor.scan(cleaned, position=sum_before(lit(1))), rules)
        .withColumn("not_fired", col("position") - row_number().over(slice_window))
        .groupBy(*EPISODE_KEY, "upwards", SLICE, "not_fired")
        .agg(
            F.min("position").alias("position"),
            count("*").alias("reading_count"),
            F.min("event_time").alias("opened_at"),
            F.max("event_time").alias("last_seen_at"),
            _peak("value"),
        )
        .drop(SLICE, "not_fired")
    )


def _peak(column: str) -> Column:
    return (
        when(bool_or("upwards"), F.max(column)).otherwise(F.min(column)).alias("peak")
    )


def build_alert_episodes(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a numbered row per maximal run of a sensor's consecutive documents matching a rule.

    ``rules`` must contain only rules for which ``validate_rules`` reports no problem.
    """
    partials = materialize(_build_partial_episodes(documents, rules))
    by_rule = Sequences.of(partials, EPISODE_KEY, ["position"])
    lagged = by_rule.scan(
        partials, reached=last_before(col("position") + col("reading_count"))
    )
    is_episode_start = indicator(~col("position").eqNullSafe(col("reached")))
    return (
        by_rule.scan(lagged, opened_before=sum_before(is_episode_start))
        .groupBy(
            *EPISODE_KEY, (col("opened_before") + is_episode_start).alias("episode_no")
        )
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("reading_count").alias("reading_count"),
            _peak("peak"),
        )
    )


def compute_anomaly_context(documents: DataFrame, minutes: int) -> DataFrame:
    """Return the sensor's temperature stats before and after each anomaly, and its recovery time."""
    cleaned = clean_documents(documents).select(
        "row_id",
        "sensor_id",
        "event_time",
        "temperature",
        is_anomalous().alias("anomalous"),
    )
    # Anomalous documents sort last on timestamp ties, so the next normal one is strictly later.
    recovery_time = first_after(when(~col("anomalous"), col("event_time")))
    with_context = with_rolling_stats(
        cleaned,
        keys=["sensor_id"],
        tiebreak=["anomalous", "row_id"],
        value="temperature",
        spans={
            "before": Span(-minutes * MINUTE, -1),
            "after": Span(1, minutes * MINUTE),
        },
        running={"recovered_at": recovery_time},
    )
    return with_context.filter("anomalous").select(
        "row_id",
        "sensor_id",
        "event_time",
        "temperature",
        col("before.count").alias("count_before"),
        col("after.count").alias("count_after"),
        col("before.mean").alias("avg_temperature_before"),
        col("after.mean").alias("avg_temperature_after"),
        "recovered_at",
    )
