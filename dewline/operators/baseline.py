"""Fleet-wide temperature baseline statistics and z-score anomaly detection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, stddev_samp

from dewline.functions.numbers import finite_or_null, indicator
from dewline.functions.thresholds import CRITICAL_TEMPERATURE

# Absolute z-score above which a temperature is labelled anomalous.
ZSCORE_LIMIT = 2.0


@dataclass(frozen=True)
class TemperatureBaseline:
    """Mean and sample standard deviation of ``count`` finite temperatures."""

    count: int
    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame) -> "TemperatureBaseline":
        """Compute the baseline in one aggregation. Constant values give exactly 0 deviation."""
        value = finite_or_null("temperature")
        count, mean, stddev, has_variance = df.select(
            F.count(value), avg(value), stddev_samp(value), F.min(value) < F.max(value)
        ).first()
        return cls(count, mean, stddev if has_variance or count < 2 else 0.0)

    def zscore(self) -> Column:
        """Return the temperature z-score, or null if the standard deviation is 0 or undefined."""
        return (
            finite_or_null("temperature") - _double_literal(self.mean)
        ) / _double_literal(self.deviation or None)

    def is_outlier(self) -> Column:
        """Return 1 if the absolute z-score exceeds ``ZSCORE_LIMIT``, else 0."""
        return indicator(F.abs(self.zscore()) > ZSCORE_LIMIT)

    def is_anomaly(self) -> Column:
        """Return 1 if the temperature is an outlier or exceeds ``CRITICAL_TEMPERATURE``, else 0."""
        is_critical = indicator(finite_or_null("temperature") > CRITICAL_TEMPERATURE)
        return greatest(self.is_outlier(), is_critical)

    def label_columns(self) -> list[Column]:
        """Return columns for the anomaly label and the values it is derived from."""
        return [
            finite_or_null("temperature").alias("temperature"),
            _double_literal(self.mean).alias("mean_temperature"),
            _double_literal(self.deviation).alias("std_temperature"),
            self.zscore().alias("zscore"),
            self.is_anomaly().alias("is_temp_anomaly"),
        ]


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
