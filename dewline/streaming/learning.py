"""Online learning: score each batch with the anomaly model, then train on it."""

from dataclasses import astuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from dewline.ml.metrics import log_loss, misclassified_share
from dewline.ml.models import ANOMALY_SPEC, save_model
from dewline.ml.online import OnlineLogistic, log_odds
from dewline.ml.samples import with_labels
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.messages import MESSAGE_KEY, decode, to_readings
from dewline.runtime import cached, create_small_dataframe
from dewline.sinks.tables import KeyedTable
from dewline.streaming.job import StreamJob
from dewline.streaming.repeats import deduplicate_stream

# The initial model, trained before the stream starts, is saved under this batch ID.
BEFORE_FIRST_BATCH = -1

MODEL_SCHEMA = (
    "batch_id bigint, weights array<double>, precision array<array<double>>,"
    " sample_count bigint, mean_temperature double, std_temperature double"
)
SCORE_SCHEMA = (
    "row_id string, sensor_id string, event_time timestamp_ntz, temperature double,"
    " anomaly_score double, is_temp_anomaly int, learned boolean, batch_id bigint"
)
CURVE_SCHEMA = (
    "batch_id bigint, scored_count bigint, learned_count bigint, accuracy_before double,"
    " log_loss_before double, log_loss_after double, log_loss_of_first_model double"
)


class OnlineLearner(StreamJob):
    """Maintains ``scores``, the model after each batch in ``weights``, and a learning ``curve``.

    Each batch is scored before it is used for training, so the curve evaluates the model on unseen
    rows. Training uses only valid messages with no imputed values, and each of them only once. A
    retried batch restarts from the model that preceded it. The latest model is also saved to
    ``model_dir``, in the format that ``load_models`` reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        memory: float = 1.0,
        model_dir: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.memory = memory
        self.model_dir = model_dir or folder
        self.models = KeyedTable(spark, f"{folder}/weights", MODEL_SCHEMA, ["batch_id"])
        self.scores = KeyedTable(spark, f"{folder}/scores", SCORE_SCHEMA, ["row_id"])
        self.curve = KeyedTable(spark, f"{folder}/curve", CURVE_SCHEMA, ["batch_id"])

    def start_from(self, samples: DataFrame) -> None:
        """Fit the initial model and the fixed labelling baseline, unless a model is already saved."""
        if self.models.stored_rows().isEmpty():
            baseline = TemperatureBaseline.of(samples)
            with cached(with_labels(samples, baseline)) as labelled_df:
                self._save(
                    OnlineLogistic.untrained().learn(labelled_df),
                    baseline,
                    BEFORE_FIRST_BATCH,
                )

    def model_before(self, batch_id: int) -> tuple[OnlineLogistic, TemperatureBaseline]:
        """Load the model used to score batch ``batch_id``, along with its labelling baseline."""
        earlier_models = self.models.stored_rows().filter(col("batch_id") < batch_id)
        model_row = earlier_models.orderBy(desc("batch_id")).first()
        if model_row is None:
            raise RuntimeError(
                "there is no first model; call start_from before streaming"
            )
        baseline = TemperatureBaseline(
            model_row.sample_count,
            model_row.mean_temperature,
            model_row.std_temperature,
        )
        return (
            OnlineLogistic(np.array(model_row.weights), np.array(model_row.precision)),
            baseline,
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        readings = to_readings(decode(messages), "verdict", *MESSAGE_KEY)
        use_for_training = (col("verdict") == "ok") & (col("filled_count") == 0)
        deduplicated_df = deduplicate_stream(
            readings.withColumn("learned", use_for_training), *MESSAGE_KEY
        )
        return deduplicated_df.writeStream.foreachBatch(self._learn_batch)

    def result(self) -> DataFrame:
        return self.curve.read()

    def _learn_batch(self, readings: DataFrame, batch_id: int) -> None:
        initial_model, _ = self.model_before(0)
        previous_model, baseline = self.model_before(batch_id)
        scored_df = with_labels(readings, baseline).withColumns(
            {"anomaly_score": previous_model.score(), "batch_id": lit(batch_id)}
        )
        with cached(scored_df):
            self.scores.upsert(scored_df)
            updated_model = previous_model.learn(
                scored_df.filter("learned"), self.memory
            )
            label = when(col("learned"), col(ANOMALY_SPEC.label))
            metrics = scored_df.select(
                count("*"),
                count(label),
                1 - misclassified_share(label, col("anomaly_score")),
                *(
                    avg(log_loss(label, log_odds(m.weights)))
                    for m in (previous_model, updated_model, initial_model)
                ),
            ).first()
        self.curve.upsert(
            create_small_dataframe(self.spark, [(batch_id, *metrics)], CURVE_SCHEMA)
        )
        self._save(updated_model, baseline, batch_id)

    def _save(
        self, model: OnlineLogistic, baseline: TemperatureBaseline, batch_id: int
    ) -> None:
        save_model(self.spark, model.as_pipeline(), self.model_dir, ANOMALY_SPEC.name)
        row = (
            batch_id,
            model.weights.tolist(),
            model.precision.tolist(),
            *astuple(baseline),
        )
        self.models.upsert(create_small_dataframe(self.spark, [row], MODEL_SCHEMA))
