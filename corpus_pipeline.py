"""Pipeline that turns raw documents into packed training sequences.

Low-quality documents are filtered first, since that check is the cheapest, followed by toxic
documents and near-duplicates. Secrets in the remaining documents are redacted, and the result is
tokenised and packed. Each stage's output is written to Parquet and read back, so losing an executor
never forces more than one stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from dewline.llm import jaccard, markov, packing, quality, secrets, toxicity
from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.labelled import get_training_labels
from dewline.llm.tables import ensure_min_partitions, read_table, materialize
from dewline.llm.vocabularies import BYTE_PAIR_FILE, EOS_TOKEN_ID, get_tokenizer_path
from dewline.sinks.tables import replace_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    model = quality.train_quality(read_table(spark, sf_dir, "documents"), labels)
    return quality.filter_by_quality(ensure_min_partitions(docs), model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold for their language."""
    training_docs = read_table(spark, sf_dir, "documents")
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    model = toxicity.train_toxicity(training_docs, labels)
    thresholds = toxicity.fit_language_thresholds(training_docs, labels, model)
    return toxicity.filter_non_toxic(ensure_min_partitions(docs), model, thresholds)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates."""
    return jaccard.deduplicate_by_similarity(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    model = markov.train_randomness_model(secrets.generate_labelled_tokens(docs))
    return secrets.redact(ensure_min_partitions(docs), model)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path(BYTE_PAIR_FILE), EOS_TOKEN_ID
    )
    packed = packing.pack_pieces(
        packing.split_into_pieces(ensure_min_partitions(docs), encoder)
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    If ``output_dir`` is set, each stage's output is saved there as a table named after the stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            replace_table(result, f"{output_dir}/{name}")
            if output_dir
            else materialize(result)
        )
    return docs
