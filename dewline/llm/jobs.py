"""Corpus job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the directory set in the
``TOKENIZER_DIR`` environment variable.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from dewline.folders import create_scratch_dir
from dewline.llm import hamming, packing, quality, secrets, sentence_pieces, toxicity
from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.convolution import ConvolutionalModel
from dewline.llm.extraction import extract_main_text
from dewline.llm.fingerprints import NUM_SAMPLES, compute_text_fingerprints
from dewline.llm.jaccard import near_duplicate_groups
from dewline.llm.labelled import held_out, get_training_labels
from dewline.llm.markov import train_randomness_model
from dewline.llm.model_store import load_or_train_model
from dewline.llm.shingles import SimilarityConfig
from dewline.llm.tables import ensure_min_partitions, read_table
from dewline.llm.token_files import read_token_files, write_token_files
from dewline.llm.vocabularies import (
    BYTE_PAIR_FILE,
    EOS_TOKEN_ID,
    SENTENCE_PIECE_FILE,
    get_tokenizer_path,
)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials using regex rules and a randomness model.

    Each row has the match count per kind, the SHA-256 of the rule-based span list, and a list of
    all spans formatted as ``kind:start:end``. Secret values are never included in the output.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_randomness_model(secrets.generate_labelled_tokens(docs))
    spans_df = ensure_min_partitions(docs).select(
        "doc_id", secrets.find_secret_spans(model).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    rule_kinds = [rule.kind for rule in secrets.SECRET_RULES]
    return spans_df.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        count_spans(secrets.RANDOM_KIND),
    )


def score_quality(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train the quality classifier on two thirds of the labels, and score every document.

    ``held_out`` flags the remaining third, for evaluating ``predicted``. If ``model_dir`` is set,
    the ``quality`` model is loaded from it, or trained and saved there if it does not exist.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    model_path = model_dir and f"{model_dir}/quality"
    train_fn = partial(quality.train_quality, docs, labels)
    score = quality.quality_score(
        load_or_train_model(spark, model_path, quality.QualityModel, train_fn)
    )
    scored_df = ensure_min_partitions(docs).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train the toxicity classifier on two thirds of the labels, and score every document.

    ``predicted`` uses a global threshold, while ``rejected`` uses the ``threshold`` calibrated for
    the document's language. If ``model_dir`` is set, the ``toxicity`` model is loaded from it, or
    trained and saved there if it does not exist.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    model_path = model_dir and f"{model_dir}/toxicity"
    train_fn = partial(toxicity.train_toxicity, docs, labels)
    model = load_or_train_model(spark, model_path, ConvolutionalModel, train_fn)
    thresholds = toxicity.fit_language_thresholds(docs, labels, model)
    return toxicity.classify_toxicity(
        ensure_min_partitions(docs), model, thresholds
    ).select(
        "doc.doc_id",
        held_out("doc.doc_id").alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write the corpus to ``tokens`` as binary token ID files and return a document index.

    Each row has the document's global ``start`` offset, token count and the CRC-32 of its token
    IDs. Without ``output_dir``, the files are temporary and last until the application exits.
    """
    path = f"{output_dir or create_scratch_dir(spark)}/tokens"
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir), end_id
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, words: int = 5, percent: int = 80
) -> DataFrame:
    """Label each document with the minimum ID in its connected component of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(words, percent))


def round_trip_sentence_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece to count and verify its tokens.

    Each row has the token count and SHA-256 hashes of the token ID list and the decoded text.
    """
    path = get_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    model = sentence_pieces.SentencePieceModel.from_file(path)
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return sentence_pieces.encode_and_decode(docs, model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def search_binary_codes(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = hamming.NUM_NEIGHBORS,
    query_every: int = 100,
) -> DataFrame:
    """Find exact nearest neighbors by Hamming distance over sign-quantized embeddings.

    Every row whose ``vec_id`` is a multiple of ``query_every`` is a query against all rows.
    """
    codes_df = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code")
    )
    return hamming.find_nearest_codes(
        codes_df.filter(col("id") % query_every == 0), codes_df, k
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and CRC-32."""
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir), end_id
    )
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    pieces_df = packing.split_into_pieces(docs, encoder, capacity)
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, *, samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a compact fingerprint of each document for estimating pairwise similarity."""
    return compute_text_fingerprints(
        ensure_min_partitions(read_table(spark, data_dir, "documents")), samples=samples
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))
