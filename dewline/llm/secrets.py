"""Detect credentials in text using regex rules and a token randomness model.

Detection uses only column expressions, so a scan runs in the JVM without a shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sha1,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from dewline.llm.markov import RandomnessModel
from dewline.llm.spans import find_match_spans, replace_spans
from dewline.llm.tables import sanitize_text


class SecretRule(NamedTuple):
    """Flags a full ``pattern`` match if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Known formats: values assigned to credential keywords, AWS access key IDs and long hex strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
MIN_LOG_RATIO = 12.0
PLACEHOLDER = "[SECRET]"
MAX_SAMPLE_DOCS = 2_000
MAX_SAMPLE_PHRASES = 4_000
THREE_WORD_PATTERN = (
    r"(?<![\p{L}\d])[A-Za-z]{1,30}(?:[ -][A-Za-z]{1,30}){2}(?![\p{L}\d])"
)


def generate_labelled_tokens(
    docs: DataFrame,
    max_docs: int = MAX_SAMPLE_DOCS,
    max_phrases: int = MAX_SAMPLE_PHRASES,
) -> DataFrame:
    """Generate synthetic samples for ``train_randomness_model`` when no hand-labelled ones exist.

    Up to ``max_phrases`` phrases are sampled from up to ``max_docs`` documents. Negative examples
    are the phrases formatted as identifiers and paths. Positive (random) examples are their SHA-1
    digests in common key encodings.
    """
    sample_key = xxhash64("doc_id")
    cutoff_df = (
        docs.select(sample_key.alias("draw"))
        .orderBy("draw")
        .limit(max_docs)
        .agg(F.max("draw"))
    )
    phrases_df = docs.filter(sample_key <= lit(cutoff_df.first()[0])).select(
        explode(regexp_extract_all(sanitize_text(), lit(THREE_WORD_PATTERN), 0)).alias(
            "phrase"
        )
    )
    phrase = col("phrase")

    def join_words(text: Column, separator: str) -> Column:
        return replace(text, lit(" "), lit(separator))

    ordinary_tokens = [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(initcap(phrase), separator) for separator in ("", "-")),
        *(join_words(upper(phrase), separator) for separator in ("", "_")),
        concat(join_words(initcap(phrase), ""), crc32(phrase) % 1000),
        concat_ws(
            "-", join_words(phrase, "-"), crc32(phrase) % 10_000, crc32(phrase) % 31
        ),
    ]
    hex_digest = sha1(phrase)
    base64_digest = rtrim(base64(unhex(hex_digest)), lit("="))
    alphanumeric = translate(base64_digest, "+/", "")
    random_tokens = [
        *(hex_digest, upper(hex_digest)),
        *(base64_digest, translate(base64_digest, "+/", "-_")),
        *(alphanumeric, lower(alphanumeric), upper(alphanumeric)),
    ]
    labelled_tokens = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    sample_df = phrases_df.distinct().orderBy(xxhash64(phrase)).limit(max_phrases)
    return sample_df.select(inline(array(*labelled_tokens)))


def find_secret_spans(
    model: RandomnessModel,
    text: Column | str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> Column:
    """Return all secrets in a text as an array of ``kind``, ``start`` and ``end`` structs.

    Each rule in ``SECRET_RULES`` yields its leftmost non-overlapping matches. The model adds tokens
    of 16 or more characters that contain a letter and score at least ``min_log_ratio``. Spans of
    different kinds may overlap; they are sorted by start, then by rule order with model matches
    last. Null or empty text yields an empty array.
    """
    text = sanitize_text(text)

    def make_length_filter(rule: SecretRule) -> Callable[[Column], Column]:
        _, pattern, group, min_length = rule
        return lambda match: length(regexp_extract(match, pattern, group)) >= min_length

    def is_random_token(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= min_log_ratio)

    def find_spans(
        sort_order: int, kind: str, pattern: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return transform(
            F.filter(
                find_match_spans(text, pattern), lambda span: predicate(span["value"])
            ),
            lambda span: struct(
                span["start"].alias("start"),
                lit(sort_order).alias("order"),
                struct(
                    lit(kind).alias("kind"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                ).alias("span"),
            ),
        )

    rule_spans = [
        find_spans(idx, rule.kind, rule.pattern, make_length_filter(rule))
        for idx, rule in enumerate(SECRET_RULES)
    ]
    model_spans = find_spans(
        len(SECRET_RULES), RANDOM_KIND, CANDIDATE_PATTERN, is_random_token
    )
    return sort_array(concat(*rule_spans, model_spans))["span"]


def redact(
    docs: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace detected secrets in ``text`` with ``placeholder``, and update ``n_chars`` if present.

    All rows are preserved, including duplicates. Rows without secrets are returned unchanged.
    """
    scanned_df = docs.select(
        struct("*").alias("doc"), find_secret_spans(model).alias("spans")
    )
    redacted_text = replace_spans(col("doc.text"), col("spans"), placeholder)
    redacted_df = scanned_df.select("doc", "spans", redacted_text.alias("text"))
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("text")).otherwise(col("doc.n_chars"))
        doc = doc.withField("n_chars", n_chars)
    return redacted_df.select(doc.alias("doc")).select("doc.*")
