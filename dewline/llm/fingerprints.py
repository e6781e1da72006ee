"""Document fingerprinting with consistent weighted sampling, in pure Spark SQL.

The probability that two fingerprints match on a sample equals the generalised Jaccard similarity
of their weighted terms: the sum of minimum weights over the sum of maximum weights (Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). Each (term, sample) pair is hashed
to four uniform variates, which give

    r = -ln(u1 u2) and c = -ln(u3 u4), which are Gamma(2, 1), and beta = -ln(u1) / r, uniform
    t = floor(ln(weight) / r + beta)
    a = c / exp(r (t - beta + 1))

The sample is the term and level ``t`` that minimise ``a``. Since ``a`` is a random function of only
those two, it also identifies them, so a fingerprint needs one ``min`` per sample. The minima are
aggregated map-side, so only one number per sample is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    collect_list,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dewline.functions.json_values import bind_once
from dewline.llm.tables import sanitize_text

NUM_SAMPLES = 64
HEX_DIGITS_PER_SAMPLE = 4
# A document's minimum ``a`` is exponentially distributed, with its total weight as the rate. Values
# above this multiple of the mean are rarer than a four-digit hash collision, so they are pruned.
REACH = 12
# (bit offset, bit width) of each uniform variate within a 64-bit hash.
UNIFORM_BITS = {"u1": (0, 20), "u2": (20, 20), "u3": (40, 12), "u4": (52, 12)}


def _compute_word_weights(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute term frequencies of each text's lowercased words. A blank text counts as one word."""
    words = regexp_extract_all(lower(sanitize_text()), lit(r"\S+|\A(?=\s*\z)"), 0)
    terms = sort_array(transform(words, lambda word: xxhash64(word)))
    run_starts = """
        filter(sequence(0, size(terms)), at -> at = 0 OR NOT get(terms, at) <=> terms[at - 1])
    """
    return (
        texts.select(*key_cols, terms.alias("terms"))
        .withColumn("starts", expr(run_starts))
        .selectExpr(
            "*", "posexplode(slice(starts, 1, size(starts) - 1)) AS (run, start)"
        )
        .selectExpr(
            *key_cols,
            "terms[start] AS term",
            "starts[run + 1] - start AS weight",
            "size(terms) AS total",
        )
    )


def compute_weighted_fingerprints(
    weights: DataFrame, key_cols: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``key_cols`` and one ``fingerprint`` per key, with four hex digits per sample.

    Each row of ``weights`` holds a ``term``, its possibly fractional ``weight`` and the ``total``
    weight for its key. Duplicate terms count once, and only positive weights are used. No shuffle
    is needed if the input is already partitioned by one of the key columns.
    """
    uniforms = (
        f"((shiftright(bits, {shift}) & {2**width - 1}) + 0.5D) * {2.0**-width!r}D AS {name}"
        for name, (shift, width) in UNIFORM_BITS.items()
    )
    # Substituting beta gives a = c u2 exp(-r t). Since c >= 1 - u3 u4, this bound needs no logarithm.
    lower_bound = "(1 - u3 * u4) * u2 * if(weight * u2 < 1, 1D, u1 / weight)"
    level = "floor(ln(u1 / weight) / ln(u1 * u2))"
    discount = f"if(weight >= 1 AND weight * u2 < 1, 1D, exp(ln(u1 * u2) * {level}))"
    # Keep this non-nullable, or Spark pushes down a null check that tokenises every text twice.
    cutoff = f"coalesce(try_divide({REACH}D, total), 0D)"
    sample_minima = (
        weights.filter("weight > 0")
        .selectExpr(*key_cols, "xxhash64(term)", "double(weight)", cutoff)
        .toDF(*key_cols, "seed", "weight", "reach")
        .withColumn("sample", explode(sequence(lit(1), lit(samples))))
        .withColumn("bits", expr("xxhash64(seed ^ sample)"))
        .selectExpr("*", *uniforms)
        .filter(f"{lower_bound} < reach")
        .groupBy(*key_cols, "sample")
        .agg(expr(f"min(-ln(u3 * u4) * u2 * {discount}) AS a"))
    )
    min_by_sample = map_from_entries(collect_list(struct("sample", "a")))

    def encode_hex(minima: Column) -> Column:
        hex_codes = transform(
            sequence(lit(1), lit(samples)),
            lambda sample: F.right(
                F.hex(xxhash64(minima[sample])), lit(HEX_DIGITS_PER_SAMPLE)
            ),
        )
        return lower(array_join(hex_codes, ""))

    return sample_minima.groupBy(*key_cols).agg(
        bind_once(min_by_sample, encode_hex).alias("fingerprint")
    )


def compute_text_fingerprints(
    docs: DataFrame, key_cols: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return ``key_cols`` and a ``fingerprint`` of the word counts of each full ``text``.

    Identical texts get the same fingerprint, as do null, empty and blank texts. Rows with the same
    key, including null, are merged into one, using each word's maximum count across their texts.
    Other columns are ignored.
    """
    key_aliases = [f"key{i}" for i in range(len(key_cols))]
    weights = _compute_word_weights(
        docs.select(*key_cols, "text").toDF(*key_aliases, "text"), key_aliases
    )
    return compute_weighted_fingerprints(weights, key_aliases, samples).toDF(
        *key_cols, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    starts = sequence(lit(1), length(left), lit(HEX_DIGITS_PER_SAMPLE))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, HEX_DIGITS_PER_SAMPLE)
        == substring(right, pos, HEX_DIGITS_PER_SAMPLE),
    )
    return when(isnotnull(right), array_size(matches) / array_size(starts))
