"""Weighted MinHash document signatures via consistent weighted sampling, using only built-in Spark functions.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A text is a bag of lowercase words
weighted by term frequency. For each sample, two Gamma(2, 1) values and one uniform value are derived from each word's
hash. Together with its weight, they determine a level and a rank, and the sample is the minimum-rank word with its
level. The probability that two texts agree on a sample equals their generalised Jaccard similarity: the sum of the
per-word minimum weights divided by the sum of the maximum weights.

Words are counted within each row and ranked by a partial aggregate, so only complete signatures are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    floor,
    get,
    inline_outer,
    lit,
    ln,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lastleg.llm.documents import WORD_PATTERN, text_or_empty
from lastleg.llm.steps import let

# The rank, a fixed-point logarithm, is packed above the 32-bit sample so that a single `min` selects the sample.
_SAMPLE_BITS = 32
_RANK_SCALE = 2.0**24

# Pruning threshold. The minimum rank of a W-word text is exponential with mean 1 / W, so exceeding this multiple of the
# mean is rarer than a random sample collision. Logarithms are skipped for words whose rank must exceed it.
_HOPELESS = 23.0


def compute_signatures(
    documents: DataFrame,
    samples: int = 32,
    seed: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the pass-through columns in `carry` and each text's `signature`, an array of length `samples`.

    Identical texts have identical signatures. Null texts and texts without words get all zeros. Pass-through values
    may be null, and rows are deduplicated on those values and the text. `signature_similarity` has a standard error of
    at most 0.5 / sqrt(samples). Other columns are ignored regardless of name, and empty input gives empty output. A
    very long text needs about twenty times its size in heap memory.
    """
    keys = [f"carried_{number}" for number in range(len(carry))]
    rows = (
        documents.select(*carry, text_or_empty())
        .toDF(*keys, "text")
        .withColumn("digest", xxhash64("text"))
    )
    terms = rows.select(*keys, "digest", inline_outer(_weighted_terms(col("text"))))
    min_exprs = [
        F.min(_ranked_sample(seed, number)).alias(f"best_{number}")
        for number in range(samples)
    ]
    sample_cols = [
        coalesce(_low_bits(col(f"best_{number}"), _SAMPLE_BITS), lit(0))
        for number in range(samples)
    ]
    return (
        terms.groupBy(*keys, "digest")
        .agg(*min_exprs)
        .select(*keys, array(*sample_cols))
        .toDF(*carry, "signature")
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two signatures agree."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per sample."""
    return lower(
        array_join(transform(signature, lambda sample: lpad(F.hex(sample), 8, "0")), "")
    )


def _weighted_terms(text: Column) -> Column:
    """Return each distinct word's hash (`term`), log count (`log_weight`) and relative frequency (`share`)."""

    def count_runs(terms: Column) -> Column:
        def mark_run_end(term: Column, pos: Column) -> Column:
            return when(~term.eqNullSafe(get(terms, pos + 1)), pos)

        def compute_weights(run_ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                count = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                frequency = count / size(terms)
                return struct(
                    terms[end].alias("term"),
                    ln(count).alias("log_weight"),
                    frequency.alias("share"),
                )

            return transform(run_ends, build_entry)

        return let(array_compact(transform(terms, mark_run_end)), compute_weights)

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return let(sort_array(transform(words, lambda word: xxhash64(word))), count_runs)


def _ranked_sample(seed: int, number: int) -> Column:
    first_hash, second_hash = (
        xxhash64(xxhash64(lit(f"{seed} {number} {draw}")), "term") for draw in range(2)
    )
    # The negative log of the product of two uniform values is Gamma(2, 1) distributed.
    step_draw = _hash_to_uniform(first_hash, 0, 22) * _hash_to_uniform(
        first_hash, 22, 22
    )
    scale_draw = _hash_to_uniform(second_hash, 0, 32) * _hash_to_uniform(
        second_hash, 32, 32
    )
    step = -ln(step_draw)
    scale = -ln(scale_draw)
    phase = _hash_to_uniform(first_hash, 44, 20)
    level = floor(col("log_weight") / step + phase)
    rank = floor((ln(scale) - step * (level - phase + 1)) * _RANK_SCALE)
    packed = shiftleft(rank, _SAMPLE_BITS).bitwiseOR(
        _low_bits(col("term").bitwiseXOR(level), _SAMPLE_BITS)
    )
    # Lower bound on rank * weight, since -ln(x) >= 2 (1 - x) / (1 + x).
    lower_bound = step_draw * 2.0 * (1.0 - scale_draw) / (1.0 + scale_draw)
    return when(lower_bound < _HOPELESS * col("share"), packed)


def _hash_to_uniform(hash_value: Column, skip: int, num_bits: int) -> Column:
    """Map `num_bits` bits of a hash, starting at bit `skip`, to a uniform value in the open interval (0, 1)."""
    return (
        _low_bits(shiftrightunsigned(hash_value, skip), num_bits) + 0.5
    ) * 2.0**-num_bits


def _low_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND(2**num_bits - 1)
