"""Weighted MinHash using improved consistent weighted sampling (Ioffe, ICDM 2010) and only built-in Spark functions.

A text's terms are its lowercased words, weighted by term frequency. For each sample, every term draws r and c from
Gamma(2, 1) and b from Uniform(0, 1), seeded by the term, and gets the hash value c / exp(r (t - b + 1)) with
t = floor(ln(weight) / r + b). The minimum hash identifies the sampled term and its t. Two texts agree on it with a
probability equal to their weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.llm.frames import column, digest

DIGITS = 8
# The minimum hash is exponentially distributed with the word count as its rate, so it exceeds this multiple of its
# mean with probability 2e-9. Hashes guaranteed to exceed that cutoff are skipped, which avoids most logarithms.
HOPELESS_MEANS = 20
# Matches a run of identical words in a sorted, space-separated list.
RUN = r"(\S++)(?: \1(?!\S))*+"


def fingerprint_texts(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``keys`` columns and a ``fingerprint`` of its full text, as ``samples`` groups of hex digits.

    Texts with the same term frequencies have equal fingerprints. Texts without words, including nulls, share a
    fingerprint that matches no other. Keys may be null or duplicated; each row is fingerprinted independently. Only
    per-row samples are shuffled, never terms, and no shuffle is needed if the input is partitioned by a subset of
    ``keys``.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    keys = [name for name in keys if name.lower() != "fingerprint"]
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    text = F.coalesce(column(text_col), F.lit(""))
    words = F.sort_array(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0))
    terms = (
        documents.select(*map(column, keys), digest(text), words)
        .toDF(*key_aliases, "text", "words")
        .select(
            *key_aliases,
            "text",
            (HOPELESS_MEANS / F.greatest(F.size("words"), F.lit(1))).alias("hopeless"),
            F.regexp_extract_all(F.array_join("words", " "), F.lit(RUN), 0).alias(
                "runs"
            ),
        )
        .selectExpr(
            *key_aliases, "text", "hopeless", "posexplode_outer(runs) AS (place, run)"
        )
        .selectExpr("*", "substring_index(run, ' ', 1) AS word")
        .selectExpr("*", f"xxhash64({seed}, word) AS term")
        .selectExpr("*", "(octet_length(run) + 1) / (octet_length(word) + 1) AS weight")
    )
    min_hashes = [
        F.expr(f"min({_weighted_hash_sql(sample)}) AS bid_{sample}")
        for sample in range(samples)
    ]
    signatures = terms.groupBy(*key_aliases, "text").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS copies"), *min_hashes
    )
    hashes_sql = ", ".join(f"hash(bid_{sample})" for sample in range(samples))
    return (
        signatures.selectExpr(
            *key_aliases,
            f"format_string('{f'%0{DIGITS}x' * samples}', {hashes_sql}) AS fingerprint",
            "copies",
        )
        .selectExpr(*key_aliases, "fingerprint", "explode(sequence(1, copies)) AS copy")
        .drop("copy")
        .toDF(*keys, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of samples on which two fingerprints match."""
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(DIGITS))
    left, right = left.cast("binary"), right.cast("binary")
    matches = F.filter(
        starts,
        lambda start: F.substring(left, start, DIGITS)
        == F.substring(right, start, DIGITS),
    )
    return F.when(right.isNotNull(), F.array_size(matches) / F.array_size(starts))


def _weighted_hash_sql(sample: int) -> str:
    """Build SQL for the hash of ``term`` given its ``weight``, or null if it must exceed the ``hopeless`` cutoff."""
    first_hash = f"xxhash64(term ^ {2 * sample})"
    second_hash = f"xxhash64(term ^ {2 * sample + 1})"
    # The negative logarithm of a product of two uniforms is Gamma(2, 1).
    exp_neg_r = f"({_hash_to_uniform_sql(first_hash, 0, 32)} * {_hash_to_uniform_sql(first_hash, 32, 32)})"
    exp_neg_c = f"({_hash_to_uniform_sql(second_hash, 0, 22)} * {_hash_to_uniform_sql(second_hash, 22, 22)})"
    shift = _hash_to_uniform_sql(second_hash, 44, 20)
    level = f"IF(weight = 1, 0, floor({shift} - ln(weight) / ln({exp_neg_r})))"
    # Lower bound: the hash is at least c / (weight exp(r)), and c is at least 1 - exp(-c).
    is_candidate = f"(1 - {exp_neg_c}) * {exp_neg_r} < weight * hopeless"
    return f"IF({is_candidate}, -ln({exp_neg_c}) * exp(ln({exp_neg_r}) * ({level} - {shift} + 1)), NULL)"


def _hash_to_uniform_sql(hash_sql: str, bit_offset: int, num_bits: int) -> str:
    return f"(((shiftrightunsigned({hash_sql}, {bit_offset}) & {2**num_bits - 1}) + 0.5D) * {2.0**-num_bits}D)"
