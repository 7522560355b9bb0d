"""Quality filters as column expressions: heuristic text statistics and a likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the whole corpus (as in Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). The mean log ratio over a text's n-grams is near zero for typical
text, and strongly negative when its n-grams are missing from trusted documents. Filtering uses a
fixed threshold rather than random resampling.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchledger.llm.columns import (
    select_id_and_text,
    let,
    zip_with_offset,
    sanitize_text,
)
from pitchledger.llm.samples import sample_ids_by_hash
from pitchledger.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Runs of ASCII punctuation are separate tokens and case is preserved, since both help distinguish
# low-quality text from prose.
TOKEN = r"[^\x00-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BUCKET_BITS = 16
MAX_TRUSTED_DOCUMENTS = 1_000_000
# Additive smoothing for each bucket's observed trusted count and its corpus-based expected count.
SMOOTHING = 5.0
MIN_LOG_RATIO = -0.25


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes duplicates adjacent."""

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return when(left.window == right.window, array(left.start, right.start))

    def count_covered_words(starts: Column) -> Column:
        increments = zip_with_offset(
            starts, lambda start, next_start: least(next_start - start, lit(WINDOW))
        )
        return aggregate(increments, lit(WINDOW), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda w, start: struct(w.alias("window"), start.alias("start"))
    )
    pairs = let(
        sort_array(indexed_windows),
        lambda ordered: zip_with_offset(ordered, get_duplicate_starts),
    )
    return let(
        sort_array(flatten(F.filter(pairs, lambda pair: pair.isNotNull()))),
        count_covered_words,
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash per window by combining the hashes of two sub-windows that cover it."""

    def extend_windows(hashes: Column, offset: int, shift: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return left.bitwiseXOR(shiftrightunsigned(right, shift))

        return let(
            hashes,
            lambda sub_hashes: zip_with_offset(sub_hashes, combine_hashes, offset),
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < WINDOW:
        offset = min(width, WINDOW - width)
        hashes, width = extend_windows(hashes, offset, width), width + offset
    return hashes


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(windows: Column) -> Column:
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            _count_words_in_duplicate_windows(windows)
        )

    return let(_window_hashes(words), count_covered_words)


def text_statistics(text: Column) -> Column:
    """Return a struct of word, word character, symbol, duplicate line and repeated word counts."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD), 0), compute_statistics)


def ngram_hashes(text: Column) -> Column:
    """Hash every unigram and bigram in the text. The low bits of each hash select its bucket."""

    def hash_bigram(left: Column, right: Column) -> Column:
        return shiftrightunsigned(left, 11).bitwiseXOR(right)

    unigrams = transform(
        regexp_extract_all(text, lit(TOKEN), 0), lambda token: F.hash(token)
    )
    return let(
        unigrams, lambda hashes: concat(hashes, zip_with_offset(hashes, hash_bigram))
    )


def log_ratios(
    corpus: DataFrame,
    trusted_ids: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    max_trusted_docs: int = MAX_TRUSTED_DOCUMENTS,
) -> list[float]:
    """Return log(P(bucket | trusted) / P(bucket | corpus)) for each hash bucket.

    ``trusted_ids`` holds the ``doc_id`` of each trusted document. Up to ``max_trusted_docs`` ids
    are sampled and broadcast, so both distributions are counted in one pass over the corpus without
    shuffling any text. All log ratios are 0 if there is no trusted text.
    """
    ids_df = materialize(trusted_ids.select(col("doc_id").cast("long")).distinct())
    flagged_df = select_id_and_text(corpus).join(
        broadcast(sample_ids_by_hash(ids_df, max_trusted_docs)), "doc_id", "left"
    )
    ngrams_df = flagged_df.select(
        "lot", explode(ngram_hashes(col("text"))).alias("gram")
    )
    buckets = ngrams_df.groupBy(col("gram").bitwiseAND(2**bucket_bits - 1))
    counts = buckets.agg(
        F.count("lot").alias("target"), F.count("*").alias("raw")
    ).collect()
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    ratios = [0.0] * 2**bucket_bits
    for bucket, trusted_count, corpus_count in counts:
        ratios[bucket] = math.log(
            (trusted_count + SMOOTHING) / (corpus_count * scale + SMOOTHING)
        )
    return ratios


def mean_log_ratio(text: Column, ratios: list[float]) -> Column:
    """Return the mean of ``ratios`` over the text's n-grams, or 0 if it has none."""
    # A string literal is a single plan node, which Catalyst constant-folds into an array.
    lookup_table = split(lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast(
        "array<double>"
    )

    def add_ratio(acc: Column, ngram: Column) -> Column:
        return acc + get(lookup_table, ngram.bitwiseAND(len(ratios) - 1))

    def compute_mean(ngrams: Column) -> Column:
        return aggregate(ngrams, lit(0.0), add_ratio) / greatest(size(ngrams), lit(1))

    return let(ngram_hashes(text), compute_mean)


def apply_rules(
    docs: DataFrame, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add the ``text_statistics``, ``base_failed``, ``log_ratio`` and ``kept``, without a shuffle.

    A text fails the base rules if it has fewer than 10 words (including null or empty text) or if
    more than 20% of its words are in duplicate windows. ``kept`` is true if it passes the base
    rules and its ``log_ratio`` is at least ``min_log_ratio``.
    """
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    # Temporarily store the struct under an output column name to avoid a column name collision.
    stats_df = docs.withColumn("kept", text_statistics(sanitize_text()))
    word_count = col("n_words")
    repeated_count = col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_count > MAX_REPEATED_PERCENT * word_count
    )
    return (
        stats_df.withColumns({name: col("kept")[name] for name in stat_cols})
        .withColumns(
            {
                "base_failed": base_failed,
                "log_ratio": mean_log_ratio(sanitize_text(), ratios),
            }
        )
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )
