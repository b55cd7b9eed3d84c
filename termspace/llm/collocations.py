"""Collocations: frequent phrases whose parts rarely occur separately, at any split point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from termspace.llm.frequent_phrases import FrequentPhrases
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import top_k_rows_per_group
from termspace.runtime.skew import salted_join, get_shuffle_partitions

# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000

_FAN_IN = 16


def _as_exact_count(col_name: str) -> Column:
    """Cast a count column to decimal so that sums and products of counts are exact."""
    return col(col_name).cast("decimal(20)")


def _split_phrases(counts: DataFrame) -> DataFrame:
    """Explode each multi-word phrase into one row per split point ``k`` and ``part``.

    ``a`` is the phrase count, and ``is_first`` marks the part made up of the first ``k`` words.
    """
    k = col("k")
    n_words = size(split("phrase", " "))
    phrases = counts.withColumnRenamed("n", "a").filter(col("phrase").contains(" "))
    splits = phrases.withColumn("k", explode(sequence(lit(1), n_words - 1)))
    sides = splits.withColumn("is_first", explode(lit([True, False])))
    signed_word_count = when(col("is_first"), k).otherwise(k - n_words)
    part = call_function("substring_index", col("phrase"), lit(" "), signed_word_count)
    return sides.withColumns(
        {"part": part, "lacks_one_word": F.abs(signed_word_count) == n_words - 1}
    )


def _top_n_per_language(
    df: DataFrame, order_by: list[Column | str], top: int
) -> DataFrame:
    """Return the first ``top`` rows per ``lang``, with their rank as ``place``.

    Rows are ranked within hash buckets that are merged in a tree reduction, which keeps every task small.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("heat", pmod(xxhash64("phrase"), lit(n_buckets)))
    while n_buckets > 1:
        top_per_bucket = top_k_rows_per_group(df, ["lang", "heat"], order_by, top)
        df = top_per_bucket.withColumn("heat", floor(col("heat") / _FAN_IN))
        n_buckets = -(-n_buckets // _FAN_IN)
    return top_k_rows_per_group(df, ["lang"], order_by, top)


def find_collocations(
    phrases: FrequentPhrases, top: int = 2000, absorbed_percent: int = 80
) -> DataFrame:
    """Return the ``top`` phrases of two or more words per ``lang``, as ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times among the language's ``n`` words. For each split point, the left part occurs ``l`` times
    and the right part ``r`` times, and the score is the Dice coefficient ``2a / (l + r)`` in millionths, rounded down.
    The lowest-scoring split is used, with ties going to the earliest. A phrase is excluded if a longer frequent phrase
    that contains it accounts for at least ``absorbed_percent`` of its occurrences. Ranks start at 1 and are ordered by
    score descending, then ``a`` descending, then the bytes of the phrase. All arithmetic is exact, and languages with
    no qualifying phrases produce no rows.
    """
    splits = _split_phrases(phrases.counts)
    is_first = col("is_first")
    part_counts = salted_join(
        splits,
        phrases.counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
        ["phrase"],
    )
    by_split = part_counts.repartition("lang", "phrase").groupBy(
        "lang", "phrase", "a", "k"
    )
    split_counts = by_split.agg(
        F.max(when(is_first, col("n"))).alias("l"),
        F.max(when(~is_first, col("n"))).alias("r"),
    )
    score = call_function(
        "div",
        2 * MAX_SCORE * _as_exact_count("a"),
        _as_exact_count("l") + _as_exact_count("r"),
    ).alias("score")
    min_scores = split_counts.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )

    # Any phrase that subsumes another contains a one-word extension of it that is at least as frequent, so only
    # one-word extensions need to be checked.
    extensions = splits.filter("lacks_one_word").groupBy(
        "lang", col("part").alias("phrase")
    )
    extension_counts = extensions.agg(F.max("a").alias("longer")).hint("merge")
    not_subsumed = isnull("longer") | (
        100 * _as_exact_count("longer") < absorbed_percent * _as_exact_count("a")
    )
    candidates = (
        min_scores.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .select("lang", "phrase", "a", "cut.*")
    )
    ranked = Lookup(phrases.totals, "lang").join(
        _top_n_per_language(candidates, [desc("score"), desc("a"), "phrase"], top)
    )
    return ranked.select(
        "lang",
        col("place").cast("bigint").alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )
