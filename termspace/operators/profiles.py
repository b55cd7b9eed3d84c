"""Profile a dump under each combination of analysis settings, to help choose one before building a matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count_if,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    posexplode_outer,
    substr,
    when,
)

from termspace.functions.markup import extract_row_text
from termspace.functions.text import stemmed_tokens
from termspace.operators.counting import explode_tokens
from termspace.operators.records import clean_text, filter_records
from termspace.runtime.lookup import Lookup

SETTING_COLUMNS = ("greedy", "spaced")


def _tokenize_by_setting(lines: DataFrame) -> DataFrame:
    """Return the stems of each record's text as ``own``, and the extra stems from greedy extraction as ``further``.

    The two parts can be tokenized separately because no word or entity spans the quote between them. ``spaced`` is
    null for records without entities.
    """

    def tokenize(text: Column) -> Column:
        return stemmed_tokens(
            when(col("spaced"), clean_text(text, " ")).otherwise(clean_text(text))
        )

    line = col("line")
    text = col("text")
    greedy_text = col("whole")
    raw_texts = filter_records(lines).select(
        extract_row_text(line).alias("text"),
        extract_row_text(line, greedy=True).alias("whole"),
    )
    variants = raw_texts.withColumn(
        "spaced", explode_outer(when(greedy_text.contains("&"), lit([False, True])))
    )
    greedy_suffix = substr(greedy_text, length(text) + 1)
    return variants.select(
        "spaced", tokenize(text).alias("own"), tokenize(greedy_suffix).alias("further")
    )


def compute_term_statistics_by_setting(
    lines: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute the ``term_statistics`` of ``analyse_dump`` for all four settings, as ``greedy, spaced, term, n, df``.

    The input is scanned once. Each text is stemmed and counted once for both values of ``greedy`` and, if it has no
    entities, for both values of ``spaced``; only the aggregated counts are replicated. Stop words are removed after
    aggregation. Duplicate lines count as separate documents, and an empty dump returns no rows.
    """
    base, extra = col("own"), col("further")
    tokens_by_metric = {
        "n": base,
        "df": array_distinct(base),
        "more_n": extra,
        "more_df": array_except(extra, base),
    }
    tagged_tokens = posexplode_outer(array(*tokens_by_metric.values())).alias(
        "kind", "tokens"
    )
    terms = explode_tokens(
        _tokenize_by_setting(lines).select("spaced", tagged_tokens), "spaced", "kind"
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(name)
        for kind, name in enumerate(tokens_by_metric)
    )
    counts = Lookup(stop_words.select("term"), "term").match(
        terms.groupBy("spaced", "term").agg(*count_exprs), "left_anti"
    )

    spaced_values = when(isnull("spaced"), lit([False, True])).otherwise(
        array("spaced")
    )
    expanded = counts.withColumn("spaced", explode(spaced_values)).withColumn(
        "greedy", explode(lit([False, True]))
    )
    is_greedy = col("greedy").cast("int")
    sum_exprs = (
        F.sum(col(name) + is_greedy * col(f"more_{name}")).alias(name)
        for name in ("n", "df")
    )
    return (
        expanded.groupBy(*SETTING_COLUMNS, "term").agg(*sum_exprs).filter(col("n") > 0)
    )
