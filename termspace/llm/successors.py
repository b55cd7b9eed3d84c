"""Join each row to its successor in a total order without a global window over the table."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from termspace.runtime.lookup import Lookup
from termspace.runtime.skew import get_shuffle_partitions

_RANGES_PER_TASK = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, ordering by descending ``doc_id`` (nulls last) then text, and wrapping around at the end.

    This pairs each document with another for comparison, such as its previous version or an unrelated baseline text.
    Ids are bucketed into ranges by quantile, and the first document of each range is replicated (flagged ``is_guest``)
    to the end of the preceding range. Rows are therefore shuffled once, and each task processes only a few ranges.
    Rows with the same id fall in the same range, so a heavily duplicated id causes skew.

    Each input row produces one output row, so empty input gives empty output, and a single row is its own successor.
    Null texts stay null. All other columns are unchanged.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_ranges = _RANGES_PER_TASK * n_partitions
    row = col("row")
    quantiles = docs.approxQuantile(
        "doc_id", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *quantiles}), math.inf],
        inputCol="position",
        outputCol="range",
    )
    position = coalesce(col("doc_id").cast("double"), lit(-math.inf))
    keyed_df = docs.select(
        "doc_id", position.alias("position"), struct("*").alias("row")
    )
    # Cast to int: a window would not reuse a partitioning on a double column and would shuffle the texts again.
    bucketed_df = bucketizer.transform(keyed_df).withColumn(
        "range", col("range").cast("int")
    )

    previous_range = coalesce(
        lag("range").over(Window.orderBy(desc("range"))),
        F.min("range").over(Window.partitionBy()),
    )
    range_lookup = Lookup(
        bucketed_df.groupBy("range")
        .agg(F.max("doc_id").alias("head"))
        .withColumn("host", previous_range),
        "range",
    )
    replica_flags = when(
        col("doc_id").eqNullSafe(col("head")), lit([False, True])
    ).otherwise(lit([False]))
    replicated_df = range_lookup.join(bucketed_df, reread=True).withColumn(
        "is_guest", explode(replica_flags)
    )
    target_range = (
        when(col("is_guest"), col("host")).otherwise(col("range")).alias("range")
    )
    shuffled_df = replicated_df.select(target_range, "is_guest", row).repartition(
        n_partitions, "range"
    )
    range_window = Window.partitionBy("range").orderBy(
        "is_guest", row["doc_id"].desc(), row["text"]
    )
    with_next_df = shuffled_df.withColumn(
        "row", row.withField("next_text", lead(row["text"]).over(range_window))
    )
    return with_next_df.filter(~col("is_guest")).select("row.*")
