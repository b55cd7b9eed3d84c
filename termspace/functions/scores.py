"""Term weights, plus sort keys and pseudorandom values that must be independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    log,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

SCORE_SCALE = 1e9


def idf(doc_freq: Column, n_docs: int) -> Column:
    """Compute ``ln(N / doc_freq)``, which is zero for a term in every document and null for an unseen term."""
    return log(try_divide(lit(n_docs), doc_freq))


def idf_smoothed(doc_freq: Column, n_docs: int) -> Column:
    """Compute ``ln(N / (doc_freq + 1))``, which is defined for unseen terms and negative for terms in all documents."""
    return idf(doc_freq + 1, n_docs)


def score_sort_key(score: Column) -> Column:
    """Return a sort key with nine decimal places of precision, so that floating-point noise does not break ties."""
    return rint(score * SCORE_SCALE)


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) that, unlike ``rand``, depends only on the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
