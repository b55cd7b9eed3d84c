"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termspace.runtime.lookup import Lookup

BLOCK_FACTS = 4096

_SALT = "_salt"
_N_BLOCKS = "_n_blocks"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``facts.join(table, keys, how)`` without a broadcast or skewed tasks, for inner and left join types.

    Each key's fact rows are spread across all partitions by a hash of ``salt_cols``. A table row is replicated only
    for the salts that occur with its key, so rare keys add no overhead. ``facts`` is scanned twice.
    """
    salted_facts = facts.withColumn(
        _SALT,
        pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(facts.sparkSession))),
    )
    salted_table = (
        salted_facts.select(*keys, _SALT)
        .distinct()
        .join(table.hint("merge"), list(keys))
    )
    return salted_facts.join(salted_table.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


class BlockedFacts:
    """A fact table prepared for repeated salted joins against tables with large rows, such as vectors.

    Rows are counted per ``key`` once, and each hot key is split into blocks of about ``BLOCK_FACTS`` rows by a hash
    of ``salt_col``. A join then shuffles each table row once per block and avoids skewed tasks.
    """

    def __init__(self, facts: DataFrame, key: str, salt_col: str):
        block_counts = facts.groupBy(key).agg(
            ceil(count("*") / BLOCK_FACTS).alias(_N_BLOCKS)
        )
        self._crowded = Lookup(block_counts.filter(col(_N_BLOCKS) > 1), key)
        self._facts = facts
        self._key = key
        self._spread_by = salt_col

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``facts.join(table, key, how)``, for inner and left join types."""
        if not self._crowded.n_rows:
            return self._facts.join(table.hint("merge"), self._key, how)
        n_blocks = coalesce(_N_BLOCKS, lit(1))
        salt = pmod(xxhash64(self._spread_by), n_blocks)
        all_salts = sequence(lit(0), n_blocks - 1)
        salted_facts = (
            self._crowded.join(self._facts, "left", reread=True)
            .withColumn(_SALT, salt)
            .drop(_N_BLOCKS)
        )
        salted_table = (
            self._crowded.join(table, "left")
            .withColumn(_SALT, explode(all_salts))
            .drop(_N_BLOCKS)
        )
        return salted_facts.join(
            salted_table.hint("merge"), [self._key, _SALT], how
        ).drop(_SALT)
