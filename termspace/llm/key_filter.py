"""Semi-join reduction: identify rows that cannot match a join key before shuffling large rows."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from termspace.runtime.limits import get_broadcast_limit
from termspace.runtime.workspace import materialize

# Each page is one Spark bitmap of 2^15 bits.
_POSITION_BITS = 15
_PAGE_BYTES = 1 << _POSITION_BITS - 3
_BYTES_PER_KEY = 2
_MAX_PROBES = 4


class KeyBloomFilter:
    """A Bloom filter over the ``key`` column of a table with up to ``n_keys`` distinct keys, built from SQL functions.

    Its size is capped at the broadcast limit, with a minimum of one page. There are no false negatives, and the false
    positive rate is 1 in 400 as long as two bytes per key fit. More keys only raise that rate, so a downstream join is
    always exact and at worst as expensive as it would be without the filter.
    """

    def __init__(self, df: DataFrame, key: str, n_keys: int):
        max_pages = get_broadcast_limit(df.sparkSession) // _PAGE_BYTES
        self._key = key
        self._n_pages = max(
            1, min(max_pages, math.ceil(n_keys * _BYTES_PER_KEY / _PAGE_BYTES))
        )
        optimal_probes = round(
            math.log(2) * 8 * _PAGE_BYTES * self._n_pages / max(n_keys, 1)
        )
        self._n_probes = max(1, min(_MAX_PROBES, optimal_probes))
        hashed = (
            df.select(xxhash64(key).alias("_hash"))
            .distinct()
            .withColumn("_page", self._page())
        )
        bits = hashed.repartition("_page").select(
            "_page", explode(array(*self._positions())).alias("position")
        )
        self._pages = materialize(
            bits.groupBy("_page").agg(bitmap_construct_agg("position").alias("_bits"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is not, without a shuffle."""
        marked = self.mark(df, "_passes")
        return marked.filter("_passes").drop("_passes"), marked.filter(
            ~col("_passes")
        ).drop("_passes")

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key may be in the filter, without a shuffle."""

        def is_bit_set(position: Column) -> Column:
            byte = conv(
                F.hex(substring("_bits", shiftright(position, 3) + 1, 1)), 16, 10
            ).cast("int")
            return getbit(byte, position % 8) == 1

        hashed = df.withColumn("_hash", xxhash64(self._key))
        with_pages = hashed.join(
            broadcast(self._pages), self._page() == col("_page"), "left"
        )
        might_contain = coalesce(
            reduce(and_, map(is_bit_set, self._positions())), lit(False)
        )
        return with_pages.select(*df.columns, might_contain.alias(output_col))

    def _page(self) -> Column:
        return pmod(xxhash64("_hash"), lit(self._n_pages))

    def _positions(self) -> list[Column]:
        shifted = (
            shiftright("_hash", probe * _POSITION_BITS)
            for probe in range(self._n_probes)
        )
        return [bits.bitwiseAND((1 << _POSITION_BITS) - 1) for bits in shifted]
