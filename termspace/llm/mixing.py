"""Mixing sources to target weights, by a multivariate hypergeometric splitting tree. Only SQL functions are used.

Each source's documents are laid end to end in a random order, repeated as often as its target needs, and cut into
blocks of equal size. That fixes an exact quota of blocks per source. The shards are halved recursively, and at each
split the lower half draws its blocks from the node's quotas without replacement. A shard ends up with a disjoint range
of each source's permuted blocks, as a global shuffle of all blocks would give it, and shuffles their documents.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_entries,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from termspace.functions.arrays import let
from termspace.functions.scores import deterministic_uniform
from termspace.runtime.lookup import Lookup
from termspace.runtime.ordering import index_rows
from termspace.runtime.skew import BlockedFacts, get_shuffle_partitions
from termspace.runtime.workspace import materialize, materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A prime above any quota, so that multiplying by it permutes a source's block numbers.
_BLOCK_MULTIPLIER = 6364136223846793061
# Beyond this many standard deviations, a hypergeometric probability is below the precision of a double.
_TAIL_CUTOFF = 9
_LEVELS_PER_STAGE = 8
_SOURCES_PER_BAND = 1024
_COPIES_PER_TASK = 4096


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; null has none."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def _array_sum(counts: Column) -> Column:
    return aggregate(
        counts, lit(0).cast("bigint"), lambda so_far, count: so_far + count
    )


def sample_hypergeometric(
    good: Column, bad: Column, n_draws: Column, key: Column
) -> Column:
    """How many good balls ``n_draws`` without replacement take. The outcome depends only on the arguments.

    The possible outcomes are visited in order, each with its probability relative to the one before, and each
    replaces the choice so far in proportion to its part of the running total.
    """
    mean = zeroifnull(try_divide(n_draws.cast("double") * good, good + bad))
    reach = _TAIL_CUTOFF * (sqrt(least(mean, good - mean, n_draws - mean) + 1) + 1)
    lowest = greatest(lit(0), n_draws - bad, floor(mean - reach))
    highest = least(good, n_draws, ceil(mean + reach))

    def state(weight: Column, total: Column, choice: Column) -> Column:
        return struct(
            weight.alias("weight"), total.alias("total"), choice.alias("choice")
        )

    def visit(before: Column, k: Column) -> Column:
        ratio = (good - k + 1) / k * (n_draws - k + 1) / (bad - n_draws + k)
        weight = when(before.total == 0, 1.0).otherwise(before.weight * ratio)
        wins = (
            deterministic_uniform(xxhash64(key, k), 0) * (before.total + weight)
            < weight
        )
        return state(
            weight, before.total + weight, when(wins, k).otherwise(before.choice)
        )

    return aggregate(
        sequence(lowest, highest), state(lit(0.0), lit(0.0), lowest), visit
    ).choice


def sample_multivariate_hypergeometric(
    urn: Column, n_draws: Column, key: Column
) -> Column:
    """How many balls of each colour of the array ``urn`` are taken.

    The colours are halved again and again, and each time one draw divides what is taken between the halves.
    """

    def group(first: Column, counts: Column, n_taken: Column) -> Column:
        return struct(
            first.alias("first"), counts.alias("counts"), n_taken.alias("n_taken")
        )

    def halve(whole: Column) -> Column:
        size = F.size(whole.counts)
        half = shiftright(size, 1)
        lower = F.slice(whole.counts, 1, half)
        upper = F.slice(whole.counts, half + 1, size)
        own_key = xxhash64(key, whole.first, size)
        drawn = let(
            array(_array_sum(lower), _array_sum(upper)),
            lambda n: sample_hypergeometric(n[0], n[1], whole.n_taken, own_key),
        )

        def halves(taken: Column) -> Column:
            return array(
                group(whole.first, lower, taken),
                group(whole.first + half, upper, whole.n_taken - taken),
            )

        return when(size > 1, let(drawn, halves)).otherwise(array_repeat(whole, size))

    levels = sequence(lit(0), floor(log2(F.size(urn) + 1)))
    everything = array(group(lit(0), urn, n_draws))
    return aggregate(
        levels, everything, lambda groups, _: flatten(transform(groups, halve))
    ).n_taken


@dataclass(frozen=True)
class _SplittingTree:
    """Halves ranges of shards, from ``low`` up to ``high``, together with the blocks that they hold of each colour.

    The colours of a node are kept in bands of ``band_size``, a row each. Where there are several, the bands are first
    split as colours in their own right, and each then draws its part from its own colours. That is the same law as one
    draw from all colours, but no row holds more than one band.
    """

    n_blocks: int
    n_shards: int
    seed: int
    band_size: int

    def descend(self, holdings: DataFrame, n_colours: int, n_levels: int) -> DataFrame:
        """From rows of ``low, high, colour, first, count``, those ``n_levels`` down, with the ``origin`` of each."""
        low, high, ranges = map(col, ["low", "high", "ranges"])
        middle = shiftright(low + high + 1, 1)
        banded = holdings.withColumns(
            {"origin": low, "band": floor(col("colour") / self.band_size)}
        )
        spread = banded.repartition(
            get_shuffle_partitions(holdings.sparkSession), "origin", "band"
        )
        in_order = sort_array(collect_list(struct("colour", "first", "count")))
        nodes = spread.groupBy("origin", "band", "low", "high").agg(
            in_order.alias("ranges")
        )
        wanted = self._blocks_before(middle) - self._blocks_before(low)
        if n_colours > self.band_size:
            nodes = nodes.join(
                self._shares(banded, n_colours, n_levels).hint("merge"),
                ["origin", "band"],
            )
            wanted = _array_sum(
                F.filter("shares", lambda share: share.low.between(low, middle - 1))[
                    "count"
                ]
            )

        key = xxhash64(lit(self.seed), low, high, "band", lit(n_colours))
        drawn = sample_multivariate_hypergeometric(ranges["count"], wanted, key)
        children = inline(
            let(drawn, lambda taken: _split_node(low, middle, high, ranges, taken))
        )
        carried = [
            name for name in nodes.columns if name not in ("low", "high", "ranges")
        ]
        for _ in range(n_levels):
            nodes = nodes.select(*carried, children).filter(F.size(ranges) > 0)
        return nodes.select("origin", low, high, inline(ranges))

    def _shares(self, banded: DataFrame, n_colours: int, n_levels: int) -> DataFrame:
        """For each ``origin`` and ``band``, its ``shares``: the ``count`` of its blocks that each node below gets."""
        totals = banded.groupBy("low", "high", col("band").alias("colour")).agg(
            F.sum("count").alias("count")
        )
        bands = totals.withColumn("first", lit(0).cast("bigint"))
        below = self.descend(bands, math.ceil(n_colours / self.band_size), n_levels)
        shares = collect_list(struct("low", "count")).alias("shares")
        return materialize(
            below.groupBy("origin", col("colour").alias("band")).agg(shares)
        )

    def _blocks_before(self, shard: Column) -> Column:
        each, spare = divmod(self.n_blocks, self.n_shards)
        return shard.cast("bigint") * each + least(shard, lit(spare))


def _split_node(
    low: Column, middle: Column, high: Column, ranges: Column, taken: Column
) -> Column:
    """The two children of a node. The lower gets the first ``taken`` blocks of each range, the upper the rest."""

    def block_range(colour: Column, first: Column, count: Column) -> Column:
        return struct(
            colour.alias("colour"), first.alias("first"), count.alias("count")
        )

    def node(start: Column, stop: Column, parts: Column) -> Column:
        filled = F.filter(parts, lambda part: part["count"] > 0)
        return struct(start.alias("low"), stop.alias("high"), filled.alias("ranges"))

    lower = zip_with(
        ranges, taken, lambda part, n: block_range(part.colour, part.first, n)
    )
    upper = zip_with(
        ranges,
        taken,
        lambda part, n: block_range(part.colour, part.first + n, part["count"] - n),
    )
    return array(node(low, middle, lower), node(middle, high, upper))


def split_quotas(
    quotas: DataFrame,
    n_blocks: int,
    n_shards: int,
    seed: int,
    band_size: int = _SOURCES_PER_BAND,
) -> DataFrame:
    """Divide the ``quota`` of each ``source_no``, from 0, and ``n_blocks`` in all, among shards of equal size.

    The result has ``shard``, ``source_no``, and the ``first`` and ``count`` of that source's draws which it gets.
    A node of the tree lists only the sources that it has blocks of, so no level holds more entries than blocks.
    No row lists more than ``band_size`` sources, however many there are.
    """
    if band_size < 2:
        raise ValueError("band_size must be at least 2")
    tree = _SplittingTree(n_blocks, n_shards, seed, band_size)
    depth = (n_shards - 1).bit_length()
    n_sources = (quotas.agg(F.max("source_no")).first()[0] or 0) + 1
    root = {"low": lit(0), "high": lit(n_shards), "first": lit(0).cast("bigint")}
    holdings = (
        quotas.filter(col("quota") > 0)
        .select("source_no", "quota")
        .toDF("colour", "count")
        .withColumns(root)
    )
    for level in range(0, depth, _LEVELS_PER_STAGE):
        holdings = materialize(
            tree.descend(holdings, n_sources, min(_LEVELS_PER_STAGE, depth - level))
        )
    return holdings.select("low", "colour", "first", "count").toDF(
        "shard", "source_no", "first", "count"
    )


def _solve_size_per_weight(sources: DataFrame, share: float, max_repeats: int) -> float:
    """What each unit of ``weight`` gets once the sources that would exceed their caps are held there.

    Each pass shares the excess again, and collects at most two totals per distinct weight. It at least halves either
    the excess or the weight that is still below its cap, so few passes are needed.
    """
    size, level = col("source_size"), 0.0
    while True:
        is_capped = (size * float(max_repeats) < col("weight") * level).alias(
            "is_capped"
        )
        groups = (
            sources.groupBy(is_capped, "weight")
            .agg(F.count("*").alias("n"), F.sum(size).alias("size"))
            .collect()
        )
        held = max_repeats * sum(group.size for group in groups if group.is_capped)
        left_over = share * sum(group.size for group in groups) - held
        open_weight = math.fsum(
            group.weight * group.n for group in groups if not group.is_capped
        )
        if not open_weight or left_over / open_weight <= level:
            return level
        level = left_over / open_weight


def compute_source_targets(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_repeats: int,
) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row per ``source`` with its ``source_size``.

    The sources share ``share`` times their total size by weight. A target stops at ``max_repeats`` times its source's
    size, and the excess is shared again until none is above. The sources are never gathered in one task.
    """
    source = col("source")
    size = col("source_size")
    weight = col("weight")
    numbered = index_rows(sizes, [source.asc_nulls_last()], "source_no").rows
    if isinstance(weights, Mapping):
        listed = json.dumps(
            [{"name": name, "weight": float(value)} for name, value in weights.items()]
        )
        entries = inline(
            from_json(lit(listed), "array<struct<name string, weight double>>")
        )
        named = sizes.sparkSession.range(1).select(entries).hint("merge")
        weighed = materialize(
            numbered.join(named, source.eqNullSafe(col("name")), "left").fillna(
                {"weight": 0.0}
            )
        )
    else:
        cycle = lit([float(value) for value in weights])
        weighed = numbered.withColumn(
            "weight", get(cycle, (col("source_no") % len(weights)).cast("int"))
        )
    target = least(
        size * float(max_repeats),
        weight * _solve_size_per_weight(weighed, share, max_repeats),
    )
    return weighed.select("source", "source_size", "source_no", target.alias("target"))


def _to_json_safe(value: Column, kind: DataType) -> Column:
    """A stand-in whose JSON tells values apart. Their own drops microseconds, and bytes that are not UTF-8."""
    if isinstance(kind, StringType | BinaryType):
        return sha2(value.cast("binary"), 256)
    if isinstance(kind, TimestampType):
        return unix_micros(value)
    if isinstance(kind, TimestampNTZType):
        return value.cast("string")
    if isinstance(kind, ArrayType):
        return transform(value, lambda item: _to_json_safe(item, kind.elementType))
    if isinstance(kind, MapType):
        entry = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _to_json_safe(map_entries(value), ArrayType(entry))
    if isinstance(kind, StructType):
        fields = (
            _to_json_safe(value[field.name], field.dataType).alias(str(at))
            for at, field in enumerate(kind)
        )
        return when(value.isNotNull(), struct(*fields))
    return value


def _with_row_identity(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Each whole ``row``, and an ``identity`` that only equal rows share."""
    rows = docs.select(struct("*").alias("row"), *columns)
    written = to_json(_to_json_safe(col("row"), docs.schema))
    # A key that may be null would be computed a second time, for the filter that a join puts before it.
    return rows.withColumn("identity", coalesce(unhex(sha2(written, 256)), lit(b"")))


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Each row ``count`` times, numbered in ``copy``. The copies of a much repeated row are made by many tasks."""
    copy, count = col("copy"), col("count")
    firsts = rows.withColumn(
        "copy", explode(sequence(lit(0), count - 1, lit(_COPIES_PER_TASK)))
    )
    following = sequence(copy, least(copy + _COPIES_PER_TASK, count) - 1)
    return firsts.repartition("identity", "copy").withColumn("copy", explode(following))


class CorpusMix:
    """A mix of the rows of ``docs`` in which each ``source`` has its target, as ``source_targets`` defines it.

    ``weights`` maps sources to weights, leaving out those it does not name; or it is a list that is dealt to the
    sources again and again, in code point order with null last. There may be any number of sources.
    ``size`` measures a row, by default as the words of its ``text``.

    Rows are taken whole, so a source misses its target by at most half a row, and none is taken over ``max_repeats``
    times. A row of size zero or null is never taken. Repeated rows count separately. The mix depends on the rows and
    the seed, not on their order or partitioning. Shards have about ``shard_size``, in blocks of ``block_size``.
    An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        share: float = 1.0,
        max_repeats: int = 2,
        size: Column | None = None,
        block_size: int = 2048,
        shard_size: int = 1 << 18,
        seed: int = 0,
    ):
        size = (
            word_count(col("text")) if size is None else zeroifnull(size).cast("bigint")
        )
        self._docs = docs
        self._block_size = block_size
        self._seed = seed
        sized = _with_row_identity(docs, "doc_id", "source", size.alias("size")).drop(
            "row"
        )
        distinct = sized.groupBy(*sized.columns).count()
        self._distinct = materialize(
            distinct.withColumn("extent", col("size") * col("count"))
        )
        sizes = self._distinct.groupBy("source").agg(
            F.sum("extent").alias("source_size")
        )
        targets = compute_source_targets(sizes, weights, share, max_repeats)
        quotas = targets.withColumn("quota", ceil(col("target") / block_size))
        self.sources, measured = materialize_and_measure(
            quotas, n_blocks=F.sum("quota")
        )
        self.n_blocks: int = measured["n_blocks"] or 0
        self.n_shards = max(1, math.ceil(self.n_blocks * block_size / shard_size))

    def documents(self, with_places: bool = True) -> DataFrame:
        """The mix itself: each row as often as it is taken, shard by shard in shuffled order.

        ``with_places`` adds its ``shard``, and its ``slot`` from 0 within that. All other columns are unchanged.
        """
        placed = (
            self._drawn_rows()
            .repartition("shard")
            .sortWithinPartitions("shard", "slot")
        )
        complete = (
            col("row").withField("shard", col("shard")).withField("slot", col("slot"))
        )
        return (placed.withColumn("row", complete) if with_places else placed).select(
            "row.*"
        )

    def usage(self) -> DataFrame:
        """For each row: ``doc_id``, ``size``, ``source_size``, ``target``, the size ``taken``, and its ``shards``."""
        uses = self._draws.groupBy("identity", "copy").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        taken = col("size") * F.size(shards)
        used = self._lined_up.join(uses.hint("merge"), ["identity", "copy"], "left")
        return used.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            shards.alias("shards"),
        )

    def _drawn_rows(self) -> DataFrame:
        """The whole ``row``, ``shard`` and ``slot`` of each draw.

        While the draws fit a broadcast, rows learn their shards where they lie, and so move only once. Beyond that,
        and if they are repeated, they first meet their draws in a shuffle, in which one stands for all its repeats.
        """

        def by_shuffle(draws: DataFrame, rows: DataFrame) -> DataFrame:
            return (
                BlockedFacts(draws, "identity", "copy")
                .join(rows.dropDuplicates(["identity"]))
                .select(columns)
            )

        columns = ["row", "shard", "slot"]
        whole = _with_row_identity(self._docs)
        is_repeated = col("count") > 1
        of_sole_rows = Lookup(
            self._draws.filter(~is_repeated).select("identity", "shard", "slot"),
            "identity",
        )
        if not of_sole_rows.is_small:
            return by_shuffle(self._draws, whole)
        in_place = of_sole_rows.join(whole).select(columns)
        others = self._draws.filter(is_repeated)
        if others.isEmpty():
            return in_place
        return in_place.union(by_shuffle(others, of_sole_rows.join(whole, "left_anti")))

    @cached_property
    def _lined_up(self) -> DataFrame:
        """The rows with the columns of their source, and the ``offset`` at which they stand in its random order.

        The order is cut into stretches by its leading bits. Sizes add up within a stretch, and the stretches' totals
        add up within a source, so no task sees more of a source than one stretch. The repeats of a row stand together
        and are one item until the end, when each gets a number ``copy``.
        """
        bits = get_shuffle_partitions(self._docs.sparkSession).bit_length()
        rows = self._distinct.withColumn("place", xxhash64(lit(self._seed), "identity"))
        # Inside a struct, a null source equals itself in joins.
        rows = rows.withColumns(
            {"source": struct("source"), "stretch": shiftright("place", 64 - bits)}
        )
        totals = rows.groupBy("source", "stretch").agg(F.sum("extent").alias("total"))
        start = F.sum("total").over(
            Window.partitionBy("source").orderBy("stretch")
        ) - col("total")
        sources = self.sources.withColumn("source", struct("source"))
        stretches = totals.withColumn("start", start).join(
            sources.hint("merge"), "source"
        )
        so_far = F.sum("extent").over(
            Window.partitionBy("source", "stretch").orderBy("place", "identity")
        )
        joined = rows.join(stretches.hint("merge"), ["source", "stretch"])
        copies = _replicate_rows(
            joined.withColumn("start", col("start") + so_far - col("extent"))
        )
        return materialize(
            copies.withColumn("offset", col("start") + col("copy") * col("size"))
        )

    @cached_property
    def _draws(self) -> DataFrame:
        """A row's ``identity, count, copy``, with a ``shard`` and ``slot`` whenever its middle is within the target."""
        size = col("size")
        epoch = col("epoch")
        quota = col("quota")
        epochs = sequence(lit(0), floor(try_divide("target", "source_size")))
        middle = epoch * col("source_size") + col("offset") + size / 2
        repeated = self._lined_up.filter(size > 0).withColumn("epoch", explode(epochs))
        wanted = repeated.filter(middle < col("target")).withColumn(
            "block", floor(middle / self._block_size)
        )

        ranges = split_quotas(self.sources, self.n_blocks, self.n_shards, self._seed)
        draw = explode(sequence("first", col("first") + col("count") - 1))
        drawn = (
            Lookup(self.sources.select("source_no", "quota"), "source_no")
            .join(ranges)
            .withColumn("draw", draw)
        )
        stride = col("draw").cast("decimal(19)") * _BLOCK_MULTIPLIER + xxhash64(
            lit(self._seed), "source_no"
        )
        blocks = drawn.select(
            "source_no", pmod(stride, quota).cast("bigint").alias("block"), "shard"
        )

        shuffled = Window.partitionBy("shard").orderBy(
            xxhash64("place", "offset", epoch), "source_no", "offset"
        )
        placed = wanted.join(blocks.hint("merge"), ["source_no", "block"])
        slot = (row_number().over(shuffled) - 1).cast("bigint")
        return materialize(
            placed.select("identity", "count", "copy", "shard", slot.alias("slot"))
        )
