"""Detect credentials in text and distinguish widely copied examples from likely live ones, using only SQL functions.

Regular expressions find the candidates. Each candidate value is hashed, and its distinct repositories and owners are
counted across the corpus. A value with many owners is treated as a documentation example, and a value with a single
owner as live. These counts also let the scan report random-looking strings that have no identifying keyword.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from termspace.functions.arrays import let
from termspace.llm.key_filter import KeyBloomFilter
from termspace.runtime.skew import salted_join
from termspace.runtime.workspace import ROW_KEY, materialize, with_row_key


class SecretRule(NamedTuple):
    """Matches the ``value`` pattern after the prefix pattern ``lead``. Values shorter than ``min_length`` are skipped.

    ``hint`` is a prefilter regex that matches every text with a finding. It starts with a rare character, which makes
    it fast to search for. Matches of a ``certain`` rule are always reported; matches of other rules are reported only
    if they are not classified as examples.
    """

    kind: str
    value: str
    min_length: int
    hint: str
    lead: str = ""
    certain: bool = True


RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?""",
        value="[A-Za-z0-9+/_.=-]+",
        min_length=8,
        hint=r"""[:=](?<=[dtnyDTNY"' ].) *+["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    SecretRule("access", value="AKIA[A-Z0-9]+", min_length=16, hint="AKIA"),
    SecretRule(
        "hex", value="[0-9a-f]{32,}", min_length=32, hint="[0-9a-f][0-9a-f]{31}"
    ),
    # A long token with at least three digit-to-letter transitions, which rules out ordinary words.
    SecretRule(
        "opaque",
        lead=r"(?<![\w+-])(?=[\w+-]{20})(?=(?>[\w+-]*?[0-9][A-Za-z]){3})",
        value=r"[\w+-]+",
        min_length=20,
        hint=r"[0-9][A-Za-z](?>[\w+-]*?[0-9][A-Za-z]){2}",
        certain=False,
    ),
)
SECRETS_SCHEMA = "array<struct<start:int,end:int,kind:string,verdict:string,n_repositories:bigint,n_owners:bigint>>"
EXAMPLE_OWNER_THRESHOLD = 3
PLACEHOLDER = "<SECRET>"

_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def _find_rule_matches(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return an array of match structs with fields ``rule``, ``value``, ``extent`` and ``step``.

    ``extent`` is the length of the prefix plus the value. ``step`` is the distance from the end of the previous match
    to the end of this one.
    """

    def build_match(consumed: Column, full_match: Column) -> Column:
        value = (
            regexp_replace(full_match, rf"\A{rule.lead}", "")
            if rule.lead
            else full_match
        )
        lengths = length(full_match).alias("extent"), length(consumed).alias("step")
        return struct(lit(rule_index).alias("rule"), value.alias("value"), *lengths)

    pattern = lit(rf"(?s)\G.*?({rule.lead}{rule.value})")
    return zip_with(
        regexp_extract_all(text, pattern, 0),
        regexp_extract_all(text, pattern, 1),
        build_match,
    )


def _extract_candidates(
    flagged_docs: DataFrame, owner: Column, repository: Column, with_lead: bool
) -> DataFrame:
    """Return one row per match, with its span in code points and the hash of its value. The raw value is dropped."""
    matches = concat(
        *(
            _find_rule_matches(col("row.text"), rule_index, rule)
            for rule_index, rule in enumerate(RULES)
        )
    )
    exploded = flagged_docs.select(
        ROW_KEY,
        owner.alias("owner"),
        repository.alias("repository"),
        posexplode(matches).alias("number", "match"),
    )
    value = col("match.value")
    hashed = exploded.select(
        ROW_KEY,
        "owner",
        "repository",
        "number",
        "match.rule",
        "match.step",
        length(value).alias("length"),
        (col("match.extent") if with_lead else length(value)).alias("extent"),
        unhex(sha2(value, 256)).alias("hash"),
    )
    end = (
        F.sum("step")
        .over(Window.partitionBy(ROW_KEY, "rule").orderBy("number"))
        .cast("int")
    )
    with_spans = hashed.withColumn("end", end).withColumn(
        "start", col("end") - col("extent")
    )
    meets_min_length = col("length") >= _lookup_by_rule(
        [rule.min_length for rule in RULES]
    )
    return with_spans.filter(meets_min_length).drop(
        "number", "step", "length", "extent"
    )


def _lookup_by_rule(values: list) -> Column:
    return get(lit(values), col("rule"))


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``hash``. Every step partially aggregates before its shuffle."""
    repos_per_owner = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    return repos_per_owner.groupBy("hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def _split_by_hints(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents, as ``row`` structs, into those that match a hint and those that do not.

    Matching rows are materialized with a row key, and the rest are re-read from the source. A Bloom filter of the
    matching texts rules out nearly all of the rest, so they are searched for hints only once.
    """
    text = coalesce("row.text", lit(""))
    has_hint = reduce(or_, (text.rlike(rule.hint) for rule in RULES))
    text_hash = xxhash64(text).alias("text_hash")
    rows = docs.select(struct("*").alias("row"))
    flagged_docs = with_row_key(rows.filter(has_hint))
    bloom_filter = KeyBloomFilter(
        flagged_docs.select(text_hash), "text_hash", flagged_docs.count()
    )
    marked = bloom_filter.mark(rows.select("row", text_hash), "in_doubt")
    return flagged_docs, marked.filter(~col("in_doubt") | ~has_hint).select("row")


def _scan(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int,
    with_lead: bool = False,
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``secrets``."""
    flagged_docs, clean_docs = _split_by_hints(docs)
    candidates = materialize(
        _extract_candidates(
            flagged_docs, col("row")[owner], col("row")[repository], with_lead
        )
    )
    with_counts = salted_join(
        candidates, _count_repositories_and_owners(candidates), ["hash"], [ROW_KEY]
    )

    n_owners = col("n_owners")
    is_certain = _lookup_by_rule([rule.certain for rule in RULES])
    verdict = (
        when(n_owners >= example_owners, "example")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    max_certain_end = F.max(when(is_certain, col("end"))).over(
        Window.partitionBy(ROW_KEY).orderBy("start", "rule")
    )
    classified = with_counts.withColumns(
        {
            "kind": _lookup_by_rule([rule.kind for rule in RULES]),
            "verdict": verdict,
            "covered_to": zeroifnull(max_certain_end),
        }
    )
    reported = classified.filter(
        is_certain | ((n_owners < example_owners) & (col("end") > col("covered_to")))
    )
    secret = struct(
        "start", "end", "kind", "verdict", "n_repositories", "n_owners"
    ).alias("secret")
    sorted_secrets = sort_array(collect_list(struct("start", "rule", secret))).secret
    findings = reported.groupBy(ROW_KEY).agg(sorted_secrets.alias("secrets"))

    no_secrets = array().cast(SECRETS_SCHEMA)
    scanned_docs = flagged_docs.join(findings.hint("merge"), ROW_KEY, "left").select(
        "row", coalesce("secrets", no_secrets)
    )
    return clean_docs.withColumn("secrets", no_secrets).union(scanned_docs)


def _mask_spans(text: Column, secrets: Column, placeholder: str) -> Column:
    """Replace each run of characters covered by ``secrets`` with the placeholder. Null text stays null.

    With starts and ends sorted independently, text is kept exactly where a start is past the preceding end. Substrings
    are taken from the UTF-32 encoding, which allows constant-time indexing regardless of text length.
    """

    def mask(code_points: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = substring(
                code_points,
                gap.start * _CODE_POINT_BYTES + 1,
                (gap.end - gap.start) * _CODE_POINT_BYTES,
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        starts = array_prepend(sort_array(secrets.end), 0)
        ends = array_append(sort_array(secrets.start), length(text))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(secrets))
        )
        return array_join(transform(retained_gaps, decode_gap), placeholder)

    return when(
        size(secrets) > 0, let(encode(make_valid_utf8(text), "UTF-32"), mask)
    ).otherwise(text)


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    with_lead: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each ``text``, sorted by start and then by order in ``RULES``.

    Each finding has a ``start`` and exclusive ``end`` in code points, a ``kind``, the ``n_repositories`` and
    ``n_owners`` in which its value occurs, and a ``verdict``: ``live`` for one owner, ``example`` for at least
    ``example_owners``, and ``shared`` otherwise. An ``opaque`` string is reported only if it is not an example and no
    other finding covers it. A span covers the secret value or, if ``with_lead`` is set, the full match, which for
    ``assign`` starts at the keyword.

    Null text has no secrets. Null owners count as one owner, and null repositories as one repository per owner.
    Duplicate rows get the same findings but are counted once. Texts that match no hint, which is nearly all of them,
    are neither materialized nor shuffled. There is one output row per input row, with all other columns unchanged, so
    empty input gives empty output.
    """
    output_row = col("row").withField("secrets", col("secrets"))
    return (
        _scan(docs, owner, repository, example_owners, with_lead)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def redact_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every secret that ``find_secrets`` reports in ``text`` with the placeholder.

    Overlapping or adjacent spans are replaced with a single placeholder.
    """
    output_row = col("row").withField(
        "text", _mask_spans(col("row.text"), col("secrets"), placeholder)
    )
    return (
        _scan(docs, owner, repository, example_owners)
        .select(output_row.alias("row"))
        .select("row.*")
    )
