"""Tests for regex and XML parsing of dump lines. The malformed lines are synthetic."""

import random

from pyspark.sql.functions import avg, col, lit

from termspace.functions.plain_rows import is_plain_row
from termspace.operators import records
from termspace.operators.records import extract_documents, parse_xml_rows
from termspace.sources.tables import TableReader
from tests.awkward_tables import DUMP_LINES
from tests.support import collect_sorted_rows, create_df

DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    '  <row Id="1" PostId="9" Text="Cats &amp; dogs&#xD;&#xA;run" />',
    '  <row Id="2" Text="nice post" UserId="7" />',
    '  <row Id="3" />',
    '  <row Id="" Text="no id" />',
    '  <row Id="5" Text="" />',
    '  <row PostId="9" Id="6" Text="late id" />',
    '  <row Id="7" Text=" a&lt;b&gt;c &; " />',
    "</comments>",
    None,
]


def make_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line string")


def test_regex_extraction_tolerates_malformed_markup(spark):
    documents = extract_documents(make_lines_df(spark, DUMP))
    assert collect_sorted_rows(documents) == [
        (1, "Cats  dogsrun"),
        (2, "nice post"),
        (5, ""),
        (7, "abc"),
    ]


def test_greedy_extraction_matches_up_to_last_quote(spark):
    assert (2, 'nice post" UserId="7') in collect_sorted_rows(
        extract_documents(make_lines_df(spark, DUMP), greedy=True)
    )


def test_strict_parsing_decodes_entities_and_ignores_attribute_order(spark):
    documents = parse_xml_rows(make_lines_df(spark, DUMP))
    assert collect_sorted_rows(documents) == [
        (1, "Cats & dogs\r\nrun"),
        (2, "nice post"),
        (5, ""),
        (6, "late id"),
    ]


def test_strict_parsing_requires_single_well_formed_row(spark):
    lines = [
        '<rows Id="1" Text="a" />',
        '<row Id="1" text="a" />',
        '<row Id=" 1" Text="a" />',
        '<row Id="1" Text="a" Text="b" />',
        '<row Id="1" Text="a" /> tail',
        '<row Id="1" Text="a" /><!-- note -->',
        '<row Id="1" Text="a"><b></row>',
        '<row Id="1" Text="a < b" />',
        '<row Id="1" Text="&#0;" />',
        '<row Id="1"><row Id="2" Text="inner" /></row>',
        '<!DOCTYPE row [<!ENTITY e "x">]><row Id="1" Text="&e;" />',
    ]
    parsed = parse_xml_rows(make_lines_df(spark, lines), keep_rejected=True)
    assert collect_sorted_rows(parsed.select("line", "doc_id")) == [
        (line, None) for line in sorted(lines)
    ]


def test_strict_parsing_accepts_child_elements_and_long_text(spark):
    lines = [
        '<row Id="1" Text="a"><b Id="9"/><![CDATA[&]]></row>',
        f'<row Id="2" Text="{"x" * 2_000_000}"/>',
    ]
    assert collect_sorted_rows(parse_xml_rows(make_lines_df(spark, lines))) == [
        (1, "a"),
        (2, "x" * 2_000_000),
    ]


def generate_fuzzed_rows(count):
    rng = random.Random(0)
    safe_fragments = "a| |é😀|>|;|#|'|\x85|\N{BYTE ORDER MARK}|&amp;|&lt;|&quot;|&apos;| Text=|amp;".split(
        "|"
    )
    unsafe_fragments = '&|<|"|\t|\x01|\U0000ffff|&AMP;|&#X41;|&#065;|" Id="2|" Text="|" UserId="|"b="|" 1="'.split(
        "|"
    )
    boundary_code_points = [
        0,
        8,
        9,
        10,
        13,
        31,
        32,
        38,
        60,
        0xD7FF,
        0xD800,
        0xFEFF,
        0xFFFE,
        0x1F600,
        0x10FFFF,
        0x110000,
    ]
    for i in range(count):
        code_point = rng.choice([*boundary_code_points, rng.randrange(0x31000)])
        fragments = rng.choices(
            [
                *safe_fragments * 3,
                *unsafe_fragments,
                *[f"&#{code_point};", f"&#x{code_point:X};"] * 5,
            ],
            k=i % 7,
        )
        yield f'<row Id="{i}" Score="{rng.choice(safe_fragments)}" Text="{"".join(fragments)}" UserId="7"/>'


def generate_rows_with_arbitrary_attributes(count):
    rng = random.Random(1)
    names = (
        "Id Text Rank rank Ran Text2 xId a.b-c:d _ é Ω я 名 : 1a -a × a× xmlns".split()
    )
    values = [
        "7",
        "7",
        "",
        "a &amp; b",
        "&#55;",
        " 7",
        "+7",
        " Text=",
        " Id=",
        "x Text=",
        "x Id=",
        " Rank=",
    ]
    for i in range(count):
        selected_names = ["Id", "Text"][: i % 11] + rng.choices(names, k=i % 5)
        attributes = "".join(
            f' {name}="{rng.choice(values)}"'
            for name in rng.sample(selected_names, len(selected_names))
        )
        yield f"<row{attributes}/>"
    for code_point in [*range(0x80, 0x500), 0x4DFF, 0x4E00, 0x9FA5, 0x9FA6]:
        yield f'<row Id="1" {chr(code_point)}="" Text="a"/>'
    for n_extra in (12, 21, 22, 60):
        extra_attributes = "".join(f' a{i}=""' for i in range(n_extra))
        yield from (
            f'<row{extra_attributes} Text="a" Id="1"{last_attribute}/>'
            for last_attribute in ("", ' a0=""', ' a11=""')
        )


def test_plain_rows_allow_arbitrary_attribute_names(spark):
    lines = [
        '<row Id="1" Rank="3" Text="a" Größe="" x:y-z="" />',
        '<row Body="b" Text="a &lt; b" Id="2"/>',
    ]
    assert collect_sorted_rows(
        make_lines_df(spark, lines).select(is_plain_row(col("line")))
    ) == [(True,), (True,)]
    assert collect_sorted_rows(parse_xml_rows(make_lines_df(spark, lines))) == [
        (1, "a"),
        (2, "a < b"),
    ]


def test_plain_row_fast_path_matches_xml_parser(spark, folders, monkeypatch):
    lines = make_lines_df(
        spark,
        [
            *DUMP,
            *DUMP_LINES,
            *generate_fuzzed_rows(6000),
            f'<row Id="1" Text="{"&amp;a" * 50_000}"/>',
        ],
    )
    lines = lines.union(TableReader(spark, folders["sample"]).dump_lines())
    lines = lines.union(
        make_lines_df(spark, list(generate_rows_with_arbitrary_attributes(6000)))
    )
    rows_with_fast_path = collect_sorted_rows(parse_xml_rows(lines, keep_rejected=True))
    monkeypatch.setattr(records, "is_plain_row", lambda _: lit(False))
    assert rows_with_fast_path == collect_sorted_rows(
        parse_xml_rows(lines, keep_rejected=True)
    )


def test_nearly_all_accepted_rows_are_plain(spark, folders):
    parsed = parse_xml_rows(
        TableReader(spark, folders["sample"]).dump_lines(), keep_rejected=True
    ).dropna(subset="doc_id")
    assert parsed.agg(avg(is_plain_row(col("line")).cast("int"))).first()[0] > 0.97
