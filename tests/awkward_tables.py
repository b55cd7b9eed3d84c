"""Small input tables with malformed records, edge cases and skew: one key or text accounts for a third of the rows.

All data, including the malformed lines, is synthetic.
"""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
MAX_ID = 2**63 - 1
# The last two Unicode terms below sort in opposite orders by code point and by UTF-16 code unit.
TERMS = [f"w{i}" for i in range(1200)]
TERMS[5:11] = ["café", "cafe\N{COMBINING ACUTE ACCENT}", "W1", '"q', "ｗｉｄｅ", "𝐛𝐨𝐥𝐝"]
PROSE_WORDS = "The cats were hopping this was Relational ponies generalizations don't x_1 3.14 Café ÜBER sky is ay 🙂".split()
FIXED_SIZE_TABLES = {
    "stop_words",
    "word_list",
    "term_dictionary",
    "term_vectors",
    "small_factor",
    "search_requests",
}

DUMP_LINES = [
    None,
    "",
    '<?xml version="1.0" encoding="utf-8"?>',
    "<comments>",
    '  <row Id="1" Text="Cats &amp; dogs&#xD;&#xA;run &amp;lt;" CreationDate="2024-02-29T00:00:00" />',
    '<row Id="2" Text="nice post" UserId="7" CreationDate="2024-02-30T00:00:00" />',
    '<row Id="3" />',
    '<row Id="" Text="no id" />',
    '<row Id="5" Text="" />',
    '<row PostId="9" Id="6" Text="late id" />',
    '<row Id="7" Text=" a&lt;b&gt;c &; " CreationDate="" />',
    '<row Id="007" Text="edited" CreationDate="2024-1-5" />',
    f'<row Id="{MAX_ID}" Text="{NO_BREAK_SPACE}tab\there{NO_BREAK_SPACE}" />',
    f'<row Id="{MAX_ID + 1}" Text="too large" />',
    '<row Id="-4" Text="negative" />',
    "\t<row Id='8' Text='single \"quotes\"'></row> ",
    '<row Id="9" text="lower case" />',
    '<row Id="10" Text="cut',
    '<row Id="11" Text="bare & ampersand &été; &nbsp;" />',
    '<row Id="12" Text="escape &#x1B; form\ffeed" />',
    '<row Id="13" Text="one" /><row Id="14" Text="two" />',
    '<row Id="" /><row Id="15" Text="second id" />',
    '<row Id="16" Text="the of?!" />',
    '<row Id="17" Text="split\N{LINE SEPARATOR}line" Note="x" />',
]
TOKEN_LINES = [
    *(
        None,
        "",
        " ",
        "4",
        "5,",
        "x,w1",
        ",w1",
        "6.0,w1",
        "-7,w1",
        "8 ,w1",
        "٣,w1",
        f"{MAX_ID + 1},w1",
    ),
    *(
        f"{NO_BREAK_SPACE}9,w1,,w2,w1\t",
        "010,two words, w1,in\tside",
        f"{MAX_ID},unlisted",
        "11,,,",
    ),
]


def _make_token_lists(rng, count):
    weights = 1 / np.arange(1, len(TERMS) + 1)
    docs = [
        rng.choice(TERMS, rng.integers(1, 14), p=weights / weights.sum()).tolist()
        for _ in range(count)
    ]
    near_duplicates = [[*tokens, "w3"] for tokens in docs[:10]] + [
        tokens * 2 for tokens in docs[:3]
    ]
    return docs + near_duplicates + [["w0", "w20", "w21"]] * (count // 2)


def _make_ingested_lines(rng, lines):
    """Assign lines to source files, with about a third in one file, and duplicate some rows."""
    file_names = rng.choice(["live", "live", "a", "b", "c", "d"], len(lines))
    rows = [
        {
            "file_name": f"{name}.txt",
            "line_no": line_no,
            "arrived_at": datetime(2024, 1, 1, tzinfo=UTC)
            + timedelta(days=int(rng.integers(3))),
            "line": line,
        }
        for line_no, (name, line) in enumerate(zip(file_names, lines))
    ]
    return pa.Table.from_pylist(
        rows + rows[::7] + [{**rows[0], "file_name": "blank.txt", "line": None}]
    )


def _make_dump_lines(rng):
    texts = [
        " ".join(tokens + rng.choice(PROSE_WORDS, 6).tolist())
        for tokens in _make_token_lists(rng, 150)
    ]
    doc_ids = [99 if i % 3 == 0 else 100 + i for i in range(len(texts))]
    lines = [
        f'<row Id="{doc_id}" Text="{text}" CreationDate="2024-01-0{rng.integers(1, 4)}T10:00:00" />'
        for doc_id, text in zip(doc_ids, texts)
    ]
    return _make_ingested_lines(rng, DUMP_LINES + lines + lines[:5])


def _make_token_lines(rng):
    lines = [
        ",".join([str(99 if i % 3 == 0 else 3 * i), *tokens])
        for i, tokens in enumerate(_make_token_lists(rng, 120))
    ]
    return _make_ingested_lines(rng, TOKEN_LINES + lines)


def _make_doc_tokens(rng):
    edge_cases = [None, [], [None], ["w1", None, "w1"], ["x" * 5000], TERMS[:600] * 2]
    templated = [["w30", "w31"] * 6 + [f"ticket{i}"] for i in range(9)]
    docs = edge_cases + _make_token_lists(rng, 200) + templated
    topics = [[None, "a", "b"][i % 3] for i in range(len(docs))]
    return pa.table(
        {"doc_id": [*range(len(docs) - 1), MAX_ID], "tokens": docs, "topic": topics}
    )


def _make_tf_lines(rng):
    def make_line(row_id, *leading_fields):
        return ",".join(
            [str(row_id), *leading_fields, *["0"] * (1000 - len(leading_fields))]
        )

    counts = rng.poisson(4 / np.arange(1, 901), (160, 900)).astype(str)
    lines = [make_line(i, *row) for i, row in enumerate(counts)] + [
        make_line(1, *counts[1])
    ] * 80
    edge_cases = [
        None,
        "",
        make_line(0),
        make_line(MAX_ID, "00", "007"),
        f" {make_line(3, '1')}\t",
        make_line(4)[:-2],
        make_line(5) + ",0",
    ]
    malformed = [
        make_line(6, field)
        for field in ("nan", "1.5", "-1", "+1", "", " 1", "٣", str(MAX_ID + 1))
    ]
    lines += [
        *edge_cases,
        *malformed,
        make_line(""),
        make_line(MAX_ID + 1),
        make_line(7, *["0"] * 999, "2"),
    ]
    return pa.table({"line_id": range(len(lines)), "line": lines})


def _make_matrix_cells(rng):
    row_ids = rng.integers(0, 260, 2400)
    col_ids = rng.zipf(1.2, 2400) % 400 * 10**10
    col_ids[::3], row_ids[1::3] = 7, 5
    weights = rng.integers(-1, 5, 2400).astype(float).tolist()
    edge_cases = [
        (900, 7, None),
        (901, -3, nan),
        (5, 8, inf),
        (6, 7, -inf),
        (902, 9, 1.0),
        (902, 9, -1.0),
    ]
    cells = [*zip(row_ids.tolist(), col_ids.tolist(), weights), *edge_cases]
    return pa.table(list(zip(*cells)), names=["row_id", "col_id", "weight"])


def _with_edge_case_vectors(matrix):
    row = matrix[0].tolist()
    edge_cases = [
        None,
        [],
        row[1:],
        [*row, 1.0],
        [0.0] * len(row),
        *([x, *row[1:]] for x in (None, nan, inf, -inf)),
    ]
    return edge_cases + matrix.tolist() + [row] * (len(matrix) // 2)


def _make_tall_rows(rng):
    matrix = rng.standard_normal((338, 20)) * np.logspace(-1, 2, 20)
    vectors = _with_edge_case_vectors(matrix)
    outcomes = rng.standard_normal(len(vectors)).tolist()
    outcomes[20:23] = [None, nan, inf]
    return pa.table(
        {
            "row_id": rng.permutation(len(vectors)) * 2,
            "vec": vectors,
            "outcome": outcomes,
        }
    )


def _make_tables():
    rng = np.random.default_rng(1)
    words = [None, "", f"\tw2{NO_BREAK_SPACE}", "nowhere", *TERMS[600::-1], "w0"]
    term_vectors = rng.standard_normal((150, 100)) * (np.arange(150) != 4)[:, None]
    requests = [
        None,
        [],
        [None],
        ["unknown"],
        ["w0"],
        ["w0"],
        ["w4"],
        ["w20", "new", "w20", None],
        TERMS[:80],
    ]
    embeddings = pa.array(
        _with_edge_case_vectors(rng.standard_normal((80, 64)) + 50),
        pa.list_(pa.float32()),
    )
    texts = [
        None,
        "",
        "?!",
        "the of",
        *(" ".join(rng.choice(PROSE_WORDS + TERMS[:12], 9)) for _ in range(30)),
    ]
    return {
        "dump_lines": _make_dump_lines(rng),
        "token_lines": _make_token_lines(rng),
        "doc_tokens": _make_doc_tokens(rng),
        "tf_lines": _make_tf_lines(rng),
        "matrix_cells": _make_matrix_cells(rng),
        "tall_rows": _make_tall_rows(rng),
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "embeddings": pa.table(
            {"vec_id": range(len(embeddings)), "embedding": embeddings}
        ),
        "stop_words": pa.table(
            {"word": ["the", "of", "this", "was", "t", "don", "don't", "the"]}
        ),
        "word_list": pa.table({"line_no": range(len(words)), "line": words}).take(
            rng.permutation(len(words))
        ),
        "term_dictionary": pa.table({"term_no": range(1000), "term": TERMS[:1000]}),
        "term_vectors": pa.table(
            {
                "col_id": np.arange(150) * 10**10,
                "term": TERMS[:150],
                "vec": list(term_vectors),
            }
        ),
        "small_factor": pa.table(
            {
                "row_no": rng.permutation(20),
                "vec": rng.standard_normal((20, 20)).tolist(),
            }
        ),
        "search_requests": pa.table(
            {"request_id": range(len(requests)), "tokens": requests}
        ),
    }


def write(folder, empty=False):
    """Write the tables and return their directory. If ``empty``, only ``FIXED_SIZE_TABLES`` contain rows."""
    for name, table in _make_tables().items():
        pq.write_table(
            table[:0] if empty and name not in FIXED_SIZE_TABLES else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_tables_with_outliers(folder):
    """Write the tables with a 1e9 outlier added to ``tf_lines`` and ``matrix_cells``, and return their directory."""
    counts = ["0"] * 1000
    counts[3], counts[40] = "2", "1000000000"
    outliers = {
        "tf_lines": [10**6, ",".join(["8", *counts])],
        "matrix_cells": [17, 3 * 10**10, 1e9],
    }
    for name, table in _make_tables().items():
        rows = (
            [dict(zip(table.schema.names, outliers[name]))] if name in outliers else []
        )
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            folder / f"{name}.parquet",
        )
    return str(folder)
