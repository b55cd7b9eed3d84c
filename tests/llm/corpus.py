"""Small test corpora. All texts and the credentials they contain are synthetic."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termspace.llm.queries import SCHEMAS
from tests.support import create_df

SYLLABLES = "ka to mi ren sul ba de lo ni po ther an on ing est ver".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "one",
    "  two  words ",
    "\ufeffmark \x00 nul\r\n\r\n",
    "日本語のテキスト 😀 ünï\u0301code İß",
    "a▁b ▁▁ <s> </s> <unk>",
    "x" * 70_000,
    " " * 100 + "." + " " * 37,
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row size shard slot ids digest node rank secrets identity to payload key _row_key _salt a.b".split()


def prose(seed, n_words=80):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text, seed, n_changes=1):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def make_document_rows(texts, sources=("a", "b", None)):
    return [
        (n, text, "en", sources[n % len(sources)], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]


def documents(spark, texts, sources=("a", "b", None)):
    return create_df(
        spark, make_document_rows(texts, sources), SCHEMAS["documents"]
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_tables(output_dir, **rows_by_table):
    """Write all four tables as Parquet files. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def compute_degrees_and_components(ids, adjacency):
    """Return each node's ID, degree and component (smallest reachable ID), given an adjacency matrix."""
    adjacency = np.array(adjacency, bool).reshape(len(ids), len(ids)) & ~np.eye(
        len(ids), dtype=bool
    )
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    component_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    rows = zip(ids, adjacency.sum(axis=1).tolist(), component_ids)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def is_one_edit_apart(word, other):
    """Return whether the words differ by exactly one character insertion, deletion or substitution."""
    prefix_len = len(os.path.commonprefix([word, other]))
    word = word[prefix_len:]
    other = other[prefix_len:]
    return word != other and (word[1:] in (other, other[1:]) or word == other[1:])


def brute_force_variants(word_counts):
    """Compute the expected ``group_variants`` rows from word counts by comparing all pairs of words."""
    vocab = {
        word: n for word, n in sorted(word_counts.items()) if len(word) >= 6 and n >= 5
    }
    neighbors = {
        word: [other for other in vocab if is_one_edit_apart(word, other)]
        for word in vocab
    }
    top_neighbors = {
        word: max(others, key=vocab.get) for word, others in neighbors.items() if others
    }
    parents = {
        word: parent
        for word, parent in top_neighbors.items()
        if vocab[parent] >= 5 * vocab[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            vocab.get(parents.get(w)),
        )
        for w, n in vocab.items()
    ]
