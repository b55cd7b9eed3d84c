import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    timestamp_micros,
    to_json,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from termspace.llm import queries
from termspace.llm.packing import pack_arrays, unpack
from termspace.llm.sentence_pieces import DEFAULT_MODEL, SentencePieceCodec
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, run_sql, create_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def jumble(seed):
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "the",
        "ing",
        "é",
        "語",
        "😀",
        "7",
        ");",
        "\ufffd",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed % 40))


def test_token_ids_and_decoded_text_match_sentencepiece(spark, any_room, library):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(jumble, range(400)),
        *map(prose, range(20)),
        prose(1, 50_000),
    ]
    encoded = SentencePieceCodec().encode(
        with_conflicting_columns(documents(spark, texts)), decoded=True
    )
    expected_ids = [library.encode(text or "", add_eos=True) for text in texts]
    assert collect_sorted_rows(encoded.select("doc_id", "ids", "decoded")) == [
        (doc_id, ids, library.decode(ids)) for doc_id, ids in enumerate(expected_ids)
    ]


def test_encode_with_bos_and_standalone_decode(spark, library):
    codec = SentencePieceCodec()
    encoded = codec.encode(documents(spark, EDGE_CASE_TEXTS), begin=True, end=False)
    expected_ids = [
        library.encode(text or "", add_bos=True) for text in EDGE_CASE_TEXTS
    ]
    assert [row.ids for row in encoded.orderBy("doc_id").collect()] == expected_ids
    ids_df = create_df(
        spark, [(None,), ([],), ([None, *expected_ids[4]],)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(codec.decode(col("ids")))) == [
        ("",),
        ("",),
        ("one",),
    ]


def test_chunk_table_has_one_row_per_distinct_chunk(spark, any_room, library):
    docs = documents(spark, [None, "", *(f"in  all only{n}" for n in range(900))])
    chunks = sorted([" in", "  all", *(f" only{n}" for n in range(900))])
    assert collect_sorted_rows(SentencePieceCodec().chunk_table(docs)) == [
        (chunk.encode(), library.encode(chunk[1:])) for chunk in chunks
    ]


def test_each_distinct_chunk_is_segmented_once_above_broadcast_limit(
    spark, cramped, library
):
    n_segmented = spark.sparkContext.accumulator(0)

    class CountingCodec(SentencePieceCodec):
        def segment(self, chunks):
            n_segmented.add(len(chunks))
            return super().segment(chunks)

    texts = [f"the {prose(seed, 12)}" for seed in range(900)]
    encoded = collect_sorted_rows(
        CountingCodec().encode(documents(spark, texts)).select("doc_id", "ids")
    )
    assert encoded == list(enumerate(library.encode(texts, add_eos=True)))
    assert (
        n_segmented.value
        == len({word for text in texts for word in text.split()})
        > 3000
    )


def test_encode_preserves_input_rows(spark, cramped):
    text_with_invalid_utf8 = when(
        col("doc_id") == 5, unhex(lit("61FF2062")).cast("string")
    ).otherwise(col("text"))
    extra_columns = {
        "text": text_with_invalid_utf8,
        "at": timestamp_micros("doc_id"),
        "tags": create_map("doc_id", F.array("source")),
    }
    docs = (
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
        .drop("ids")
        .withColumns(extra_columns)
    )
    comparable_columns = {"text": F.hex("text"), "tags": to_json("tags")}
    encoded = SentencePieceCodec().encode(docs.union(docs)).drop("ids")
    assert collect_sorted_rows(
        encoded.withColumns(comparable_columns)
    ) == collect_sorted_rows(docs.union(docs).withColumns(comparable_columns))


def test_token_ids_are_correct_with_nondeterministic_row_order(spark, library):
    def permute_rows(batches):
        batch = pa.concat_batches(batches)
        yield batch.take(np.random.default_rng().permutation(len(batch)))

    docs = spark.range(70_000, numPartitions=1).select(
        concat(lit("word "), "id").alias("text")
    )
    encoded = (
        SentencePieceCodec()
        .encode(docs.mapInArrow(permute_rows, docs.schema), end=False)
        .toArrow()
        .to_pydict()
    )
    assert len(set(encoded["text"])) == 70_000 and encoded["ids"] == library.encode(
        encoded["text"]
    )


def test_invalid_utf8_encoding_matches_sentencepiece(spark, library):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF2062E2")).cast("string").alias("text")
    )
    assert SentencePieceCodec().encode(invalid_utf8_df, end=False).select(
        "ids"
    ).first().ids == library.encode(b"a\xff b\xe2")


@pytest.mark.parametrize("largest", [0, 255, 256, 70_000, 2**40])
def test_packed_integer_arrays_round_trip(largest):
    arrays = [
        np.array([largest, 0, largest // 3]),
        np.zeros(0, int),
        np.arange(1000)[::2],
    ]
    assert [array.tolist() for array in unpack(pack_arrays(*arrays))] == [
        array.tolist() for array in arrays
    ]


def test_rejects_model_with_pieces_spanning_whitespace(tmp_path, library):
    (tmp_path / "model").write_bytes(
        library.serialized_model_proto().replace(
            "▁because".encode(), "bec▁ause".encode()
        )
    )
    with pytest.raises(ValueError, match="across white space"):
        SentencePieceCodec(str(tmp_path / "model"))


def test_piece_round_trip_query_matches_sentencepiece(spark, folders, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_eos=True)
        values = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in values),
        )

    docs = run_sql(
        folders["sample"], "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist()
    assert collect_sorted_rows(queries.piece_round_trip(spark, folders["sample"])) == [
        build_expected_row(**doc) for doc in docs
    ]
