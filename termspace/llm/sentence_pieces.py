"""SentencePiece encoding via a distributed lookup table of the corpus's distinct chunks, plus decoding.

A chunk is a pre-token: a run of spaces and the text up to the next space. If no piece in the model crosses a chunk
boundary, a text's token ids are the concatenated ids of its chunks. Each distinct chunk in the corpus is therefore
tokenized once, and its ids are joined back to every occurrence:

1. Each group of consecutive rows (identified by the ``portion`` column) requests its distinct chunks.
2. The lookup table is hash-partitioned by chunk. Each task tokenizes unseen chunks and responds to the requests.
3. Each row group is co-partitioned with its responses, and every chunk in its texts is replaced by its ids.

The lookup table is never broadcast or collected, so it can be any size. Even the most frequent word is requested only
once per row group.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    asc_nulls_first,
    col,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from termspace.llm.buffers import (
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    hash_bytes,
    slice_by_size,
    iter_text_batches,
)
from termspace.llm.packing import pack_arrays, pack_batch, unpack, unpack_batch
from termspace.runtime.batches import list_bounds, run_bounds
from termspace.runtime.ordering import POSITION_BITS
from termspace.runtime.skew import get_shuffle_partitions

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# A row group is up to 65,536 consecutive rows of a partition.
_GROUP_BITS = 16
_TEXT_BATCH_BYTES = 4 << 20
_REQUEST_BATCH_BYTES = 2 << 20
_BYTES_PER_CALL = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Input that normalizers alter: leading, trailing and double spaces, a tab, uppercase, a ligature, a combining accent.
_NORMALIZER_PROBE = " A  \ufb01\te\u0301 "


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and each text's offset into them, including the final end offset.

    Like the model, this treats the space marker as a space and prepends a space to every non-empty text.
    """
    data, text_offsets = flat_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_non_empty = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][is_non_empty], ord(" "))
    text_offsets[1:] += np.cumsum(is_non_empty)
    is_space = data == ord(" ")
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return split_bytes(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _with_row_ids(docs: DataFrame) -> DataFrame:
    return docs.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )


def _get_text_bytes(rows: pa.Array) -> pa.Array:
    return rows.field("text").cast(pa.binary()).fill_null(b"")


def _slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches of ``number`` and ``row`` into size-bounded slices, yielding each with its row group id."""
    for batch in batches:
        group_ids = batch["number"].to_numpy() >> _GROUP_BITS
        slice_ids = (
            flat_bytes(_get_text_bytes(batch["row"]))[1][:-1] // _TEXT_BATCH_BYTES
        )
        yield from (
            (int(group_ids[start]), batch[start:end])
            for start, end in pairwise(run_bounds(group_ids, slice_ids))
        )


def _distinct_chunks(text_batches: Iterable[pa.Array]) -> pa.Array:
    """Return the distinct chunks across batches of texts, buffering at most a small multiple of the result size."""
    buffered = []
    for texts in text_batches:
        buffered.append(_split_into_chunks(texts)[0].unique())
        if sum(map(len, buffered)) > 8 * len(buffered[0]):
            buffered = [pa.chunked_array(buffered).unique()]
    return pa.chunked_array(buffered).unique()


def _build_lookup_requests(docs: DataFrame) -> DataFrame:
    """Build a ``request`` per row group (``portion``) and lookup partition. Equal chunks go to the same partition."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, slices in groupby(_slice_batches(batches), itemgetter(0)):
            chunks = _distinct_chunks(
                _get_text_bytes(rows["row"]) for _, rows in slices
            )
            partition_ids = (hash_bytes(chunks) % n_partitions).astype(np.int32)
            order = np.argsort(partition_ids)
            (data, offsets), bounds = flat_bytes(chunks.take(order)), run_bounds(
                partition_ids[order]
            )
            requests = [
                pack_arrays(np.diff(offsets[a : b + 1]), data[offsets[a] : offsets[b]])
                for a, b in pairwise(bounds)
            ]
            columns = [
                partition_ids[order[bounds[:-1]]],
                np.full(len(requests), group_id),
                pa.array(requests, pa.binary()),
            ]
            yield pa.record_batch(columns, ["part", "portion", "request"])

    requests_df = _with_row_ids(docs).mapInArrow(
        build_requests, "part int, portion bigint, request binary"
    )
    return requests_df.repartitionById(n_partitions, "part")


class _LookupPartition:
    """One task's partition of the lookup table: the ``chunks`` requested so far and their token ``ids``."""

    def __init__(self, tokenize: Callable[[pa.Array], pa.Array]):
        self._segment = tokenize
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each request's ``portion`` and ``packed`` token ids. The chunks can be recovered from the ids."""
        for batch in batches:
            for span in slice_by_size(
                pc.binary_length(batch["request"]).to_numpy(), _REQUEST_BATCH_BYTES
            ):
                sizes, data = zip(*map(unpack, batch["request"][span].to_pylist()))
                ids = self._look_up(
                    split_bytes(
                        np.concatenate(data), sizes_to_offsets(np.concatenate(sizes))
                    )
                )
                ids_per_request = (
                    ids[start:end]
                    for start, end in pairwise(sizes_to_offsets(list(map(len, sizes))))
                )
                responses = [
                    pack_arrays(
                        np.diff(list_bounds(id_lists)), id_lists.flatten().to_numpy()
                    )
                    for id_lists in ids_per_request
                ]
                yield pa.record_batch(
                    {"portion": batch["portion"][span], "packed": responses}
                )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, tokenizing only the chunks that are not cached yet."""
        n_cached = len(self.chunks)
        dict_encoded = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        self.chunks = dict_encoded.dictionary
        self.ids = pa.concat_arrays([self.ids, self._segment(self.chunks[n_cached:])])
        return self.ids.take(dict_encoded.indices[n_cached:])


def _pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize batches of ``number`` and ``row`` into ``packed`` slices with a ``portion`` and ``first`` row id."""
    for group_id, rows in _slice_batches(batches):
        packed = pack_batch(rows.select(["row"]))
        yield pa.record_batch(
            {"portion": [group_id], "first": rows["number"][:1], "packed": [packed]}
        )


class SentencePieceCodec:
    """Encodes and decodes columns exactly as the SentencePiece model at ``path`` does.

    The model file is read on the driver, by default from the ``TOKENIZER_DIR`` directory. A model is rejected if its
    chunks cannot be tokenized independently, i.e. if it normalizes text, has no byte fallback, or has pieces that span
    words.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        token_ids = range(model.get_piece_size())
        if any(
            SPACE_MARKER in model.id_to_piece(token_id).lstrip(SPACE_MARKER)
            for token_id in token_ids
        ):
            raise ValueError(f"{path} has pieces that reach across white space")
        if model.normalize(_NORMALIZER_PROBE) != f" {_NORMALIZER_PROBE}".replace(
            " ", SPACE_MARKER
        ):
            raise ValueError(
                f"{path} must mark the start of a text and otherwise leave it as it is"
            )
        if not any(map(model.is_byte, token_ids)):
            raise ValueError(f"{path} has no byte fallback")

    def chunk_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``chunk`` of ``text`` with its token ``ids``. Null and empty texts have no chunks."""

        def build_partition(
            requests: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = _LookupPartition(self.segment)
            n_emitted = 0
            for _ in lookup.answer(requests):
                yield pa.record_batch(
                    {"chunk": lookup.chunks[n_emitted:], "ids": lookup.ids[n_emitted:]}
                )
                n_emitted = len(lookup.chunks)

        return _build_lookup_requests(docs.select("text")).mapInArrow(
            build_partition, "chunk binary, ids array<int>"
        )

    def encode(
        self,
        docs: DataFrame,
        begin: bool = False,
        end: bool = True,
        decoded: bool = False,
    ) -> DataFrame:
        """Add the token ``ids`` of each full ``text``, with a BOS id if ``begin`` and an EOS id if ``end``.

        If ``decoded`` is set, the same pass adds a ``decoded`` column with the ids decoded back to text. The input is
        scanned twice and shuffled once in compressed form; rows from the same partition stay together and in order.

        A null text is encoded as an empty string and stays null, and text length is unlimited. Each input row,
        including duplicates, produces one output row, so empty input gives empty output. Existing columns with the
        output names are overwritten; other columns are unchanged.
        """

        def serve_requests(
            requests: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _LookupPartition(self.segment).answer(requests)

        def add_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, lookup in self._rows_with_tables(batches):
                ids = self._join_ids(_get_text_bytes(rows), lookup, begin, end)
                yield pa.record_batch(
                    {"row": rows, "ids": ids}
                    | ({"decoded": self._decode(ids)} if decoded else {})
                )

        indexed_df = _with_row_ids(docs)
        packed_df = indexed_df.mapInArrow(
            _pack_rows, "portion bigint, first bigint, packed binary"
        )
        responses_df = _build_lookup_requests(docs).mapInArrow(
            serve_requests, "portion bigint, packed binary"
        )
        # Route all row groups of a source partition together, so a retry that reorders rows cannot drop or duplicate any.
        source_partition = shiftright("portion", POSITION_BITS - _GROUP_BITS).cast(
            "int"
        )
        combined_df = packed_df.unionByName(responses_df, allowMissingColumns=True)
        shuffled_df = combined_df.repartitionById(
            get_shuffle_partitions(docs.sparkSession), source_partition
        )
        added_fields = StructType.fromDDL(
            "ids array<int>, decoded string" if decoded else "ids array<int>"
        )
        schema = StructType([indexed_df.schema["row"], *added_fields])
        output_row = col("row")
        for name in added_fields.names:
            output_row = output_row.withField(name, col(name))
        encoded_df = shuffled_df.sortWithinPartitions(
            "portion", asc_nulls_first("first")
        ).mapInArrow(add_ids, schema)
        return encoded_df.select(output_row.alias("row")).select("row.*")

    def decode(self, ids: Column) -> Column:
        """Decode each array of token ids to text. A null array gives an empty string, and null ids are skipped."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return arrow_udf(decode_batch, "string")(array_compact(ids.cast("array<int>")))

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk. The model restores the stripped leading space, except for empty text."""
        space_ids = [self._model.piece_to_id(SPACE_MARKER)]
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in iter_text_batches(chunks, _BYTES_PER_CALL):
            id_lists = self._model.encode(
                [chunk[1:] for chunk in batch.to_pylist()], num_threads=1
            )
            id_batches.append(
                pa.array([ids or space_ids for ids in id_lists], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _spellings(self) -> pa.Array:
        """Return the bytes that each token id represents within a chunk."""

        def token_to_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            return (
                bytes([int(piece[1:-1], 16)])
                if self._model.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        return pa.array(
            map(token_to_bytes, range(self._model.get_piece_size())), pa.binary()
        )

    def _rows_with_tables(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
        """Yield row slices with their ``chunk``-to-``ids`` lookup. A row group's responses must precede its rows."""
        token_bytes = self._spellings()
        records = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        lookup = pa.record_batch(
            {"chunk": pa.array([], pa.binary()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        for (_, is_response), group in groupby(
            records, lambda record: (record["portion"], record["first"] is None)
        ):
            if is_response:
                sizes, ids = map(
                    np.concatenate,
                    zip(*(unpack(response["packed"]) for response in group)),
                )
                (data, byte_offsets), id_offsets = flat_bytes(
                    token_bytes.take(ids)
                ), sizes_to_offsets(sizes)
                id_lists = pa.ListArray.from_arrays(id_offsets, ids.astype(np.int32))
                lookup = pa.record_batch(
                    {
                        "chunk": split_bytes(data, byte_offsets[id_offsets]),
                        "ids": id_lists,
                    }
                )
            else:
                yield from (
                    (unpack_batch(record["packed"])["row"], lookup) for record in group
                )

    def _join_ids(
        self, texts: pa.Array, lookup: pa.RecordBatch, begin: bool, end: bool
    ) -> pa.Array:
        """Return the token ids of each text by looking up its chunks.

        A lookup misses only if the chunk is invalid UTF-8, so its ids decode to different bytes, or if its row was
        assigned to different row groups in the two scans. Missing chunks are tokenized locally.
        """
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        matches = pc.index_in(lookup["chunk"], dict_encoded.dictionary)
        lookup_indices = np.full(len(dict_encoded.dictionary), -1)
        lookup_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(lookup_indices < 0)
        lookup_indices[missing] = len(lookup) + np.arange(len(missing))
        id_lists = pa.concat_arrays(
            [lookup["ids"], self.segment(dict_encoded.dictionary.take(missing))]
        )
        ids_per_chunk = id_lists.take(lookup_indices).take(dict_encoded.indices)

        ids = ids_per_chunk.flatten().to_numpy()
        offsets = list_bounds(ids_per_chunk)[offsets]
        if begin:
            ids = np.insert(ids, offsets[:-1], self._model.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if end:
            ids = np.insert(ids, offsets[1:], self._model.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        rows = np.split(id_lists.flatten().to_numpy(), list_bounds(id_lists)[1:])[:-1]
        return pa.array(
            [self._model.decode(ids) if len(ids) else "" for ids in rows], pa.string()
        )
