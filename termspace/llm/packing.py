"""Serialize arrays and record batches to compressed bytes, for data that is opaque to Spark.

Stored as its own row, a word or id takes several times its size in Spark. Packed with thousands of others bound for
the same destination, it takes little more than its entropy.
"""

import numpy as np
import pyarrow as pa
import zstandard

_COMPRESSION_LEVEL = 1
_HEADER_DTYPE = np.dtype("<u4")


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays of non-negative integers, compressing each by byte plane, least significant first."""
    downcast = [
        np.ascontiguousarray(array, np.min_scalar_type(array.max(initial=0)))
        for array in arrays
    ]
    header = np.array(
        [
            len(downcast),
            *(n for array in downcast for n in (len(array), array.itemsize)),
        ],
        _HEADER_DTYPE,
    )
    parts = [
        header,
        *(
            plane
            for array in downcast
            for plane in array.view(np.uint8).reshape(-1, array.itemsize).T
        ),
    ]
    stream = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``pack_arrays``. Each array has the smallest unsigned dtype that fits its values."""
    data = zstandard.decompress(packed)
    shapes = np.frombuffer(
        data,
        _HEADER_DTYPE,
        2 * np.frombuffer(data, _HEADER_DTYPE, 1)[0],
        _HEADER_DTYPE.itemsize,
    )
    arrays = []
    offset = _HEADER_DTYPE.itemsize + shapes.nbytes
    for length, width in shapes.reshape(-1, 2).tolist():
        planes = np.frombuffer(data, np.uint8, length * width, offset).reshape(
            width, length
        )
        arrays.append(np.stack(planes, axis=1).view(f"u{width}").ravel())
        offset += length * width
    return arrays


def pack_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch with any schema to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_batch(packed: bytes) -> pa.RecordBatch:
    """Deserialize the output of ``pack_batch``."""
    return pa.ipc.open_stream(packed).read_next_batch()
