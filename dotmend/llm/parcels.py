"""Pack many small records into each row to reduce shuffle overhead.

A corpus produces at least one record per word, and a Spark row per record would cost several times
the space and time. Instead, each task emits one packed row per shuffle key (``address``), with one
binary column per field. Spark groups the packed rows by that key like any other rows.
"""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotmend.llm.arrays import run_start_mask, find_runs
from dotmend.llm.words import ROW_BYTES

ADDRESS_COLUMN = "address"


class RecordCodec:
    """Converts records to and from packed rows, given the NumPy dtype of each field."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(
            [f"{ADDRESS_COLUMN} long", *(f"`{name}` binary" for name in fields)]
        )

    def pack(self, address: np.ndarray, **fields: np.ndarray | int) -> pa.Table:
        """Pack records into one row per distinct ``address``. Scalar fields apply to all records."""
        sort_idx = (
            np.argsort(address) if np.any(address[1:] < address[:-1]) else slice(None)
        )
        address = address[sort_idx]
        starts, _ = find_runs(run_start_mask(address))
        offsets = np.append(starts, len(address))
        columns = {ADDRESS_COLUMN: pa.array(address[starts].astype(np.int64))}
        for name, dtype in self._fields.items():
            values = np.broadcast_to(fields[name], address.shape)[sort_idx]
            columns[name] = to_binary_array(
                np.ascontiguousarray(values, dtype), offsets
            )
        return pa.table(columns)

    def unpack(self, packed: pa.Table) -> SimpleNamespace:
        """Unpack the records from all rows into one array per field."""
        buffers = {name: b"".join(packed[name].to_pylist()) for name in self._fields}
        return SimpleNamespace(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in self._fields.items()
            }
        )

    def sizes(self, packed: pa.Table) -> np.ndarray:
        """Return the number of records in each packed row."""
        name, dtype = next(iter(self._fields.items()))
        return pc.binary_length(packed[name]).to_numpy() // np.dtype(dtype).itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def choose_partition_bits(docs: DataFrame, partition_bytes: int) -> int:
    """Return the partition ID bit width needed for at most ``partition_bytes`` of text per partition.

    Small corpora still get at least one partition per core.
    """
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_size)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return math.ceil(math.log2(max(total_bytes / partition_bytes, parallelism, 2)))


def hash_to_partition(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the leading bits of each hash as its partition ID, preserving sort order."""
    return hashes >> (64 - bits)
