"""Lookup tables from hashes to rows of counts, stored as sorted arrays that workers memory-map."""

import os
import uuid
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from dotmend.llm.arrays import (
    GOLDEN_RATIO_64,
    GroupIndex,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    find_runs,
)
from dotmend.llm.parcels import hash_to_partition

_LOCAL_SCHEME = "file:"

_ENTRIES_PER_SLOT = 16


class PartitionedHashTable:
    """A table partitioned by the leading ``bits`` of each hash, with one Arrow file per partition.

    Each entry stores the next 32 bits of the hash as a fingerprint (the sort key), the low bits as
    a ``check``, and a dictionary code into the file's small set of distinct rows. A directory holds
    the start offset of each narrow fingerprint range, so a lookup touches little memory.
    """

    def __init__(self, folder: str, name: str, bits: int, check: type):
        self._folder = folder
        self._name = name
        self._bits = bits
        self._check = check

    def write(
        self, partition_id: int, hashes: np.ndarray, columns: list[np.ndarray]
    ) -> None:
        """Write a partition's sorted hashes and their rows atomically, so task retries are safe."""
        row_hashes = np.zeros(len(hashes), np.uint64)
        for column in columns:
            row_hashes = mix64(row_hashes + GOLDEN_RATIO_64) + column.astype(np.uint64)
        encoded = pa.array(row_hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[codes] = np.arange(len(codes))
        fingerprints = self._fingerprints(hashes)
        n_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        slot_sizes = np.bincount(
            _slot_indices(fingerprints, n_slots), minlength=n_slots
        )
        arrays = {
            "directory": lengths_to_offsets(slot_sizes)[:-1].astype(np.uint32),
            "steps": 1 << np.arange(int(slot_sizes.max()).bit_length())[::-1],
            "fingerprints": fingerprints,
            "checks": hashes.astype(self._check),
            "codes": codes.astype(np.min_scalar_type(len(distinct_idx))),
        } | {f"column_{i}": column[distinct_idx] for i, column in enumerate(columns)}
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )

        if self._folder.startswith(_LOCAL_SCHEME):
            filesystem = fs.LocalFileSystem()
            folder = self._folder.removeprefix(_LOCAL_SCHEME)
        else:
            filesystem, folder = fs.FileSystem.from_uri(self._folder)
        filesystem.create_dir(folder)
        tmp_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(tmp_path, f"{folder}/{self._file_name(partition_id)}")

    def rows(self, partition_id: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the columns of a partition's distinct rows and the entry count for each row."""
        file = self._map(partition_id)
        return file.columns, np.bincount(file.codes, minlength=len(file.columns[0]))

    def reader(
        self, transform: Callable[..., np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up each hash's row in the matrix ``transform(*columns)``.

        Missing hashes yield zeros. Files are memory-mapped on first use and stay mapped.
        """

        @cache
        def load_partition(partition_id: int) -> tuple[_File, np.ndarray]:
            file = self._map(partition_id)
            values = transform(*file.columns)
            return file, np.vstack([values, np.zeros(values.shape[1])])

        def look_up(hashes: np.ndarray) -> np.ndarray:
            queries = GroupIndex(hashes)
            partition_ids = hash_to_partition(queries.keys, self._bits)
            fingerprints = self._fingerprints(queries.keys)
            checks = queries.keys.astype(self._check)
            results = np.empty((len(partition_ids), load_partition(0)[1].shape[1]))
            for start, size in zip(*find_runs(run_start_mask(partition_ids))):
                (file, values), span = load_partition(int(partition_ids[start])), slice(
                    start, start + size
                )
                results[span] = values.take(
                    file.find(fingerprints[span], checks[span]), axis=0
                )
            return results.take(queries.numbers(), axis=0)

        return look_up

    def _fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (32 - self._bits)).astype(np.uint32)

    def _file_name(self, partition_id: int) -> str:
        return f"{self._name}-{partition_id}.arrow"

    def _map(self, partition_id: int) -> "_File":
        uri = f"{self._folder}/{self._file_name(partition_id)}"
        return _File(
            uri.removeprefix(_LOCAL_SCHEME)
            if uri.startswith(_LOCAL_SCHEME)
            else _fetch_local_copy(uri)
        )


def _fetch_local_copy(uri: str) -> str:
    """Cache a remote file on the executor and return a local path its workers can memory-map.

    The copy is stored in the application's ``SparkFiles`` directory and is cleaned up with it.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    file_info = filesystem.get_file_info(path)
    version = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri}#{file_info.size}-{file_info.mtime_ns}"
    )
    local_path = os.path.join(SparkFiles.getRootDirectory(), f"{version.hex}.arrow")
    if not os.path.exists(local_path):
        tmp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(path, os.path.abspath(tmp_path), source_filesystem=filesystem)
        os.replace(tmp_path, local_path)
    return local_path


class _File:
    def __init__(self, path: str):
        with pa.memory_map(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = [column.values.to_numpy() for column in batch.columns]
        self._directory, self._steps, self._fingerprints, self._checks = arrays[:4]
        self.codes, *self.columns = arrays[4:]

    def find(self, fingerprints: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Return the row index for each fingerprint and check pair, or -1 if it is not found."""
        rows = np.full(len(fingerprints), -1)
        if not len(self.codes):
            return rows
        pos = self._directory.take(
            _slot_indices(fingerprints, len(self._directory))
        ).astype(np.int64)
        # Run all binary searches in lockstep to overlap their memory latency.
        for step in self._steps.tolist():
            pos += step * (
                self._fingerprints.take(pos + (step - 1), mode="clip") < fingerprints
            )
        pending = np.arange(len(pos))
        while len(pending):
            candidates = self._fingerprints.take(pos, mode="clip") == fingerprints.take(
                pending
            )
            candidates = np.flatnonzero(candidates & (pos < len(self.codes)))
            pending = pending.take(candidates)
            pos = pos.take(candidates)
            is_collision = self._checks.take(pos) != checks.take(pending)
            rows[pending] = np.where(is_collision, np.int64(-1), self.codes.take(pos))
            pending = pending[is_collision]
            pos = pos[is_collision] + 1
        return rows


def _slot_indices(fingerprints: np.ndarray, n_slots: int) -> np.ndarray:
    return fingerprints.astype(np.int64) * n_slots >> 32
