"""Table storage: the source that a job reads and the target that it publishes to.

A *source* is read-only and stores the platform's tables as ``<table>.parquet``. A *target*
overlays one source: a published table shadows the source table of the same name, so each job
starts from the previous job's output. If the source table is partitioned by workspace, only the
replaced partitions are shadowed. A target can be the source of another job.

Parquet files are immutable, and a job usually changes several tables that must stay consistent.
Publishing therefore writes data to new directories and then commits a small manifest to
``_versions/`` that lists the directories of every table. Until the manifest appears, readers see
the previous version; nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dotmend.operators.joins import split_by_bloom_filter
from dotmend.operators.keyed import delete_where, upsert
from dotmend.operators.selection import list_workspaces, filter_workspaces
from dotmend.schema import TEXT, Table, columns
from dotmend.sources.paths import Folder
from dotmend.sources.scratch import new_scratch_uri
from dotmend.sources.tables import (
    enforce_schema,
    empty_table,
    scan_table,
    stream_table,
    write_bulk,
    write_table,
)

_VERSIONS_DIR = "_versions"
_WORKSPACE_PARTITION_PREFIX = "workspace_id="

# Each write gets a partition-style directory, so one scan can read many and they sort by version.
_VERSION_PARTITION_COLUMN = "dotmend_version"

TableFrames = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Rewrite:
    """An update to a subset of the rows of a workspace-partitioned table.

    Attributes:
        apply: Returns the updated rows. It must not move a row to another workspace.
        where: Predicate selecting the rows passed to ``apply``; other rows are copied unchanged.
        workspaces: The only workspaces that ``apply`` modifies. Other partitions are not touched.
        bulk: Additional rows, too many to shuffle, written directly to a separate directory.
        label: Identifies that directory. Rows added under the same label by earlier rewrites are
            neither passed to ``apply`` nor rewritten.
        keys: The only keys that ``apply`` modifies. Most other rows bypass it and are copied.
    """

    apply: Callable[[DataFrame], DataFrame]
    where: Column
    workspaces: Collection[int] | None = None
    bulk: DataFrame | None = None
    label: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    keys: DataFrame | None = None


@dataclass(frozen=True)
class _Stored:
    """Manifest entry for one version of a table, with paths relative to the table's directory.

    ``parts`` maps each directory to its active workspace partitions, or to None if the table is
    not partitioned by workspace. ``hidden`` lists the workspaces whose source rows are shadowed;
    None means all of them.
    """

    schema: dict
    parts: dict[str, list[int] | None]
    hidden: list[int] | None = None

    def folders(self, workspaces: Collection[int] | None) -> list[str]:
        """Return the directories in ``parts`` to read for the given workspaces, or all if None."""
        paths = []
        for part, active_ids in self.parts.items():
            if active_ids is None:
                paths.append(part)
            else:
                selected_ids = (
                    active_ids
                    if workspaces is None
                    else set(workspaces).intersection(active_ids)
                )
                paths += [
                    f"{part}/{_WORKSPACE_PARTITION_PREFIX}{workspace}"
                    for workspace in selected_ids
                ]
        return paths

    def split(self, label: str) -> tuple["_Stored", "_Stored"]:
        """Split the entry into the bulk directories with this label and the rest of the table."""
        bulk_parts = {
            part: ids for part, ids in self.parts.items() if part.endswith(f"-{label}")
        }
        other_parts = {
            part: ids for part, ids in self.parts.items() if part not in bulk_parts
        }
        return _Stored(self.schema, bulk_parts), _Stored(
            self.schema, other_parts, self.hidden
        )


class Warehouse:
    """A snapshot of the tables in a source or target, as of when it was opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        latest_file = self.folder.last_name(f"{_VERSIONS_DIR}/*.json")
        manifest = (
            json.loads(self.folder.read_text(f"{_VERSIONS_DIR}/{latest_file}"))
            if latest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict = manifest.get("marks", {})
        self._tables = {
            name: _Stored(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self.source = Warehouse(spark, manifest["source"]) if manifest else None
        self._scans: dict[str, DataFrame] = {}

    def holds(self, table: Table) -> bool:
        """Return whether the table has been published to this warehouse, ignoring its source."""
        return table.name in self._tables

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this warehouse or its source."""
        if self.source:
            return self.holds(table) or self.source.has(table)
        return self.folder.has(f"{table.name}.parquet")

    def stamp(self, tables: Collection[Table]) -> list:
        """Return a fingerprint that detects possible changes to the tables without reading them."""
        if self.source:
            return [self.version, *self.source.stamp(tables)]
        return [
            self.folder.stamp(f"{table.name}.parquet")
            for table in tables
            if self.has(table)
        ]

    def read(
        self, table: Table, workspaces: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table. If workspaces are given, all other partitions are pruned."""
        if self.holds(table):
            return self._read_stored(table, self._tables[table.name], workspaces)
        if self.source:
            return self.source.read(table, workspaces)
        path = self.folder.child(f"{table.name}.parquet")
        if workspaces is not None and (existing_ids := self._workspaces_of(table)):
            partition_dirs = [
                f"{_WORKSPACE_PARTITION_PREFIX}{n}"
                for n in sorted(existing_ids.intersection(workspaces))
            ]
            return scan_table(self.spark, path, table, partition_dirs)
        # List files only once, so reads stay consistent while the platform is adding more.
        if table.name not in self._scans:
            self._scans[table.name] = scan_table(self.spark, path, table)
        return filter_workspaces(self._scans[table.name], workspaces)

    def read_or_empty(
        self, table: Table, workspaces: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self.has(table):
            return self.read(table, workspaces)
        return empty_table(self.spark, table.schema)

    def read_apart(
        self, table: Table, label: str, workspaces: Collection[int] | None = None
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the bulk rows still under a ``Rewrite`` label (or None) and all other rows."""
        if not self.holds(table):
            return None, self.read_or_empty(table, workspaces)
        bulk_entry, other_entry = self._tables[table.name].split(label)
        bulk_df = (
            self._read_stored(table, bulk_entry, workspaces)
            if bulk_entry.parts
            else None
        )
        return bulk_df, self._read_stored(table, other_entry, workspaces)

    def stream(self, table: Table, files_per_step: int | None = None) -> DataFrame:
        """Stream the files that the platform adds to one of its tables."""
        if self.source:
            return self.source.stream(table, files_per_step)
        path = self.folder.child(f"{table.name}.parquet")
        return stream_table(self.spark, path, table, files_per_step)

    def _workspaces_of(self, table: Table) -> set[int] | None:
        """Return the table's workspace ids, or None if it is not partitioned by workspace."""
        if not self.source:
            return self._workspaces_in(f"{table.name}.parquet") or None
        if not self.holds(table):
            return self.source._workspaces_of(table)
        if not table.by_workspace:
            return None
        return self._showing_through(table).union(
            *self._tables[table.name].parts.values()
        )

    def _workspaces_in(self, folder: str) -> set[int]:
        names = self.folder.names(f"{folder}/{_WORKSPACE_PARTITION_PREFIX}*")
        return {int(name.removeprefix(_WORKSPACE_PARTITION_PREFIX)) for name in names}

    def _showing_through(self, table: Table) -> set[int]:
        """Return the workspaces of a published table that are still read from the source."""
        shadowed_ids = self._tables[table.name].hidden
        if shadowed_ids is None:
            return set()
        return (self.source._workspaces_of(table) or set()).difference(shadowed_ids)

    def _folders(self) -> list[Folder]:
        return [self.folder, *(self.source._folders() if self.source else [])]

    def _read_stored(
        self, table: Table, entry: _Stored, workspaces: Collection[int] | None
    ) -> DataFrame:
        base_path = self.folder.child(table.name)
        schema = StructType(
            [
                *StructType.fromJson(entry.schema),
                *columns(**{_VERSION_PARTITION_COLUMN: TEXT}),
            ]
        )
        if paths := [f"{base_path}/{folder}" for folder in entry.folders(workspaces)]:
            df = self.spark.read.load(paths, "parquet", schema, basePath=base_path)
        else:
            df = empty_table(self.spark, schema)
        df = filter_workspaces(
            enforce_schema(df.drop(_VERSION_PARTITION_COLUMN), table), workspaces
        )
        unshadowed_ids = set() if entry.hidden is None else self._showing_through(table)
        if unshadowed_ids := (
            unshadowed_ids
            if workspaces is None
            else unshadowed_ids.intersection(workspaces)
        ):
            return df.unionByName(
                self.source.read(table, unshadowed_ids), allowMissingColumns=True
            )
        return df


class Target(Warehouse):
    """A writable warehouse that overlays a source.

    Args:
        source: The job's input directory. It must be the same for all jobs that share a target.
        folder: The output directory. Defaults to a new one in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None):
        super().__init__(spark, folder or new_scratch_uri(spark, "output"))
        if self.source is None:
            self.source = Warehouse(spark, source)
        elif not self.source.folder.is_same(Folder(spark, source)):
            raise ValueError(
                f"{self.folder.uri} belongs to the source {self.source.folder.uri}"
            )
        for input_dir in self.source._folders():
            if self.folder.overlaps(input_dir):
                raise ValueError(
                    f"the target {self.folder.uri} overlaps the input {input_dir.uri}"
                )

    def reopened(self) -> "Target":
        """Return a new snapshot of this target at its latest version."""
        return Target(self.spark, self.source.folder.uri, self.folder.uri)

    def touched(self, table: Table, rows: DataFrame) -> list[int] | None:
        """Return the workspace ids in ``rows``, or None if the table is not partitioned yet."""
        return None if self._workspaces_of(table) is None else list_workspaces(rows)

    def publish(
        self,
        replace: TableFrames | None = None,
        *,
        append: TableFrames | None = None,
        merge: TableFrames | None = None,
        rewrite: Mapping[Table, Rewrite] | None = None,
        marks: Mapping[str, object] | None = None,
    ) -> None:
        """Commit changes to several tables atomically; an interrupted run changes none of them.

        Args:
            replace: The full new contents of a table.
            append: Rows to append to a table. Rows already in the target are not rewritten.
            merge: Rows to ``upsert`` by the table's key. Only their workspaces are rewritten.
            rewrite: An update to a subset of a table's rows.
            marks: Small metadata values to store with the version, such as stream progress.

        Raises:
            FileExistsError: Another run has published to the target since it was opened.
        """
        operations = [
            (self._replace, replace),
            (self._append, append),
            (self._merge, merge),
            (self._rewrite, rewrite),
        ]
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                table.name: pool.submit(inherit_properties(write), table, change)
                for write, changes in operations
                for table, change in (changes or {}).items()
            }
        entries = self._tables | {
            name: future.result() for name, future in futures.items()
        }
        manifest = {
            "version": self.version + 1,
            "source": self.source.folder.uri,
            "marks": self.marks | dict(marks or {}),
            "tables": {name: asdict(entry) for name, entry in entries.items()},
        }
        self.folder.create_text(
            f"{_VERSIONS_DIR}/{manifest['version']:09d}.json", json.dumps(manifest)
        )
        self.version, self.marks, self._tables = (
            manifest["version"],
            manifest["marks"],
            entries,
        )

    def _replace(
        self, table: Table, rows: DataFrame, in_place: DataFrame | None = None
    ) -> _Stored:
        rows = enforce_schema(rows, table)
        part = self._new_part()
        write_table(rows, self.folder.child(f"{table.name}/{part}"), table, in_place)
        workspace_ids = (
            sorted(self._workspaces_in(f"{table.name}/{part}"))
            if table.by_workspace
            else None
        )
        return _Stored(rows.schema.jsonValue(), {part: workspace_ids})

    def _append(self, table: Table, rows: DataFrame) -> _Stored:
        if not self.holds(table):
            return self._replace(
                table,
                self.read_or_empty(table).unionByName(enforce_schema(rows, table)),
            )
        old_entry = self._tables[table.name]
        return _Stored(
            old_entry.schema,
            old_entry.parts | self._replace(table, rows).parts,
            old_entry.hidden,
        )

    def _merge(self, table: Table, rows: DataFrame) -> _Stored:
        workspaces = self.touched(table, rows)
        change = Rewrite(
            lambda existing_df: upsert(existing_df, rows, table.key),
            F.lit(True),
            workspaces,
        )
        return self._rewrite(table, change)

    def _rewrite(self, table: Table, change: Rewrite) -> _Stored:
        new_entry = self._apply(table, change)
        bulk_parts = (
            self._tables[table.name].split(change.label)[0].parts
            if self.holds(table)
            else {}
        )
        if change.bulk is not None:
            part = f"{self._new_part()}-{change.label}"
            write_bulk(
                enforce_schema(change.bulk, table),
                self.folder.child(f"{table.name}/{part}"),
            )
            bulk_parts[part] = sorted(self._workspaces_in(f"{table.name}/{part}"))
        return _Stored(new_entry.schema, new_entry.parts | bulk_parts, new_entry.hidden)

    def _apply(self, table: Table, change: Rewrite) -> _Stored:
        # A table not yet partitioned by workspace is rewritten in full on its first change.
        is_partitioned = table.by_workspace and self._workspaces_of(table) is not None
        workspaces = change.workspaces if is_partitioned else None
        _, existing_df = self.read_apart(table, change.label, workspaces)
        affected_df = existing_df.where(change.where)
        unchanged_df = delete_where(existing_df, change.where)
        if change.keys is not None:
            affected_df, unmatched_df = split_by_bloom_filter(
                affected_df, change.keys, table.key
            )
            unchanged_df = unchanged_df.unionByName(unmatched_df)
        affected_df = change.apply(affected_df)
        if not is_partitioned:
            return self._replace(table, affected_df.unionByName(unchanged_df))
        new_entry = self._replace(table, affected_df, in_place=unchanged_df)
        if workspaces is None:
            return new_entry
        old_entry = self._tables.get(
            table.name, _Stored(new_entry.schema, {}, hidden=[])
        )
        retained_parts = {
            part: sorted(set(ids).difference(workspaces))
            for part, ids in old_entry.parts.items()
        }
        parts = {
            part: ids for part, ids in (retained_parts | new_entry.parts).items() if ids
        }
        shadowed_ids = (
            None
            if old_entry.hidden is None
            else sorted({*old_entry.hidden, *workspaces})
        )
        return _Stored(new_entry.schema, parts, shadowed_ids)

    def _new_part(self) -> str:
        return _version_partition_prefix(self.version + 1) + uuid.uuid4().hex[:12]


def _version_partition_prefix(version: int) -> str:
    return f"{_VERSION_PARTITION_COLUMN}={version:09d}-"
