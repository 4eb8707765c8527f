"""Parquet output tables, all partitioned by tenant."""

import json
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.columns import TENANT
from encore.errors import MissingInputError
from encore.operators.joins import join_lookup, union_by_name
from encore.session import session_defaults
from encore.sources.files import Location
from encore.sources.schemas import check_schema

_SCHEMA_FILE = "_schema.json"
_RETIRED_FILE = "_RETIRED"
_INHERITED_FILE = "_inherited.json"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, each task sorts its rows by partition before writing, which would spill the panel to disk.
# Concurrent writers keep one file open per partition and only fall back to sorting above this limit.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# The JVM does not JIT-compile methods above this size, which codegen would exceed for expressions over all features.
_CODEGEN_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class TenantTable:
    """A partitioned Parquet table in which each tenant can be read and written independently.

    The schema is saved alongside the data after the first successful write. It acts as a commit marker that
    distinguishes a complete table from a failed write, and allows an empty table to be read.
    """

    def __init__(self, folder: Location, outer_partitions: Sequence[str] = ()):
        self.folder = folder
        self._partition_columns = (*outer_partitions, TENANT)

    def exists(self) -> bool:
        return (self.folder / _SCHEMA_FILE).exists()

    def schema(self) -> StructType:
        if not self.exists():
            raise MissingInputError(f"no table has been stored at {self.folder}")
        return StructType.fromJson(json.loads((self.folder / _SCHEMA_FILE).read_text()))

    def tenants(self) -> list[str]:
        """List the tenants that have data, using only the partition directory names."""
        return sorted(
            {_parse_partition_tenant(partition) for partition in self._partitions()}
        )

    def read(self, tenants: Collection[str] | None = None) -> DataFrame:
        """Read the given ``tenants`` (all by default) without listing other tenants' files."""
        schema = self.schema()
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", str(self.folder)
        )
        df = reader.parquet(*map(str, self._partitions(tenants)))
        # Empty strings in partition columns are read back as null. These columns are never null, so restore them.
        return df.fillna("", self._partition_columns).select(*schema.names)

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace(self, df: DataFrame, covering: Collection[str] = ()) -> None:
        """Overwrite only the partitions present in ``df``.

        ``covering`` lists the tenants for which ``df`` is a full refresh. Their existing partitions that are absent
        from ``df`` are marked as retired, so that reads skip the stale rows.
        """
        previous_files = [
            (partition, partition.names()) for partition in self._partitions(covering)
        ]
        self._write(df, "overwrite")
        for partition, file_names in previous_files:
            if partition.names() == file_names:
                (partition / _RETIRED_FILE).create()

    def _write(self, df: DataFrame, mode: str) -> None:
        if self.exists():
            check_schema(f"rows for {self.folder}", df.schema, self.schema())
        writer = df.write.partitionBy(*self._partition_columns).option(
            "partitionOverwriteMode", "dynamic"
        )
        with session_defaults(
            df.sparkSession, _CONCURRENT_WRITER_CONFIG | _CODEGEN_CONFIG
        ):
            writer.parquet(str(self.folder), mode=mode)
        (self.folder / _SCHEMA_FILE).create(df.schema.json())

    def _partitions(self, tenants: Collection[str] | None = None) -> list[Location]:
        folders = [self.folder]
        for column in self._partition_columns:
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if name.startswith(f"{column}=")
            ]
        selected = [
            folder
            for folder in folders
            if tenants is None or _parse_partition_tenant(folder) in tenants
        ]
        return [folder for folder in selected if not (folder / _RETIRED_FILE).exists()]


def _parse_partition_tenant(partition: Location) -> str:
    name = unquote(partition.name.removeprefix(f"{TENANT}="))
    return "" if name == _DEFAULT_PARTITION else name


class KeyedTable:
    """A merge-on-read table that supports upserts by key, stored as a full snapshot followed by change sets.

    Each write creates a new version folder that only becomes visible once committed. As a result, an upsert's cost is
    proportional to its changes, an interrupted write leaves the previous version readable, and upserts are idempotent.
    Multiple jobs can upsert and compact concurrently.
    """

    def __init__(self, folder: Location, keys: Sequence[str], compact_after: int = 16):
        self.folder = folder
        self.keys = tuple(keys)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        return self._read(self._live_versions())

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate and null keys are allowed, but upserts never match null keys."""
        TenantTable(self.folder.next_version("snapshot")).append(df)

    def upsert(self, changes: DataFrame) -> None:
        """Insert ``changes``, replacing all existing rows with the same key. Expects one row per non-null key."""
        versions = self._live_versions()
        if not versions:
            self.reset(changes)
            return
        schema = versions[0].schema()
        change_set = TenantTable(self.folder.next_version("changes"))
        check_schema(f"changes for {self.folder}", changes.schema, schema)
        change_set.append(changes.select(*schema.names))
        if any(
            _is_snapshot(version) and version.name > change_set.folder.name
            for version in self.folder.versions()
        ):
            # A concurrent compaction started during this write and may have missed these changes, so reapply them.
            self.upsert(change_set.read())
        elif len(versions) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot. Files of unchanged tenants are referenced, not rewritten."""
        if len(self._live_versions()) <= 1:
            return
        # Reserve the snapshot version before reading the table, so that later upserts are applied on top of it.
        snapshot = self.folder.next_version("snapshot")
        snapshot.make_folder()
        versions = self._live_versions()
        changed_tenants = {
            tenant for change_set in versions[1:] for tenant in change_set.tenants()
        }
        inherited = {
            tenant: version
            for tenant, version in _get_tenant_versions(versions[0]).items()
            if tenant not in changed_tenants
        }
        (snapshot / _INHERITED_FILE).create(json.dumps(inherited))
        TenantTable(snapshot).append(self._read(versions, changed_tenants))

    def superseded_folders(self) -> list[str]:
        """List older versions that the current snapshot no longer references, which a retention policy can delete."""
        if not (live_versions := self._live_versions()):
            return []
        older_versions = (
            version
            for version in self.folder.versions()
            if version.name < live_versions[0].folder.name
        )
        referenced = set(_get_tenant_versions(live_versions[0]).values())
        return [
            str(version) for version in older_versions if version.name not in referenced
        ]

    def _live_versions(self) -> list[TenantTable]:
        """Return the latest committed snapshot and the committed, non-empty change sets after it, oldest first."""
        change_sets = []
        for version in filter(
            TenantTable.exists, map(TenantTable, self.folder.versions())
        ):
            if _is_snapshot(version.folder):
                return [version, *change_sets]
            if version.tenants():
                change_sets.insert(0, version)
        return []

    def _read(
        self, versions: Sequence[TenantTable], tenants: Collection[str] | None = None
    ) -> DataFrame:
        if not versions:
            raise MissingInputError(f"no table has been stored at {self.folder}")
        tenants_by_version = {versions[0].folder.name: []}
        for tenant, version_name in _get_tenant_versions(versions[0]).items():
            if tenants is None or tenant in tenants:
                tenants_by_version.setdefault(version_name, []).append(tenant)
        snapshot = union_by_name(
            TenantTable(self.folder / version_name).read(tenant_ids)
            for version_name, tenant_ids in tenants_by_version.items()
        )
        if not (change_sets := [version.read(tenants) for version in versions[1:]]):
            return snapshot
        changes = self._newest_per_key(change_sets)
        unchanged = join_lookup(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(changes).select(*snapshot.columns)

    def _newest_per_key(self, change_sets: Sequence[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        values = F.struct(
            *(name for name in change_sets[0].columns if name not in self.keys)
        )
        changes = union_by_name(
            df.withColumn("_version", F.lit(version))
            for version, df in enumerate(change_sets)
        )
        return (
            changes.groupBy(*self.keys)
            .agg(F.max_by(values, "_version").alias("_row"))
            .select(*self.keys, "_row.*")
        )


def _is_snapshot(version: Location) -> bool:
    return version.name.endswith("snapshot")


def _get_tenant_versions(snapshot: TenantTable) -> dict[str, str]:
    """Map each tenant in a snapshot to the name of the version that contains its data files."""
    manifest = snapshot.folder / _INHERITED_FILE
    inherited = json.loads(manifest.read_text()) if manifest.exists() else {}
    return inherited | dict.fromkeys(snapshot.tenants(), snapshot.folder.name)
