"""Publish the lake to another location as atomic, versioned releases.

Published data is immutable. Partitions are transferred in batches (*parcels*), a release is a
manifest mapping each partition to its parcel, and a small commit marker makes a release current.
Readers therefore see a complete release even if a transfer fails, and rollback needs no source.

    parcels/<id>/year=YYYY/month=MM/store=ID/    sales line data
    manifests/<id>/                              one row per partition
    log/<sequence>                               commit marker for the release made current
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.operators.fingerprint import compute_transfer_checksums
from salesmart.operators.joins import join_lookup
from salesmart.schema import INT, LINE_COLUMNS, LINE_SCHEMA, TEXT, build_schema
from salesmart.session import create_local_dataframe, fast_file_listing
from salesmart.sources.lake import (
    PARTITION_SCHEMA,
    PARTITION_KEY,
    Lake,
    Partition,
    partition_columns,
)
from salesmart.sources.object_store import ObjectStore
from salesmart.sources.tables import UnfinishedWriteError
from salesmart.workspace import materialize

MANIFEST_SCHEMA = build_schema(
    PARTITION_SCHEMA, checksum=TEXT, parcel=TEXT, sent_in=INT
)
_CONTENT_KEY = [*PARTITION_KEY, "checksum"]


class ReleaseError(RuntimeError):
    """Raised when a release does not exist or fails checksum verification."""


class PublishedLake:
    """Releases stored at a path or URI. Supports only one publisher at a time."""

    def __init__(
        self, spark: SparkSession, uri: str, store: ObjectStore | None = None
    ) -> None:
        self.spark = spark
        self.root = store.attach(spark, uri) if store else str(uri)

    def read(self, release: int | None = None) -> DataFrame:
        """Read a release (the current one by default) with partition columns and ``sent_in``."""
        manifest = self.manifest(release)
        folders = [
            self.parcel(row.parcel).table.partition_folder(
                Partition(*row[:3]).as_written()
            )
            for row in manifest.collect()
        ]
        with fast_file_listing(self.spark):
            lines = self.spark.read.load(
                folders, "parquet", LINE_SCHEMA, recursiveFileLookup=True
            )
        partition_releases = manifest.select(*PARTITION_KEY, "sent_in")
        return join_lookup(
            lines.withColumns(partition_columns()), partition_releases, PARTITION_KEY
        )

    def manifest(self, release: int | None = None) -> DataFrame:
        entries = [
            entry for entry in self._log() if release in (None, entry["release"])
        ]
        if entries:
            folder = filesystem.join(self.root, "manifests", entries[-1]["manifest"])
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(folder)
        if release is not None:
            raise ReleaseError(f"there is no release {release}")
        return create_local_dataframe(self.spark, [], MANIFEST_SCHEMA)

    def publish(self, source: Lake) -> int:
        """Transfer and verify changed partitions, commit the release, and return its number."""
        staged = self.prepare(source)
        for _ in staged.send():
            pass
        self._make_current(staged.number, staged.manifest)
        return staged.number

    def roll_back(self, release: int) -> None:
        self._make_current(release, self.manifest(release))

    def prepare(self, source: Lake) -> StagedRelease:
        """Plan the next release, grouping new and changed partitions into one parcel per year."""
        release_number = 1 + max((entry["release"] for entry in self._log()), default=0)
        is_changed = F.isnull("parcel")
        # Parcels are content-addressed, so a retry can skip those already transferred.
        checksums = F.collect_list(F.when(is_changed, F.col("checksum")))
        checksums = F.sort_array(checksums.over(Window.partitionBy("year")))
        manifest = (
            _compute_partition_checksums(source)
            .join(self.manifest(), _CONTENT_KEY, "left")
            .withColumn(
                "parcel", F.coalesce("parcel", F.sha2(F.array_join(checksums, ""), 256))
            )
            .fillna({"sent_in": release_number})
        )
        return StagedRelease(self, source, release_number, materialize(manifest))

    def parcel(self, name: str) -> Lake:
        return Lake(self.spark, filesystem.join(self.root, "parcels", name))

    def _log(self) -> list[dict]:
        folder = filesystem.join(self.root, "log")
        names = filter(str.isdigit, filesystem.list_directory(self.spark, folder))
        marker_paths = (filesystem.join(folder, name) for name in names)
        return [
            json.loads(filesystem.read_marker(self.spark, path))
            for path in marker_paths
        ]

    def _make_current(self, release: int, manifest: DataFrame) -> None:
        entry = {"release": release, "manifest": uuid.uuid4().hex}
        manifest.write.parquet(
            filesystem.join(self.root, "manifests", entry["manifest"])
        )
        marker_path = filesystem.join(self.root, "log", f"{len(self._log()):012d}")
        filesystem.write_marker(self.spark, marker_path, json.dumps(entry))


@dataclass(frozen=True)
class StagedRelease:
    """An uncommitted release that is not yet visible to readers."""

    target: PublishedLake
    source: Lake
    number: int
    manifest: DataFrame

    def send(self) -> Iterator[str]:
        """Transfer missing or incomplete parcels, yielding each parcel name once verified."""
        pending = self.manifest.filter(F.col("sent_in") == self.number)
        parcels = pending.groupBy("parcel").agg(F.collect_list(F.struct(*_CONTENT_KEY)))
        for name, expected_checksums in sorted(parcels.collect()):
            parcel = self.target.parcel(name)
            if not _matches_checksums(parcel, expected_checksums):
                partitions = [
                    Partition(*row[:3]).as_written() for row in expected_checksums
                ]
                parcel.replace(self.source.table.read_partitions(partitions))
                if not _matches_checksums(parcel, expected_checksums):
                    raise ReleaseError(
                        f"parcel {name} differs from its source after the transfer"
                    )
            yield name


def _compute_partition_checksums(lake: Lake) -> DataFrame:
    return compute_transfer_checksums(lake.read(), PARTITION_KEY, LINE_COLUMNS)


def _matches_checksums(parcel: Lake, expected_checksums: list) -> bool:
    try:
        return sorted(_compute_partition_checksums(parcel).collect()) == sorted(
            expected_checksums
        )
    except UnfinishedWriteError:
        return False
