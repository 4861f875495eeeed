"""Atomic replacement of stored outputs using versioned folders.

Overwriting a folder deletes the old files before the new ones exist. Tables, warehouses and models
are therefore written to a new folder under ``<location>/_versions``, and a commit marker is added
last. Readers use the latest committed version, so an interrupted job does not affect them, and a
job can read the output it is replacing. Concurrent writers to one location are not supported.

This module never deletes data. A retention job can use ``list_superseded_folders`` for cleanup.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from loanrisk.sources import files

_COMMIT_MARKER = "_COMPLETE"

# Writes to the given folder and optionally returns metadata to store in the commit marker.
Writer = Callable[[str], Mapping | None]


class Version(NamedTuple):
    """A committed version's folder and the metadata recorded by its writer."""

    path: str
    notes: dict

    @property
    def parts(self) -> dict[str, str]:
        """Map each part recorded by ``publish_parts`` to its folder in the version that wrote it."""
        versions_root = posixpath.dirname(self.path)
        version_by_part = self.notes.get("parts", {})
        return {
            name: f"{versions_root}/{version_name}/{name}"
            for name, version_name in version_by_part.items()
        }

    @property
    def folders(self) -> dict[str, int]:
        """Map each of a table's data folders to the number of appended batches it contains."""
        versions_root, version_name = posixpath.split(self.path)
        manifest = self.notes.get("folders", {version_name: 0})
        return {
            f"{versions_root}/{name}": batch_count
            for name, batch_count in manifest.items()
        }


def publish(spark: SparkSession, location: str, write: Writer) -> Version:
    """Call ``write`` with a new folder, then commit it as the current version of ``location``."""
    versions_root = _get_versions_root(location)
    existing_versions = files.list_child_names(spark, versions_root)
    version_number = (
        int(existing_versions[-1].partition("-")[0]) + 1 if existing_versions else 1
    )
    path = f"{versions_root}/{version_number:010d}-{uuid.uuid4().hex[:8]}"
    metadata = dict(write(path) or {})
    files.create(spark, f"{path}/{_COMMIT_MARKER}", json.dumps(metadata).encode())
    return Version(path, metadata)


def publish_once(spark: SparkSession, location: str, write: Writer) -> Version:
    """Publish only if no committed version exists, so a restarted job skips completed stages."""
    return get_current_version(spark, location) or publish(spark, location, write)


def publish_parts(
    spark: SparkSession,
    location: str,
    write: Callable[[str], Iterable[str]],
    keep_others: bool,
) -> Version:
    """Publish an output made of subfolders, whose names ``write`` returns.

    With ``keep_others``, existing parts that were not rewritten are referenced rather than copied.
    """
    previous_version = get_current_version(spark, location) if keep_others else None

    def write_parts(folder: str) -> dict:
        new_parts = dict.fromkeys(write(folder), posixpath.basename(folder))
        return {
            "parts": (previous_version.notes["parts"] if previous_version else {})
            | new_parts
        }

    return publish(spark, location, write_parts)


def get_current_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    for path in reversed(_list_version_folders(spark, location)):
        if files.exists(spark, f"{path}/{_COMMIT_MARKER}"):
            return Version(
                path, json.loads(files.read_text(spark, f"{path}/{_COMMIT_MARKER}"))
            )
    return None


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the current version's folder, or ``location`` if it has no committed version."""
    version = (
        None if files.is_file(spark, location) else get_current_version(spark, location)
    )
    return version.path if version else location


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List the older version folders that the current version does not reference."""
    current = get_current_version(spark, location)
    if current is None:
        return []
    referenced = {posixpath.dirname(part) for part in current.parts.values()} | set(
        current.folders
    )
    older_folders = [
        path for path in _list_version_folders(spark, location) if path < current.path
    ]
    return [path for path in older_folders if path not in referenced]


def _list_version_folders(spark: SparkSession, location: str) -> list[str]:
    versions_root = _get_versions_root(location)
    return [
        f"{versions_root}/{name}"
        for name in files.list_child_names(spark, versions_root)
    ]


def _get_versions_root(location: str) -> str:
    return posixpath.join(location, "_versions")
