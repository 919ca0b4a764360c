"""A versioned commit log that records which output directories are complete.

Spark can't write multiple tables atomically, so jobs always write to new directories and then add a
small manifest that lists them. Readers use the latest manifest and never see partial writes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Parts created by this process, keyed by parent directory. No other parts are ever deleted.
_process_owned_parts: dict[str, list[str]] = {}


class ConcurrentRunError(RuntimeError):
    """Another run committed first. Nothing was changed, so this run is safe to retry."""


class CommitLog:
    """A directory of data parts, with manifests in ``_commits``, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = str(base_dir).rstrip("/")
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._notes = self._path(self.folder, "_commits")
        self._files = self._notes.getFileSystem(self._hadoop_conf)
        self._uri = self.outside_part(self.folder)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, or ``(0, {})`` before the first commit."""
        sorted_statuses = self._files.globStatus(self._path(self._notes, "*.json"))
        if not sorted_statuses:
            return 0, {}
        latest_path = sorted_statuses[-1].getPath()
        with closing(self._files.open(latest_path)) as stream:
            return int(latest_path.getName().removesuffix(".json")), json.loads(
                bytes(stream.readAllBytes())
            )

    def add(self, version: int, manifest: dict) -> None:
        """Commit a manifest by writing it to a temporary file and renaming it into place."""
        temp_path = self._path(self._notes, f"draft-{uuid.uuid4().hex}")
        manifest_path = self._path(self._notes, f"{version:010d}.json")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(manifest, indent=1).encode())
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            self._files.delete(temp_path, False)
            raise ConcurrentRunError(f"{manifest_path} was written by another run")

    def new_part(self, subdir: str) -> str:
        """Allocate a unique part path under ``subdir``, relative to the base directory."""
        part = f"{subdir}/{uuid.uuid4().hex}"
        _process_owned_parts.setdefault(f"{self._uri}/{subdir}", []).append(
            f"{self._uri}/{part}"
        )
        return part

    def delete_own_parts(self, subdir: str) -> None:
        """Delete the parts under ``subdir`` that this process created."""
        for part_uri in _process_owned_parts.pop(f"{self._uri}/{subdir}", []):
            self._files.delete(self._path(part_uri), True)

    def paths_other_than(
        self, parts: Collection[str], subdir: str = "[^_]*"
    ) -> list[str]:
        """List superseded or uncommitted paths not in ``parts``, under ``subdir`` or all data directories."""
        partly_used_dirs, candidates = {part.rpartition("/")[0] for part in parts}, []
        for part_dir in self._matching(f"{subdir}/*"):
            candidates += (
                self._matching(f"{part_dir}/[^_.]*")
                if part_dir in partly_used_dirs
                else [part_dir]
            )
        return [self.path_of(part) for part in candidates if part not in parts]

    def path_of(self, part: str) -> str:
        """Resolve a part to its full path."""
        return part if ":" in part else f"{self.folder}/{part}"

    def part_at(self, encoded_uri: str) -> str:
        """Convert a file URI from Spark to a part: a relative path inside the base directory, else a full URI."""
        return re.sub(r"^(\w+:)///", r"\1/", unquote(encoded_uri)).removeprefix(
            f"{self._uri}/"
        )

    def _matching(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._path(self.folder, pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self._uri}/")
            for status in statuses
        ]

    def outside_part(self, path: str) -> str:
        """Return the fully qualified URI of an external path, so it doesn't depend on the working directory."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._hadoop_conf)
            .makeQualified(hadoop_path)
            .toString()
        )
