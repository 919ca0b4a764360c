"""Persist pipeline stage results so that a failed run can resume without recomputing completed stages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackfence.sources.commits import CommitLog

log = logging.getLogger(__name__)


class StageResultStore:
    """A folder with one Parquet table per stage and a commit log that records which stages are complete.

    A stage is written to ``<folder>/<stage>``. Output from a failed attempt is never deleted or read,
    so retries write to ``<stage>-2`` and so on.

    Raises:
        ValueError: a file in ``inputs`` has been added, removed or modified since the stored results were written.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str]):
        self._spark = spark
        self._log = CommitLog(spark, folder)
        self._version, metadata = self._log.latest()
        fingerprint = _fingerprint_files(spark, inputs)
        self._note = metadata or {"inputs": fingerprint, "attempts": {}, "complete": {}}
        if self._note["inputs"] != fingerprint:
            raise ValueError(
                f"{folder} holds the results of other input files; name a new folder"
            )

    def __contains__(self, stage: str) -> bool:
        return stage in self._note["complete"]

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self._spark.read.parquet(
            f"{self._log.folder}/{self._note['complete'][stage]}"
        )

    def write(self, stage: str, df: DataFrame) -> None:
        """Write a stage's output, then mark the stage as complete."""
        attempt = self._note["attempts"].get(stage, 0) + 1
        subdir = stage if attempt == 1 else f"{stage}-{attempt}"
        self._commit("attempts", stage, attempt)
        df.write.parquet(f"{self._log.folder}/{subdir}")
        self._commit("complete", stage, subdir)
        log.info("%s is complete in %s/%s", stage, self._log.folder, subdir)

    def _commit(self, section: str, stage: str, value: int | str) -> None:
        metadata = {**self._note, section: {**self._note[section], stage: value}}
        self._log.add(self._version + 1, metadata)
        self._version, self._note = self._version + 1, metadata


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the paths, sizes and modification times of all files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
