"""Atomic output writes and resumable runs.

Each output is written to a hidden staging path and then renamed, so an output that exists is
complete. As with streaming checkpoints, the file system must support atomic directory renames.
Existing outputs are never overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import resolve_hadoop_path, new_temp_path
from foldwise.sources.tables import table_path

Saved = TypeVar("Saved")

_RUN_MARKER_PREFIX = "_run-"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists on any file system that Spark supports."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, and rename it to ``path`` if the block succeeds."""
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    parent_dir = fs.makeQualified(target_path).getParent().toString()
    _, staging_path = resolve_hadoop_path(
        spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path.toString()
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {path}")
    finally:
        fs.delete(staging_path, True)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` as Parquet to a new path and read it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(str(path))


def publish_tables_atomically(tables: Mapping[str, DataFrame], path: str) -> None:
    """Atomically write several tables, such as the components of a model, to one directory."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, path) as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")


def _describe_input(spark: SparkSession, path: str) -> list[tuple]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        raise FileNotFoundError(path)
    metadata = []
    for status in statuses:
        summary = fs.getContentSummary(status.getPath())
        sizes = summary.getFileCount(), summary.getLength()
        metadata.append(
            (status.getPath().toString(), status.getModificationTime(), *sizes)
        )
    return metadata


@dataclass(frozen=True)
class Run:
    """A job's output directory. Each step is computed once and reused across restarts."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        job_name: str,
        out_dir: str | None,
        input_paths: Sequence[str] = (),
        settings: object = None,
    ) -> Run:
        """Start or resume a run in ``out_dir``, defaulting to a new path in the shared directory.

        A marker file records a fingerprint of the job name, its settings, and the sizes and
        modification times of its inputs. A mismatch raises ``ValueError``, because resuming would
        reuse stale step outputs.
        """
        run_dir = (
            str(out_dir).rstrip("/") if out_dir else new_temp_path(spark, job_name)
        )
        identity = repr(
            (job_name, settings, [_describe_input(spark, path) for path in input_paths])
        )
        marker = _RUN_MARKER_PREFIX + hashlib.sha256(identity.encode()).hexdigest()[:16]
        markers = [
            name
            for name in list_dir(spark, run_dir)
            if name.startswith(_RUN_MARKER_PREFIX)
        ]
        if not markers:
            fs, marker_path = resolve_hadoop_path(spark, f"{run_dir}/{marker}")
            fs.createNewFile(marker_path)
        elif markers != [marker]:
            raise ValueError(f"{run_dir} holds a run with other inputs or settings")
        return cls(spark, run_dir)

    @classmethod
    def over_tables(
        cls,
        spark: SparkSession,
        job_name: str,
        out_dir: str | None,
        data_dir: str,
        *table_names: str,
        settings: object = None,
    ) -> Run:
        """Open a run whose inputs are the named tables in ``data_dir``. See ``open``."""
        input_paths = [table_path(data_dir, name) for name in table_names]
        return cls.open(spark, job_name, out_dir, input_paths, settings)

    def path(self, name: str) -> str:
        """Return the output path of the step ``name``."""
        return f"{self.folder}/{name}"

    def section(self, name: str) -> Run:
        """Return a nested run that groups related steps in a subdirectory."""
        return Run(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table ``name``, building and publishing it first if it does not exist."""
        if exists(self.spark, self.path(name)):
            return self.spark.read.parquet(self.path(name))
        return publish_table(build(), self.path(name))

    def saved(
        self, name: str, artifact_cls: type[Saved], build: Callable[[], Saved]
    ) -> Saved:
        """Load a model or other artifact with ``save`` and ``load``, building it if missing."""
        if not exists(self.spark, self.path(name)):
            build().save(self.path(name))
        return artifact_cls.load(self.spark, self.path(name))
