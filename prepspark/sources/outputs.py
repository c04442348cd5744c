"""Versioned job outputs that are published atomically.

Every run writes a new version folder and then marks it as published. Readers use the latest published
version, so a rerun supersedes the previous result, a failed run leaves it intact, and a mistyped path can't
destroy data. Old versions are left to the storage's retention policy. A folder supports one writer at a time.

From version 1000 onward, versions are grouped into subfolders of 1000 each, so even a stream that has run for years
finds its latest version with two small folder listings.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from prepspark.errors import InputError
from prepspark.session import run_concurrently
from prepspark.sources import files
from prepspark.sources.scratch import new_scratch_path

DATASET = "dataset"
_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]{8}")
# Group folders sort after their sibling version folders.
_VERSION_GROUP_PATTERN = re.compile(r"versions-from-[0-9]{8}")
_VERSIONS_PER_GROUP = 1000


@dataclass(frozen=True)
class Version:
    """The folder of tables and reports written by a single run."""

    spark: SparkSession
    folder: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def holds(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return the written rows."""
        df.write.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written DataFrames by name."""
        written = run_concurrently(
            self.spark,
            *(partial(self.write_table, name, df) for name, df in tables.items()),
        )
        return dict(zip(tables, written))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_records(self, name: str, records: Iterable[Mapping[str, Any]]) -> None:
        files.write_records(self.spark, self.path(f"{name}.json"), records)

    def read_records(self, name: str) -> list[dict[str, Any]]:
        return files.read_records(self.spark, self.path(f"{name}.json"))


@dataclass(frozen=True)
class Output:
    """A job's output folder, which resolves to its latest published version."""

    spark: SparkSession
    folder: str

    def versions(self) -> Iterator[Version]:
        """Yield the published versions, latest first. Version groups are listed lazily."""
        for name in reversed(files.list_names(self.spark, self.folder)):
            if _VERSION_GROUP_PATTERN.fullmatch(name):
                yield from Output(self.spark, f"{self.folder}/{name}").versions()
            elif match := _VERSION_NAME_PATTERN.fullmatch(name):
                version = Version(self.spark, f"{self.folder}/{name}", int(match[1]))
                if version.holds(_PUBLISHED_MARKER):
                    yield version

    def name_of(self, version: Version) -> str:
        """Return the version's path relative to this folder, which stays valid if the folder is moved."""
        return version.folder.removeprefix(f"{self.folder}/")

    def newest(self) -> Version | None:
        return next(self.versions(), None)

    def current(self) -> Version:
        version = self.newest()
        if version is None:
            raise InputError(f"Nothing has been published in {self.folder}")
        return version

    def has_reached(self, number: int) -> bool:
        """Return whether version `number` or a later one is published."""
        version = self.newest()
        return version is not None and version.number >= number

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to. It supersedes the current one if the block exits without an error."""
        if number is None:
            latest = self.newest()
            number = latest.number + 1 if latest else 1
        group_start = number - number % _VERSIONS_PER_GROUP
        parent = (
            f"{self.folder}/versions-from-{group_start:08d}"
            if group_start
            else self.folder
        )
        version = Version(
            self.spark, f"{parent}/v{number:08d}-{uuid.uuid4().hex[:8]}", number
        )
        yield version
        files.write_text(self.spark, version.path(_PUBLISHED_MARKER), "")


def resolve_job_folder(spark: SparkSession, job_dir: str | None) -> str:
    """Return `job_dir` if set, otherwise a new path in the cluster's shared scratch space."""
    return job_dir or new_scratch_path(spark, "job")


def publish_dataset(
    df: DataFrame,
    job_dir: str | None,
    **reports: DataFrame | Iterable[Mapping[str, Any]],
) -> DataFrame:
    """Publish a dataset with its reports (DataFrames or small collections of records) and return the written rows."""
    spark = df.sparkSession
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        tables = {
            name: report
            for name, report in reports.items()
            if isinstance(report, DataFrame)
        }
        for name in reports.keys() - tables.keys():
            version.write_records(name, reports[name])
        return version.write_tables(**tables, **{DATASET: df})[DATASET]


def publish_reports(
    spark: SparkSession, job_dir: str | None, **reports: Iterable[Mapping[str, Any]]
) -> None:
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        for name, records in reports.items():
            version.write_records(name, records)
