"""Versioned job outputs.

Each output is stored at ``<folder>/<name>/run=<n>``. Every write creates a new run, which readers
switch to as soon as it is committed. A job that fails mid-write therefore leaves the last
successful output in place, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sparrowmill.sources.csv_files import write_csv
from sparrowmill.sources.locations import Location

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
DOCUMENT_FILENAME = "document.json"


class OutputFolder:
    """Named tables and JSON documents stored under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet run and return a DataFrame backed by the written files."""
        run_dir = self._next_run(name)
        df.write.parquet(run_dir.path)
        self._complete(run_dir)
        return self.spark.read.schema(df.schema).parquet(run_dir.path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        run_dir = self._next_run(name)
        write_csv(df, run_dir.path)
        self._complete(run_dir)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log, an unversioned Parquet directory that accumulates rows across runs."""
        df.write.parquet((self.root / name).path, mode="append")

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.root / name).path)

    def save(self, name: str, document: Mapping) -> str:
        """Write a small JSON document as a new run and return the path to pass to ``load_document``."""
        run_dir = self._next_run(name)
        (run_dir / DOCUMENT_FILENAME).write_text(
            json.dumps(document, ensure_ascii=False, default=str)
        )
        self._complete(run_dir)
        return run_dir.path

    def load(self, name: str) -> dict:
        return load_document(self.spark, self.path_of(name))

    def report(self, name: str, metrics: DataFrame | Mapping) -> None:
        """Log and save job metrics, given as a mapping or a single-row DataFrame."""
        if isinstance(metrics, DataFrame):
            metrics = metrics.first().asDict()
        log.info("%s: %s", name, metrics)
        self.save(name, metrics)

    def has(self, name: str) -> bool:
        return self._current_run(name) is not None

    def path_of(self, name: str) -> str:
        """Return the path of an output's latest committed run."""
        run_dir = self._current_run(name)
        if run_dir is None:
            raise FileNotFoundError(
                f"'{name}' has not been written to {self.root.path}"
            )
        return run_dir.path

    def _run_numbers(self, name: str) -> list[int]:
        children = (self.root / name).names()
        return [
            int(child.removeprefix("run="))
            for child in children
            if child.startswith("run=")
        ]

    def _next_run(self, name: str) -> Location:
        return self.root / f"{name}/run={max(self._run_numbers(name), default=0) + 1}"

    def _current_run(self, name: str) -> Location | None:
        run_dirs = (
            self.root / f"{name}/run={number}"
            for number in sorted(self._run_numbers(name), reverse=True)
        )
        return next(
            (run_dir for run_dir in run_dirs if (run_dir / SUCCESS_MARKER).exists()),
            None,
        )

    @staticmethod
    def _complete(run_dir: Location) -> None:
        marker = run_dir / SUCCESS_MARKER
        if not marker.exists():
            marker.write_text("")


def load_document(spark: SparkSession, path: str) -> dict:
    """Load the JSON document from a specific run directory."""
    return json.loads(Location(spark, f"{path}/{DOCUMENT_FILENAME}").read_text())
