"""The output directory for a job's tables and run report."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sirengrid.runtime import map_concurrently, new_scratch_path
from sirengrid.sources.files import Files
from sirengrid.sources.tables import CSV, load_table, build_writer

log = logging.getLogger("sirengrid")


@dataclass(frozen=True)
class Output:
    """Named tables under one directory. Writing to an existing name overwrites only that table."""

    spark: SparkSession
    folder: str
    fmt: str = CSV

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str | None = None) -> None:
        """Write a table. Sort order is preserved across files when read in filename order."""
        build_writer(df, fmt or self.fmt).save(self.path(name))

    def store(self, name: str, df: DataFrame, fmt: str | None = None) -> DataFrame:
        """Write a table and read it back from storage."""
        self.write(name, df, fmt)
        return load_table(self.spark, self.path(name), df.schema, fmt or self.fmt)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call `store` on several tables concurrently."""
        stored = map_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return dict(zip(tables, stored, strict=True))

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and save them to `reports/<name>.json`."""
        log.info("%s: %s", name, metrics)
        Files(self.spark).write_note(self.path(f"reports/{name}.json"), metrics)


def open_output(
    spark: SparkSession, out_dir: str | None, *inputs: str, fmt: str = CSV
) -> Output:
    """Return an `Output` for `out_dir`, or for a new scratch directory if it is None.

    `out_dir` must not overlap any input path.
    """
    if out_dir is None:
        out_dir = new_scratch_path(spark, "run")
    else:
        files = Files(spark)
        for input_path in inputs:
            if files.overlap(str(out_dir), str(input_path)):
                raise ValueError(
                    f"the output folder {out_dir} overlaps the input {input_path}"
                )
    log.info("writing to %s", out_dir)
    return Output(spark, str(out_dir).rstrip("/"), fmt)
