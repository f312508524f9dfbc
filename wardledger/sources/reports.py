"""Report storage: one JSON Lines folder per section, read back with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import NumericType, StructType

from wardledger.concurrency import map_concurrently
from wardledger.operators.reshape import conform_to_schema, union_all
from wardledger.sources.folders import child
from wardledger.sources.journal import publishing, require_published
from wardledger.sources.tables import write_table

Tables = Mapping[str, DataFrame]
ProgressCallback = Callable[[str], None]


def ignore_progress(output: str) -> None:
    """Default no-op ``ProgressCallback``. Callbacks receive the name of each completed output."""


def format_summary_lines(metrics: Mapping[str, Column]) -> Column:
    """Format the metrics as a string column with one ``label: value`` line each."""
    width = max(map(len, metrics)) + 2
    lines = [
        concat(lit(f"{label}:".ljust(width)), coalesce(value, lit("n/a")))
        for label, value in metrics.items()
    ]
    return concat_ws("\n", *lines)


@dataclass(frozen=True)
class Section:
    """A report section's schema and row key column. Single-row sections have no ``key``."""

    schema: StructType
    key: str | None = None


@dataclass(frozen=True)
class Report:
    """The layout of a report, which is saved as ``<report folder>/<name>/<section>``.

    ``summaries`` holds functions that build human-readable text from the saved sections.
    """

    name: str
    sections: Mapping[str, Section]
    summaries: Mapping[str, Callable[[Tables], DataFrame]] = field(default_factory=dict)

    def write(
        self,
        spark: SparkSession,
        report_dir: str,
        tables: Tables,
        on_progress: ProgressCallback = ignore_progress,
    ) -> None:
        """Write one table per section, including null fields, overwriting any existing report."""
        folder = child(report_dir, self.name)

        def write_section(name: str) -> None:
            write_table(
                conform_to_schema(tables[name], self.sections[name].schema),
                folder,
                name,
                "json",
            )
            on_progress(f"{self.name}/{name}")

        def write_summary(name: str) -> None:
            write_table(
                self.summaries[name](self._scan(spark, folder)), folder, name, "text"
            )

        with publishing(spark, folder):
            map_concurrently(spark, write_section, self.sections)
            map_concurrently(spark, write_summary, self.summaries)

    def read(self, spark: SparkSession, report_dir: str) -> Tables:
        """Read the saved sections. Values that do not match their declared type become null."""
        folder = child(report_dir, self.name)
        require_published(spark, folder)
        return self._scan(spark, folder)

    def figures(self, spark: SparkSession, report_dir: str) -> DataFrame:
        """Unpivot all saved numeric fields to ``section``, ``row_key``, ``field`` and ``value``."""
        unpivoted_dfs = []
        for name, df in self.read(spark, report_dir).items():
            section = self.sections[name]
            numeric_columns = [
                f.name for f in section.schema if isinstance(f.dataType, NumericType)
            ]
            row_key = col(section.key) if section.key else lit("all")
            id_columns = [lit(name).alias("section"), row_key.alias("row_key")]
            unpivoted_dfs.append(
                df.unpivot(id_columns, numeric_columns, "field", "value")
            )
        return union_all(unpivoted_dfs).withColumn("value", col("value").cast("double"))

    def _scan(self, spark: SparkSession, folder: str) -> Tables:
        return {
            name: spark.read.schema(section.schema).json(child(folder, name))
            for name, section in self.sections.items()
        }
