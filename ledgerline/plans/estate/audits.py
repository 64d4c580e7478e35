"""Run the three estate audits as a single resumable job."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from ledgerline.plans.estate.checkout import (
    select_in_scope_files,
    select_project_files,
    read_sources,
)
from ledgerline.plans.estate.code_rules import audit_sources
from ledgerline.plans.estate.drift import RootRule, audit_drift, trace_drift
from ledgerline.plans.estate.source_tree import UNAUDITED_PROJECTS
from ledgerline.plans.estate.usage import (
    SEARCHED_PROJECTS,
    UNSEARCHED_PROJECTS,
    audit_usage,
    trace_usage,
)
from ledgerline.sources.inputs import read_input
from ledgerline.sources.reports import RunMetadata, write_report
from ledgerline.sources.tables import Table


@dataclass(frozen=True)
class Audit:
    """An audit definition: its report builder, input tables and the SQL predicate that identifies findings."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    finding: str


AUDITS = {
    "source_audit": Audit(audit_sources, ("source_files",), "meets_syntax = 'N'"),
    "table_usage_audit": Audit(
        audit_usage, ("index_usage", "source_files"), "found_in_code IS NULL"
    ),
    "catalog_drift_audit": Audit(
        audit_drift, ("catalog_objects", "source_files"), "found = 'N'"
    ),
}


@dataclass(frozen=True)
class Checkout:
    """A source checkout to audit instead of the `source_files` table, with its layout and project roots."""

    path: str
    layout: Sequence[str]
    roots: Sequence[RootRule]

    def audits(self) -> dict[str, Audit]:
        """Return audit definitions that use the `location` and `content` of the checkout's files."""

        def build_source_audit(files: DataFrame) -> DataFrame:
            return audit_sources(
                files.join(
                    select_project_files(files, UNAUDITED_PROJECTS, self.layout),
                    "location",
                )
            )

        def build_usage_audit(index_usage: DataFrame, files: DataFrame) -> DataFrame:
            in_scope_files = select_in_scope_files(
                files, SEARCHED_PROJECTS, UNSEARCHED_PROJECTS
            )
            return trace_usage(
                index_usage, files.join(in_scope_files, "location", "left_semi")
            )

        build_drift_audit = partial(trace_drift, rules=self.roots)
        builders = {
            "source_audit": build_source_audit,
            "table_usage_audit": build_usage_audit,
            "catalog_drift_audit": build_drift_audit,
        }
        return {
            name: replace(AUDITS[name], build=builder)
            for name, builder in builders.items()
        }

    def files(self, table: Table, label: str) -> DataFrame:
        """Return the checkout snapshot stored in `table` under `label`, writing it first if it does not exist."""
        if not table.has(label):
            table.replace(read_sources(table.spark, self.path), label)
        return table.written(label)


class AuditRun:
    """Runs audits with shared run metadata, appending each report to a table in `folder` named after the audit.

    Audit names and inputs are validated on construction, so an invalid call writes nothing. A checkout is listed and
    read once into the `checkout` table and shared by all audits, so a resumed run uses the same snapshot even if the
    branch has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        audit_names: Sequence[str],
        run_metadata: RunMetadata,
        checkout: Checkout | None = None,
    ):
        if not audit_names or not set(audit_names) <= AUDITS.keys():
            raise ValueError(
                f"expected audits among {', '.join(AUDITS)}; got {list(audit_names)}"
            )
        required_tables = {
            table
            for name in audit_names
            for table in AUDITS[name].inputs
            if not checkout or table != "source_files"
        }
        self._inputs = {
            table: read_input(spark, data_dir, table)
            for table in sorted(required_tables)
        }
        if checkout:
            self._inputs["source_files"] = checkout.files(
                Table(spark, f"{folder}/checkout"), run_metadata.label
            )
        self._audits = checkout.audits() if checkout else AUDITS
        self._reports = {name: Table(spark, f"{folder}/{name}") for name in audit_names}
        self._stamp = run_metadata

    def steps(self) -> Iterator[tuple[str, int]]:
        """Write this run's pending reports, yielding the name and row count of each."""
        for name, table in self._reports.items():
            if not table.has(self._stamp.label):
                report = self._audits[name].build(
                    *[self._inputs[source] for source in AUDITS[name].inputs]
                )
                yield name, write_report(
                    report, table, self._stamp, label=self._stamp.label
                ).row_count

    def finish(self) -> DataFrame:
        """Run the remaining steps and return each report's row and finding counts for this run."""
        list(self.steps())
        metadata_columns = [
            value.alias(name) for name, value in self._stamp.columns().items()
        ]
        summaries = [
            table.written(self._stamp.label).select(
                lit(name).alias("audit"),
                count("*").alias("rows_loaded"),
                count_if(expr(AUDITS[name].finding)).alias("findings"),
                *metadata_columns,
            )
            for name, table in self._reports.items()
        ]
        return reduce(DataFrame.union, summaries)
