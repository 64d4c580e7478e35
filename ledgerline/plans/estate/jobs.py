"""Entry points for the estate jobs. Each job reads its inputs from `data_dir` and returns its result.

Output locations default to a new folder under the session's checkpoint directory. Every audit adds run metadata to
its rows, appends them to the report table (or overwrites it if `replace` is set), logs the row count and returns the
rows. If a JDBC `url` is given, the audit also writes to `table` in that database in a single transaction; `table`
defaults to the job name. A checkout has one folder per project unless `layout` specifies otherwise; see `checkout`.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from ledgerline.functions.names import matches_wildcard
from ledgerline.functions.times import timestamp_literal
from ledgerline.plans.estate import (
    catalog,
    code_rules,
    dependencies,
    drift,
    impact,
    properties,
    retirement,
    usage,
)
from ledgerline.plans.estate.audits import AUDITS, AuditRun, Checkout
from ledgerline.plans.estate.checkout import (
    FLAT_LAYOUT,
    list_project_files,
    read_checkout,
    read_in_scope_files,
)
from ledgerline.plans.estate.snapshot import CatalogSnapshot
from ledgerline.plans.estate.source_tree import UNAUDITED_PROJECTS
from ledgerline.sources.database import Database
from ledgerline.sources.inputs import read_input
from ledgerline.sources.reports import ReportWriteResult, RunMetadata, write_report
from ledgerline.sources.scratch import materialize, new_scratch_path
from ledgerline.sources.tables import Table, publish

# Default run metadata. The timestamp is in UTC.
RUN_AT = datetime(2021, 12, 1, 17, 30)
USER = "auditor"
BRANCH = "main"


def source_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "source_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
    log_table: str = code_rules.LOG_TABLE,
    log_procedure: str = code_rules.LOG_PROCEDURE,
) -> DataFrame:
    """Check each SQL file against the coding rules and write the flags to a report table."""
    audit_df = code_rules.audit_sources(
        _files(spark, data_dir), log_table, log_procedure
    )
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def table_usage_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "table_usage_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
    projects: Sequence[str] = usage.SEARCHED_PROJECTS,
    except_projects: Sequence[str] = usage.UNSEARCHED_PROJECTS,
    database: str | None = None,
) -> DataFrame:
    """Report each table's last read, last write and usage in code, optionally for a single database."""
    index_usage = _read_index_usage(spark, data_dir)
    if database is not None:
        index_usage = index_usage.filter(lower("database_name") == database.lower())
    audit_df = usage.audit_usage(
        index_usage, _files(spark, data_dir), projects, except_projects
    )
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def catalog_drift_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "catalog_drift_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
    shared_project: str = drift.SHARED_PROJECT,
    standalone_projects: Sequence[str] = drift.STANDALONE_PROJECTS,
    databases: Sequence[str] = (),
    snapshot: str | None = None,
) -> DataFrame:
    """Report whether each deployed object is defined in source control.

    `databases` optionally limits the audit using glob patterns. If a `snapshot` from `catalog_snapshot_refresh` is
    given, only the matching databases are scanned.
    """
    objects = _read_deployed_objects(spark, data_dir, databases, snapshot)
    audit_df = drift.audit_drift(
        objects, _files(spark, data_dir), shared_project, standalone_projects
    )
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def checkout_source_audit(
    spark: SparkSession,
    checkout: str,
    *,
    layout: Sequence[str] = FLAT_LAYOUT,
    except_projects: Sequence[str] = UNAUDITED_PROJECTS,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "checkout_source_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
) -> DataFrame:
    """Check the SQL files in a checkout against the coding rules and their project manifests."""
    audit_df = code_rules.audit_sources(
        materialize(read_checkout(spark, checkout, except_projects, layout))
    )
    run_metadata = RunMetadata(run_at, user, branch)
    report = _write_report(table, audit_df, run_metadata, target, replace, url)
    return report.rows.select(*audit_df.columns, *run_metadata.columns())


def checkout_drift_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    checkout: str,
    roots: Sequence[drift.RootRule] = drift.CHECKOUT_ROOTS,
    databases: Sequence[str] = (),
    snapshot: str | None = None,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "checkout_drift_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
) -> DataFrame:
    """Match each deployed object to its source file in a checkout, deriving folder paths from project names."""
    audit_df = drift.audit_checkout_drift(
        _read_deployed_objects(spark, data_dir, databases, snapshot), checkout, roots
    )
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def checkout_usage_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    checkout: str,
    projects: Sequence[str] = usage.SEARCHED_PROJECTS,
    except_projects: Sequence[str] = usage.UNSEARCHED_PROJECTS,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "checkout_usage_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
) -> DataFrame:
    """Report each table's last use and the files that reference it, searching projects at any depth in a checkout."""
    audit_df = usage.trace_usage(
        _read_index_usage(spark, data_dir),
        read_in_scope_files(spark, checkout, projects, except_projects),
    )
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def last_write_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    replace: bool = False,
    url: str | None = None,
    table: str = "last_write_audit",
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
) -> DataFrame:
    """Report each table's last write, using only statistics captured at or before `run_at`."""
    last_activity = usage.last_activity(
        _read_index_usage(spark, data_dir).filter(
            col("captured_at") <= timestamp_literal(run_at)
        )
    )
    audit_df = usage.show_never(last_activity).select(*usage.TABLE_NAME, "last_update")
    return _write_report(
        table, audit_df, RunMetadata(run_at, user, branch), target, replace, url
    ).unstamped()


def estate_audit_run(
    spark: SparkSession,
    data_dir: str,
    *,
    audits: Sequence[str] = tuple(AUDITS),
    folder: str | None = None,
    checkout: str | None = None,
    layout: Sequence[str] = ("**/*.sqlproj",),
    roots: Sequence[drift.RootRule] = drift.CHECKOUT_ROOTS,
    run_at: datetime = RUN_AT,
    user: str = USER,
    branch: str = BRANCH,
) -> DataFrame:
    """Run several audits with shared run metadata and summarise them. A rerun writes only the missing outputs.

    If `checkout` is given, it is read once in place of `source_files`, and the three checkout audit reports are
    written. The coding rules then treat any folder with a manifest as a project, unless `layout` specifies otherwise.
    """
    run_metadata = RunMetadata(run_at, user, branch)
    checkout_config = Checkout(checkout, layout, roots) if checkout else None
    return AuditRun(
        spark,
        data_dir,
        folder or new_scratch_path(spark, "audits"),
        audits,
        run_metadata,
        checkout_config,
    ).finish()


def object_dependents(
    spark: SparkSession, data_dir: str, *, snapshot: str | None = None
) -> DataFrame:
    """For each request, find the objects in the selected databases that reference any of the requested names.

    If a `snapshot` from `catalog_snapshot_refresh` is given, only the selected databases are scanned.
    """
    requests = _read_requests(spark, data_dir, "dependents")
    if snapshot is None:
        return dependencies.find_requested_dependents(
            requests, _read_catalog(spark, data_dir)
        )
    catalog_snapshot = CatalogSnapshot(spark, snapshot)
    selected_databases = dependencies.resolve_database_selectors(
        requests, catalog_snapshot.databases()
    )
    return dependencies.find_requested_dependents(
        requests, catalog_snapshot.read(selected_databases)
    )


def validate_property_requests(
    spark: SparkSession, data_dir: str, *, snapshot: str | None = None
) -> DataFrame:
    """Validate each column property request, reporting its first unknown database, schema, table or column."""
    return properties.validate_requests(
        *_read_property_inputs(spark, data_dir, snapshot)
    )


def column_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Describe the requested columns. Invalid requests are written to a reject table and do not block valid ones.

    If a `snapshot` from `catalog_snapshot_refresh` is given, only the requested databases are scanned.
    """
    requests, objects = _read_property_inputs(spark, data_dir, snapshot)
    validation_results = properties.validate_requests(requests, objects)
    invalid_requests = publish(
        validation_results.filter(col("state") != properties.RequestState.VALID.value),
        rejects,
    )
    return properties.get_requested_columns(
        requests.join(invalid_requests, "request_id", "left_anti"), objects
    )


def report_objects(
    spark: SparkSession, data_dir: str, *, count_table: str | None = None
) -> DataFrame:
    """List the objects of each report being retired and write the object counts to `count_table`."""
    requests = _read_requests(spark, data_dir, "retire")
    objects = retirement.find_objects(requests, _files(spark, data_dir))
    Table(spark, count_table).replace(retirement.count_objects(requests, objects))
    return objects


def report_drop_statements(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write DROP statements for the objects of each report being retired, for manual review and execution."""
    requests = _read_requests(spark, data_dir, "retire")
    objects = materialize(retirement.find_objects(requests, _files(spark, data_dir)))
    return publish(retirement.build_drop_statements(requests, objects), target)


def report_drop_scripts(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "Reporting",
    folder: str | None = None,
) -> DataFrame:
    """Write a drop script for each report being retired, with a status explaining any withheld or incomplete script.

    The scripts are for manual review and are never executed automatically.
    """
    requests = _read_requests(spark, data_dir, "retire")
    objects = retirement.find_objects(requests, _files(spark, data_dir))
    scripts = materialize(retirement.build_drop_scripts(requests, objects, database))
    retirement.write_scripts(scripts, folder or new_scratch_path(spark, "scripts"))
    return scripts.drop("project", "stray_count", "first_stray")


def checkout_report_retirement(
    spark: SparkSession,
    data_dir: str,
    *,
    checkout: str,
    layout: Sequence[str] = FLAT_LAYOUT,
    database: str = "Reporting",
    folder: str | None = None,
) -> DataFrame:
    """Write drop scripts for the reports being retired, searching all file types in a checkout.

    If a report has a file outside the recognised object folders, the file is reported and the script is withheld. Any
    existing script for that report is left unchanged. The scripts are for manual review and are never executed
    automatically.
    """
    requests = _read_requests(spark, data_dir, "retire")
    objects = retirement.find_objects(
        requests, list_project_files(spark, checkout, layout), checkout
    )
    scripts = materialize(retirement.build_drop_scripts(requests, objects, database))
    retirement.write_scripts(
        scripts.filter("script IS NOT NULL"),
        folder or new_scratch_path(spark, "scripts"),
    )
    return scripts.drop("project")


def catalog_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    databases: str = "*_Test",
    first_taken: date = date(2021, 1, 1),
    taken: date = date(2021, 12, 1),
) -> DataFrame:
    """Refresh the matching databases in the catalog snapshot, initialising it as of `first_taken` if it is missing."""
    objects = _read_catalog(spark, data_dir)
    snapshot = CatalogSnapshot(spark, target)
    if not snapshot.exists():
        snapshot.refresh(
            objects.filter(col("created_at") < timestamp_literal(first_taken)),
            first_taken,
        )
    snapshot.refresh(
        objects.filter(lower("schema_name") != catalog.SYSTEM_SCHEMA), taken, databases
    )
    return snapshot.read().select(
        "object_id", *catalog.OBJECT_NAME_COLUMNS, "type_desc", "snapshot_date"
    )


def source_tree_load(
    spark: SparkSession,
    checkout: str,
    *,
    layout: Sequence[str] = FLAT_LAYOUT,
    target: str | None = None,
) -> DataFrame:
    """Ingest a checkout's audited SQL files and manifests. Write to `<data_dir>/source_files` to feed other jobs."""
    return publish(read_checkout(spark, checkout, layout=layout).drop("root"), target)


def usage_database_load(
    spark: SparkSession,
    url: str,
    *,
    table: str = "index_usage",
    connections: int = 8,
    target: str | None = None,
) -> DataFrame:
    """Ingest index usage statistics from a relational database using parallel JDBC reads."""
    return publish(
        usage.extract_usage(Database(spark, url, connections=connections), table),
        target,
    )


def uncommented_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SQL file with its comments stripped."""
    return code_rules.strip_sql_comments(_files(spark, data_dir))


def code_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cross-database references in active code and flag those whose target is not deployed."""
    return code_rules.count_cross_database_references(
        _files(spark, data_dir), _read_catalog(spark, data_dir)
    )


def undeployed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files whose object is missing from one of their project's databases."""
    return drift.find_undeployed_files(
        _files(spark, data_dir), _read_catalog(spark, data_dir)
    )


def manifest_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find path mismatches between each project's manifest and its files."""
    return drift.find_manifest_mismatches(_files(spark, data_dir))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with schema drift across a project's databases."""
    return properties.find_drifted_columns(_read_catalog(spark, data_dir))


def stalest_tables(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the least recently read tables among those that have been used."""
    return usage.stalest(_read_index_usage(spark, data_dir), count)


def table_drop_candidates(
    spark: SparkSession, data_dir: str, *, idle_since: date = date(2021, 6, 1)
) -> DataFrame:
    """Find unreferenced tables that have not been read since `idle_since`."""
    return usage.drop_candidates(
        _read_catalog(spark, data_dir), _read_index_usage(spark, data_dir), idle_since
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references in deployed code to objects that do not exist."""
    return dependencies.find_dangling_references(_read_catalog(spark, data_dir))


def database_dependency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each database depends on other databases and linked servers."""
    return dependencies.build_database_matrix(_read_catalog(spark, data_dir))


def approx_most_referenced(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the object names that account for a large share of all references (heavy hitters)."""
    return dependencies.find_most_referenced(_read_catalog(spark, data_dir), share)


def transitive_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents that a change to each object could affect."""
    return impact.find_transitive_dependents(_read_catalog(spark, data_dir))


def deployment_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deployment waves in topological order, so that each object follows its dependencies."""
    return impact.assign_deployment_waves(_read_catalog(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependency cycles that prevent a topological build order."""
    return impact.find_dependency_cycles(_read_catalog(spark, data_dir))


def migration_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    shared_databases: Sequence[str] = ("RefData",),
) -> DataFrame:
    """Find clusters of objects that must be migrated to a new server together."""
    return impact.find_dependency_clusters(
        _read_catalog(spark, data_dir), shared_databases
    )


def unreachable_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables, views and functions that no procedure or trigger uses, directly or transitively."""
    return impact.find_unused_objects(_read_catalog(spark, data_dir))


def object_criticality(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each object by how much of the estate depends on it, using PageRank."""
    return impact.compute_criticality(
        _read_catalog(spark, data_dir), iterations, damping
    )


def _write_report(
    name: str,
    df: DataFrame,
    run_metadata: RunMetadata,
    target: str | None,
    replace: bool,
    url: str | None,
) -> ReportWriteResult:
    report = write_report(df, Table(df.sparkSession, target), run_metadata, replace)
    if url:
        Database(df.sparkSession, url).deliver(report.rows, name, replace)
    return report


def _read_property_inputs(
    spark: SparkSession, data_dir: str, snapshot: str | None
) -> tuple[DataFrame, DataFrame]:
    requests = _read_requests(spark, data_dir, "properties")
    if snapshot is None:
        return requests, _read_catalog(spark, data_dir)
    return requests, CatalogSnapshot(spark, snapshot).read(
        requests.select(lower("database_name").alias("database"))
    )


def _read_deployed_objects(
    spark: SparkSession, data_dir: str, databases: Sequence[str], snapshot: str | None
) -> DataFrame:
    if snapshot is None:
        objects = _read_catalog(spark, data_dir)
        return (
            objects.filter(matches_wildcard("database_name", *databases))
            if databases
            else objects
        )
    catalog_snapshot = CatalogSnapshot(spark, snapshot)
    return catalog_snapshot.read(
        catalog_snapshot.databases().filter(matches_wildcard("database", *databases))
        if databases
        else None
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_objects")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_files")


def _read_index_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "index_usage")


def _read_requests(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return read_input(spark, data_dir, "job_requests").filter(col("job") == job)
