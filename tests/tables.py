"""Test helpers for writing input tables, comparing results and inspecting query plans."""

import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.sources.schemas import get_declared_schema

_ROWS_WRITTEN: dict[str, int] = {}


def append_input(input_dir: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to an input table and return the input directory. Omitted columns are null."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(get_declared_schema(table_name))
        ),
        part_file,
    )
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_equals_sql(result: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query, and return the row count."""
    columns, rows = run_sql(input_dir, sql)
    assert result.columns == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert (missing[:5], extra[:5]) == ([], [])
    return len(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_table_scans(table_name: str, *dfs: DataFrame) -> int:
    """Count the scans of an input table across the DataFrames' physical plans."""
    leaves_by_plan = [
        df._jdf.queryExecution().sparkPlan().collectLeaves() for df in dfs
    ]
    scans = [
        leaves.apply(index)
        for leaves in leaves_by_plan
        for index in range(leaves.size())
    ]
    locations = [
        scan.relation().location()
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(
        f"/{table_name}.parquet" in location.rootPaths().toString()
        for location in locations
    )


def count_files_read(df: DataFrame, directory: str) -> int:
    """Execute the DataFrame and use its scan metrics to count the files read under a directory."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    file_counts = []
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        if (
            node_type == "FileSourceScanExec"
            and directory in node.relation().location().rootPaths().toString()
        ):
            file_counts.append(
                (
                    node.relation().location().rootPaths().toString(),
                    node.metrics().apply("numFiles").value(),
                )
            )
        stack += [children.apply(index) for index in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
    return sum(dict(sorted(file_counts)).values())


def record_rows_written(path: str) -> None:
    """Record a write's row count eagerly, since its directory may be deleted before a test checks it."""
    _ROWS_WRITTEN[path] = pyarrow.dataset.dataset(path).count_rows()


def get_rows_written(writes: Iterable[tuple[DataFrame, str]]) -> list[int]:
    """Return the recorded row count for each write."""
    return [_ROWS_WRITTEN[path] for _, path in writes]
