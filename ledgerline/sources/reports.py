"""Report tables that collect the results of audit runs."""

import hashlib
import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ledgerline.functions.times import timestamp_literal, to_zone, format_12_hour
from ledgerline.sources.tables import MAX_PENDING_WRITES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunMetadata:
    """The UTC timestamp, user and source-control branch of an audit run."""

    at: datetime
    user: str
    branch: str
    zone: str = "America/New_York"

    @property
    def label(self) -> str:
        """A unique run identifier. The displayed metadata is not unique: local times and branch suffixes can repeat."""
        user_branch_hash = hashlib.sha256(
            repr((self.user, self.branch)).encode()
        ).hexdigest()[:16]
        return f"{self.at:%Y%m%dT%H%M%S.%f}-{user_branch_hash}"

    def columns(self) -> dict[str, Column]:
        """Return the metadata columns shown in reports: local 12-hour time, user and last branch name segment."""
        return {
            "run_at": format_12_hour(to_zone(timestamp_literal(self.at), self.zone)),
            "run_by": lit(self.user),
            "branch": lit(self.branch.rpartition("/")[2]),
        }


class ReportWriteResult(NamedTuple):
    """The rows added by one report write, including run metadata, and their count."""

    rows: DataFrame
    row_count: int

    def unstamped(self) -> DataFrame:
        """Return the rows without the run metadata columns."""
        return self.rows.drop("run_at", "run_by", "branch")


def write_report(
    df: DataFrame,
    table: Table,
    run_metadata: RunMetadata,
    replace: bool = False,
    label: str = "",
) -> ReportWriteResult:
    """Add run metadata to the rows, then append them to the table or overwrite it.

    Writes are not deduplicated by run metadata: one run may report on several databases, and different runs may
    display the same metadata. Pass a `label` to make the write idempotent. Earlier commits are compacted
    periodically to keep reads fast as the history grows.
    """
    if table.exists() and not replace:
        table.compact(beyond=MAX_PENDING_WRITES)
    label = label or uuid.uuid4().hex
    report_df = df.select(
        *[value.alias(name) for name, value in run_metadata.columns().items()], "*"
    )
    row_count = (
        table.replace(report_df, label) if replace else table.append(report_df, label)
    )
    log.info("%d rows written to %s", row_count, table.path)
    return ReportWriteResult(table.written(label), row_count)
