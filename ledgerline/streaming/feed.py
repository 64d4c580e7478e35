"""A streaming snapshot of the drug feed's latest quarter."""

from pyspark.sql import DataFrame

from ledgerline.plans.feed.layout import (
    PERIOD_COLUMNS,
    Period,
    in_period,
    latest_period,
)
from ledgerline.sources.tables import Table


def keep_newest_period(snapshot: Table, lines: DataFrame, label: str) -> None:
    """Append a batch's lines for the stored period, or atomically overwrite the snapshot if a newer period arrives."""
    period_row = (
        snapshot.read().select(*PERIOD_COLUMNS).first() if snapshot.exists() else None
    )
    stored_period = Period(*period_row) if period_row else None
    target_period = max(
        filter(None, (stored_period, latest_period(lines))), default=None
    )
    write = snapshot.append if target_period == stored_period else snapshot.replace
    write(lines.filter(in_period(target_period)), label)
