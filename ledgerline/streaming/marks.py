"""High-water marks for the letter ledger, updated incrementally from new ledger files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerline.functions.codes import normalize_code
from ledgerline.operators.joins import lookup_join, build_key_range_filter
from ledgerline.sources.inputs import is_streamable_input, read_input, stream_input
from ledgerline.sources.tables import Table
from ledgerline.streaming.runner import run_available_now

_WATERMARK_KEY = ("member_id", "letter_type", "group_code")


class LedgerWatermarks(Table):
    """The latest mailing time and latest key date per member, letter type and group.

    The ledger is append-only and each watermark is a maximum, so new letters are aggregated and appended without
    reading the existing watermarks. Reads and compaction then take the maximum. Each directory is sorted by member,
    so a lookup for a small batch of members can skip most of the data.
    """

    def follow(self, data_dir: str) -> None:
        """Ingest the ledger files that have arrived since the last call.

        If another job publishes the ledger as a table, it may be replaced at any time, so a full refresh is needed.
        """
        if is_streamable_input(self.spark, data_dir, "letter_ledger"):
            run_available_now(
                stream_input(self.spark, data_dir, "letter_ledger"),
                self,
                LedgerWatermarks.add,
            )
        else:
            self.replace(
                self._consolidate(
                    _to_watermarks(read_input(self.spark, data_dir, "letter_ledger"))
                )
            )

    def add(self, letters: DataFrame, label: str = "") -> None:
        """Advance the watermarks with a batch of ledger rows."""
        self.append(self._consolidate(_to_watermarks(letters)), label)

    def of(self, members: DataFrame, letter_type: str) -> DataFrame:
        """Return a letter type's `last_mailed_at` and `last_key_date` per `group_code` for each given `member_id`."""
        predicate = build_key_range_filter(members, "member_id") & (
            col("letter_type") == normalize_code(lit(letter_type))
        )
        marks = lookup_join(
            self.read().filter(predicate),
            members.select("member_id").distinct(),
            ["member_id"],
            "left_semi",
        )
        return _aggregate_watermarks(marks).drop("letter_type")

    def _consolidate(self, df: DataFrame, is_full_table: bool = True) -> DataFrame:
        return _aggregate_watermarks(df).orderBy(*_WATERMARK_KEY)


def _to_watermarks(letters: DataFrame) -> DataFrame:
    marks = letters.select(
        "member_id",
        normalize_code("letter_type"),
        normalize_code("group_id"),
        "created_at",
        "key_date",
    )
    return marks.toDF(*_WATERMARK_KEY, "last_mailed_at", "last_key_date")


def _aggregate_watermarks(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*_WATERMARK_KEY).agg(
        *[F.max(name).alias(name) for name in ("last_mailed_at", "last_key_date")]
    )
