"""Entry points for the enrolment jobs. Each job reads its inputs from `data_dir` and returns its result.

Output locations default to a new directory under the session's checkpoint directory.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from ledgerline.functions.times import timestamp_literal
from ledgerline.operators.constraints import require_complete
from ledgerline.plans.enrolment import (
    coverage,
    history,
    integrity,
    networks,
    reinstatement,
    terminations,
)
from ledgerline.plans.enrolment.extracts import TERMINATION_LETTER_TYPE, Extracts
from ledgerline.plans.enrolment.ledger import NOTICE_LIMITS, Mailroom
from ledgerline.plans.enrolment.networks import NETWORK_RULES, NetworkRule
from ledgerline.plans.enrolment.reconciliation import find_discrepancies
from ledgerline.plans.enrolment.terminations import LetterRun
from ledgerline.sources.scratch import materialize, new_scratch_path
from ledgerline.sources.tables import (
    MAX_PENDING_WRITES,
    KeyedTable,
    content_digest,
    publish,
)

# Default dates for the job parameters.
RUN_AT = datetime(2017, 1, 10, 18)
BATCH_DATE = date(2017, 1, 10)
FIRST_CENSUS = date(2013, 1, 1)
LAST_CENSUS = date(2017, 1, 1)


def termination_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    letter_type: str = TERMINATION_LETTER_TYPE,
    target: str | None = None,
) -> DataFrame:
    """Write the small-group members who are due a termination letter. A rerun overwrites the output."""
    notices = terminations.termination_notices(
        Extracts.read(spark, data_dir), LetterRun(run_at, letter_type)
    )
    return publish(require_complete(notices, NOTICE_LIMITS), target)


def subscriber_terminations(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return subscribers who have not been sent a letter for their latest stop event."""
    extracts = Extracts.read(spark, data_dir)
    return terminations.unreported_endings(
        extracts, LetterRun(run_at), terminations.STOPPED_SUBSCRIBERS
    )


def spouse_terminations(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return spouses who have not been sent a letter for their own separation from the policy."""
    extracts = Extracts.read(spark, data_dir)
    return terminations.unreported_endings(
        extracts, LetterRun(run_at), terminations.SEPARATED_SPOUSES
    )


def dependent_age_outs(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return children who lose coverage in the month of their 26th birthday and have not been notified."""
    extracts = Extracts.read(spark, data_dir)
    return terminations.unreported_endings(
        extracts, LetterRun(run_at), terminations.GROWN_CHILDREN
    )


def daily_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    days: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Run the letter job against a working ledger for each of the `days` up to `run_at` and return the new letters.

    The job is idempotent: it can be restarted at any point without mailing a run twice.
    """
    mailroom = Mailroom(
        Extracts.read(spark, data_dir), folder or new_scratch_path(spark, "mailroom")
    )
    for days_ago in reversed(range(days)):
        mailroom.run(LetterRun(run_at - timedelta(days=days_ago)))
    return mailroom.added_letters()


def network_population(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_date: date = BATCH_DATE,
    rules: Sequence[NetworkRule] = NETWORK_RULES,
    target: str | None = None,
) -> DataFrame:
    """Write the members who enrolled in a network product 30 days ago and still have no primary provider."""
    population = _get_new_network_members(
        spark, data_dir, batch_date, batch_date, rules
    ).drop("batch_date")
    return publish(require_complete(population, networks.NAME_LENGTH_LIMITS), target)


def network_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_date: date = BATCH_DATE,
    rules: Sequence[NetworkRule] = NETWORK_RULES,
    target: str | None = None,
) -> DataFrame:
    """Write the batch date's provider reminders, one per household and network, and return them sorted by name."""
    households = networks.get_network_households(
        _get_new_network_members(spark, data_dir, batch_date, batch_date, rules)
    )
    return networks.sort_by_name(publish(households, target))


def network_initial_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_date: date = BATCH_DATE,
    rules: Sequence[NetworkRule] = NETWORK_RULES,
) -> DataFrame:
    """Build the initial reminder mailing: all network households without a provider, regardless of enrolment date."""
    extracts = Extracts.read(spark, data_dir)
    enrolments = networks.get_current_enrolments(extracts.spans, batch_date)
    population = materialize(
        networks.find_members_without_provider(extracts, enrolments, rules)
    )
    return networks.get_network_households(population, prefer_subscriber=True)


def network_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = date(2017, 1, 1),
    last_date: date = BATCH_DATE,
    rules: Sequence[NetworkRule] = NETWORK_RULES,
    target: str | None = None,
) -> DataFrame:
    """Backfill the reminder population for a range of missed batch dates, overwriting only those partitions."""
    population = _get_new_network_members(spark, data_dir, first_date, last_date, rules)
    batch_dates = spark.range(
        (last_date - first_date).days + 1, numPartitions=1
    ).select(date_add(lit(first_date), col("id").cast("int")).alias("batch_date"))
    table = KeyedTable(spark, target, keys=["batch_date"], partition_by=["batch_date"])
    table.upsert(
        population.select("batch_date", "member_id", "subscriber_id", "network"),
        also_clear=batch_dates,
    )
    return table.read()


def stop_group_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop event with its group's size, state and opt-in as of the effective date."""
    extracts = Extracts.read(spark, data_dir)
    return history.join_stop_group_attributes(extracts.events, extracts.groups)


def termination_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a stopped member gets no letter: still covered, never covered, or neither."""
    return history.classify_suppressions(Extracts.read(spark, data_dir))


def eligibility_as_known(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2016, 10, 1)
) -> DataFrame:
    """Return each household's status at a past time, as known then and as known now, to reveal backdated events."""
    return history.get_bitemporal_status(Extracts.read(spark, data_dir).events, at)


def letter_timeliness(
    spark: SparkSession,
    data_dir: str,
    *,
    backdated_days: int = 30,
    on_time_days: int = 10,
) -> DataFrame:
    """Count backdated stop events and those with an on-time letter, per group and month."""
    return history.summarize_letter_timeliness(
        Extracts.read(spark, data_dir), backdated_days, on_time_days
    )


def span_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each medical span as new coverage, a reinstatement, a product change or a continuation."""
    return coverage.transitions(Extracts.read(spark, data_dir).spans)


def continuous_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's continuous coverage periods and the gaps between them."""
    return coverage.get_continuous_coverage(Extracts.read(spark, data_dir).spans)


def double_coverage(
    spark: SparkSession, data_dir: str, *, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Return members with overlapping coverage and the number of days of overlap."""
    return coverage.find_overlapping_coverage(
        Extracts.read(spark, data_dir).spans, batch_date
    )


def member_months(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_CENSUS,
    last_month: date = LAST_CENSUS,
) -> DataFrame:
    """Return monthly member counts per group and category, with gains and losses."""
    return coverage.compute_monthly_census(
        Extracts.read(spark, data_dir).spans, first_month, last_month
    )


def approx_covered_members(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_CENSUS,
    last_month: date = LAST_CENSUS,
    sketch_table: str | None = None,
) -> DataFrame:
    """Write a mergeable member sketch per product and month, then estimate monthly and yearly distinct members."""
    sketches = coverage.build_member_sketches(
        Extracts.read(spark, data_dir).spans, first_month, last_month
    )
    return coverage.estimate_members(publish(sketches, sketch_table))


def provider_panels(
    spark: SparkSession, data_dir: str, *, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Summarize each primary provider's panel size and the unassigned members."""
    extracts = Extracts.read(spark, data_dir)
    return coverage.summarize_provider_panels(
        extracts.members, extracts.spans, batch_date
    )


def coverage_span_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert span changes into the current coverage table in yearly batches.

    A year is skipped only if an identical batch has already been merged. A restart therefore resumes after the last
    completed year, and a newer extract reprocesses only the years that changed.
    """
    spans = Extracts.read(spark, data_dir).spans
    table = KeyedTable(spark, target, keys=coverage.COVERAGE_KEY)
    batches = sorted(
        spans.groupBy(F.year("created_at")).agg(content_digest(spans)).collect()
    )
    for year, digest in batches or [(BATCH_DATE.year, "empty")]:
        in_year = col("created_at").between(
            timestamp_literal(date(year, 1, 1)),
            timestamp_literal(datetime.max.replace(year=year)),
        )
        coverage.upsert_span_changes(table, spans.filter(in_year), f"{year}.{digest}")
    table.compact(beyond=MAX_PENDING_WRITES)
    return coverage.get_current_coverage(table)


def eligibility_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_date: date = BATCH_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the periods when a member is stopped but covered, or active but not covered. A rerun overwrites them."""
    return publish(
        find_discrepancies(Extracts.read(spark, data_dir), batch_date), target
    )


def enrolment_integrity(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate the extracts before a mailing and write every invalid record to a table."""
    return publish(
        integrity.find_integrity_violations(Extracts.read(spark, data_dir)), target
    )


def reinstatement_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2016, 6, 1),
    score_before: date = date(2016, 10, 1),
    within_days: int = 90,
    model_path: str | None = None,
) -> DataFrame:
    """Train a reinstatement model on a time-based split of stop events and score both the train and test sets.

    Each run saves its model as the next numbered version in `model_path`.
    """
    stops = reinstatement.build_labelled_stops(
        Extracts.read(spark, data_dir).events, within_days
    )
    split = when(col("eff_at") < timestamp_literal(train_before), "train").otherwise(
        "test"
    )
    stops = materialize(
        stops.filter(col("eff_at") < timestamp_literal(score_before)).withColumn(
            "split", split
        )
    )
    model = reinstatement.fit(stops.filter("split = 'train'"))
    saved_path = reinstatement.save_model_version(
        spark, model, model_path or new_scratch_path(spark, "model")
    )
    return reinstatement.score(saved_path, stops).select(
        "row_id", "split", "reinstated", "probability"
    )


def _get_new_network_members(
    spark: SparkSession,
    data_dir: str,
    first_date: date,
    last_date: date,
    rules: Sequence[NetworkRule],
) -> DataFrame:
    extracts = Extracts.read(spark, data_dir)
    enrolments = networks.get_new_enrolments(extracts.spans, first_date, last_date)
    return networks.find_members_without_provider(extracts, enrolments, rules)
