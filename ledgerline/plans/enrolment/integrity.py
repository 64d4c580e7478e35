"""Data integrity checks for enrolment extract errors that would cause incorrect mailings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from ledgerline.functions.codes import true_condition_names
from ledgerline.plans.enrolment.extracts import STOP_KINDS, Extracts, is_household_event


def find_integrity_violations(extracts: Extracts) -> DataFrame:
    """Return one row per table, record and failed check."""
    groups = extracts.groups.selectExpr("group_key", "true AS group_known")
    members = extracts.members.selectExpr("member_id", "true AS member_known")
    unknown_member = expr("member_id IS NOT NULL AND member_known IS NULL")

    def check_table(
        table_name: str, df: DataFrame, id_column: str, **checks: Column
    ) -> DataFrame:
        failed_checks = true_condition_names(
            {"unknown_group": col("group_known").isNull(), **checks}
        )
        return df.join(groups, "group_key", "left").select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("record_id"),
            explode(failed_checks).alias("fault"),
        )

    member_violations = check_table(
        "members",
        extracts.members,
        "member_id",
        no_birth=col("birth_at").isNull(),
        group_mismatch=expr("group_key != subscriber_group_key"),
    )
    span_violations = check_table(
        "coverage_spans",
        extracts.spans.join(members, "member_id", "left"),
        "row_id",
        unknown_member=unknown_member,
        reversed=expr("term_at < eff_at"),
        bad_eligible=expr("eligible IS NULL OR eligible NOT IN ('Y', 'N')"),
    )
    events = extracts.events.groupBy(
        "row_id", "member_id", "group_key", "kind", "reason"
    ).count()
    # Most events have a null member_id, so join only member-level events to avoid skew on the null join key.
    member_events = events.filter(~is_household_event()).join(
        members, "member_id", "left"
    )
    event_violations = check_table(
        "eligibility_events",
        member_events.unionByName(
            events.filter(is_household_event()), allowMissingColumns=True
        ),
        "row_id",
        unknown_member=unknown_member,
        repeated=col("count") > 1,
        no_reason=col("kind").isin(*STOP_KINDS) & col("reason").isNull(),
    )
    return member_violations.unionByName(span_violations).unionByName(event_violations)
