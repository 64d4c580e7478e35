"""Declared schemas for all input tables. Timestamps are wall-clock values; step log timestamps are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "employer_groups": """
        group_key bigint, group_id string, status string,
        attributes array<struct<name: string, value: string, eff_at: timestamp_ntz, term_at: timestamp_ntz,
                                group_term_at: timestamp_ntz>>,
        plans array<struct<class_id: string, plan_id: string, product_id: string, network_prefix: string,
                           network_code: string>>
    """,
    "members": """
        member_id bigint, subscriber_id bigint, group_key bigint, relation string, last_name string,
        first_name string, birth_at timestamp_ntz, source_ref timestamp_ntz, subscriber_group_key bigint,
        subscriber_last_name string, subscriber_first_name string,
        providers array<struct<provider_id: string, kind: string, eff_at: timestamp_ntz, term_at: timestamp_ntz>>
    """,
    "coverage_spans": """
        row_id bigint, member_id bigint, group_key bigint, category string, eligible string, eff_at timestamp_ntz,
        term_at timestamp_ntz, created_at timestamp_ntz, class_id string, plan_id string, product_id string
    """,
    "eligibility_events": """
        row_id bigint, subscriber_id bigint, member_id bigint, group_key bigint, kind string, category string,
        reason string, family_ind string, eff_at timestamp_ntz, recorded_at timestamp_ntz
    """,
    "letter_ledger": """
        member_id bigint, letter_type string, group_id string, created_at timestamp_ntz, key_date timestamp_ntz
    """,
    "step_log": "id bigint, run_id bigint, step string, status string, logged_at timestamp_ntz",
    "drug_feed": """
        line_id bigint, feed_year int, feed_quarter int, ndc string, labeler_name string, drug_category string,
        termination_date string, unit_type string, units_per_pkg_size string, fda_approval_date string,
        market_date string, fda_therapeutic_equivalence_code string, fda_product_name string,
        clotting_factor_indicator string, pediatric_indicator string, package_size_intro_date string,
        purchased_product_date string, cod_status string, fda_application_number string, reactivation_date string,
        line_extension_drug_indicator string
    """,
    "directory_accounts": """
        user_id string, account_type bigint, control_flags bigint, dn string, member_of array<string>
    """,
    "catalog_objects": """
        object_id bigint, database_id bigint, database_name string, project string, schema_name string,
        object_name string, type_code string, type_desc string, created_at timestamp_ntz, modified_at timestamp_ntz,
        table_columns array<struct<column_name: string, type_name: string, max_length: int, precision: int,
                                   scale: int, is_nullable: boolean>>,
        refs array<struct<ref_server: string, ref_database: string, ref_schema: string, ref_object: string>>
    """,
    "index_usage": """
        database_name string, schema_name string, table_name string, index_no int, captured_at timestamp_ntz,
        last_seek timestamp_ntz, last_scan timestamp_ntz, last_lookup timestamp_ntz, last_update timestamp_ntz
    """,
    "source_files": "project string, path string, content string",
    "job_requests": """
        request_id bigint, job string, database_name string, schema_name string, table_name string,
        column_list string, object_list string, project string, report_id string, descriptor string,
        go_live timestamp_ntz
    """,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has a different type."""


def get_declared_schema(table_name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def select_declared_columns(
    df: DataFrame, schema: StructType, source_name: str
) -> DataFrame:
    """Select the declared columns by name, in schema order. Drop extra columns and raise on a schema mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{source_name}: {'; '.join(mismatches)}")
    return df if list(actual_types) == schema.names else df.select(*schema.names)
