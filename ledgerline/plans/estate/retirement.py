"""Find the database objects of reports being retired and generate DROP statements for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    format_string,
    initcap,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sort_array,
    struct,
    when,
)

from ledgerline.functions.names import WORD_CHARACTERS, matches_wildcard
from ledgerline.functions.paths import ancestor_name, file_name, stem
from ledgerline.functions.sql_text import lines_between
from ledgerline.operators.joins import flag_matches, lookup_join
from ledgerline.operators.timeline import Timeline, running_sum
from ledgerline.sources.file_tree import escape_path_segment, read_files, write_files
from ledgerline.sources.scratch import materialize

# Maps each report object folder to its SQL object type.
OBJECT_TYPE_BY_KIND = {
    "idx": "INDEX",
    "proc": "PROCEDURE",
    "tbl": "TABLE",
    "vw": "VIEW",
}
# Matches previously generated drop scripts, which are not report objects.
DROP_SCRIPT_PATTERN = "Drop_*_objects"
# Length of the report ID suffix (the tag) that appears in the report's file names.
TAG_LENGTH = 3

# Templates for a drop script step and its body. The body takes the object name (1) and type (2, 3).
_SCRIPT_STEP_TEMPLATE = "/* Object Count: %d */\n%sGO\n\n"
_DROP_IF_EXISTS_TEMPLATE = (
    "IF EXISTS (SELECT * FROM sys.objects WHERE NAME = '%1$s')\n"
    "BEGIN\n\tDROP %2$s %1$s\n\tPRINT 'Dropped %3$s %1$s' \nEND\n"
)


def is_valid_report_id(report_id: Column) -> Column:
    """Check that the ID contains a whole word of three or four uppercase letters, an underscore and three digits."""
    pattern = f"(?<![{WORD_CHARACTERS}])[A-Z]{{3,4}}_[0-9]{{3}}(?![{WORD_CHARACTERS}])"
    return coalesce(report_id.rlike(pattern), lit(False))


def find_objects(
    requests: DataFrame, files: DataFrame, checkout: str | None = None
) -> DataFrame:
    """Return one row per request and matching report file, or a single `invalid_id` row for an invalid request.

    `files` must have a `content` column, or a `location` column if `checkout` is given. Files in a checkout are
    matched to reports by name, and only index definition files are read.
    """
    is_valid = is_valid_report_id(col("report_id"))
    valid_requests = requests.filter(is_valid).select(
        "request_id",
        "report_id",
        lower("project").alias("root"),
        lower(right("report_id", lit(TAG_LENGTH))).alias("tag"),
    )
    tagged_files = _find_files_by_tag(
        files, valid_requests.select("root", "tag").distinct(), checkout
    )
    objects = lookup_join(
        valid_requests, tagged_files, ["root", "tag"], "inner"
    ).selectExpr(
        "request_id",
        "report_id",
        "if(kind IS NULL, 'unhandled_folder', 'ok') AS status",
        "path",
        "object_name",
        "kind",
        "if(kind IS NULL, NULL, int(seq)) AS seq",
        "snippet",
    )
    invalid_requests = requests.filter(~is_valid).selectExpr(
        "request_id", "report_id", "'invalid_id' AS status"
    )
    return objects.unionByName(invalid_requests, allowMissingColumns=True)


def count_objects(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Count each request's matched objects and its files in unhandled folders, which need manual review."""
    counts = objects.groupBy("request_id").agg(
        count("kind").alias("objects"),
        count_if(col("status") == "unhandled_folder").alias("unhandled_files"),
    )
    return (
        requests.select("request_id", "report_id")
        .join(counts, "request_id", "left")
        .fillna(0)
    )


def build_drop_statements(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Build a DROP statement for each object, returning at least one row per request.

    If a row has no statement, `status` gives the reason:

    - `no_drop_code`: the index's source file has no drop code. Index names are unique only within a table, so the
      statement has to come from that file.
    - `unhandled_folder`: the file's object type is unknown. The report's other objects are marked `withheld`.
    - `invalid_id`, `no_objects`: there is nothing to drop.
    """
    unhandled_files = objects.filter("status = 'unhandled_folder'")
    request_objects = requests.select("request_id", "report_id").join(
        objects.drop("report_id"), "request_id", "left"
    )
    is_index = col("kind") == "idx"
    status = (
        when(~col("status").eqNullSafe("ok"), coalesce("status", lit("no_objects")))
        .when(col("blocked"), "withheld")
        .when(is_index & (coalesce("snippet", lit("")) == ""), "no_drop_code")
        .otherwise("ok")
    )
    escaped_name = replace("object_name", lit("]"), lit("]]"))
    statement = when(is_index, col("snippet")).otherwise(
        format_string("DROP %s IF EXISTS [%s];", _object_type(), escaped_name)
    )
    status_df = flag_matches(
        request_objects, unhandled_files, ["request_id"], "blocked"
    ).withColumn("status", status)
    statements_df = status_df.withColumn(
        "statement", when(col("status") == "ok", statement)
    )
    return statements_df.select(
        "request_id", "report_id", "seq", "object_name", "status", "statement"
    )


def build_drop_scripts(
    requests: DataFrame, objects: DataFrame, database: str
) -> DataFrame:
    """Build each request's drop `script` for `database`, along with its `project`, `status` and `object_count`.

    The script is null if the status is `invalid_id` or `unhandled_folder`. The status is `incomplete` if an index file
    has no drop code. `stray_count` and `first_stray` give the count and first path of files in unhandled folders.
    """
    snippet = coalesce(concat(nullif(col("snippet"), lit("")), lit("\n")), lit(""))
    drop_if_exists = format_string(
        _DROP_IF_EXISTS_TEMPLATE, "object_name", _object_type(), initcap(_object_type())
    )
    step = format_string(
        _SCRIPT_STEP_TEMPLATE,
        "seq",
        when(col("kind") == "idx", snippet).otherwise(drop_if_exists),
    )
    is_object = col("status") == "ok"
    unhandled_path = when(col("status") == "unhandled_folder", col("path"))
    summaries = objects.groupBy("request_id").agg(
        F.max(when(~is_object, col("status"))).alias("obstacle"),
        bool_or(expr("kind = 'idx' AND snippet IS NULL")).alias("incomplete"),
        sort_array(
            collect_list(when(is_object, struct("seq", step.alias("text"))))
        ).alias("steps"),
        count(unhandled_path).cast("int").alias("stray_count"),
        F.min(unhandled_path).alias("first_stray"),
    )
    script = concat_ws("", lit(f"USE {database} \nGO\n\n"), "steps.text")
    return requests.join(summaries, "request_id", "left").select(
        "request_id",
        "project",
        "report_id",
        coalesce("obstacle", when(col("incomplete"), "incomplete"), lit("ok")).alias(
            "status"
        ),
        coalesce(array_size("steps"), lit(0)).alias("object_count"),
        when(isnull("obstacle"), script).alias("script"),
        coalesce("stray_count", lit(0)).alias("stray_count"),
        "first_stray",
    )


def write_scripts(scripts: DataFrame, output_dir: str) -> None:
    """Write each script to `<project>/Drop_<report_id>_Objects.sql` in the folder, as ASCII with CRLF line ends.

    For a row without a script, the file of an earlier run is emptied, so that nobody runs it by mistake.
    """
    project = coalesce(escape_path_segment(lower("project")), lit("%none"))
    location = format_string(
        "%s/Drop_%s_Objects.sql", project, escape_path_segment(col("report_id"))
    )
    text = regexp_replace(
        regexp_replace("script", r"[^\x00-\x7f]", "?"), r"\r?\n", "\r\n"
    )
    files = scripts.filter("status != 'invalid_id'").groupBy(location.alias("location"))
    write_files(files.agg(F.max(text).cast("binary").alias("content")), output_dir)


def _object_type() -> Column:
    return create_map(
        *[lit(text) for pair in OBJECT_TYPE_BY_KIND.items() for text in pair]
    )[col("kind")]


def _with_snippet(files: DataFrame) -> DataFrame:
    snippet = when(col("kind") == "idx", lines_between(col("content"), "GO", "ELSE"))
    return files.withColumn("snippet", snippet).drop("content")


def _find_files_by_tag(
    files: DataFrame, search_keys: DataFrame, checkout: str | None
) -> DataFrame:
    """Find and number the matching files once per (`root`, `tag`) key, even if several requests share the key.

    Each file name is exploded into its few candidate tags (n-grams), which turns the substring match into an equi-join.
    """
    name = lower(file_name("path"))
    folder = lower(ancestor_name("path", 1))
    kind = col("kind")
    tags = array_distinct(regexp_extract_all(name, lit(f"(?s)(?=(.{{{TAG_LENGTH}}}))")))
    classified_files = (
        files.withColumns(
            {
                "object_name": stem(file_name("path")),
                "kind": when(folder.isin(*OBJECT_TYPE_BY_KIND), folder),
            }
        )
        .filter(
            kind.isNotNull() | ~matches_wildcard("object_name", DROP_SCRIPT_PATTERN)
        )
        .withColumn("root", lower("project"))
    )
    classified_files = classified_files if checkout else _with_snippet(classified_files)
    candidates = lookup_join(
        classified_files, search_keys.select("root").distinct(), ["root"], "left_semi"
    )
    matched = materialize(
        lookup_join(
            candidates.withColumn("tag", explode(tags)),
            search_keys,
            ["root", "tag"],
            "left_semi",
        )
    )
    if checkout:
        index_files = materialize(
            _with_snippet(read_files(matched.filter(kind == "idx"), checkout))
        )
        matched = index_files.unionByName(
            matched.filter(~kind.eqNullSafe("idx")), allowMissingColumns=True
        )
    by_path = Timeline.fit(matched, ["root", "tag"], ["path", "project"])
    return by_path.scan(matched, seq=running_sum(kind.isNotNull().cast("int")))
