"""Reference SQL queries (DuckDB dialect) used to test the feed jobs with their default arguments."""

CLEAN_LINES = """
SELECT line_id, feed_year, feed_quarter,
       CASE WHEN COLUMNS(* EXCLUDE (line_id, feed_year, feed_quarter)) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
            THEN COLUMNS(* EXCLUDE (line_id, feed_year, feed_quarter)) END
FROM drug_feed
"""

_UNPIVOT_CTES = f"""
line AS ({CLEAN_LINES}),
cell AS (
    FROM line UNPIVOT INCLUDE NULLS
         (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (line_id, feed_year, feed_quarter)))))
"""

_VIOLATIONS_CTES = f"""
{_UNPIVOT_CTES},
judged AS (
    SELECT line_id, column_name, raw_value,
           CASE WHEN suffix(column_name, '_date') THEN 'bad_date'
                WHEN column_name = 'units_per_pkg_size' THEN 'bad_number' ELSE 'too_long' END AS violation
    FROM cell WHERE raw_value IS NOT NULL),
violations AS (
    FROM judged
    WHERE NOT coalesce(CASE violation
        WHEN 'bad_date' THEN raw_value SIMILAR TO '\\d\\d/\\d\\d/\\d{{4}}|\\d{{4}}-\\d\\d-\\d\\d'
                             AND year(try_strptime(raw_value, ['%m/%d/%Y', '%Y-%m-%d'])) > 0
        WHEN 'bad_number' THEN raw_value SIMILAR TO '\\d+(\\.\\d+)?'
                               AND try_cast(raw_value AS DECIMAL(38, 12)) < 9999999999.5
        ELSE length(raw_value) <= CASE column_name
            WHEN 'ndc' THEN 11 WHEN 'labeler_name' THEN 39 WHEN 'fda_product_name' THEN 70
            WHEN 'fda_application_number' THEN 7 WHEN 'unit_type' THEN 3
            WHEN 'fda_therapeutic_equivalence_code' THEN 2 WHEN 'cod_status' THEN 2 ELSE 1 END END, false))
"""

_DEDUPLICATED_CTES = f"""
{_UNPIVOT_CTES},
standing AS (
    SELECT DISTINCT ON (ndc, feed_year, feed_quarter) *, make_date(feed_year, 3 * feed_quarter - 2, 1) AS begins
    FROM line WHERE ndc IS NOT NULL AND feed_year IS NOT NULL AND feed_quarter IS NOT NULL ORDER BY line_id DESC)
"""

LATEST_LINES = f"""
FROM ({CLEAN_LINES}) WHERE feed_year IS NOT NULL AND feed_quarter IS NOT NULL
QUALIFY rank() OVER (ORDER BY feed_year DESC, feed_quarter DESC) = 1
"""

FEED_DOWNLOAD_URLS = """
WITH parsed AS (
    SELECT request_id, CASE WHEN json_valid(descriptor) THEN descriptor END AS document
    FROM job_requests WHERE job = 'download')
SELECT request_id,
       CASE WHEN json_type(document, '$.distribution[0].downloadURL') = 'VARCHAR'
            THEN json_extract_string(document, '$.distribution[0].downloadURL') END AS download_url,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN download_url IS NULL THEN 'no_url' ELSE 'ok' END AS status
FROM parsed
"""

FEED_CONTRACT_VIOLATIONS = f"WITH {_VIOLATIONS_CTES} FROM violations"

DRUG_SNAPSHOT_LOAD = f"""
WITH {_VIOLATIONS_CTES}
SELECT * EXCLUDE (line_id, feed_year, feed_quarter) REPLACE (
           try_strptime(termination_date, ['%m/%d/%Y', '%Y-%m-%d']) AS termination_date,
           try_strptime(fda_approval_date, ['%m/%d/%Y', '%Y-%m-%d']) AS fda_approval_date,
           try_strptime(market_date, ['%m/%d/%Y', '%Y-%m-%d']) AS market_date,
           try_strptime(package_size_intro_date, ['%m/%d/%Y', '%Y-%m-%d']) AS package_size_intro_date,
           try_strptime(purchased_product_date, ['%m/%d/%Y', '%Y-%m-%d']) AS purchased_product_date,
           try_strptime(reactivation_date, ['%m/%d/%Y', '%Y-%m-%d']) AS reactivation_date,
           try_cast(try_cast(units_per_pkg_size AS DECIMAL(30, 12)) * 0.001 AS DECIMAL(10, 3)) AS units_per_pkg_size),
       TIMESTAMP '2021-12-01 17:30:00' AS loaded_at
FROM ({LATEST_LINES}) ANTI JOIN violations USING (line_id)
"""

SNAPSHOT_PUBLISH_ROLLBACK = f"""
WITH {_VIOLATIONS_CTES},
attempt AS (
    SELECT feed_year, feed_quarter, count(*) AS line_count,
           count(*) FILTER (line_id IN (SELECT line_id FROM violations)) AS bad_lines
    FROM line WHERE feed_year IS NOT NULL AND feed_quarter IS NOT NULL GROUP BY 1, 2)
SELECT DISTINCT ON (a.feed_year, a.feed_quarter) a.*, a.bad_lines = 0 AS published, g.feed_year AS live_year,
       g.feed_quarter AS live_quarter, coalesce(g.line_count, 0) AS live_rows
FROM attempt a
LEFT JOIN attempt g ON g.bad_lines = 0 AND (g.feed_year, g.feed_quarter) <= (a.feed_year, a.feed_quarter)
ORDER BY g.feed_year DESC, g.feed_quarter DESC
"""

LATEST_NAME_SNAPSHOT = f"""
SELECT line_id, ndc, labeler_name, fda_product_name FROM ({LATEST_LINES})
WHERE (length(ndc) > 11 OR length(labeler_name) > 39 OR length(fda_product_name) > 70) IS NOT TRUE
"""

FEED_COLUMN_PROFILE = f"""
WITH {_UNPIVOT_CTES}
SELECT feed_year, feed_quarter, column_name, count(*) AS line_count, count(raw_value) AS filled,
       count(DISTINCT raw_value) AS distinct_values, max(length(raw_value))::INT AS max_length,
       max(raw_value) AS max_value
FROM cell GROUP BY ALL
"""

FEED_QUARTER_CHANGES = f"""
WITH {_DEDUPLICATED_CTES},
ranked AS (SELECT ndc, line_id, dense_rank() OVER (ORDER BY begins DESC) AS age FROM standing),
sides AS (
    SELECT ndc, max(line_id) FILTER (age = 1) AS new_line, max(line_id) FILTER (age = 2) AS old_line
    FROM ranked WHERE age <= 2 GROUP BY ndc)
SELECT ndc, if(old_line IS NULL, 'added', 'removed') AS change_type, NULL::VARCHAR AS changed_columns
FROM sides WHERE old_line IS NULL OR new_line IS NULL
UNION ALL
SELECT ndc, 'changed', string_agg(a.column_name, ',' ORDER BY a.column_name)
FROM sides JOIN cell a ON a.line_id = old_line JOIN cell b ON b.line_id = new_line AND b.column_name = a.column_name
WHERE a.raw_value IS DISTINCT FROM b.raw_value GROUP BY ndc
"""

FEED_PRODUCT_HISTORY = f"""
WITH {_DEDUPLICATED_CTES},
marked AS (
    SELECT *, 4 * feed_year + feed_quarter - row_number() OVER (
        PARTITION BY ndc, drug_category, units_per_pkg_size, cod_status, termination_date ORDER BY begins) AS stretch
    FROM standing)
SELECT ndc, min(begins) AS valid_from,
       (nullif(max(begins), (SELECT max(begins) FROM standing)) + INTERVAL 3 MONTH)::DATE AS valid_to,
       drug_category, units_per_pkg_size, cod_status, termination_date
FROM marked GROUP BY ndc, stretch, drug_category, units_per_pkg_size, cod_status, termination_date
"""

FEED_MASTER_UPSERT = f"""
WITH {_DEDUPLICATED_CTES}
SELECT ndc, last(labeler_name ORDER BY begins) AS labeler_name,
       last(fda_product_name ORDER BY begins) AS fda_product_name,
       last(drug_category ORDER BY begins) AS drug_category,
       arg_min(feed_year || 'Q' || feed_quarter, begins) AS first_period,
       arg_max(feed_year || 'Q' || feed_quarter, begins) AS last_period, count(*)::INT AS period_count,
       max(begins) = (SELECT max(begins) FROM standing) AS listed
FROM standing GROUP BY ndc
"""
