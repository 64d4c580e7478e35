"""Reference SQL (DuckDB dialect) for tests: the expected contents of each stream's table once all rows have arrived."""

from ledgerline.plans.estate.check_sql import ACTIVITY
from ledgerline.plans.feed.check_sql import LATEST_LINES

_ENTRIES_CTE = "entry AS (SELECT DISTINCT *, epoch_us(logged_at) AS us FROM step_log)"
_EVENTS_CTE = """
e AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(kind)) AS kind, upper(rtrim(category)) AS category,
                               upper(rtrim(reason)) AS reason)
    FROM eligibility_events)
"""

RUNTIMES_WITHIN_RUNS = f"""
WITH {_ENTRIES_CTE}
SELECT id, run_id, step, coalesce(lead(us) OVER w - us, us - first(us) OVER w) AS runtime_us,
       lead(us) OVER w IS NULL AS is_last
FROM entry WINDOW w AS (PARTITION BY run_id ORDER BY logged_at, id)
"""

HOURLY_STEP_ERRORS = f"""
WITH {_ENTRIES_CTE}
SELECT date_trunc('hour', logged_at) AS hour_utc, step,
       timezone('America/Los_Angeles', timezone('UTC', hour_utc)) AS hour_local, count(*) AS entries,
       count(*) FILTER (upper(rtrim(status)) = 'ERROR') AS errors
FROM entry GROUP BY 1, 2
"""

RUN_SESSIONS = f"""
WITH {_ENTRIES_CTE},
paused AS (SELECT *, us - lag(us) OVER (PARTITION BY run_id ORDER BY us) > 600000000 AS resumes FROM entry),
numbered AS (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY run_id ORDER BY us) AS burst FROM paused)
SELECT run_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS entries
FROM numbered GROUP BY run_id, burst
"""

ELIGIBILITY_STATUS = f"""
WITH {_EVENTS_CTE}
SELECT subscriber_id, member_id, category, row_id, kind, eff_at, recorded_at, count(*) OVER w AS event_count
FROM e WHERE category <> 'X' WINDOW w AS (PARTITION BY subscriber_id, member_id, category)
QUALIFY row_number() OVER (w ORDER BY recorded_at DESC, row_id DESC) = 1
"""

UNREPORTED_STOPS = f"""
WITH {_EVENTS_CTE},
addressed AS (
    SELECT e.*, m.member_id AS recipient FROM e JOIN members m USING (member_id) WHERE reason NOT IN ('BIRT', 'CONF')
    UNION ALL
    SELECT e.*, m.member_id FROM e JOIN members m USING (subscriber_id)
    WHERE e.member_id IS NULL AND upper(rtrim(relation)) = 'M')
SELECT DISTINCT row_id, recipient AS member_id, group_id, x.eff_at AS term_at
FROM addressed x JOIN (SELECT group_key, group_id, unnest(attributes) AS a FROM employer_groups) g USING (group_key)
WHERE kind IN ('TM', 'SE') AND category <> 'X' AND reason NOT IN ('DECD', 'CB05')
  AND recorded_at >= (SELECT min(go_live) FROM job_requests WHERE job = 'letters')
  AND upper(rtrim(a.name)) = 'OPT_IN' AND upper(rtrim(a.value)) = 'Y' AND a.eff_at <= x.eff_at AND x.eff_at < a.term_at
  AND NOT EXISTS (FROM letter_ledger l WHERE l.member_id = recipient AND upper(rtrim(l.letter_type)) = 'TERM'
                  AND upper(rtrim(l.group_id)) = upper(rtrim(g.group_id)) AND l.created_at >= x.recorded_at)
"""

STOP_RESUME_MATCHES = f"""
WITH {_EVENTS_CTE}
SELECT x.row_id AS stop_row_id, r.row_id AS resume_row_id, subscriber_id,
       epoch_us(r.recorded_at) - epoch_us(x.recorded_at) AS lag_us
FROM e x JOIN e r USING (subscriber_id, group_key)
WHERE x.kind IN ('TM', 'SE') AND r.kind = 'RI' AND x.member_id IS NOT DISTINCT FROM r.member_id
  AND r.recorded_at BETWEEN x.recorded_at AND x.recorded_at + INTERVAL 45 DAY
"""

FEED_LATEST_SNAPSHOT = f"""
SELECT line_id, feed_year, feed_quarter, ndc, labeler_name, fda_product_name FROM ({LATEST_LINES})
"""

TABLE_LAST_USE = (
    f"SELECT * EXCLUDE (last_read) FROM ({ACTIVITY}) WHERE schema_name <> 'deleted'"
)
