"""Reference SQL queries (DuckDB dialect) used to test the log jobs with their default arguments."""

_ENTRIES_CTE = "entry AS (SELECT DISTINCT *, epoch_us(logged_at) AS us, upper(rtrim(status)) AS state FROM step_log)"

_ATTEMPTS_CTES = f"""
{_ENTRIES_CTE},
paired AS (
    SELECT *, lead(state) OVER w AS next_state, lead(us) OVER w - us AS gap
    FROM entry WHERE step IS NOT NULL AND state IN ('START', 'END', 'ERROR')
    WINDOW w AS (PARTITION BY run_id, step ORDER BY logged_at, id)),
attempts AS (
    SELECT id AS start_id, run_id, step, logged_at AS started_at,
           (row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at, id))::INT AS attempt,
           CASE next_state WHEN 'END' THEN 'finished' WHEN 'ERROR' THEN 'failed' ELSE 'open' END AS outcome,
           CASE WHEN next_state IN ('END', 'ERROR') THEN gap END AS duration_us
    FROM paired WHERE state = 'START')
"""

# Los Angeles is seven hours behind UTC throughout July.
STEP_RUNTIMES = f"""
WITH {_ENTRIES_CTE},
timed AS (
    SELECT id, step, status, date_trunc('second', logged_at + INTERVAL 500 MILLISECOND) AS logged_at_utc,
           coalesce(lead(us) OVER (ORDER BY logged_at, id) - us, us - min(us) OVER ()) AS runtime_us
    FROM entry
    WHERE logged_at_utc - INTERVAL 7 HOUR BETWEEN TIMESTAMP '2021-07-09 02:51:05' AND TIMESTAMP '2021-07-09 15:44:19')
SELECT *, strftime(make_timestamp(runtime_us), '%H:%M:%S.%g') AS runtime FROM timed ORDER BY id
"""

LOG_ENTRY_GAPS = f"""
WITH {_ENTRIES_CTE}
SELECT id, row_number() OVER w AS seq, lead(id) OVER w AS next_id, lead(us) OVER w - us AS gap_us,
       us - min(us) OVER () AS elapsed_us
FROM entry WINDOW w AS (ORDER BY logged_at, id)
"""

RUN_SUMMARIES = f"""
WITH {_ENTRIES_CTE},
waited AS (SELECT *, lead(us) OVER (PARTITION BY run_id ORDER BY logged_at, id) - us AS gap FROM entry)
SELECT run_id, timezone('America/Los_Angeles', timezone('UTC', min(logged_at))) AS started_local,
       max(us) - min(us) AS total_us, count(*) AS entries, count(*) FILTER (state = 'ERROR') AS errors,
       first(step ORDER BY gap DESC, logged_at, id) FILTER (gap IS NOT NULL) AS slowest_step, max(gap) AS slowest_us
FROM waited GROUP BY run_id
"""

PEAK_CONCURRENT_RUNS = """
WITH run AS (SELECT min(logged_at) AS began, max(logged_at) AS ended FROM step_log GROUP BY run_id),
instant AS (
    SELECT began AS peak_at FROM run
    UNION SELECT unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) FROM run),
busy AS (SELECT peak_at, count(*) AS peak_runs FROM instant JOIN run ON began <= peak_at AND peak_at < ended GROUP BY 1)
SELECT DISTINCT ON (log_date) peak_at::DATE AS log_date, peak_runs, peak_at FROM busy ORDER BY peak_runs DESC, peak_at
"""

STEP_ATTEMPTS = f"WITH {_ATTEMPTS_CTES} SELECT * FROM attempts"

STEP_RUNTIME_REGRESSIONS = f"""
WITH {_ATTEMPTS_CTES},
monthly AS (
    SELECT step, date_trunc('month', started_at)::DATE AS month_start, count(*) AS attempts,
           list(duration_us ORDER BY duration_us)[(count(*) + 1) // 2] AS median_us
    FROM attempts WHERE outcome = 'finished' GROUP BY 1, 2)
SELECT c.*, p.median_us AS previous_median_us, coalesce(2 * c.median_us > 3 * p.median_us, false) AS slower
FROM monthly c LEFT JOIN monthly p ON p.step = c.step AND p.month_start + INTERVAL 1 MONTH = c.month_start
"""
