"""Reference SQL queries (DuckDB dialect) for the enrolment jobs, using the jobs' default dates.

The queries favour clarity over performance and provide the expected results for testing the Spark plans.
"""

_BASE_CTES = """
m AS (SELECT *, upper(rtrim(relation)) AS role FROM members),
s AS (
    SELECT * REPLACE (upper(rtrim(category)) AS category, upper(rtrim(eligible)) AS eligible,
                      upper(rtrim(class_id)) AS class_id, upper(rtrim(plan_id)) AS plan_id,
                      upper(rtrim(product_id)) AS product_id)
    FROM coverage_spans),
e AS (
    SELECT DISTINCT * REPLACE (upper(rtrim(kind)) AS kind, upper(rtrim(category)) AS category,
                               upper(rtrim(reason)) AS reason, upper(rtrim(family_ind)) AS family_ind)
    FROM eligibility_events),
attribute AS (
    SELECT group_key, place, upper(rtrim(a.name)) AS name, a.value AS stored, upper(rtrim(a.value)) AS value,
           a.eff_at, a.term_at, a.group_term_at
    FROM (SELECT group_key, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS place
          FROM employer_groups)),
provider AS (
    SELECT member_id, upper(rtrim(p.provider_id)) AS provider_id, p.term_at
    FROM (SELECT member_id, unnest(providers) AS p, generate_subscripts(providers, 1) AS place FROM members)
    WHERE upper(rtrim(p.kind)) = 'MP'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY p.term_at DESC NULLS LAST, place DESC) = 1),
chosen AS (SELECT * FROM provider WHERE left(provider_id, 2) NOT IN ('P8', 'P9'))
"""


def _build_letter_run_sql(
    result_cte: str,
    run_date: str = "2017-01-10",
    ledger_table: str = "letter_ledger",
    seen: str = "9999-12-31",
) -> str:
    run_ts = f"TIMESTAMP '{run_date} 18:00:00'"
    return f"""
WITH {_BASE_CTES},
known_span AS (SELECT * FROM s WHERE created_at <= TIMESTAMP '{seen} 18:00:00'),
known_event AS (SELECT * FROM e WHERE recorded_at <= TIMESTAMP '{seen} 18:00:00'),
shared AS (SELECT * FROM known_event WHERE member_id IS NULL),
own AS (
    SELECT * FROM known_event
    WHERE member_id IS NOT NULL AND category <> 'X' AND reason NOT IN ('DECD', 'CB05', 'BIRT', 'CONF')),
setting AS (SELECT min(go_live) AS go_live FROM job_requests WHERE job = 'letters'),
mailed AS (
    SELECT member_id, upper(rtrim(group_id)) AS group_code, created_at, key_date
    FROM {ledger_table} WHERE upper(rtrim(letter_type)) = 'TERM'),
unexpired AS (SELECT * FROM attribute WHERE term_at > {run_ts} AND group_term_at > {run_ts}),
small AS (
    SELECT group_key, group_id, upper(rtrim(group_id)) AS group_code FROM employer_groups
    WHERE upper(rtrim(status)) <> 'TM'
      AND group_key IN (SELECT group_key FROM unexpired WHERE name = 'SIZE' AND value SIMILAR TO ' *[+]?0*[12]')
      AND group_key IN (SELECT group_key FROM unexpired WHERE name = 'STATE' AND value = 'OR')),
opt_in AS (SELECT * FROM attribute WHERE name = 'OPT_IN' AND value = 'Y'),
begun AS (
    SELECT *, eligible = 'Y' AND (term_at >= {run_ts} OR created_at::DATE = DATE '{run_date}') AS in_force
    FROM known_span WHERE category IN ('M', 'D') AND eff_at < {run_ts}),
shared_stop AS (
    SELECT *, dense_rank() OVER (PARTITION BY subscriber_id ORDER BY recorded_at::DATE DESC) AS recency
    FROM shared WHERE category <> 'X' AND kind IN ('TM', 'SE') AND reason NOT IN ('DECD', 'CB05')),
first_start AS (
    SELECT DISTINCT ON (subscriber_id) * FROM shared WHERE category <> 'X' AND kind = 'SL'
    ORDER BY recorded_at, row_id),
last_resume AS (
    SELECT DISTINCT ON (subscriber_id) * FROM shared WHERE category <> 'X' AND kind = 'RI'
    ORDER BY recorded_at DESC, row_id DESC),
subscribers AS (
    SELECT m.subscriber_id, m.member_id, g.group_id, min(x.eff_at) AS term_at, m.source_ref
    FROM m
    JOIN small g ON g.group_key = m.subscriber_group_key
    JOIN shared_stop x ON x.subscriber_id = m.subscriber_id AND x.group_key = g.group_key AND x.recency = 1
    JOIN opt_in o ON o.group_key = m.group_key AND o.eff_at <= x.eff_at AND x.eff_at < o.term_at
    JOIN begun b ON b.member_id = m.member_id AND b.group_key = m.group_key AND b.eff_at <> b.term_at
    LEFT JOIN shared_stop p ON p.subscriber_id = m.subscriber_id AND p.group_key = g.group_key AND p.recency = 2
    LEFT JOIN first_start f
           ON f.subscriber_id = m.subscriber_id AND f.group_key = g.group_key AND f.category = b.category
    LEFT JOIN last_resume r
           ON r.subscriber_id = m.subscriber_id AND r.group_key = g.group_key AND r.category = b.category
    WHERE m.role = 'M' AND x.recorded_at >= (FROM setting)
      AND NOT EXISTS (FROM mailed l WHERE l.member_id = m.member_id AND l.group_code = g.group_code
                                      AND l.created_at >= x.recorded_at)
      AND (b.in_force OR (b.eligible = 'N' AND f.eff_at < x.eff_at
                          AND coalesce(p.eff_at, x.eff_at) <= coalesce(r.eff_at, x.eff_at)
                          AND coalesce(r.eff_at, x.eff_at) <= x.eff_at))
    GROUP BY ALL),
separation AS (SELECT DISTINCT ON (member_id) * FROM own WHERE kind = 'SE' ORDER BY recorded_at DESC, row_id DESC),
spouse_event AS (
    SELECT m.member_id, h.kind = 'RI' AS resumes, h.eff_at, (1, h.recorded_at, h.row_id) AS precedence
    FROM m JOIN shared h USING (subscriber_id, group_key)
    WHERE h.kind IN ('RI', 'TM') AND h.category <> 'X' AND h.reason NOT IN ('DECD', 'CB05')
      AND h.family_ind IN ('A', 'B', '')
    UNION ALL
    SELECT m.member_id, v.kind = 'RI', v.eff_at, (0, v.recorded_at, v.row_id)
    FROM m JOIN own v USING (member_id, group_key) JOIN separation x ON x.member_id = m.member_id
    WHERE v.kind = 'RI' OR (v.kind = 'SE' AND v.eff_at < x.eff_at)),
spouse_history AS (
    SELECT member_id, arg_max(eff_at, precedence) FILTER (resumes) AS resumed_at,
           arg_max(eff_at, precedence) FILTER (NOT resumes) AS previous_at
    FROM spouse_event GROUP BY member_id),
spouses AS (
    SELECT DISTINCT m.subscriber_id, m.member_id, g.group_id, x.eff_at AS term_at, m.source_ref
    FROM m
    JOIN small g ON g.group_key = m.group_key
    JOIN separation x ON x.member_id = m.member_id AND x.group_key = m.group_key
    JOIN opt_in o ON o.group_key = m.group_key AND o.eff_at <= x.eff_at AND x.eff_at < o.term_at
    JOIN begun b ON b.member_id = m.member_id AND b.group_key = m.group_key AND b.eff_at <> b.term_at
    LEFT JOIN spouse_history h ON h.member_id = m.member_id
    WHERE m.role IN ('H', 'W') AND x.recorded_at >= (FROM setting)
      AND NOT EXISTS (FROM mailed l WHERE l.member_id = m.member_id AND l.group_code = g.group_code
                                      AND l.created_at >= x.recorded_at)
      AND (b.in_force OR (b.eligible = 'N' AND (h.member_id IS NULL
                                                OR (h.previous_at <= h.resumed_at AND h.resumed_at <= x.eff_at))))),
child AS (
    SELECT *, make_date(year(birth_at) + 26, month(birth_at), 1)::TIMESTAMP AS month_start,
           last_day(month_start)::TIMESTAMP AS month_end
    FROM m WHERE role IN ('D', 'S')),
children AS (
    SELECT DISTINCT m.subscriber_id, m.member_id, g.group_id, m.month_end AS term_at, m.source_ref
    FROM child m
    JOIN small g ON g.group_key = m.group_key
    JOIN opt_in o ON o.group_key = m.group_key AND o.eff_at <= m.month_end AND m.month_end < o.term_at
    JOIN shared h ON h.subscriber_id = m.subscriber_id AND h.group_key = m.group_key
    JOIN begun b ON b.member_id = m.member_id AND b.group_key = m.group_key
    LEFT JOIN own x ON x.member_id = m.member_id AND x.group_key = m.group_key AND x.kind IN ('TM', 'SE')
    WHERE m.month_end >= (FROM setting) AND (x.row_id IS NULL OR x.recorded_at::DATE = DATE '{run_date}')
      AND NOT EXISTS (FROM mailed l WHERE l.member_id = m.member_id AND l.group_code = g.group_code
                                      AND l.key_date >= m.month_start)
      AND (m.month_start <= {run_ts} OR (x.kind = 'SE' AND x.eff_at = m.month_end))
      AND (b.in_force OR (b.eligible = 'N' AND h.kind = 'TM' AND h.recorded_at >= DATE '{run_date}'
                          AND h.eff_at <> x.eff_at))),
notices AS (
    SELECT * FROM (FROM subscribers UNION ALL FROM spouses UNION ALL FROM children) n
    WHERE member_id IN (SELECT member_id FROM known_span WHERE eligible = 'Y')
      AND NOT EXISTS (FROM known_span k WHERE k.member_id = n.member_id AND k.eligible = 'Y'
                                          AND k.category IN ('M', 'D') AND k.term_at > n.term_at))
SELECT * FROM {result_cte}
"""


def _build_ledger_entries_sql(run_date: str, ledger_table: str) -> str:
    return f"""
SELECT member_id, 'TERM' AS letter_type, group_id, TIMESTAMP '{run_date} 18:00:00' AS created_at, term_at AS key_date
FROM ({_build_letter_run_sql("notices", run_date, ledger_table, seen=run_date)})
"""


TERMINATION_LETTERS = _build_letter_run_sql("notices")
SUBSCRIBER_TERMINATIONS = _build_letter_run_sql("subscribers")
SPOUSE_TERMINATIONS = _build_letter_run_sql("spouses")
DEPENDENT_AGE_OUTS = _build_letter_run_sql("children")

TERMINATION_LETTERS_DAILY_LEDGER = f"""
WITH day1 AS MATERIALIZED ({_build_ledger_entries_sql("2017-01-08", "letter_ledger")}),
after1 AS (FROM letter_ledger UNION ALL FROM day1),
day2 AS MATERIALIZED ({_build_ledger_entries_sql("2017-01-09", "after1")}),
after2 AS (FROM after1 UNION ALL FROM day2),
day3 AS ({_build_ledger_entries_sql("2017-01-10", "after2")})
FROM day1 UNION ALL FROM day2 UNION ALL FROM day3
"""

_NEWLY_ENROLLED_FILTER = """
c.created_at::DATE = c.batch_date - 30
AND NOT EXISTS (FROM previous p WHERE p.member_id = c.member_id AND p.batch_date = c.batch_date
                                  AND p.eligible = 'Y' AND p.product_id = c.product_id)
"""


def _build_network_members_sql(start_date: str, condition: str) -> str:
    return f"""
WITH {_BASE_CTES},
batch AS (SELECT unnest(generate_series(DATE '{start_date}', DATE '2017-01-10', INTERVAL 1 DAY))::DATE AS batch_date),
running AS (FROM s JOIN batch ON batch_date BETWEEN eff_at AND term_at WHERE category = 'M' AND eligible = 'Y'),
standing AS (
    SELECT DISTINCT ON (member_id, batch_date) * FROM running ORDER BY created_at DESC, term_at DESC, row_id DESC),
previous AS (
    SELECT DISTINCT ON (s.member_id, r.batch_date) s.*, r.batch_date
    FROM s JOIN running r ON r.member_id = s.member_id AND s.term_at <= r.eff_at
    WHERE s.category = 'M' ORDER BY s.created_at DESC, s.term_at DESC, s.row_id DESC),
offer AS (
    SELECT group_key, upper(rtrim(p.class_id)) AS class_id, upper(rtrim(p.plan_id)) AS plan_id,
           upper(rtrim(p.product_id)) AS product_id,
           CASE upper(rtrim(p.network_code)) WHEN 'N1' THEN 'Network1' WHEN 'N2' THEN 'Network2' WHEN 'NX' THEN
                CASE upper(rtrim(p.network_prefix)) WHEN 'A' THEN 'Network1' WHEN 'B' THEN 'Network2' END END AS network
    FROM (SELECT group_key, unnest(plans) AS p FROM employer_groups)),
population AS (
    SELECT DISTINCT batch_date, m.subscriber_id, subscriber_last_name, subscriber_first_name, m.member_id,
           last_name, first_name, relation, network, role
    FROM standing c JOIN offer USING (group_key, class_id, plan_id, product_id) JOIN m ON m.member_id = c.member_id
    WHERE network IS NOT NULL AND {condition}
      AND NOT EXISTS (FROM chosen p WHERE p.member_id = c.member_id AND p.term_at > c.batch_date))
"""


NETWORK_POPULATION = f"""
{_build_network_members_sql("2017-01-10", _NEWLY_ENROLLED_FILTER)}
SELECT * EXCLUDE (batch_date, role) FROM population
"""

NETWORK_NOTICES = f"""
{_build_network_members_sql("2017-01-10", _NEWLY_ENROLLED_FILTER)}
SELECT DISTINCT subscriber_id, subscriber_last_name, subscriber_first_name, network FROM population
"""

NETWORK_INITIAL_PULL = f"""
{_build_network_members_sql("2017-01-10", "true")}
SELECT DISTINCT subscriber_id, subscriber_last_name, subscriber_first_name, network FROM population
WHERE role = 'M' OR subscriber_id NOT IN (SELECT subscriber_id FROM population WHERE role = 'M')
"""

NETWORK_CATCH_UP = f"""
{_build_network_members_sql("2017-01-01", _NEWLY_ENROLLED_FILTER)}
SELECT batch_date, member_id, subscriber_id, network FROM population
"""

STOP_GROUP_ATTRIBUTES = f"""
WITH {_BASE_CTES},
held AS (
    SELECT DISTINCT ON (row_id, name) row_id, name, stored
    FROM e JOIN attribute a ON a.group_key = e.group_key AND a.eff_at <= e.eff_at AND e.eff_at < a.term_at
    ORDER BY a.eff_at DESC, place DESC)
SELECT row_id, group_key, eff_at, max(stored) FILTER (name = 'SIZE') AS size,
       max(stored) FILTER (name = 'STATE') AS state, max(stored) FILTER (name = 'OPT_IN') AS opt_in
FROM e LEFT JOIN held USING (row_id) WHERE kind IN ('TM', 'SE') GROUP BY ALL
"""

TERMINATION_SUPPRESSIONS = f"""
WITH {_BASE_CTES},
stop AS (FROM e WHERE kind IN ('TM', 'SE') AND category <> 'X'),
last_stop AS (
    SELECT member_id, arg_max(eff_at, (recorded_at, row_id)) AS term_at
    FROM (SELECT member_id, eff_at, recorded_at, row_id FROM m JOIN stop USING (member_id)
          UNION ALL
          SELECT m.member_id, eff_at, recorded_at, row_id FROM m JOIN stop USING (subscriber_id)
          WHERE stop.member_id IS NULL)
    GROUP BY member_id),
cover AS (
    SELECT member_id, max(term_at) FILTER (category IN ('M', 'D')) AS covered_until
    FROM s WHERE eligible = 'Y' GROUP BY member_id)
SELECT l.member_id, term_at,
       CASE WHEN covered_until > term_at THEN 'still_covered' WHEN c.member_id IS NULL THEN 'never_covered'
            ELSE 'ended' END AS outcome, covered_until
FROM last_stop l LEFT JOIN cover c ON c.member_id = l.member_id
"""

ELIGIBILITY_AS_KNOWN = f"""
WITH {_BASE_CTES},
used AS (
    SELECT *, if(kind IN ('SL', 'RI'), 'active', 'stopped') AS status, recorded_at < DATE '2016-10-01' AS known
    FROM e
    WHERE member_id IS NULL AND kind IN ('SL', 'RI', 'TM', 'SE') AND category <> 'X' AND eff_at < DATE '2016-10-01')
SELECT subscriber_id,
       coalesce(last(status ORDER BY eff_at, recorded_at, row_id) FILTER (known), 'unknown') AS status_then,
       last(status ORDER BY eff_at, recorded_at, row_id) AS status_now, count(*) FILTER (NOT known) AS late_events
FROM used GROUP BY subscriber_id
"""

LETTER_TIMELINESS = f"""
WITH {_BASE_CTES},
stop AS (FROM e WHERE kind IN ('TM', 'SE') AND category <> 'X'),
recipient AS (
    SELECT row_id, recorded_at, member_id FROM stop
    UNION ALL
    SELECT row_id, recorded_at, m.member_id FROM stop JOIN m USING (subscriber_id)
    WHERE stop.member_id IS NULL AND role = 'M'),
waited AS (
    SELECT row_id, min(created_at::DATE - recorded_at::DATE) AS days
    FROM recipient JOIN letter_ledger USING (member_id)
    WHERE upper(rtrim(letter_type)) = 'TERM' AND created_at >= recorded_at GROUP BY row_id)
SELECT group_key, date_trunc('month', recorded_at)::DATE AS recorded_month, count(*) AS stops,
       count(*) FILTER (recorded_at::DATE - eff_at::DATE > 30) AS backdated, count(days) AS lettered,
       count(*) FILTER (days <= 10) AS on_time, max(days)::INT AS max_wait_days
FROM stop LEFT JOIN waited USING (row_id) GROUP BY ALL
"""

SPAN_TRANSITIONS = f"""
WITH {_BASE_CTES}, medical AS (FROM s WHERE category = 'M')
SELECT c.row_id, c.member_id, p.row_id AS previous_row_id, (c.eff_at::DATE - p.term_at::DATE)::INT AS gap_days,
       CASE WHEN p.row_id IS NULL THEN 'new' WHEN p.eligible IS DISTINCT FROM 'Y' THEN 'reinstated'
            WHEN p.product_id IS DISTINCT FROM c.product_id THEN 'product_change' ELSE 'unchanged' END AS transition
FROM medical c LEFT JOIN medical p ON p.member_id = c.member_id AND p.row_id <> c.row_id AND p.term_at <= c.eff_at
WHERE c.eligible = 'Y'
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY p.created_at DESC, p.term_at DESC, p.row_id DESC) = 1
"""

_COVERAGE_CTE = """
covering AS (
    SELECT *, eff_at::DATE AS first_day, term_at::DATE AS last_day
    FROM s WHERE eligible = 'Y' AND category IN ('M', 'D') AND eff_at <= term_at)
"""

CONTINUOUS_COVERAGE = f"""
WITH {_BASE_CTES}, {_COVERAGE_CTE},
opening AS (
    SELECT DISTINCT member_id, category, first_day FROM covering c
    WHERE NOT EXISTS (FROM covering o WHERE o.member_id = c.member_id AND o.category = c.category
                                        AND c.first_day - 1 BETWEEN o.first_day AND o.last_day)),
placed AS (
    SELECT member_id, category, row_id, last_day, max(o.first_day) AS first_day
    FROM covering c JOIN opening o USING (member_id, category) WHERE o.first_day <= c.first_day GROUP BY ALL),
run AS (SELECT member_id, category, first_day, max(last_day) AS last_day, count(*) AS span_count
        FROM placed GROUP BY ALL)
SELECT *, (first_day - lag(last_day) OVER (PARTITION BY member_id, category ORDER BY first_day) - 1)::INT AS gap_days
FROM run
"""

DOUBLE_COVERAGE = f"""
WITH {_BASE_CTES}, {_COVERAGE_CTE},
overlap AS (
    SELECT DISTINCT member_id, category, greatest(a.first_day, b.first_day) AS first_day,
           least(a.last_day, b.last_day, DATE '2017-01-10') AS last_day
    FROM covering a JOIN covering b USING (member_id, category)
    WHERE a.product_id IS NOT NULL AND b.product_id IS NOT NULL
      AND (a.group_key <> b.group_key OR a.product_id <> b.product_id)),
doubled AS (
    SELECT member_id, category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM overlap)
SELECT member_id, category, count(DISTINCT day) AS doubled_days, min(day) AS first_day, max(day) AS last_day
FROM doubled GROUP BY ALL
"""

_CENSUS_CTES = """
census AS (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 MONTH))::DATE AS census_date),
counted AS (FROM s JOIN census ON census_date BETWEEN eff_at AND term_at WHERE eligible = 'Y')
"""

MEMBER_MONTHS = f"""
WITH {_BASE_CTES}, {_CENSUS_CTES},
present AS (
    SELECT DISTINCT group_key, category, census_date, member_id, true AS is_in
    FROM counted WHERE category IN ('M', 'D')),
earlier AS (
    SELECT group_key, category, (census_date + INTERVAL 1 MONTH)::DATE AS census_date, member_id, true AS was_in
    FROM present WHERE present.census_date < DATE '2017-01-01')
SELECT group_key, category, census_date, count(is_in) AS enrolled, count(*) FILTER (was_in IS NULL) AS gained,
       count(*) FILTER (is_in IS NULL) AS lost
FROM present FULL JOIN earlier USING (group_key, category, census_date, member_id) GROUP BY ALL
"""

EXACT_COVERED_MEMBERS = f"""
WITH {_BASE_CTES}, {_CENSUS_CTES}
SELECT product_id, period, count(DISTINCT member_id) AS covered_members
FROM (SELECT *, unnest([strftime(census_date, '%Y-%m'), strftime(census_date, '%Y')]) AS period FROM counted)
WHERE product_id IS NOT NULL GROUP BY ALL
"""

PROVIDER_PANELS = f"""
WITH {_BASE_CTES}
SELECT provider_id, count(*) AS member_count, count(DISTINCT subscriber_id) AS household_count,
       count(DISTINCT group_key) AS group_count
FROM m LEFT JOIN (FROM chosen WHERE term_at > DATE '2017-01-10') USING (member_id)
WHERE member_id IN (SELECT member_id FROM s
                    WHERE category = 'M' AND eligible = 'Y' AND DATE '2017-01-10' BETWEEN eff_at AND term_at)
GROUP BY provider_id
"""

COVERAGE_SPAN_UPSERT = f"""
WITH {_BASE_CTES}
SELECT member_id, category, eff_at, row_id, group_key, eligible, term_at, product_id
FROM (SELECT DISTINCT ON (member_id, category, eff_at) * FROM s ORDER BY created_at DESC, row_id DESC)
WHERE term_at > eff_at
"""

ENROLMENT_INTEGRITY = f"""
WITH {_BASE_CTES},
entry AS (
    SELECT 'members' AS table_name, member_id AS record_id, group_key, member_id FROM m
    UNION SELECT 'coverage_spans', row_id, group_key, member_id FROM s
    UNION SELECT 'eligibility_events', row_id, group_key, member_id FROM e)
SELECT table_name, record_id, 'unknown_group' AS fault FROM entry ANTI JOIN employer_groups USING (group_key)
UNION SELECT table_name, record_id, 'unknown_member' FROM entry ANTI JOIN m USING (member_id)
      WHERE member_id IS NOT NULL
UNION SELECT 'members', member_id, 'no_birth' FROM m WHERE birth_at IS NULL
UNION SELECT 'members', member_id, 'group_mismatch' FROM m WHERE group_key <> subscriber_group_key
UNION SELECT 'coverage_spans', row_id, 'reversed' FROM s WHERE term_at < eff_at
UNION SELECT 'coverage_spans', row_id, 'bad_eligible' FROM s WHERE coalesce(eligible, '') NOT IN ('Y', 'N')
UNION SELECT 'eligibility_events', row_id, 'repeated' FROM eligibility_events GROUP BY row_id HAVING count(*) > 1
UNION SELECT 'eligibility_events', row_id, 'no_reason' FROM e WHERE kind IN ('TM', 'SE') AND reason IS NULL
"""

REINSTATEMENT_LABELS = f"""
WITH {_BASE_CTES}, shared AS (FROM e WHERE member_id IS NULL)
SELECT row_id, if(eff_at < DATE '2016-06-01', 'train', 'test') AS split,
       EXISTS (FROM shared r WHERE r.subscriber_id = x.subscriber_id AND r.kind = 'RI'
                               AND r.eff_at BETWEEN x.eff_at AND x.eff_at + INTERVAL 90 DAY) AS reinstated
FROM shared x WHERE kind IN ('TM', 'SE') AND eff_at < DATE '2016-10-01'
"""

ELIGIBILITY_RECONCILIATION = """
WITH event AS (
    SELECT m.member_id, e.member_id IS NULL AS household, e.eff_at::DATE AS eff_day,
           upper(rtrim(kind)) IN ('SL', 'RI') AS starts
    FROM eligibility_events e
    JOIN (SELECT member_id, unnest([[member_id, 0], [subscriber_id, 1]]) AS address FROM members) m
      ON m.address = [coalesce(e.member_id, e.subscriber_id), (e.member_id IS NULL)::INT]
    WHERE upper(rtrim(category)) <> 'X' AND upper(rtrim(kind)) IN ('SL', 'RI', 'TM', 'SE')),
calendar AS (
    SELECT member_id, unnest(range(first_day, DATE '2017-01-11', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT member_id, greatest(min(eff_day), (SELECT min(eff_at)::DATE FROM coverage_spans s
                                                    WHERE s.member_id = event.member_id)) AS first_day
          FROM event GROUP BY member_id)),
decider AS (
    SELECT member_id, day, max(2 * (eff_day - DATE '0001-01-01') + starts::INT) % 2 = 1 AS starts
    FROM calendar JOIN event USING (member_id) WHERE eff_day + (NOT starts)::INT <= day
    GROUP BY member_id, day, household),
state AS (
    SELECT member_id, day, NOT bool_and(starts) AS stopped,
           EXISTS (FROM coverage_spans s
                   WHERE s.member_id = d.member_id AND upper(rtrim(eligible)) = 'Y' AND eff_at <= term_at
                     AND upper(rtrim(category)) IN ('M', 'D')
                     AND d.day BETWEEN eff_at::DATE AND term_at::DATE) AS covered
    FROM decider d GROUP BY member_id, day),
found AS (
    SELECT member_id, day, if(stopped, 'covered_after_stop', 'active_without_cover') AS finding,
           day - (row_number() OVER (PARTITION BY member_id, stopped ORDER BY day))::INT AS run
    FROM state WHERE stopped = covered)
SELECT member_id, finding, min(day) AS first_day, max(day) AS last_day FROM found GROUP BY member_id, finding, run
"""
