"""Reference SQL (DuckDB dialect) for testing the directory jobs with their default arguments."""

_MEMBERSHIP_CTES = """
account AS (SELECT DISTINCT *, coalesce(control_flags, 0) AS flags FROM directory_accounts),
listing AS (
    SELECT DISTINCT * FROM (SELECT dn, account_type, flags, unnest(member_of) AS group_dn FROM account)
    WHERE group_dn IS NOT NULL),
held AS (SELECT dn, group_dn FROM listing WHERE account_type = 805306368),
single AS (SELECT group_dn, count(*) AS users FROM held GROUP BY 1),
held_pair AS (
    SELECT dn, x.group_dn AS a, y.group_dn AS b FROM held x JOIN held y USING (dn) WHERE x.group_dn <> y.group_dn),
pair AS (SELECT a, b, count(*) AS users FROM held_pair GROUP BY 1, 2)
"""

DIRECTORY_MEMBERSHIP_LOAD = f"""
WITH {_MEMBERSHIP_CTES}, person AS (FROM account WHERE account_type = 805306368 AND flags & 65536 = 0 AND user_id <> '')
SELECT user_id, substr(split_part(group_dn, ',', 1), 4) AS group_name
FROM (SELECT user_id, unnest(member_of) AS group_dn FROM person) WHERE group_dn IS NOT NULL
UNION ALL
SELECT user_id, substr(split_part(dn, ',', 2), 4) FROM person
WHERE coalesce(len(member_of), 0) = 0 AND contains(dn, 'OU=Disabled Users') AND contains(dn, ',')
"""

DIRECTORY_ACCESS_REPORT = f"""
WITH {_MEMBERSHIP_CTES},
declared AS (SELECT dn AS group_dn FROM account WHERE account_type = 268435456),
every_group AS (FROM declared UNION SELECT group_dn FROM listing)
SELECT group_dn, group_dn IN (FROM declared) AS known,
       count(*) FILTER (account_type = 805306368 AND flags & 65538 = 0) AS active_users,
       count(*) FILTER (account_type = 805306368 AND flags & 2 = 2) AS disabled_users,
       count(*) FILTER (account_type = 805306368 AND flags & 65538 = 65536) AS service_users,
       count(*) FILTER (account_type = 268435456) AS nested_groups
FROM every_group LEFT JOIN listing USING (group_dn) GROUP BY group_dn
"""

NESTED_GROUP_MEMBERSHIPS = f"""
WITH RECURSIVE {_MEMBERSHIP_CTES},
nesting AS (FROM listing WHERE account_type = 268435456),
walk(user_dn, group_dn, depth) USING KEY (user_dn, group_dn) AS (
    SELECT dn, group_dn, 1 FROM listing WHERE account_type = 805306368 AND flags & 65536 = 0
    UNION ALL
    SELECT DISTINCT w.user_dn, n.group_dn, w.depth + 1
    FROM walk w JOIN nesting n ON n.dn = w.group_dn
    ANTI JOIN recurring.walk seen ON seen.user_dn = w.user_dn AND seen.group_dn = n.group_dn)
FROM walk
"""

ALL_SIMILAR_GROUPS = f"""
WITH {_MEMBERSHIP_CTES}
SELECT a AS group_a, b AS group_b, pair.users AS shared_users,
       pair.users / (x.users + y.users - pair.users) AS similarity
FROM pair JOIN single x ON x.group_dn = a JOIN single y ON y.group_dn = b
WHERE a < b AND x.users >= 5 AND y.users >= 5 AND similarity >= 0.6
"""

GROUP_ASSOCIATION_RULES = f"""
WITH {_MEMBERSHIP_CTES}
SELECT a AS if_group_a, NULL::VARCHAR AS if_group_b, b AS then_group, pair.users AS support,
       pair.users / single.users AS confidence
FROM pair JOIN single ON group_dn = a WHERE support >= 10 AND confidence >= 0.9
UNION ALL
SELECT a, b, group_dn, count(*), count(*) / users
FROM pair JOIN held_pair USING (a, b) JOIN held USING (dn)
WHERE a < b AND users >= 10 AND group_dn NOT IN (a, b)
GROUP BY a, b, group_dn, users HAVING count(*) >= 10 AND 10 * count(*) >= 9 * users
"""
