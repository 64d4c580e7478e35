"""Reference SQL queries (DuckDB dialect) for testing the estate jobs with their default arguments.

These queries compare every name with every file, a cross join that the Spark plans deliberately avoid.
"""

_COMMENT_PATTERN = r"'(?s)--[^\n]*|/\*.*?(\*/|\z)'"

_FILE_CTES = rf"""
file AS (
    SELECT project, path, coalesce(content, '') AS text, lower(project) AS root, lower(path) AS folded,
           string_split(path, '/') AS parts, regexp_replace(text, {_COMMENT_PATTERN}, ' ', 'g') AS code, lower(code) AS live
    FROM source_files),
sql_file AS (FROM file WHERE suffix(folded, '.sql')),
manifest AS (FROM file WHERE suffix(folded, '.sqlproj')),
audited AS (
    SELECT *, parts[-1] AS file_name, parts[-2] AS folder, coalesce(parts[-3], project) AS schema_name FROM sql_file
    WHERE len(parts) > 1 AND lower(parts[1]) NOT IN ('bin', 'obj', 'scripts', 'security', 'sqlschemacompare', 'tests')
      AND NOT contains('/' || folded, '/exclusionfolder/'))
"""

_CATALOG_CTES = """
obj AS (
    SELECT *, lower(database_name) AS db, lower(schema_name) AS sch, lower(object_name) AS name,
           upper(type_desc) AS kind,
           CASE WHEN kind LIKE '%FUNCTION' THEN 'functions/' WHEN kind LIKE '%PROCEDURE' THEN 'stored procedures/'
                WHEN kind = 'SEQUENCE_OBJECT' THEN 'sequences/' WHEN kind = 'USER_TABLE' THEN 'tables/'
                WHEN kind = 'VIEW' THEN 'views/' ELSE '' END AS type_folder
    FROM catalog_objects),
listed_ref AS (SELECT * EXCLUDE (refs, table_columns), unnest(refs) AS r FROM obj),
used AS (
    SELECT object_id, database_id, db AS own_db, lower(r.ref_server) AS server,
           lower(coalesce(r.ref_database, database_name)) AS db, lower(coalesce(r.ref_schema, 'dbo')) AS sch,
           lower(r.ref_object) AS name
    FROM listed_ref WHERE r.ref_object IS NOT NULL),
edge AS (
    SELECT DISTINCT u.object_id AS src, o.object_id AS dst FROM used u JOIN obj o USING (db, sch, name)
    WHERE server IS NULL AND u.object_id <> o.object_id)
"""

_CLOSURE_CTES = f"""
{_CATALOG_CTES},
closure(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edge
    UNION ALL
    SELECT DISTINCT c.src, e.dst, c.hops + 1 FROM closure c JOIN edge e ON e.src = c.dst
    ANTI JOIN recurring.closure seen ON seen.src = c.src AND seen.dst = e.dst)
"""

ACTIVITY = """
SELECT lower(database_name) AS database_name, lower(schema_name) AS schema_name, lower(table_name) AS table_name,
       greatest(max(last_seek), max(last_scan), max(last_lookup)) AS last_read,
       coalesce(last_read, TIMESTAMP '1900-01-01') AS last_used,
       coalesce(max(last_update), TIMESTAMP '1900-01-01') AS last_update, max(captured_at) AS last_captured_at
FROM index_usage GROUP BY 1, 2, 3
"""

AUDITED_FILES = f"WITH {_FILE_CTES} SELECT project, path, file_name, folder, schema_name, text AS content FROM audited"

UNDELETED_USAGE = "SELECT * FROM index_usage WHERE lower(schema_name) <> 'deleted'"

SOURCE_AUDIT = rf"""
WITH {_FILE_CTES},
typed AS (
    SELECT *, lower(left(file_name, -4)) AS name,
           CASE lower(folder) WHEN 'functions' THEN 'FUNCTION' WHEN 'sequences' THEN 'SEQUENCE'
                WHEN 'stored procedures' THEN 'PROCEDURE' WHEN 'tables' THEN 'TABLE'
                WHEN 'user defined types' THEN 'TYPE' WHEN 'views' THEN 'VIEW' END AS object_type,
           object_type IN ('FUNCTION', 'PROCEDURE') AS routine
    FROM audited)
SELECT project, path, file_name, folder, schema_name, object_type,
       if(regexp_matches(live, 'create\s+' || lower(object_type) || '\s+\[?' || regexp_escape(lower(schema_name))
                               || '\]?\.\[?' || regexp_escape(name)), 'Y', 'N') AS meets_syntax,
       if(EXISTS (FROM manifest m WHERE m.root = t.root AND contains(lower(m.text), t.name)), 'Y', 'N') AS in_manifest,
       CASE WHEN routine OR object_type = 'VIEW' THEN
            if(regexp_matches(regexp_replace(live, 'exists\s*\(\s*select', '#', 'g'), 'select\s+\*\s+from'), 'Y', 'N')
       END AS select_star,
       CASE WHEN routine THEN if(contains(live, 'deleted.*'), 'Y', 'N') END AS deleted_star,
       CASE WHEN routine THEN if(regexp_matches(live, 'insert[^(]+(select|values)'), 'Y', 'N') END AS bare_insert,
       CASE WHEN routine THEN if(contains(live, 'runlog'), 'Y', 'N') END AS uses_log_table,
       CASE WHEN routine THEN if(contains(live, 'writelog'), 'Y', 'N') END AS uses_log_procedure
FROM typed t
"""

TABLE_USAGE_AUDIT = rf"""
WITH {_FILE_CTES},
searched AS (FROM audited WHERE (suffix(root, 'etl') AND root <> '_template_etl') OR contains(root, 'template_db'))
SELECT database_name, schema_name, table_name, last_used, last_update,
       (SELECT max('Y') FROM searched f
        WHERE CASE WHEN contains(f.live, t.table_name) AND contains(f.live, t.database_name) THEN regexp_matches(
            f.live, '\[\$\(' || regexp_escape(t.database_name) || '\)\]\.\[?' || regexp_escape(t.schema_name)
                    || '\]?\.\[?' || regexp_escape(t.table_name) || '([^\pL\pN_]|\z)') END) AS found_in_code
FROM ({ACTIVITY}) t WHERE schema_name <> 'deleted'
"""

CATALOG_DRIFT_AUDIT = f"""
WITH {_FILE_CTES}, {_CATALOG_CTES},
wanted AS (SELECT *, unnest([lower(project), if(project ILIKE '%vendor%', NULL, 'shared')]) AS root FROM obj),
hit AS (
    SELECT object_id FROM wanted JOIN sql_file USING (root)
    WHERE CASE WHEN kind LIKE '%CONSTRAINT' OR kind LIKE '%TRIGGER'
               THEN prefix(folded, sch || '/tables/') AND contains(live, name)
               ELSE folded = sch || '/' || type_folder || name || '.sql' END)
SELECT object_id, project, database_name, schema_name, object_name, type_desc, created_at, modified_at,
       if(object_id IN (FROM hit), 'Y', 'N') AS found
FROM obj WHERE project IS NOT NULL AND sch <> 'sys' AND upper(rtrim(type_code)) <> 'SQ'
"""

ESTATE_AUDIT_RUN = f"""
SELECT *, '2021-12-01 12:30:00 PM' AS run_at, 'auditor' AS run_by, 'main' AS branch FROM (
    SELECT 'source_audit' AS audit, count(*) AS rows_loaded, count(*) FILTER (meets_syntax = 'N') AS findings
    FROM ({SOURCE_AUDIT})
    UNION ALL SELECT 'table_usage_audit', count(*), count(*) FILTER (found_in_code IS NULL) FROM ({TABLE_USAGE_AUDIT})
    UNION ALL SELECT 'catalog_drift_audit', count(*), count(*) FILTER (found = 'N') FROM ({CATALOG_DRIFT_AUDIT}))
"""

OBJECT_DEPENDENTS = f"""
WITH {_CATALOG_CTES},
asked AS (
    SELECT DISTINCT request_id, lower(database_name) AS selector,
           trim(unnest(string_split(lower(object_list), ',')), ' ') AS wanted
    FROM job_requests WHERE job = 'dependents')
SELECT request_id, database_name AS referencing_database, schema_name AS referencing_schema,
       object_name AS referencing_object, r.ref_server AS referenced_server,
       coalesce(r.ref_database, database_name) AS referenced_database, r.ref_schema AS referenced_schema,
       r.ref_object AS referenced_object
FROM asked JOIN listed_ref ON lower(r.ref_object) = wanted
WHERE database_id > 4
  AND CASE WHEN selector IS NULL THEN true WHEN contains(selector, '%') THEN db LIKE selector
           WHEN contains(selector, ',') THEN list_contains([trim(x, ' ') FOR x IN string_split(selector, ',')], db)
           ELSE db = selector END
"""

_PROPERTY_REQUEST_CTES = f"""
{_CATALOG_CTES},
own_object AS (FROM obj WHERE database_id > 4),
own_table AS (
    SELECT *, coalesce([lower(c.column_name) FOR c IN table_columns IF c.column_name IS NOT NULL], []) AS names
    FROM own_object WHERE kind = 'USER_TABLE'),
request AS (
    SELECT request_id, database_name AS asked_db, coalesce(schema_name, 'dbo') AS asked_schema,
           table_name AS asked_table, lower(asked_db) AS db, lower(asked_schema) AS sch, lower(asked_table) AS name,
           CASE WHEN upper(column_list) <> 'ALL' THEN [trim(x, ' ') FOR x IN string_split(column_list, ',')] END AS cols
    FROM job_requests WHERE job = 'properties')
"""

VALIDATE_PROPERTY_REQUESTS = f"""
WITH {_PROPERTY_REQUEST_CTES},
entry AS (SELECT *, unnest(cols) AS col, generate_subscripts(cols, 1) AS place FROM request),
stray AS (
    SELECT request_id, arg_min(col, place) AS col FROM entry q
    WHERE NOT EXISTS (FROM own_table t WHERE t.db = q.db AND t.sch = q.sch AND t.name = q.name
                                         AND list_contains(t.names, lower(q.col)))
    GROUP BY request_id),
judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM own_object o WHERE o.db = q.db) THEN 1
                   WHEN NOT EXISTS (FROM own_object o WHERE o.db = q.db AND o.sch = q.sch) THEN 2
                   WHEN NOT EXISTS (FROM own_table t WHERE t.db = q.db AND t.name = q.name) THEN 3
                   WHEN col IS NOT NULL THEN 4 ELSE 0 END AS state
    FROM request q LEFT JOIN stray USING (request_id))
SELECT request_id, state, [asked_db, asked_schema, asked_table, col][state] AS offending_name FROM judged
"""

COLUMN_PROPERTIES = f"""
WITH {_PROPERTY_REQUEST_CTES},
offered AS (
    SELECT request_id, object_name, names, [lower(x) FOR x IN cols] AS wanted, unnest(table_columns) AS c
    FROM request JOIN own_table USING (db, sch, name))
SELECT request_id, object_name AS table_name, c.column_name, upper(c.type_name) AS type_name, c.max_length AS size,
       c.precision AS precision, c.scale, if(c.is_nullable, 'NULL', 'NOT NULL') AS nullable
FROM offered WHERE wanted IS NULL OR (list_has_all(names, wanted) AND list_contains(wanted, lower(c.column_name)))
"""

REPORT_OBJECTS = rf"""
WITH {_FILE_CTES},
request AS (
    SELECT request_id, report_id, lower(project) AS root,
           coalesce(regexp_matches(report_id, '(\A|[^\pL\pN_])[A-Z]{{3,4}}_[0-9]{{3}}([^\pL\pN_]|\z)'), false) AS sound
    FROM job_requests WHERE job = 'retire'),
hit AS (
    SELECT request_id, report_id, project, path, regexp_replace(parts[-1], '\.[^.]*\z', '') AS object_name,
           CASE WHEN lower(parts[-2]) IN ('idx', 'proc', 'tbl', 'vw') THEN lower(parts[-2]) END AS kind,
           string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           list_position(lines, 'GO') AS opened, list_position(lines, 'ELSE') AS closed
    FROM request JOIN file USING (root) WHERE sound AND contains(lower(parts[-1]), lower(right(report_id, 3))))
SELECT request_id, report_id, if(kind IS NULL, 'unhandled_folder', 'ok') AS status, path, object_name, kind,
       CASE WHEN kind IS NOT NULL
            THEN row_number() OVER (PARTITION BY request_id, kind IS NULL ORDER BY path, project) END::INT AS seq,
       CASE WHEN kind = 'idx' AND opened < closed
            THEN coalesce(array_to_string([x FOR x IN lines[opened + 1:closed - 1] IF x <> ''], chr(10)), '')
       END AS snippet
FROM hit WHERE kind IS NOT NULL OR object_name NOT ILIKE 'drop\_%\_objects' ESCAPE '\'
UNION ALL BY NAME
SELECT request_id, report_id, 'invalid_id' AS status FROM request WHERE NOT sound
"""

REPORT_DROP_STATEMENTS = f"""
WITH judged AS (
    SELECT request_id, r.report_id, seq, object_name, kind, snippet,
           CASE WHEN o.status IS NULL THEN 'no_objects' WHEN o.status <> 'ok' THEN o.status
                WHEN NOT bool_and(o.status = 'ok') OVER (PARTITION BY request_id) THEN 'withheld'
                WHEN kind = 'idx' AND coalesce(snippet, '') = '' THEN 'no_drop_code' ELSE 'ok' END AS status
    FROM job_requests r LEFT JOIN ({REPORT_OBJECTS}) o USING (request_id) WHERE job = 'retire')
SELECT request_id, report_id, seq, object_name, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN kind = 'idx' THEN snippet
            ELSE 'DROP ' || CASE kind WHEN 'proc' THEN 'PROCEDURE' WHEN 'tbl' THEN 'TABLE' ELSE 'VIEW' END
                         || ' IF EXISTS [' || replace(object_name, ']', ']]') || '];' END AS statement
FROM judged
"""

REPORT_DROP_SCRIPTS = f"""
WITH step AS (
    SELECT *, CASE kind WHEN 'proc' THEN 'Procedure' WHEN 'tbl' THEN 'Table' ELSE 'View' END AS noun,
           '/* Object Count: ' || seq || ' */\n' || if(kind = 'idx', if(snippet <> '', snippet || '\n', ''),
               'IF EXISTS (SELECT * FROM sys.objects WHERE NAME = ''' || object_name || ''')\nBEGIN\n\tDROP '
               || upper(noun) || ' ' || object_name || '\n\tPRINT ''Dropped ' || noun || ' ' || object_name
               || ''' \nEND\n') || 'GO\n\n' AS text
    FROM ({REPORT_OBJECTS}))
SELECT request_id, r.report_id,
       coalesce(max(s.status) FILTER (s.status <> 'ok'),
                if(bool_or(kind = 'idx' AND snippet IS NULL), 'incomplete', 'ok')) AS status,
       count(seq)::INT AS object_count,
       CASE WHEN count(seq) = count(s.status)
            THEN 'USE Reporting \nGO\n\n' || coalesce(string_agg(text, '' ORDER BY seq), '') END AS script
FROM job_requests r LEFT JOIN step s USING (request_id) WHERE job = 'retire' GROUP BY request_id, r.report_id
"""

CATALOG_SNAPSHOT_REFRESH = """
SELECT object_id, database_name, schema_name, object_name, type_desc,
       if(refreshed, DATE '2021-12-01', DATE '2021-01-01') AS snapshot_date
FROM (SELECT *, suffix(lower(database_name), '_test') AS refreshed FROM catalog_objects WHERE database_id > 4)
WHERE if(refreshed, lower(schema_name) <> 'sys', created_at < DATE '2021-01-01')
"""

UNCOMMENTED_SOURCES = f"""
WITH {_FILE_CTES}
SELECT project, path, code, len(regexp_extract_all(text, {_COMMENT_PATTERN}))::INT AS comment_count FROM sql_file
"""

_REFERENCE_PATTERN = (
    r"'\[\$\(([\pL\pN_]+)\)\]\.([\pL\pN_]+|\[[^\]]+\])\.([\pL\pN_]+|\[[^\]]+\])'"
)

CODE_TABLE_REFERENCES = f"""
WITH {_FILE_CTES}, {_CATALOG_CTES},
mention AS (
    SELECT project, path, regexp_extract(unnest(regexp_extract_all(live, {_REFERENCE_PATTERN})), {_REFERENCE_PATTERN}, ['d', 's', 'o']) AS m
    FROM sql_file),
counted AS (
    SELECT project, path, m.d AS database_name, if(prefix(m.s, '['), m.s[2:-2], m.s) AS schema_name,
           if(prefix(m.o, '['), m.o[2:-2], m.o) AS object_name, count(*) AS mentions
    FROM mention GROUP BY ALL)
SELECT *, EXISTS (FROM obj WHERE db = c.database_name AND sch = c.schema_name AND name = c.object_name) AS deployed
FROM counted c
"""

UNDEPLOYED_FILES = f"""
WITH {_FILE_CTES}, {_CATALOG_CTES}
SELECT f.project, path, d.db AS database_name
FROM sql_file f JOIN (SELECT DISTINCT lower(project) AS root, db FROM obj) d USING (root)
WHERE len(parts) = 3 AND lower(parts[2]) IN ('functions', 'stored procedures', 'sequences', 'tables', 'views')
  AND NOT EXISTS (FROM obj o WHERE o.db = d.db AND o.sch = lower(parts[1]) AND o.type_folder = lower(parts[2]) || '/'
                               AND o.name || '.sql' = lower(parts[3]))
"""

MANIFEST_DIFFERENCES = rf"""
WITH {_FILE_CTES},
entry AS (
    SELECT project, lower(replace(unnest(regexp_extract_all(
               regexp_replace(text, '(?s)<!--.*?-->', '', 'g'), '<Build Include="([^"]*)"', 1)), '\', '/')) AS path
    FROM manifest)
SELECT *, 'missing_file' AS difference FROM (FROM entry EXCEPT SELECT project, folded FROM file)
UNION ALL
SELECT *, 'unlisted_file'
FROM (SELECT project, folded FROM sql_file SEMI JOIN manifest USING (project) EXCEPT FROM entry)
"""

COLUMN_DRIFT = f"""
WITH {_CATALOG_CTES},
deployed AS (
    SELECT *, count(*) OVER (PARTITION BY lower(project), sch, name) AS copies
    FROM obj WHERE kind = 'USER_TABLE' AND project IS NOT NULL)
SELECT lower(project) AS project, sch AS schema_name, name AS table_name, lower(c.column_name) AS column_name, copies,
       count(DISTINCT object_id) AS copies_with_column,
       count(DISTINCT (lower(c.type_name), c.max_length, c.precision, c.scale, c.is_nullable)) AS definitions
FROM (SELECT *, unnest(table_columns) AS c FROM deployed) WHERE c.column_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING copies_with_column < copies OR definitions > 1
"""

STALEST_TABLES = f"""
SELECT (row_number() OVER (ORDER BY last_used, database_name, schema_name, table_name))::INT AS seq,
       database_name, schema_name, table_name, last_used, last_update
FROM ({ACTIVITY}) WHERE schema_name <> 'deleted' AND last_read IS NOT NULL QUALIFY seq <= 100
"""

TABLE_DROP_CANDIDATES = f"""
WITH {_CATALOG_CTES}
SELECT object_id, o.database_name, o.schema_name, object_name AS table_name,
       coalesce(a.last_used, TIMESTAMP '1900-01-01') AS last_used,
       coalesce(a.last_update, TIMESTAMP '1900-01-01') AS last_update,
       CASE WHEN a.table_name IS NULL THEN 'no_statistics' WHEN a.last_update >= DATE '2021-06-01' THEN 'written_only'
            ELSE 'idle' END AS evidence
FROM obj o LEFT JOIN ({ACTIVITY}) a ON a.database_name = db AND a.schema_name = sch AND a.table_name = name
WHERE kind = 'USER_TABLE' AND database_id > 4 AND coalesce(a.last_used < DATE '2021-06-01', true)
  AND object_id NOT IN (SELECT dst FROM edge JOIN obj u ON u.object_id = src WHERE u.kind NOT LIKE '%TRIGGER')
"""

BROKEN_REFERENCES = f"""
WITH {_CATALOG_CTES}
SELECT DISTINCT object_id, db AS ref_database, sch AS ref_schema, name AS ref_object,
       CASE WHEN NOT EXISTS (FROM obj o WHERE o.db = u.db) THEN 'database'
            WHEN NOT EXISTS (FROM obj o WHERE o.db = u.db AND o.sch = u.sch) THEN 'schema' ELSE 'object' END AS missing
FROM used u ANTI JOIN obj USING (db, sch, name) WHERE database_id > 4 AND server IS NULL
"""

DATABASE_DEPENDENCY_MATRIX = f"""
WITH {_CATALOG_CTES}
SELECT own_db AS database_name, server AS ref_server, db AS ref_database, count(*) AS ref_count,
       count(DISTINCT object_id) AS referencing_objects, count(DISTINCT (sch, name)) AS referenced_objects
FROM used WHERE database_id > 4 AND NOT (server IS NULL AND db = own_db) GROUP BY 1, 2, 3
"""

EXACT_NAME_COUNTS = f"WITH {_CATALOG_CTES} SELECT name AS ref_object, count(*) AS ref_count FROM used GROUP BY name"

TRANSITIVE_DEPENDENTS = f"""
WITH RECURSIVE {_CLOSURE_CTES}
SELECT dst AS object_id, src AS dependent_id, hops, a.db <> b.db AS cross_database
FROM closure JOIN obj a ON a.object_id = src JOIN obj b ON b.object_id = dst WHERE src <> dst
"""

DEPENDENCY_CYCLES = f"""
WITH RECURSIVE {_CLOSURE_CTES}
SELECT a.src AS object_id, min(a.dst) AS cycle_id, count(*) AS cycle_size
FROM closure a JOIN closure b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src
"""

DEPLOYMENT_WAVES = f"""
WITH RECURSIVE {_CLOSURE_CTES},
blocked AS (SELECT DISTINCT src FROM closure WHERE dst IN (SELECT src FROM closure WHERE src = dst)),
climb(object_id, wave) AS (
    SELECT object_id, 0 FROM obj WHERE object_id NOT IN (SELECT src FROM edge)
    UNION
    SELECT src, wave + 1 FROM climb JOIN edge ON dst = object_id ANTI JOIN blocked USING (src))
SELECT object_id, max(wave) AS wave FROM obj LEFT JOIN climb USING (object_id) GROUP BY object_id
"""

UNREACHABLE_OBJECTS = f"""
WITH RECURSIVE {_CLOSURE_CTES}
SELECT object_id, database_name, schema_name, object_name, type_desc,
       (SELECT count(*) FROM edge WHERE dst = o.object_id) AS direct_dependents
FROM obj o
WHERE database_id > 4 AND (kind IN ('USER_TABLE', 'VIEW') OR kind LIKE '%FUNCTION')
  AND object_id NOT IN (SELECT dst FROM closure JOIN obj u ON u.object_id = src
                        WHERE u.kind LIKE '%PROCEDURE' OR u.kind LIKE '%TRIGGER')
"""

MIGRATION_CLUSTERS = f"""
WITH RECURSIVE {_CATALOG_CTES},
movable AS (SELECT object_id, db FROM obj WHERE database_id > 4 AND db <> 'refdata'),
kept AS (FROM edge WHERE src IN (SELECT object_id FROM movable) AND dst IN (SELECT object_id FROM movable)),
link AS (FROM kept UNION SELECT dst, src FROM kept),
placed(object_id, cluster_id) USING KEY (object_id) AS (
    SELECT object_id, object_id FROM movable
    UNION ALL
    SELECT dst, min(p.cluster_id) FROM placed p JOIN link ON src = p.object_id
    JOIN recurring.placed known ON known.object_id = dst AND known.cluster_id > p.cluster_id GROUP BY dst)
SELECT object_id, cluster_id, count(*) OVER w AS cluster_size, count(DISTINCT db) OVER w AS database_count
FROM placed JOIN movable USING (object_id) WINDOW w AS (PARTITION BY cluster_id)
"""

_PAGE_RANK_CTES = ",".join(
    f"""
rank{step + 1} AS MATERIALIZED (
    SELECT object_id, degree, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(sum(score) FILTER (degree = 0) OVER (), 0) / n) AS score
    FROM rank{step} LEFT JOIN (SELECT dst, sum(score / degree) AS received
                               FROM edge JOIN rank{step} ON object_id = src GROUP BY dst) ON dst = object_id)"""
    for step in range(10)
)

OBJECT_CRITICALITY = f"""
WITH {_CATALOG_CTES},
rank0 AS MATERIALIZED (
    SELECT object_id, count(dst) AS degree, count(*) OVER () AS n, 1 / n AS score
    FROM obj LEFT JOIN edge ON src = object_id GROUP BY object_id),
{_PAGE_RANK_CTES}
SELECT object_id, score FROM rank10
"""
