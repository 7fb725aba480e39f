"""DuckDB SQL equivalents of `security`."""

from tillkeeper.plans.shared_sql import ACTION_TYPE

_GRANTS = """
    SELECT principal_name, principal_type, generate_subscripts(permissions, 1)::INT AS grant_no,
           unnest(permissions, recursive := true)
    FROM db_principals"""

_TABLE_PERMISSIONS = f"""
    SELECT DISTINCT principal_name, grant_no, scope_code AS schema_name, lookup_name AS table_name,
           given AS permission_name
    FROM ({_GRANTS}) g
    JOIN lookups ON kind = 'table' AND CASE class_desc
        WHEN 'DATABASE' THEN true
        WHEN 'SCHEMA' THEN g.schema_name = scope_code
        WHEN 'OBJECT_OR_COLUMN' THEN g.schema_name = scope_code AND g.table_name = lookup_name END
    JOIN (SELECT unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) AS given)
      ON g.permission_name IN (given, 'CONTROL')"""

_ROLE_MEMBERSHIPS = """
    SELECT DISTINCT member_name, member_type, role_name
    FROM (SELECT principal_name AS member_name, principal_type AS member_type,
                 unnest(member_of) AS role_name FROM db_principals)
    JOIN db_principals ON principal_name = role_name AND principal_type = 'ROLE'"""

_USERS = "SELECT principal_name AS user_name FROM db_principals WHERE principal_type = 'USER'"

_MAIN_ROLES = "('SalesRole', 'HRRole', 'DBA_Role')"

_ACCESSES = """
    SELECT query_id, generate_subscripts(accesses, 1)::INT AS access_no, login_name, start_time,
           unnest(accesses, recursive := true)
    FROM (SELECT DISTINCT * FROM query_log)"""

ROLE_MEMBERS = f"""
SELECT role_name, member_name, member_type FROM ({_ROLE_MEMBERSHIPS})
WHERE role_name IN {_MAIN_ROLES} ORDER BY ALL
"""

ROLE_PERMISSIONS = f"""
SELECT class_desc, permission_name, state_desc, principal_name AS role_name FROM ({_GRANTS})
WHERE principal_type = 'ROLE' AND principal_name IN {_MAIN_ROLES}
"""

EFFECTIVE_PERMISSIONS = f"""
SELECT DISTINCT user_name, schema_name, table_name, permission_name
FROM (SELECT user_name, user_name AS principal_name FROM ({_USERS})
      UNION SELECT member_name, role_name FROM ({_ROLE_MEMBERSHIPS}) WHERE member_type = 'USER')
JOIN ({_TABLE_PERMISSIONS}) USING (principal_name)
"""

CHECKED_ACCESSES = f"""
    SELECT query_id, access_no, login_name, start_time, a.schema_name, a.table_name,
           a.permission_name, user_name IS NOT NULL AS allowed
    FROM ({_ACCESSES}) a
    LEFT JOIN ({EFFECTIVE_PERMISSIONS}) e
           ON user_name = login_name AND e.schema_name = a.schema_name
          AND e.table_name = a.table_name AND e.permission_name = a.permission_name"""

CHECK_ACCESS = f"SELECT * EXCLUDE (start_time) FROM ({CHECKED_ACCESSES})"

UNAUTHORIZED_CHANGES = f"""
SELECT action_user, table_name, action_type, count(DISTINCT seq) AS change_count,
       count(DISTINCT statement_id) AS statement_count, min(action_ts) AS first_ts,
       max(action_ts) AS last_ts
FROM (SELECT *, {ACTION_TYPE} AS action_type FROM change_feed) c
WHERE table_name IN ('Sales.Customer', 'Production.Product') AND NOT EXISTS (
    SELECT * FROM ({EFFECTIVE_PERMISSIONS}) e
    WHERE user_name = action_user AND e.schema_name || '.' || e.table_name = c.table_name
      AND permission_name = action_type)
GROUP BY ALL
"""

UNUSED_PERMISSIONS = f"""
WITH held AS (
    SELECT *, (SELECT max(start_time) FROM ({_ACCESSES}) a
               WHERE login_name = user_name AND a.schema_name = e.schema_name
                 AND a.table_name = e.table_name AND a.permission_name = e.permission_name) AS used
    FROM ({EFFECTIVE_PERMISSIONS}) e)
SELECT user_name, count(permission_name) AS rights_held, count(used) AS rights_used,
       rights_held - rights_used AS rights_unused,
       count(*) FILTER (used IS NULL AND permission_name <> 'SELECT') AS unused_write_rights,
       max(used) AS last_used
FROM ({_USERS}) LEFT JOIN held USING (user_name) GROUP BY user_name
"""

ROLE_MEMBERSHIP_CLOSURE = f"""
WITH RECURSIVE links AS ({_ROLE_MEMBERSHIPS}),
reached(member_name, role_name, member_type, depth) USING KEY (member_name, role_name) AS (
    SELECT member_name, role_name, member_type, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.member_name, l.role_name, r.member_type, r.depth + 1
    FROM reached r JOIN links l ON l.member_name = r.role_name
    ANTI JOIN recurring.reached k ON k.member_name = r.member_name AND k.role_name = l.role_name)
SELECT * FROM reached WHERE member_name <> role_name
"""

INHERITED_PERMISSIONS = f"""
SELECT user_name, schema_name, table_name, permission_name, depth, principal_name AS via_role
FROM (SELECT user_name, user_name AS principal_name, 0 AS depth FROM ({_USERS})
      UNION ALL
      SELECT member_name, role_name, depth FROM ({ROLE_MEMBERSHIP_CLOSURE})
      WHERE member_type = 'USER')
JOIN ({_TABLE_PERMISSIONS}) USING (principal_name)
QUALIFY depth >= 2 AND row_number() OVER (
    PARTITION BY user_name, schema_name, table_name, permission_name
    ORDER BY depth, principal_name) = 1
"""

ROLE_POLICY_DRIFT = f"""
WITH possible AS (
    SELECT DISTINCT role_name, scope_code AS schema_name, lookup_name AS table_name, permission_name
    FROM lookups, unnest(['SalesRole', 'HRRole', 'DBA_Role']) r(role_name),
         unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE']) p(permission_name)
    WHERE kind = 'table'),
marked AS (
    SELECT *,
           coalesce(CASE role_name
               WHEN 'DBA_Role' THEN true
               WHEN 'SalesRole' THEN schema_name = 'Sales'
                    OR permission_name = 'SELECT' AND schema_name IN ('Person', 'Production')
               ELSE permission_name = 'SELECT' AND (schema_name = 'HumanResources'
                    OR schema_name = 'Person' AND table_name IN ('Person', 'EmailAddress'))
           END, false) AS meant,
           EXISTS (SELECT * FROM ({_TABLE_PERMISSIONS}) h JOIN db_principals USING (principal_name)
                   WHERE principal_type = 'ROLE' AND principal_name = role_name
                     AND h.schema_name IS NOT DISTINCT FROM p.schema_name
                     AND h.table_name = p.table_name
                     AND h.permission_name = p.permission_name) AS held
    FROM possible p)
SELECT * EXCLUDE (meant, held),
       CASE WHEN NOT held THEN 'missing' WHEN NOT meant THEN 'extra' ELSE 'standard' END AS status,
       (SELECT count(*) FROM ({_ROLE_MEMBERSHIPS}) l WHERE l.role_name = j.role_name) AS members
FROM marked j WHERE meant OR held
"""

REDUNDANT_GRANTS = f"""
WITH rights AS ({_TABLE_PERMISSIONS}),
unshared AS (
    SELECT * FROM rights o WHERE NOT EXISTS (
        SELECT * FROM ({_ROLE_MEMBERSHIPS}) JOIN rights r ON r.principal_name = role_name
        WHERE member_type = 'USER' AND member_name = o.principal_name
          AND r.schema_name IS NOT DISTINCT FROM o.schema_name AND r.table_name = o.table_name
          AND r.permission_name = o.permission_name))
SELECT * EXCLUDE (principal_type),
       if(EXISTS (SELECT * FROM rights r
                  WHERE r.principal_name = g.principal_name AND r.grant_no = g.grant_no),
          'held_through_role', 'no_such_table') AS reason
FROM ({_GRANTS}) g ANTI JOIN unshared USING (principal_name, grant_no)
WHERE permission_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'CONTROL')
"""
