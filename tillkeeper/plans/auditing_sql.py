"""DuckDB reference queries for the `auditing` plans."""

from tillkeeper.plans.shared_sql import ACTION_TYPE, percent

AUDIT_LOG = f"""
    SELECT DISTINCT seq AS audit_id, table_name, {ACTION_TYPE} AS action_type,
           record_id::VARCHAR AS record_id, action_user, action_ts AS action_date_time,
           CASE table_name || ' ' || action_type
                WHEN 'Sales.Customer INSERT' THEN 'New customer added with CustomerID: '
                WHEN 'Sales.Customer UPDATE' THEN 'Customer info updated for CustomerID: '
                WHEN 'Sales.Customer DELETE' THEN 'The record that was deleted by ' || action_user
                                                  || ' belong to customer with CustomerId: '
                WHEN 'Production.Product INSERT' THEN 'New product created. ProductID: '
                WHEN 'Production.Product UPDATE' THEN 'Product details updated. ProductID: '
                ELSE 'Product deleted by ' || action_user || '. ProductID: '
           END || record_id AS description
    FROM change_feed WHERE table_name IN ('Sales.Customer', 'Production.Product')"""

_LARGE_PRICE_CHANGE = """
    table_name = 'Production.Product' AND list_contains(updated_columns, 'list_price')
    AND old_row.list_price > 0
    AND 10 * abs(new_row.list_price - old_row.list_price) > old_row.list_price"""

AUDIT_CUSTOMER_CHANGES = (
    f"SELECT * FROM ({AUDIT_LOG}) WHERE table_name = 'Sales.Customer'"
)

AUDIT_PRODUCT_CHANGES = (
    f"SELECT * FROM ({AUDIT_LOG}) WHERE table_name = 'Production.Product'"
)

RECENT_AUDIT = f"{AUDIT_LOG} ORDER BY action_date_time DESC, audit_id DESC LIMIT 20"

ALERT_OUTBOX = f"""
SELECT statement_id, table_name, subject, body, min(action_ts) AS alert_ts FROM (
    SELECT *, 'CRITICAL: Customer Record Deleted' AS subject,
           'A customer record has been removed from the system.' AS body
    FROM change_feed WHERE table_name = 'Sales.Customer' AND new_row IS NULL
    UNION ALL
    SELECT *, 'ALERT: Product Record Deleted', 'A product has been removed from the inventory.'
    FROM change_feed WHERE table_name = 'Production.Product' AND new_row IS NULL
    UNION ALL
    SELECT *, 'SECURITY ALERT: Sensitive Customer Data Modified',
           'A critical update occurred: PersonID or AccountNumber was modified.'
    FROM change_feed
    WHERE table_name = 'Sales.Customer' AND {ACTION_TYPE} = 'UPDATE'
      AND list_contains(updated_columns, 'person_id')
    UNION ALL
    SELECT *, 'PRICE ALERT: Significant Price Change',
           'A product price has been changed by more than 10%. Please review.'
    FROM change_feed WHERE {_LARGE_PRICE_CHANGE})
GROUP BY ALL
"""

CLASSIFY_STATEMENTS = """
SELECT statement_id, table_name,
       CASE WHEN count(new_row) > 0 AND count(old_row) > 0 THEN 'UPDATE'
            WHEN count(new_row) > 0 THEN 'INSERT' ELSE 'DELETE' END AS action_type,
       count(new_row) AS inserted_rows, count(old_row) AS deleted_rows,
       count(DISTINCT record_id) AS record_count, min(action_ts) AS action_ts,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(updated_columns)))), ','), '')
           AS assigned_columns
FROM (SELECT DISTINCT * FROM change_feed) GROUP BY statement_id, table_name
"""

PRICE_ALERT_REVIEW = f"""
SELECT DISTINCT seq, statement_id, record_id AS product_id, action_user, action_ts,
       old_row.list_price AS old_price, new_row.list_price AS new_price,
       {percent("new_price - old_price", "old_price")} AS change_pct,
       (SELECT coalesce(sum(order_qty), 0)::BIGINT FROM order_details d
        WHERE d.product_id = record_id) AS units_sold
FROM change_feed WHERE {_LARGE_PRICE_CHANGE}
"""

CUSTOMER_COLUMN_CHANGES = " UNION ".join(f"""
    SELECT seq, '{column}' AS column_name, record_id AS customer_id, action_user, action_ts,
           old_row.{column}::VARCHAR AS old_value, new_row.{column}::VARCHAR AS new_value,
           coalesce(list_contains(updated_columns, '{column}'), false) AS assigned,
           old_row.{column} IS DISTINCT FROM new_row.{column} AS changed
    FROM change_feed
    WHERE table_name = 'Sales.Customer' AND {ACTION_TYPE} = 'UPDATE' AND (assigned OR changed)
    """ for column in ("person_id", "store_id", "territory_id", "account_number"))

AUDIT_ACTIVITY_BY_USER = f"""
SELECT action_date, action_user, table_name, count(*) FILTER (kind = 'INSERT') AS inserts,
       count(*) FILTER (kind = 'UPDATE') AS updates, count(*) FILTER (kind = 'DELETE') AS deletes,
       count(DISTINCT statement_id) AS statements, count(DISTINCT record_id) AS records,
       max(statement_size) AS largest_statement
FROM (SELECT *, action_ts::DATE AS action_date, {ACTION_TYPE} AS kind,
             count(*) OVER (PARTITION BY action_ts::DATE, action_user, table_name, statement_id)
                 AS statement_size
      FROM (SELECT DISTINCT * FROM change_feed))
GROUP BY ALL
"""

PRODUCT_PRICE_HISTORY = """
WITH states AS (
    SELECT product_id, list_price, NULL::BIGINT AS seq, NULL::TIMESTAMP AS action_ts FROM products
    UNION
    SELECT record_id, new_row.list_price, seq, action_ts FROM change_feed
    WHERE table_name = 'Production.Product'),
neighbours AS (
    SELECT *, lead(seq) OVER w AS next_seq, lead(action_ts) OVER w AS next_ts,
           row_number() OVER w AS position,
           position - row_number() OVER (PARTITION BY product_id, list_price
                                         ORDER BY seq NULLS FIRST) AS island
    FROM states WINDOW w AS (PARTITION BY product_id ORDER BY seq NULLS FIRST))
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY min(position))::INT AS version_no,
       list_price, first(seq ORDER BY position) AS from_seq,
       last(next_seq ORDER BY position) AS to_seq, first(action_ts ORDER BY position) AS valid_from,
       last(next_ts ORDER BY position) AS valid_to
FROM neighbours WHERE list_price IS NOT NULL
GROUP BY product_id, list_price, island
"""
