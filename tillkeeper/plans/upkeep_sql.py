"""DuckDB SQL equivalents of `upkeep`."""

from tillkeeper.plans.monitoring_sql import LAYOUT_KEY, files_in_key_order
from tillkeeper.plans.recovery_sql import records_after
from tillkeeper.plans.shared_sql import normalize_text, percent


def _duplicate_check_sql(table: str, column: str, key_expr: str) -> str:
    return f"""
    SELECT 'duplicate' AS violation, '{table}.{column}' AS subject, bad_value,
           count(*) AS occurrences
    FROM (SELECT ({key_expr})::VARCHAR AS bad_value FROM {table})
    WHERE bad_value <> '' GROUP BY ALL HAVING count(*) > 1"""


def _missing_value_check_sql(table: str, column: str, condition: str) -> str:
    return f"SELECT 'missing', '{table}.{column}', #1::VARCHAR, 1 FROM {table} WHERE {condition}"


def _orphan_check_sql(table: str, column: str, parent_relation: str) -> str:
    return f"""
    SELECT 'orphan', '{table}.{column}', {column}::VARCHAR, count(*) FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_relation}) GROUP BY ALL"""


def _layout_stats_sql(
    layout_name: str, table: str, key_columns: str, amount_column: str
) -> str:
    return f"""
    SELECT '{layout_name}' AS layout_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT {key_columns} FROM {table})) AS distinct_keys,
           coalesce(sum({amount_column}), 0)::DECIMAL(29,4) AS amount_sum, 0::BIGINT AS misplaced_rows,
           1 AS times_built
    FROM {table}"""


CHECK_INTEGRITY = " UNION ALL ".join(
    [
        _duplicate_check_sql("order_headers", "sales_order_id", "sales_order_id"),
        _duplicate_check_sql("customer_accounts", "customer_id", "customer_id"),
        _duplicate_check_sql(
            "customer_accounts", "account_number", normalize_text("account_number")
        ),
        _duplicate_check_sql(
            "products", "product_name", normalize_text("product_name")
        ),
        _duplicate_check_sql("persons", "emails", normalize_text("unnest(emails)")),
        _missing_value_check_sql("persons", "last_name", "last_name IS NULL"),
        _missing_value_check_sql(
            "customer_accounts", "person_id", "person_id IS NULL AND store_id IS NULL"
        ),
        _orphan_check_sql("order_details", "sales_order_id", "order_headers"),
        _orphan_check_sql("order_details", "product_id", "products"),
        _orphan_check_sql("order_headers", "customer_id", "customer_accounts"),
        _orphan_check_sql("order_headers", "sales_person_id", "persons"),
        _orphan_check_sql("customer_accounts", "person_id", "persons"),
        _orphan_check_sql(
            "customer_accounts", "territory_id", "lookups WHERE kind = 'territory'"
        ),
        _orphan_check_sql(
            "products", "product_subcategory_id", "lookups WHERE kind = 'subcategory'"
        ),
    ]
)

RECONCILE_ORDER_TOTALS = """
SELECT sales_order_id,
       CASE WHEN any_value(order_date) IS NULL THEN 'no_header'
            WHEN count(line_total) = 0 THEN 'no_lines'
            WHEN round(sum(line_total), 4) <> sub_total THEN 'sub_total_mismatch'
            WHEN any_value(total_due - tax_amt - freight) <> sub_total THEN 'total_due_mismatch'
       END AS problem,
       count(line_total) AS line_count, sum(line_total) AS lines_total, sub_total
FROM order_headers FULL JOIN order_details USING (sales_order_id)
GROUP BY sales_order_id, sub_total HAVING problem IS NOT NULL
"""

PLAN_LAYOUT_MAINTENANCE = f"""
WITH marked AS (
    SELECT *, count(*) OVER layout AS files, count(*) FILTER (overlapping) OVER layout AS bad,
           overlapping OR lead(overlapping, 1, false) OVER (layout ORDER BY position) AS tangled
    FROM ({files_in_key_order(LAYOUT_KEY, "true")}) WINDOW layout AS (PARTITION BY {LAYOUT_KEY}))
SELECT {LAYOUT_KEY}, {percent("bad", "files", 5)} AS fragmentation_pct,
       if(10 * bad >= 3 * files, 'REBUILD', 'REORGANIZE') AS upkeep_action,
       count(*) AS files_to_rewrite, sum(size_pages)::BIGINT AS pages_to_rewrite
FROM marked WHERE 10 * bad > files AND (tangled OR 10 * bad >= 3 * files) GROUP BY ALL
"""

BUILD_COVERING_LAYOUTS = " UNION ALL ".join(
    _layout_stats_sql(*layout)
    for layout in (
        (
            "IX_SalesOrderHeader_OrderDate_TotalDue",
            "order_headers",
            "order_date",
            "total_due",
        ),
        (
            "IX_SalesOrderHeader_SalesPersonID_OrderDate",
            "order_headers",
            "sales_person_id, order_date",
            "total_due",
        ),
        ("IX_SalesOrderHeader_CustomerID", "order_headers", "customer_id", "total_due"),
        (
            "IX_Product_Name_ListPrice",
            "products",
            "product_name, list_price",
            "list_price",
        ),
    )
)

REFRESH_PRODUCT_LAYOUT = f"""
SELECT record_id AS product_id, image.product_name, image.list_price, image.standard_cost,
       image.product_subcategory_id
FROM ({records_after("true")})
WHERE table_name = 'Production.Product' AND lower(image.product_name) LIKE 'mountain%'
  AND image.list_price > 100
"""
