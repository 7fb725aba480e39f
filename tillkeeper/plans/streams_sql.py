"""DuckDB SQL equivalents of the `streams` output tables after all input is processed."""

from tillkeeper.plans.auditing_sql import ALERT_OUTBOX, AUDIT_LOG
from tillkeeper.plans.changes_sql import VALIDATED_PRICES, ONBOARD_CUSTOMERS
from tillkeeper.plans.monitoring_sql import USER_QUERIES
from tillkeeper.plans.recovery_sql import records_after
from tillkeeper.plans.security_sql import CHECKED_ACCESSES
from tillkeeper.plans.shared_sql import ORDERS_WITH_TERRITORY, normalize_text, mean

STREAM_AUDIT = AUDIT_LOG

# With multiple micro-batches, alert_ts is the earliest timestamp in the batch that first raised
# the alert.
STREAM_ALERTS = f"SELECT * EXCLUDE (body) FROM ({ALERT_OUTBOX})"

STREAM_DENIED_ACCESS = (
    f"SELECT * EXCLUDE (allowed) FROM ({CHECKED_ACCESSES}) WHERE NOT allowed"
)

STREAM_LONG_RUNNING_QUERIES = f"""
SELECT date_trunc('hour', start_time) AS hour_start, command_type, count(*) AS query_count,
       count(*) FILTER (elapsed_ms > 10000) AS over_10_seconds,
       count(*) FILTER (elapsed_ms > 30000) AS over_30_seconds,
       sum(cpu_ms)::BIGINT AS total_cpu_ms, max(elapsed_ms) AS max_elapsed_ms,
       first(query_id ORDER BY elapsed_ms DESC, query_id) AS slowest_query_id
FROM ({USER_QUERIES}) GROUP BY 1, 2
"""

STREAM_STANDBY_REPLICA = f"""
SELECT table_name, record_id, unnest(image), last_seq FROM ({records_after("true")})
"""

STREAM_PRICE_UPDATES = f"""
SELECT product_id, product_name,
       coalesce(arg_max(new_price, request_id), any_value(list_price)) AS list_price,
       max(request_id) AS last_request_id, count(request_id) AS valid_requests
FROM products LEFT JOIN ({VALIDATED_PRICES}) ON product_id = resolved_product_id GROUP BY 1, 2
"""

# With multiple micro-batches, the set of emails is the same, but each email's request_id and
# customer_id depend on arrival order.
STREAM_CUSTOMER_ONBOARDING = f"""
SELECT {normalize_text("email_address")} AS email_key, request_id, customer_id FROM ({ONBOARD_CUSTOMERS})
"""

STREAM_MONTHLY_SALES = f"""
SELECT year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month, territory_name,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(total_due)::DECIMAL(29,4) AS total_revenue,
       {mean("sum(total_due)", "count(*)")} AS avg_order_value
FROM ({ORDERS_WITH_TERRITORY}) GROUP BY 1, 2, 3
"""
