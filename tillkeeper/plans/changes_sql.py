"""DuckDB reference queries for the `changes` plans."""

from tillkeeper.plans.shared_sql import normalize_text

VALIDATED_SIGN_UPS = f"""
    WITH checked AS (
        SELECT *, {normalize_text("email_address")} AS email_key,
               (SELECT min(lookup_id) FROM lookups
                WHERE kind = 'state_province'
                  AND {normalize_text("lookup_name")} = {normalize_text("state_province")}
                  AND {normalize_text("scope_code")} = {normalize_text("country_region")}) AS state_province_id
        FROM (SELECT DISTINCT * FROM customer_requests)),
    faults AS (
        SELECT *,
               CASE WHEN trim(coalesce(first_name, ''), ' ') = '' THEN 'blank_first_name'
                    WHEN trim(coalesce(last_name, ''), ' ') = '' THEN 'blank_last_name'
                    WHEN coalesce(email_address, '') NOT LIKE '%@%.%' THEN 'invalid_email'
                    WHEN email_key IN (SELECT {normalize_text("unnest(emails)")} FROM persons)
                    THEN 'duplicate_email' END AS early_fault,
               CASE WHEN trim(coalesce(address_line1, ''), ' ') = '' THEN 'blank_address'
                    WHEN state_province_id IS NULL THEN 'unknown_state'
                    WHEN length(first_name) > 50 OR length(last_name) > 50
                      OR length(email_address) > 50 OR length(phone) > 25
                      OR length(address_line1) > 60 OR length(city) > 30
                      OR length(postal_code) > 15 THEN 'too_long' END AS late_fault
        FROM checked)
    SELECT *,
           CASE WHEN early_fault IS NOT NULL THEN early_fault
                WHEN request_id > min(request_id) FILTER (coalesce(early_fault, late_fault) IS NULL)
                                  OVER (PARTITION BY email_key) THEN 'duplicate_email'
                ELSE coalesce(late_fault, 'accepted') END AS outcome
    FROM faults"""

VALIDATED_PRICES = f"""
    WITH found AS (
        SELECT *,
               CASE WHEN product_id IS NOT NULL
                    THEN (SELECT list(p.product_id) FROM products p
                          WHERE p.product_id = r.product_id)
                    ELSE (SELECT list(p.product_id) FROM products p
                          WHERE {normalize_text("p.product_name")} = {normalize_text("r.product_name")}) END AS ids
        FROM (SELECT DISTINCT * FROM price_requests) r),
    faults AS (
        SELECT request_id, requested_at, new_price,
               CASE WHEN product_id IS NULL AND trim(coalesce(product_name, ''), ' ') = ''
                    THEN 'missing_product'
                    WHEN coalesce(new_price, -1) < 0 THEN 'invalid_price'
                    WHEN ids IS NULL THEN 'product_not_found'
                    WHEN len(ids) > 1 THEN 'ambiguous_name' END AS fault,
               if(fault IS NULL, ids[1], NULL) AS resolved_product_id
        FROM found)
    SELECT f.*,
           coalesce(lag(new_price) OVER (PARTITION BY resolved_product_id ORDER BY request_id),
                    list_price) AS price_met,
           if(fault IS NULL, price_met, NULL) AS current_price,
           coalesce(fault, if(new_price = price_met, 'unchanged_price', 'accepted')) AS outcome
    FROM faults f LEFT JOIN products ON product_id = resolved_product_id"""

_INACTIVE_ACCOUNTS = """
    SELECT a.*, max(order_date) AS last_order_date
    FROM customer_accounts a LEFT JOIN order_headers USING (customer_id)
    GROUP BY ALL HAVING coalesce(max(order_date) < '2011-07-01', true)"""

VALIDATE_CUSTOMER_REQUESTS = f"""
SELECT request_id, outcome, state_province_id FROM ({VALIDATED_SIGN_UPS})
"""

ONBOARD_CUSTOMERS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY request_id) AS n,
           (SELECT coalesce(max(customer_id), 0) FROM customer_accounts) AS highest
    FROM ({VALIDATED_SIGN_UPS}) WHERE outcome = 'accepted')
SELECT request_id, highest + n AS customer_id,
       (SELECT coalesce(max(business_entity_id), 0) FROM persons) + n AS business_entity_id,
       (SELECT coalesce(max(a.address_id), 0) FROM persons, unnest(addresses) t(a)) + n
           AS address_id,
       printf('AC%08d', highest + n) AS account_number,
       first_name, last_name, email_address, phone, address_line1, city, postal_code,
       state_province_id,
       (SELECT min(lookup_id) FROM lookups
        WHERE kind = 'address_type' AND {normalize_text("lookup_name")} = 'home') AS address_type_id,
       (SELECT lookup_id FROM lookups WHERE kind = 'phone_type'
        ORDER BY {normalize_text("lookup_name")} <> 'cell', lookup_id LIMIT 1) AS phone_number_type_id
FROM numbered
"""

NEW_CUSTOMER_PROFILES = f"""
SELECT customer_id, first_name, last_name, email_address AS email, phone, address_line1, city,
       postal_code
FROM ({ONBOARD_CUSTOMERS})
"""

VALIDATE_PRICE_REQUESTS = f"""
SELECT request_id, outcome, resolved_product_id, current_price FROM ({VALIDATED_PRICES})
"""

UPDATE_PRODUCT_PRICES = f"""
SELECT request_id, product_id, product_name, current_price AS old_list_price,
       new_price AS new_list_price, requested_at AS modified_date,
       current_price > 0 AND 10 * abs(new_price - current_price) > current_price AS price_alert
FROM ({VALIDATED_PRICES}) JOIN products ON product_id = resolved_product_id
WHERE outcome = 'accepted'
"""

MERGE_PRICE_BATCHES = f"""
SELECT product_id, any_value(p.product_name) AS product_name,
       coalesce(arg_max(new_list_price, request_id), any_value(list_price)) AS list_price,
       any_value(standard_cost) AS standard_cost,
       any_value(product_subcategory_id) AS product_subcategory_id,
       coalesce(arg_max(u.modified_date, request_id), any_value(p.modified_date)) AS modified_date,
       count(request_id) AS price_changes
FROM products p LEFT JOIN ({UPDATE_PRODUCT_PRICES}) u USING (product_id)
GROUP BY product_id
"""

SCALE_PRODUCT_PRICES = """
SELECT * REPLACE (
    if(assigned, round(list_price * 1.20, 4), list_price)::DECIMAL(19,4) AS list_price)
FROM (SELECT *, list_price AS old_list_price, lower(product_name) LIKE 'mountain%' AS assigned
      FROM products)
"""

REPRICING_REVENUE_IMPACT = f"""
SELECT *, (units_sold * (new_list_price - old_list_price))::DECIMAL(38,4) AS revenue_change
FROM (SELECT product_id, product_name, list_price AS old_list_price,
             arg_max(new_price, request_id) AS new_list_price,
             (SELECT coalesce(sum(order_qty), 0)::BIGINT
              FROM order_details d JOIN order_headers USING (sales_order_id)
              WHERE d.product_id = p.product_id AND year(order_date) = 2013) AS units_sold
      FROM products p JOIN ({VALIDATED_PRICES}) ON product_id = resolved_product_id
      GROUP BY 1, 2, 3)
WHERE new_list_price <> old_list_price
ORDER BY abs(revenue_change) DESC, product_id
"""

INACTIVE_CUSTOMERS_PREVIEW = f"""
SELECT customer_id, first_name, last_name, last_order_date,
       coalesce(12 * (2014 - year(last_order_date)) + 7 - month(last_order_date) || ' months ago',
                'Never ordered') AS inactivity_note
FROM ({_INACTIVE_ACCOUNTS}) LEFT JOIN persons ON business_entity_id = person_id
ORDER BY last_order_date NULLS FIRST, customer_id
"""

ARCHIVE_THRESHOLD_IMPACT = " UNION ALL ".join(f"""
    SELECT {months} AS months_inactive, count(*) FILTER (archived) AS customers_archived,
           count(*) FILTER (orders = 0) AS never_ordered,
           coalesce(sum(orders) FILTER (archived), 0)::BIGINT AS orders_orphaned,
           coalesce(sum(revenue) FILTER (archived), 0)::DECIMAL(29,4) AS revenue_orphaned,
           count(*) FILTER (returned) AS returned_customers
    FROM (SELECT count(order_date) AS orders, sum(total_due) AS revenue,
                 bool_or(earlier < order_date - INTERVAL {months} MONTH) AS returned,
                 coalesce(max(order_date) < DATE '2014-07-01' - INTERVAL {months} MONTH, true)
                     AS archived
          FROM customer_accounts
          LEFT JOIN (SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                               AS earlier
                     FROM order_headers) USING (customer_id)
          GROUP BY customer_id)
    """ for months in (12, 24, 36, 48))

ARCHIVAL_COUNTS = f"""
SELECT count(*) AS customers_archived, count(*) AS customers_deleted, 0::BIGINT AS archive_rows,
       (SELECT count(*) FROM customer_accounts) AS customers_left
FROM ({_INACTIVE_ACCOUNTS})
"""

ARCHIVE_INACTIVE_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY customer_id) AS archive_id, customer_id, person_id, store_id,
       territory_id, account_number, 'tester' AS archived_by,
       TIMESTAMP '2014-07-01' AS archived_date, 'Inactive for over 36 months' AS archive_reason
FROM ({_INACTIVE_ACCOUNTS})
"""

RUN_DAILY_CHANGES = f"""
WITH sign_ups AS ({VALIDATED_SIGN_UPS}), prices AS ({VALIDATED_PRICES}), inactive AS ({_INACTIVE_ACCOUNTS}),
joined AS (SELECT * FROM sign_ups WHERE outcome = 'accepted')
SELECT table_name, detail, count(*) AS row_count FROM (
    SELECT 'customer_accounts' AS table_name, 'all' AS detail
    FROM customer_accounts ANTI JOIN inactive USING (customer_id)
    UNION ALL SELECT unnest(['customer_accounts', 'persons']), 'all' FROM joined
    UNION ALL SELECT 'persons', 'all' FROM persons
    UNION ALL SELECT 'products', 'all' FROM products
    UNION ALL SELECT 'customer_archive', 'all' FROM inactive
    UNION ALL SELECT 'rejected_customer_requests', outcome FROM sign_ups WHERE outcome <> 'accepted'
    UNION ALL SELECT 'rejected_price_requests', outcome FROM prices WHERE outcome <> 'accepted'
    UNION ALL SELECT 'audit_log', 'INSERT Sales.Customer' FROM joined
    UNION ALL SELECT 'audit_log', 'UPDATE Production.Product' FROM prices WHERE outcome = 'accepted'
    UNION ALL SELECT 'audit_log', 'DELETE Sales.Customer' FROM inactive
    UNION ALL SELECT DISTINCT 'alert_outbox', 'CRITICAL: Customer Record Deleted' FROM inactive
    UNION ALL SELECT 'alert_outbox', 'PRICE ALERT: Significant Price Change'
    FROM ({UPDATE_PRODUCT_PRICES}) WHERE price_alert)
GROUP BY ALL ORDER BY ALL
"""
