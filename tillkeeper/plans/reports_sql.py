"""DuckDB SQL equivalents of `reports`, with joins applied before aggregation."""

from tillkeeper.plans.shared_sql import (
    ORDERS_WITH_TERRITORY,
    normalize_text,
    mean,
    percent,
)

_CATALOGUE = """
    SELECT p.*, s.lookup_name AS subcategory_name, c.lookup_name AS category_name
    FROM products p
    LEFT JOIN lookups s ON s.kind = 'subcategory' AND s.lookup_id = p.product_subcategory_id
    LEFT JOIN lookups c ON c.kind = 'category' AND c.lookup_id = s.parent_id"""

_ORDERS_WITH_UNITS = """
    SELECT * FROM (
        SELECT *, (SELECT sum(order_qty) FROM order_details d
                   WHERE d.sales_order_id = h.sales_order_id) AS units
        FROM order_headers h)
    WHERE units IS NOT NULL"""

MONTHLY_SALES_REPORT = f"""
SELECT year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month,
       monthname(order_date) AS month_name,
       count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(sub_total)::DECIMAL(29,4) AS total_sub_total, sum(tax_amt)::DECIMAL(29,4) AS total_tax,
       sum(freight)::DECIMAL(29,4) AS total_freight, sum(total_due)::DECIMAL(29,4) AS total_revenue,
       {mean("sum(total_due)", "count(*)")} AS avg_order_value,
       sum(order_qty)::BIGINT AS total_units_sold
FROM order_headers JOIN order_details USING (sales_order_id)
WHERE year(order_date) = 2013
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

YEAR_TO_DATE_SALES = f"""
SELECT year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month,
       monthname(order_date) AS month_name, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(sub_total)::DECIMAL(29,4) AS total_sub_total, sum(tax_amt)::DECIMAL(29,4) AS total_tax,
       sum(freight)::DECIMAL(29,4) AS total_freight, sum(total_due)::DECIMAL(29,4) AS total_revenue,
       {mean("sum(total_due)", "count(*)")} AS avg_order_value,
       sum(units)::BIGINT AS total_units_sold
FROM ({_ORDERS_WITH_UNITS})
WHERE order_date::DATE BETWEEN '2014-01-01' AND '2014-06-16'
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

TOP_PRODUCTS_REPORT = f"""
SELECT product_id, product_name, category_name, subcategory_name,
       sum(order_qty)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
       {mean("sum(unit_price)", "count(*)")} AS avg_selling_price, list_price,
       count(DISTINCT sales_order_id) AS times_ordered
FROM order_details JOIN order_headers USING (sales_order_id) JOIN ({_CATALOGUE}) USING (product_id)
WHERE year(order_date) = 2013
GROUP BY ALL ORDER BY total_units_sold DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_BY_TERRITORY = f"""
SELECT sales_year, territory_name,
       row_number() OVER (PARTITION BY sales_year, territory_name
                          ORDER BY total_units_sold DESC, product_id)::INT AS sales_rank,
       * EXCLUDE (sales_year, territory_name)
FROM (SELECT year(order_date)::INT AS sales_year, territory_name, product_id, product_name,
             sum(order_qty)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
             count(DISTINCT sales_order_id) AS times_ordered
      FROM order_details JOIN ({ORDERS_WITH_TERRITORY}) USING (sales_order_id)
      JOIN products USING (product_id)
      GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

CATEGORY_SALES_ROLLUP = f"""
WITH sold AS (
    SELECT d.*, customer_id, year(order_date)::INT AS sales_year,
           coalesce(category_name, 'Uncategorised') AS category,
           coalesce(subcategory_name, 'Uncategorised') AS subcategory
    FROM order_details d JOIN order_headers USING (sales_order_id)
    JOIN ({_CATALOGUE}) USING (product_id))
SELECT sales_year,
       CASE grouping(category, subcategory)
            WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'year' END AS grain,
       coalesce(category, 'All') AS category_name, coalesce(subcategory, 'All') AS subcategory_name,
       sum(order_qty)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue,
       count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers
FROM sold GROUP BY sales_year, ROLLUP (category, subcategory)
"""

SALESPERSON_PERFORMANCE = f"""
SELECT *, {percent("total_sales", "sales_quota")} AS quota_attainment_pct,
       rank() OVER (ORDER BY total_sales DESC) AS sales_rank
FROM (SELECT business_entity_id AS sales_person_id, first_name || ' ' || last_name AS full_name,
             job_title, lookup_name AS sales_territory, count(sales_order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers,
             coalesce(sum(total_due), 0)::DECIMAL(29,4) AS total_sales,
             coalesce({mean("sum(total_due)", "count(total_due)")}, 0) AS avg_order_value,
             sales_quota
      FROM persons p
      LEFT JOIN lookups ON kind = 'territory' AND lookup_id = p.territory_id
      LEFT JOIN order_headers h
             ON h.sales_person_id = business_entity_id AND year(order_date) = 2013
      WHERE person_type = 'SP' AND job_title IS NOT NULL
      GROUP BY ALL)
ORDER BY total_sales DESC, sales_person_id
"""

SALESPERSON_QUOTA_PROGRESS = f"""
WITH months AS (
    SELECT business_entity_id, sales_quota, unnest(range(1, 13))::INT AS sales_month
    FROM persons WHERE person_type = 'SP' AND job_title IS NOT NULL),
totals AS (
    SELECT business_entity_id, sales_quota, sales_month,
           coalesce(sum(total_due) FILTER (month(order_date) = sales_month), 0) AS this_month,
           coalesce(sum(total_due) FILTER (month(order_date) <= sales_month), 0) AS so_far
    FROM months
    LEFT JOIN order_headers ON sales_person_id = business_entity_id AND year(order_date) = 2013
    GROUP BY ALL)
SELECT business_entity_id AS sales_person_id, sales_month, this_month::DECIMAL(29,4) AS month_sales,
       so_far::DECIMAL(29,4) AS sales_to_date,
       {percent("so_far", "sales_quota")} AS quota_attainment_pct,
       rank() OVER (PARTITION BY sales_month ORDER BY so_far DESC) AS sales_rank
FROM totals
"""

ORDERS_IN_RANGE = """
SELECT sales_order_id, order_date, total_due, account_number, first_name, last_name
FROM order_headers JOIN customer_accounts USING (customer_id)
JOIN persons ON business_entity_id = person_id
WHERE year(order_date) = 2013
ORDER BY total_due DESC, sales_order_id
"""

PRODUCT_SEARCH = f"""
SELECT product_id, product_name, list_price, standard_cost, subcategory_name, category_name
FROM ({_CATALOGUE})
WHERE lower(product_name) LIKE 'mountain%' AND list_price > 100
ORDER BY list_price DESC, product_id
"""

SALESPERSON_REVENUE = """
SELECT business_entity_id, first_name, last_name, sales_quota, sales_ytd, sales_last_year,
       count(*) AS total_orders, sum(total_due)::DECIMAL(29,4) AS total_revenue
FROM persons JOIN order_headers ON sales_person_id = business_entity_id
WHERE person_type = 'SP' AND order_date >= '2012-01-01'
GROUP BY ALL ORDER BY total_revenue DESC, business_entity_id
"""

REPEAT_CUSTOMERS = """
SELECT customer_id, first_name, last_name, count(*) AS number_of_orders,
       sum(total_due)::DECIMAL(29,4) AS total_spent, max(order_date) AS last_order_date
FROM order_headers JOIN customer_accounts USING (customer_id)
JOIN persons ON business_entity_id = person_id
GROUP BY ALL HAVING count(*) > 2 ORDER BY total_spent DESC, customer_id
"""

CUSTOMER_PROFILES = """
SELECT customer_id, first_name, last_name, email, phone.phone_number AS phone,
       address.address_line1, address.city, address.postal_code
FROM customer_accounts JOIN persons ON business_entity_id = person_id,
     unnest(emails) e(email), unnest(phones) p(phone), unnest(addresses) a(address)
"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE contacts AS (
    SELECT business_entity_id AS id, 'email ' || {normalize_text("email")} AS contact
    FROM persons, unnest(emails) e(email) WHERE trim(email, ' ') <> ''
    UNION
    SELECT business_entity_id, 'phone ' || regexp_replace(phone.phone_number, '[^0-9]', '', 'g')
    FROM persons, unnest(phones) p(phone) WHERE regexp_matches(phone.phone_number, '[1-9]')),
spokes AS (SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts QUALIFY id <> hub),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached AS (
    SELECT hub AS origin, hub AS id FROM spokes
    UNION
    SELECT origin, b FROM reached JOIN links ON a = id WHERE b > origin)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id AS business_entity_id, min(origin) AS cluster_id FROM reached GROUP BY id)
"""

REFRESH_MONTHLY_SALES = f"""
SELECT year(order_date)::INT AS sales_year, month(order_date)::INT AS sales_month,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(total_due)::DECIMAL(29,4) AS total_revenue, sum(units)::BIGINT AS total_units_sold,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, CASE WHEN modified_date < '2013-07-01' THEN 1
                     WHEN modified_date < '2014-01-01' THEN 2 ELSE 3 END AS load_no
      FROM ({_ORDERS_WITH_UNITS}))
GROUP BY 1, 2
"""
