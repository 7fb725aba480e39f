"""DuckDB SQL equivalents of the `recovery` plans."""

from tillkeeper.plans.shared_sql import ACTION_TYPE

_CUSTOMER_COLUMNS = (
    "person_id",
    "store_id",
    "territory_id",
    "account_number",
    "rowguid",
)
_PRODUCT_COLUMNS = (
    "product_name",
    "list_price",
    "standard_cost",
    "product_subcategory_id",
)
_IMAGE_FIELDS = (*_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS, "modified_date")

_SNAPSHOT = f"""
    SELECT table_name, record_id, NULL::BIGINT AS seq, struct_pack({", ".join(_IMAGE_FIELDS)}) AS image
    FROM (SELECT 'Sales.Customer' AS table_name, customer_id AS record_id, * FROM customer_accounts
          UNION ALL BY NAME
          SELECT 'Production.Product' AS table_name, product_id AS record_id, * FROM products)"""


def _mask_image(image: str) -> str:
    fields = [
        f"{c} := if(table_name = 'Sales.Customer', {image}.{c}, NULL)"
        for c in _CUSTOMER_COLUMNS
    ]
    fields += [
        f"{c} := if(table_name = 'Sales.Customer', NULL, {image}.{c})"
        for c in _PRODUCT_COLUMNS
    ]
    fields += [f"modified_date := {image}.modified_date"]
    return f"if({image} IS NULL, NULL, struct_pack({', '.join(fields)}))"


_RECORD_VERSIONS = f"""
    {_SNAPSHOT} UNION ALL BY NAME
    SELECT DISTINCT table_name, record_id, seq, {_mask_image("new_row")} AS image,
           {_mask_image("old_row")} AS claimed
    FROM change_feed WHERE table_name IN ('Sales.Customer', 'Production.Product')"""


def records_after(change_filter: str) -> str:
    """Build SQL for the records that exist after applying the changes matching `change_filter`."""
    return f"""
    SELECT table_name, record_id, image, seq AS last_seq FROM ({_RECORD_VERSIONS})
    WHERE seq IS NULL OR ({change_filter})
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id ORDER BY seq DESC NULLS LAST) = 1
        AND image IS NOT NULL"""


def _watermark_before(cutoff_date: str) -> str:
    return f"(SELECT max(seq) FROM change_feed WHERE action_ts < '{cutoff_date}')"


FULL_BACKUP = " UNION ALL ".join(
    f"""
    SELECT 'full_20140701' AS backup_name, '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT #1) AS distinct_keys,
           (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count,
           0::BIGINT AS mismatched_rows
    FROM {table}
    """
    for table in "order_headers order_details customer_accounts persons products lookups".split()
)

DIFFERENTIAL_BACKUP = f"""
SELECT table_name, record_id,
       CASE WHEN s.image IS NULL THEN 'added' WHEN l.image IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       unnest(l.image)
FROM ({_SNAPSHOT}) s
FULL JOIN ({records_after("seq <= " + _watermark_before("2014-07-15"))}) l USING (table_name, record_id)
WHERE s.image IS DISTINCT FROM l.image
"""

LOG_BACKUP = f"""
SELECT DISTINCT seq,
       CASE WHEN seq <= {_watermark_before("2014-07-08")} THEN 1 WHEN seq <= {_watermark_before("2014-07-15")} THEN 2
            WHEN seq <= {_watermark_before("2014-07-22")} THEN 3 ELSE 4 END AS export_no,
       statement_id, table_name, record_id, action_ts, {ACTION_TYPE} AS action_type
FROM change_feed
"""

RESTORE_DATABASE = (
    f"SELECT table_name, record_id, unnest(image) FROM ({records_after('true')})"
)

RESTORE_DIFFERENTIAL = f"""
SELECT record_id AS customer_id, {", ".join("image." + c for c in _CUSTOMER_COLUMNS)}, image.modified_date
FROM ({records_after("seq <= " + _watermark_before("2014-07-15"))}) WHERE table_name = 'Sales.Customer'
"""

POINT_IN_TIME_RESTORE = f"""
SELECT record_id AS product_id, {", ".join("image." + c for c in _PRODUCT_COLUMNS)}, image.modified_date,
       last_seq
FROM ({records_after("seq < ALL (SELECT seq FROM change_feed WHERE action_ts >= '2014-07-17')")})
WHERE table_name = 'Production.Product'
"""

VERIFY_CHANGE_LOG = f"""
SELECT seq, table_name, record_id, previous_seq,
       CASE WHEN expected IS NULL THEN 'missing_insert' WHEN claimed IS NULL THEN 'missing_delete'
            ELSE 'missing_update' END AS problem
FROM (SELECT *, lag(seq) OVER w AS previous_seq, lag(image) OVER w AS expected FROM ({_RECORD_VERSIONS})
      WINDOW w AS (PARTITION BY table_name, record_id ORDER BY seq NULLS FIRST))
WHERE seq IS NOT NULL AND claimed IS DISTINCT FROM expected
"""

UNDELETE_CUSTOMERS = f"""
SELECT customer_id, {", ".join("old_row." + c for c in _CUSTOMER_COLUMNS)}, old_row.modified_date,
       action_user AS deleted_by, action_ts AS deleted_at, count(*) AS order_count
FROM (SELECT * FROM change_feed WHERE table_name = 'Sales.Customer'
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1)
JOIN order_headers ON customer_id = record_id
WHERE new_row IS NULL AND old_row IS NOT NULL
GROUP BY ALL
"""
