"""Table definitions and explicit schemas. Schemas are never inferred from the files."""

from dataclasses import dataclass

# Fields of a before/after row image in the change feed. Customers and products share this struct,
# so fields that do not belong to the changed table are null.
IMAGE_FIELDS = {
    "person_id": "bigint",
    "store_id": "bigint",
    "territory_id": "bigint",
    "account_number": "string",
    "rowguid": "string",
    "product_name": "string",
    "list_price": "decimal(19,4)",
    "standard_cost": "decimal(19,4)",
    "product_subcategory_id": "bigint",
    "modified_date": "timestamp_ntz",
}
IMAGE = (
    "struct<"
    + ", ".join(f"{name}: {kind}" for name, kind in IMAGE_FIELDS.items())
    + ">"
)

INPUT_SCHEMAS = {
    "order_headers": """
        sales_order_id bigint, order_date timestamp_ntz, customer_id bigint,
        sales_person_id bigint, sub_total decimal(19,4), tax_amt decimal(19,4),
        freight decimal(19,4), total_due decimal(19,4), modified_date timestamp_ntz""",
    "order_details": """
        sales_order_id bigint, product_id bigint, order_qty int, unit_price decimal(19,4),
        line_total decimal(28,6)""",
    "customer_accounts": """
        customer_id bigint, person_id bigint, store_id bigint, territory_id bigint,
        account_number string, rowguid string, modified_date timestamp_ntz""",
    "persons": """
        business_entity_id bigint, person_type string, name_style boolean, first_name string,
        last_name string, email_promotion int, emails array<string>,
        phones array<struct<phone_number: string, phone_number_type_id: bigint>>,
        addresses array<struct<address_id: bigint, address_type_id: bigint, address_line1: string,
            city: string, state_province_id: bigint, postal_code: string>>,
        job_title string, territory_id bigint, sales_quota decimal(19,4), sales_ytd decimal(19,4),
        sales_last_year decimal(19,4), rowguid string, modified_date timestamp_ntz""",
    "products": """
        product_id bigint, product_name string, list_price decimal(19,4),
        standard_cost decimal(19,4), product_subcategory_id bigint, modified_date timestamp_ntz""",
    "lookups": """
        lookup_id bigint, kind string, lookup_name string, parent_id bigint, scope_code string""",
    "customer_requests": """
        request_id bigint, requested_at timestamp_ntz, requested_by string, first_name string,
        last_name string, email_address string, phone string, address_line1 string, city string,
        state_province string, postal_code string, country_region string""",
    "price_requests": """
        request_id bigint, requested_at timestamp_ntz, requested_by string, product_id bigint,
        product_name string, new_price decimal(19,4)""",
    "change_feed": f"""
        seq bigint, statement_id bigint, table_name string, record_id bigint, action_user string,
        action_ts timestamp_ntz, updated_columns array<string>, old_row {IMAGE}, new_row {IMAGE}""",
    "db_principals": """
        principal_name string, principal_type string, member_of array<string>,
        permissions array<struct<class_desc: string, schema_name: string, table_name: string,
            permission_name: string, state_desc: string>>""",
    "query_log": """
        query_id bigint, session_id bigint, login_name string, host_name string,
        is_user_process boolean, start_time timestamp_ntz, query_status string,
        command_type string, database_name string, cpu_ms bigint, elapsed_ms bigint,
        logical_reads bigint, page_writes bigint, sql_text string, start_offset int,
        end_offset int, query_plan string, blocked_by bigint,
        accesses array<struct<schema_name: string, table_name: string, permission_name: string,
            layout_name: string, access_kind: string>>""",
    "layout_files": """
        file_id bigint, file_name string, file_path string, file_type string, schema_name string,
        table_name string, layout_name string, layout_type string, is_disabled boolean,
        size_pages bigint, used_pages bigint, record_count bigint, min_key bigint,
        max_key bigint""",
    "layout_definitions": """
        layout_id bigint, schema_name string, table_name string, layout_name string,
        layout_type string, is_disabled boolean, key_columns array<string>,
        extra_columns array<string>""",
}

CHANGE_LOG = "change_log"

# Tables that jobs populate incrementally. They read as empty until the first write.
HISTORY_SCHEMAS = {
    CHANGE_LOG: INPUT_SCHEMAS["change_feed"],
    "audit_log": """
        audit_id bigint, table_name string, action_type string, record_id string,
        action_user string, action_date_time timestamp_ntz, description string, origin string,
        source_no bigint""",
    "alert_outbox": """
        statement_id bigint, table_name string, subject string, body string,
        alert_ts timestamp_ntz, origin string""",
    "customer_archive": """
        archive_id bigint, customer_id bigint, person_id bigint, store_id bigint,
        territory_id bigint, account_number string, archived_by string,
        archived_date timestamp_ntz, archive_reason string""",
    "onboarded_customers": """
        request_id bigint, customer_id bigint, business_entity_id bigint, address_id bigint,
        account_number string, first_name string, last_name string, email_address string,
        phone string, address_line1 string, city string, postal_code string,
        state_province_id bigint, address_type_id bigint, phone_number_type_id bigint""",
    "refused_accesses": """
        query_id bigint, access_no int, login_name string, start_time timestamp_ntz,
        schema_name string, table_name string, permission_name string""",
    "hourly_query_load": """
        hour_start timestamp_ntz, command_type string, query_count bigint, over_10_seconds bigint,
        over_30_seconds bigint, total_cpu_ms bigint, max_elapsed_ms bigint,
        slowest_query_id bigint""",
    "territory_sales": """
        sales_year int, sales_month int, territory_name string, total_orders bigint,
        unique_customers bigint, total_revenue decimal(29,4)""",
}

SALES_TABLES = (
    "order_headers",
    "order_details",
    "customer_accounts",
    "persons",
    "products",
    "lookups",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


@dataclass(frozen=True)
class TrackedTable:
    """A table whose row changes appear in the change feed under `feed_name`."""

    name: str
    feed_name: str
    key: str
    columns: tuple[str, ...]


CUSTOMERS = TrackedTable(
    "customer_accounts",
    "Sales.Customer",
    "customer_id",
    (
        "person_id",
        "store_id",
        "territory_id",
        "account_number",
        "rowguid",
        "modified_date",
    ),
)
PRODUCTS = TrackedTable(
    "products",
    "Production.Product",
    "product_id",
    (
        "product_name",
        "list_price",
        "standard_cost",
        "product_subcategory_id",
        "modified_date",
    ),
)
TRACKED_TABLES = (CUSTOMERS, PRODUCTS)
