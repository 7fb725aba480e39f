"""Small input tables for tests. All names, emails, phone numbers and query texts are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillkeeper.sources.schemas import INPUT_SCHEMAS

CUSTOMER = "Sales.Customer"
PRODUCT = "Production.Product"
DEFAULT_DATE = datetime(2013, 5, 5)

# Defaults for columns that a test does not set. Columns not listed default to null.
COLUMN_DEFAULTS = {
    "order_headers": dict(
        order_date=DEFAULT_DATE,
        customer_id=1,
        sub_total=0,
        tax_amt=0,
        freight=0,
        total_due=0,
        modified_date=DEFAULT_DATE,
    ),
    "order_details": dict(product_id=1, order_qty=1, unit_price=1, line_total=1),
    "customer_accounts": dict(
        account_number="AC", rowguid="guid", modified_date=DEFAULT_DATE
    ),
    "persons": dict(
        person_type="IN",
        name_style=False,
        first_name="Ann",
        email_promotion=0,
        rowguid="guid",
        modified_date=DEFAULT_DATE,
    ),
    "products": dict(
        product_name="Bell", list_price=10, standard_cost=1, modified_date=DEFAULT_DATE
    ),
    "customer_requests": dict(
        requested_at=DEFAULT_DATE,
        requested_by="clerk",
        first_name="Bo",
        last_name="Lee",
        address_line1="1 High St",
        state_province="Northia",
        country_region="US",
    ),
    "price_requests": dict(requested_at=DEFAULT_DATE, requested_by="clerk"),
    "change_feed": dict(
        statement_id=1,
        table_name=PRODUCT,
        record_id=1,
        action_user="clerk",
        action_ts=datetime(2014, 7, 2),
    ),
    "db_principals": dict(principal_type="USER"),
    "query_log": dict(
        session_id=1,
        is_user_process=True,
        start_time=DEFAULT_DATE,
        query_status="running",
        command_type="SELECT",
        database_name="shop_main",
        cpu_ms=0,
        elapsed_ms=1,
        logical_reads=0,
        page_writes=0,
    ),
    "layout_files": dict(
        file_name="f",
        file_path="/f",
        file_type="ROWS",
        schema_name="Sales",
        table_name="Customer",
        layout_name="PK",
        layout_type="CLUSTERED",
        is_disabled=False,
        size_pages=128,
    ),
    "layout_definitions": dict(
        schema_name="Sales",
        table_name="Customer",
        layout_type="NONCLUSTERED",
        is_disabled=False,
    ),
}

LOOKUPS = [
    dict(
        lookup_id=lookup_id,
        kind=kind,
        lookup_name=name,
        parent_id=parent_id,
        scope_code=scope,
    )
    for lookup_id, (kind, name, parent_id, scope) in enumerate(
        [
            ("territory", "North", None, None),
            ("territory", "Unknown", None, None),
            ("territory", "North", None, None),
            ("category", "All", None, None),
            ("subcategory", "Tents", 4, None),
            ("subcategory", "Tents", 1, None),
            ("subcategory", "All", 4, None),
            ("state_province", "Northia", None, "US"),
            ("state_province", "NORTHIA ", None, "us"),
            ("state_province", "Southia", None, None),
            ("phone_type", "Home", None, None),
            ("phone_type", "Cell", None, None),
            ("address_type", "HOME ", None, None),
            ("table", "Customer", None, "Sales"),
            ("table", "Customer", None, "Sales"),
            ("table", "SalesPerson", None, "Sales"),
            ("table", "Product", None, "Production"),
            ("table", "Employee", None, "HumanResources"),
            ("table", "Customer", None, None),
        ],
        start=1,
    )
]


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, applying column defaults. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        rows = [COLUMN_DEFAULTS.get(name, {}) | row for row in tables.pop(name, [])]
        table = pa.Table.from_pylist(
            [_coerce_value(row, pa.struct(schema)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def make_grant(
    permission: str, schema: str | None = None, table: str | None = None
) -> dict:
    """Build a database-, schema- or table-level grant."""
    scope = "OBJECT_OR_COLUMN" if table else "SCHEMA" if schema else "DATABASE"
    return dict(
        class_desc=scope,
        schema_name=schema,
        table_name=table,
        permission_name=permission,
        state_desc="GRANT",
    )


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, ties, boundary values, duplicates, cycles and key skew."""
    generator = _RandomDataGenerator(seed)
    return {
        "lookups": LOOKUPS,
        "order_headers": [generator.order(n) for n in range(-3, 400)],
        "order_details": generator.with_copies([generator.line() for _ in range(900)]),
        "customer_accounts": [
            dict(customer_id=n, **generator.account()) for n in range(-2, 150)
        ],
        "persons": [generator.person(n) for n in range(-2, 120)],
        "products": [dict(product_id=n, **generator.product()) for n in range(-2, 60)],
        "customer_requests": generator.with_copies(
            [generator.sign_up(n) for n in range(-5, 400)]
        ),
        "price_requests": generator.with_copies(
            [generator.price_request(n) for n in range(-5, 400)]
        ),
        "change_feed": generator.with_copies(
            [generator.change(n) for n in range(-5, 500)]
        ),
        "db_principals": [
            generator.principal(name) for name in _RandomDataGenerator.PRINCIPALS
        ],
        "query_log": generator.with_copies(
            [generator.query(n) for n in range(-5, 400)]
        ),
        "layout_files": [generator.file(n) for n in range(900)],
        "layout_definitions": [generator.definition(n) for n in range(60)],
    }


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field, data_type.field(name).type)
            for name, field in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value


class _RandomDataGenerator(random.Random):
    ROLES = ("SalesRole", "HRRole", *(f"team_{letter}" for letter in "aBcDeFgHéJkL"))
    PRINCIPALS = (*ROLES, "DBA_Role", "salesrole", *(f"user_{n}" for n in range(25)))
    # Period boundaries, plus a timestamp that falls in a DST gap in São Paulo.
    EDGES = (
        "2010-07-01",
        "2011-07-01",
        "2012-01-01",
        "2012-02-29",
        "2013-01-01",
        "2013-02-28",
        "2013-07-01",
        "2013-10-20 00:30",
        "2014-01-01",
        "2014-06-17",
        "2014-07-01",
    )

    def one(self, *values):
        return self.choice(values)

    def mostly(self, common_value, *rare_values):
        return (
            common_value if self.random() < 0.85 else self.choice(rare_values or [None])
        )

    def some(self, factory, max_size=3):
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.randint(0, max_size))]
        )

    def key(self, num_keys):
        """Return a skewed foreign key: 1 about a third of the time, and occasionally unmatched."""
        return 1 if self.random() < 1 / 3 else self.randint(-3, num_keys + 5)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[7]] * 40
        return self.sample(rows, len(rows))

    def money(self):
        boundary_value = self.one(
            "0", "100", "110", "110.0001", "90", "89.9999", "0.0001", "-7.5", "1e9"
        )
        return self.one(boundary_value, Decimal(self.randint(0, 3_000_000)) / 10_000)

    def past(self):
        boundary_ts = datetime.fromisoformat(self.choice(self.EDGES))
        random_ts = datetime(2009, 1, 1) + timedelta(
            seconds=self.randrange(175_000_000)
        )
        return self.one(boundary_ts, boundary_ts - timedelta(microseconds=1), random_ts)

    def email(self):
        address = f"p{self.randrange(260)}@shop.example"
        return self.mostly(
            address, address.upper() + " ", " " + address, "@.", "a.b@c", "", "  "
        )

    def order(self, order_id):
        amount = self.money()
        return dict(
            sales_order_id=order_id,
            order_date=self.past(),
            customer_id=self.key(150),
            sales_person_id=self.mostly(self.key(120)),
            sub_total=amount,
            tax_amt=self.one(0, self.money()),
            total_due=amount,
            modified_date=self.past(),
        )

    def line(self):
        return dict(
            sales_order_id=self.key(400),
            product_id=self.key(60),
            order_qty=self.randint(-1, 4),
            unit_price=self.money(),
            line_total=self.one("99.99995", "0.000049", self.money()),
        )

    def account(self):
        return dict(
            person_id=self.mostly(self.key(120)),
            store_id=self.one(None, 7),
            territory_id=self.mostly(self.randint(1, 4)),
            account_number=self.one("AC1", "ac1 ", " ", "AC2"),
            rowguid="guid",
            modified_date=DEFAULT_DATE,
        )

    def product_name(self):
        name = self.one("Mountain ", "MOUNTAINEER ", "Bell ") + str(self.randrange(30))
        return self.mostly(name, name.lower() + "  ", " " + name, "", "Möuntain")

    def product(self):
        return dict(
            product_name=self.product_name(),
            list_price=self.money(),
            standard_cost=1,
            product_subcategory_id=self.mostly(self.randint(4, 8)),
            modified_date=DEFAULT_DATE,
        )

    def person(self, person_id):
        def make_phone():
            phone_number = self.one("{}", "({})").format(self.randrange(400))
            return dict(phone_number=self.mostly(phone_number, None, "0-00", "٣"))

        return dict(
            business_entity_id=person_id,
            person_type=self.one("SP", "SP", "IN", "sp"),
            last_name=self.mostly(" Öz"),
            emails=self.some(self.email, 2),
            phones=self.some(make_phone, 2),
            addresses=self.some(
                lambda: dict(address_id=self.mostly(person_id * 3), city="Town")
            ),
            job_title=self.mostly("Rep"),
            territory_id=self.mostly(self.randint(1, 4)),
            sales_quota=self.mostly(self.money()),
        )

    def sign_up(self, index):
        def make_text(common_value, max_length):
            return self.mostly(
                common_value,
                None,
                "",
                "  ",
                "\t",
                "𝄞" * max_length,
                "x" * max_length + " ",
            )

        return dict(
            request_id=index * 2**33,
            first_name=make_text("Bo", 50),
            last_name=make_text("Lee", 50),
            email_address=self.mostly(
                self.email(), None, "hot@shop.example", "a@b.c" + " " * 50
            ),
            phone=make_text("555", 25),
            address_line1=make_text("1 High St", 60),
            city=make_text("Town", 30),
            postal_code=make_text("1", 15),
            country_region=self.mostly("US", "us ", None),
            state_province=self.mostly(
                "Northia", "northia ", " Northia", "Southia", None
            ),
        )

    def price_request(self, index):
        return dict(
            request_id=index * 2**33,
            requested_at=self.past(),
            product_id=self.one(self.key(60), self.key(60), None),
            product_name=self.mostly(self.product_name()),
            new_price=self.mostly(self.money()),
        )

    def change(self, index):
        def make_row_image():
            return self.mostly(self.one(self.account() | self.product(), {}), None)

        return dict(
            seq=index * 2**33,
            statement_id=self.key(200),
            record_id=self.key(150),
            table_name=self.mostly(self.one(CUSTOMER, PRODUCT), "sales.customer"),
            action_user=self.mostly(self.choice(self.PRINCIPALS), "100%s", ""),
            action_ts=datetime(2014, 7, 1)
            + timedelta(days=index // 18 + self.mostly(0, -2, 1)),
            updated_columns=self.some(
                lambda: self.one("list_price", "person_id", "Store_id", "")
            ),
            old_row=make_row_image(),
            new_row=make_row_image(),
        )

    def right(self):
        schema, table = self.one(
            ("Sales", "Customer"),
            ("Sales", "SalesPerson"),
            ("Production", "Product"),
            ("HumanResources", "Employee"),
            ("Sales", "Gone"),
            (None, "Customer"),
            ("Sales", None),
        )
        permission = self.mostly(
            self.one("SELECT", "UPDATE", "DELETE"), "CONTROL", "CONNECT", None
        )
        return dict(schema_name=schema, table_name=table, permission_name=permission)

    def principal(self, name):
        def make_permission():
            scope = self.mostly(
                self.one("SCHEMA", "OBJECT_OR_COLUMN"), "DATABASE", None
            )
            return self.right() | dict(
                class_desc=scope, state_desc=self.mostly("GRANT")
            )

        return dict(
            principal_name=name,
            permissions=self.some(make_permission, 4),
            principal_type=(
                "ROLE" if name in self.ROLES else self.mostly("USER", "GROUP")
            ),
            member_of=self.some(
                lambda: self.mostly(self.choice(self.ROLES), "user_1", "DBA_Role")
            ),
        )

    def layout_name(self):
        return self.mostly(self.one("IX_Product_Name_ListPrice", "PK"))

    def query(self, query_id):
        def make_access():
            access_kind = self.mostly(self.one("seek", "scan", "lookup", "update"))
            return self.right() | dict(
                layout_name=self.layout_name(), access_kind=access_kind
            )

        base_time = self.one("2013-10-19 23:00", "2014-07-21 22:00", "1969-12-31 22:00")
        delay = timedelta(
            minutes=10 * self.randrange(30), microseconds=self.one(0, 999)
        )
        sql_fragments = (
            "SELECT a",
            "'it''s'",
            "'",
            "12",
            "?",
            ",",
            " ",
            "\t\r\n",
            "t2",
            "𝄞",
            "\f",
        )
        return dict(
            query_id=query_id,
            session_id=query_id % 5,
            is_user_process=self.mostly(True, False),
            login_name=self.mostly(self.one("user_1", self.choice(self.PRINCIPALS))),
            start_time=datetime.fromisoformat(base_time) + delay,
            cpu_ms=self.randrange(5000),
            command_type=self.one("SELECT", "select"),
            database_name=self.mostly("shop_main"),
            blocked_by=self.one(None, query_id - 1, self.key(400), query_id - 1),
            elapsed_ms=self.one(
                0, -5, 10_000, 10_001, 30_000, 30_001, 600_000, 93_600_000
            ),
            sql_text=self.mostly(
                "".join(self.choices(sql_fragments, k=self.randrange(6)))
            ),
            start_offset=self.mostly(self.randint(-2, 20)),
            end_offset=self.mostly(self.one(-1, self.randint(-4, 30))),
            accesses=self.some(make_access),
        )

    def file(self, file_id):
        table = self.one("Customer", "Product", "Other", "", None)
        min_key = (
            self.mostly(file_id * 10, None, file_id * 10 - 10)
            if table != "Other"
            else 5
        )
        key_span = self.mostly(10, 0, -3, 200, 600)
        return dict(
            file_id=file_id,
            file_name=f"f{file_id % 50}",
            file_path=f"/{self.randrange(9)}",
            file_type=self.mostly("ROWS", "LOG", "ARCHIVE"),
            table_name=table,
            layout_name=self.layout_name(),
            is_disabled=self.mostly(False, True),
            layout_type=self.mostly("NONCLUSTERED", "CLUSTERED", "HEAP", None),
            size_pages=self.randrange(999),
            used_pages=self.mostly(7),
            min_key=min_key,
            record_count=None if table == "Other" else self.mostly(3),
            max_key=self.mostly((min_key or 0) + key_span),
        )

    def definition(self, layout_id):
        def make_columns():
            return self.some(lambda: self.one("a", "A", "b", "c"), 2)

        return dict(
            layout_id=layout_id,
            table_name=self.one("Customer", "Product", "Other", None),
            layout_name=self.layout_name(),
            is_disabled=self.mostly(False, True),
            layout_type=self.mostly("NONCLUSTERED", "CLUSTERED", "HEAP"),
            key_columns=make_columns(),
            extra_columns=make_columns(),
        )
