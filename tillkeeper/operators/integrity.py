"""Read-only data quality checks: uniqueness, required values, foreign keys and stored totals."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from tillkeeper.functions.money import zero_if_null
from tillkeeper.functions.text import match_key
from tillkeeper.operators.rows import union_all

Tables = Mapping[str, DataFrame]


class ConstraintValues(NamedTuple):
    """A scalar or array expression evaluated on each row of a table.

    Holds the values to check or, if `clears` is set, the reference keys that make them valid.
    """

    table: str
    value: Column
    clears: bool = False


@dataclass(frozen=True)
class Unique:
    """Uniqueness constraint on values or array elements, ignoring case and trailing spaces."""

    table: str
    column: str
    violation = "duplicate"
    tolerated = 1

    def evidence(self, tables: Tables) -> Iterator[ConstraintValues]:
        """Yield the values to check for duplicates. Null and blank values are ignored."""
        data_type = tables[self.table].schema[self.column].dataType
        value = F.col(self.column)
        if isinstance(data_type, StringType):
            value = _normalize_text_key(value)
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StringType
        ):
            value = F.transform(value, _normalize_text_key)
        yield ConstraintValues(self.table, value)


@dataclass(frozen=True)
class Required:
    """Not-null constraint. Rows with a non-null value in the `unless` column are exempt."""

    table: str
    column: str
    unless: str | None = None
    violation = "missing"
    tolerated = 0

    def evidence(self, tables: Tables) -> Iterator[ConstraintValues]:
        """Yield the ids of rows that are missing the required value."""
        is_missing = (
            F.col(self.column).isNull() & F.col(self.unless or self.column).isNull()
        )
        yield ConstraintValues(
            self.table, F.when(is_missing, F.col(tables[self.table].columns[0]))
        )


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that each non-null value matches an id in `parent`, filtered by `kind` if set."""

    table: str
    column: str
    parent: str
    kind: str | None = None
    violation = "orphan"
    tolerated = 0

    def evidence(self, tables: Tables) -> Iterator[ConstraintValues]:
        """Yield the foreign key values and the parent keys they may reference."""
        yield ConstraintValues(self.table, F.col(self.column))
        matches_kind = F.col("kind") == self.kind if self.kind else F.lit(True)
        yield ConstraintValues(
            self.parent,
            F.when(matches_kind, F.col(tables[self.parent].columns[0])),
            True,
        )


Constraint = Unique | Required | ForeignKey

ORDER_ACCOUNT_FK = ForeignKey("order_headers", "customer_id", "customer_accounts")
LINE_ORDER_FK = ForeignKey("order_details", "sales_order_id", "order_headers")
LINE_PRODUCT_FK = ForeignKey("order_details", "product_id", "products")

SALES_CONSTRAINTS = (
    Unique("order_headers", "sales_order_id"),
    Unique("customer_accounts", "customer_id"),
    Unique("customer_accounts", "account_number"),
    Unique("products", "product_name"),
    Unique("persons", "emails"),
    Required("persons", "last_name"),
    Required("customer_accounts", "person_id", unless="store_id"),
    ORDER_ACCOUNT_FK,
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
    ForeignKey("order_headers", "sales_person_id", "persons"),
    ForeignKey("customer_accounts", "person_id", "persons"),
    ForeignKey("customer_accounts", "territory_id", "lookups", kind="territory"),
    ForeignKey("products", "product_subcategory_id", "lookups", kind="subcategory"),
)


def get_qualified_column(constraint: Constraint) -> str:
    """Return the 'table.column' name used in violation reports."""
    return f"{constraint.table}.{constraint.column}"


def find_violations(
    tables: Tables, constraints: Sequence[Constraint] = SALES_CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint and violating value. Each table's first column must be its id.

    Each table is scanned once, and a single aggregation evaluates all constraints. Partial
    aggregation before the shuffle keeps hot keys from causing skew.
    """
    checks_by_table: dict[str, list[tuple[int, ConstraintValues]]] = {}
    for index, constraint in enumerate(constraints):
        for check in constraint.evidence(tables):
            checks_by_table.setdefault(check.table, []).append((index, check))

    def lookup_by_constraint(values: list) -> Column:
        return F.lit(values)[F.col("constraint")]

    return (
        union_all(
            _stack_constraint_values(tables[name], checks)
            for name, checks in checks_by_table.items()
        )
        .filter(F.col("id").isNotNull() | F.col("text").isNotNull())
        .groupBy("constraint", "id", "text")
        .agg(F.count("*").alias("occurrences"), F.bool_or("clears").alias("is_cleared"))
        .filter(~F.col("is_cleared"))
        .filter(
            F.col("occurrences")
            > lookup_by_constraint([c.tolerated for c in constraints])
        )
        .select(
            lookup_by_constraint([c.violation for c in constraints]).alias("violation"),
            lookup_by_constraint([get_qualified_column(c) for c in constraints]).alias(
                "subject"
            ),
            F.coalesce("text", F.col("id").cast("string")).alias("bad_value"),
            "occurrences",
        )
    )


def order_total_problems(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, or stored totals that do not reconcile."""
    line_totals = lines.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total")
    )
    sub_total = F.col("sub_total")
    problem = (
        F.when(sub_total.isNull(), "no_header")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.round("lines_total", 4) != sub_total, "sub_total_mismatch")
        .when(
            F.col("total_due") != sub_total + F.col("tax_amt") + F.col("freight"),
            "total_due_mismatch",
        )
    )
    return (
        orders.join(line_totals, "sales_order_id", "full")
        .select(
            "sales_order_id",
            problem.alias("problem"),
            zero_if_null("line_count").alias("line_count"),
            "lines_total",
            "sub_total",
        )
        .filter(F.col("problem").isNotNull())
    )


def compare_copy(source: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile `target` against `source` and return a one-row summary.

    Reports the target's row, distinct key and column counts, and the number of extra or missing
    rows, including duplicates.
    """
    tagged_dfs = [
        source.withColumn("_copy", F.lit(False)),
        target.withColumn("_copy", F.lit(True)),
    ]
    target_count = F.col("_in_copy")
    source_count = F.col("_in_source")
    return (
        union_all(tagged_dfs)
        .groupBy(source.columns)
        .agg(
            F.count_if("_copy").alias("_in_copy"),
            F.count_if(~F.col("_copy")).alias("_in_source"),
        )
        .agg(
            zero_if_null(F.sum(target_count)).alias("row_count"),
            F.count_distinct(F.when(target_count > 0, F.col(target.columns[0]))).alias(
                "distinct_keys"
            ),
            F.lit(len(target.columns)).alias("column_count"),
            zero_if_null(F.sum(F.abs(target_count - source_count))).alias(
                "mismatched_rows"
            ),
        )
    )


def _normalize_text_key(text: Column) -> Column:
    return F.when(match_key(text) != "", match_key(text))


def _stack_constraint_values(
    df: DataFrame, checks: Sequence[tuple[int, ConstraintValues]]
) -> DataFrame:
    """Unpivot values into (constraint, id, text, clears) rows. Integers are not cast to string."""

    def build_entry(
        index: int, value: Column, data_type: object, is_reference: bool
    ) -> Column:
        is_integral = isinstance(data_type, IntegralType)
        return F.struct(
            F.lit(index).alias("constraint"),
            F.lit(value if is_integral else None).cast("long").alias("id"),
            F.lit(None if is_integral else value).cast("string").alias("text"),
            F.lit(is_reference).alias("clears"),
        )

    scalar_entries, array_entries = [], []
    schema = df.select(*(value for _, (_, value, _) in checks)).schema
    for (index, (_, value, is_reference)), data_type in zip(
        checks, (field.dataType for field in schema)
    ):
        if isinstance(data_type, ArrayType):
            entries = F.transform(
                value,
                lambda item: build_entry(
                    index, item, data_type.elementType, is_reference
                ),
            )
            array_entries.append(F.coalesce(entries, F.array()))
        else:
            scalar_entries.append(build_entry(index, value, data_type, is_reference))
    return df.select(F.inline(F.concat(F.array(*scalar_entries), *array_entries)))
