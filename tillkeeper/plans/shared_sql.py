"""DuckDB SQL fragments shared by the `_sql` modules."""

ACTION_TYPE = """
    CASE WHEN new_row IS NULL THEN 'DELETE' WHEN old_row IS NULL THEN 'INSERT' ELSE 'UPDATE' END"""

ORDERS_WITH_TERRITORY = """
    SELECT h.*, coalesce(t.lookup_name, 'Unknown') AS territory_name
    FROM order_headers h
    LEFT JOIN customer_accounts a USING (customer_id)
    LEFT JOIN lookups t ON t.kind = 'territory' AND t.lookup_id = a.territory_id"""


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases `expr` and trims trailing spaces."""
    return f"lower(rtrim({expr}, ' '))"


def mean(total: str, count: str) -> str:
    """Return SQL for an exact mean as DECIMAL(19,4); DuckDB would divide decimals as floats."""
    return f"({_scaled_quotient(total, count)} * 0.0001)::DECIMAL(19,4)"


def percent(numerator: str, denominator: str, precision: int = 28) -> str:
    """Return SQL for an exact percentage rounded to two decimal places."""
    return (
        f"({_scaled_quotient(numerator, denominator)} * 0.01)::DECIMAL({precision},2)"
    )


def _scaled_quotient(dividend: str, divisor: str) -> str:
    a, b = (
        f"(({expr})::DECIMAL(33,4) * 10000)::HUGEINT" for expr in (dividend, divisor)
    )
    rounded = f"(20000 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)"
    return f"(sign({a}) * sign({b}) * ({rounded}))::DECIMAL(30,0)"
