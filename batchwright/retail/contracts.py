"""Contracts of the six retail landing tables.

Headers are the landing files' own lower snake-case names; ids are 64-bit.
The transactions ``date`` lands as a timestamp but is type-checked as a day.
"""

from __future__ import annotations

from batchwright.contracts import Rule, TableContract, schema_of

_CUSTOMERS = schema_of(
    "customer_id bigint, name string, email string, telephone string, city string, "
    "country string, gender string, date_of_birth date, job_title string"
)
_PRODUCTS = schema_of(
    "product_id bigint, category string, sub_category string, description_pt string, "
    "description_de string, description_fr string, description_es string, "
    "description_en string, description_zh string, color string, sizes string, "
    "production_cost double"
)
_TRANSACTIONS = schema_of(
    "invoice_id string, line int, customer_id bigint, product_id bigint, size string, "
    "color string, unit_price double, quantity int, date timestamp, discount double, "
    "line_total double, store_id bigint, employee_id bigint, currency string, "
    "currency_symbol string, sku string, transaction_type string, payment_method string, "
    "invoice_total double"
)
_STORES = schema_of(
    "store_id bigint, country string, city string, store_name string, "
    "number_of_employees int, zip_code string, latitude double, longitude double"
)
_EMPLOYEES = schema_of("employee_id bigint, store_id bigint, name string, position string")
_DISCOUNTS = schema_of(
    "start date, `end` date, discont double, description string, category string, "
    "sub_category string"
)

# The account that sales without a known customer belong to.
WALK_IN_CUSTOMER = 1

# Whole-value patterns declared for customer contact data.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PHONE_PATTERN = r"^\+63\s9\d{2}-\d{3}-\d{4}\z"


def _range(column: str, lower: float | None, upper: float | None, check: str = "range") -> Rule:
    return Rule(check, column, "range", lower=lower, upper=upper)


def _allowed(column: str, *values: str) -> Rule:
    return Rule("allowed_values", column, "allowed", values=tuple(values))


def _pattern(column: str, pattern: str) -> Rule:
    return Rule("pattern", column, "pattern", pattern=pattern)


CUSTOMERS = TableContract(
    table="customers",
    schema=_CUSTOMERS,
    required=tuple(c for c in _CUSTOMERS.fieldNames() if c != "job_title"),
    key=("customer_id",),
    declared_rules=(
        _allowed("gender", "Male", "Female", "Other"),
        _pattern("email", EMAIL_PATTERN),
        _pattern("telephone", PHONE_PATTERN),
    ),
)

PRODUCTS = TableContract(
    table="products",
    schema=_PRODUCTS,
    required=("product_id", "category", "sub_category", "description_en", "production_cost"),
    key=("product_id",),
    declared_rules=(_range("production_cost", 0, None, "lower_bound"),),
)

TRANSACTIONS = TableContract(
    table="transactions",
    schema=_TRANSACTIONS,
    required=tuple(
        c for c in _TRANSACTIONS.fieldNames()
        if c not in ("size", "color", "discount", "currency_symbol")
    ),
    key=("invoice_id", "line"),
    rules=(
        _range("invoice_total", 0, 100000),
        _range("quantity", 1, 100),
    ),
    declared_rules=(
        _range("quantity", 1, None, "lower_bound"),
        _range("unit_price", 0, None, "lower_bound"),
        _range("discount", 0, 100, "lower_bound"),
        _range("invoice_total", 0, None, "lower_bound"),
        _allowed("transaction_type", "Sale", "Refund"),
        _allowed("payment_method", "Cash", "Credit Card", "GCash"),
    ),
    check_as_date=("date",),
)

STORES = TableContract(
    table="stores",
    schema=_STORES,
    required=("store_id", "country", "city", "store_name"),
    key=("store_id",),
    declared_rules=(_range("number_of_employees", 1, None, "lower_bound"),),
)

EMPLOYEES = TableContract(
    table="employees",
    schema=_EMPLOYEES,
    required=("employee_id", "store_id", "name", "position"),
    key=("employee_id",),
)

DISCOUNTS = TableContract(
    table="discounts",
    schema=_DISCOUNTS,
    required=("start", "end", "discont"),
    key=("start", "end", "category", "sub_category"),
)

TABLES: tuple[str, ...] = ("customers", "products", "transactions", "stores", "employees", "discounts")

CONTRACTS: dict[str, TableContract] = {
    c.table: c for c in (CUSTOMERS, PRODUCTS, TRANSACTIONS, STORES, EMPLOYEES, DISCOUNTS)
}


def contract_for(table: str) -> TableContract:
    """The contract of a retail table; a table without one is an error."""
    try:
        return CONTRACTS[table]
    except KeyError:
        raise ValueError(f"no contract defined for table {table!r}") from None
