"""Schemas, keys and string length limits for the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. Keys are unique and non-null; lengths are in code points.

    `required` lists additional non-null columns. `codes` lists job-generated string columns,
    which are always short and need no length validation.
    """

    name: str
    ddl: str
    keys: tuple[tuple[str, ...], ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()


ADDRESS_PARTS = ("address", "city", "province")

CUSTOMERS_RAW = TableSpec(
    "customers_raw",
    "id bigint, name string, dob string, created_at timestamp_ntz",
    keys=(("id",),),
    max_lengths={"name": 100, "dob": 20},
)

SALES_RAW = TableSpec(
    "sales_raw",
    "vin string, customer_id bigint, model string, invoice_date date, price string, "
    "created_at timestamp_ntz",
    max_lengths={"vin": 20, "model": 50, "price": 20},
)

AFTER_SALES_RAW = TableSpec(
    "after_sales_raw",
    "service_ticket string, vin string, customer_id bigint, model string, service_date date, "
    "service_type string, created_at timestamp_ntz",
    max_lengths={"service_ticket": 20, "vin": 20, "model": 50, "service_type": 10},
)

CUSTOMER_ADDRESSES = TableSpec(
    "customer_addresses",
    "id bigint, customer_id bigint, address string, city string, province string, "
    "created_at timestamp_ntz, ingested_at timestamp_ntz",
    keys=(("id",), ("customer_id",)),
    max_lengths={"city": 100, "province": 100},
)

# Staged rows must satisfy the constraints of the target address table.
ADDRESS_UPDATES = TableSpec(
    "address_updates",
    "drop_date date, line_no bigint, customer_id bigint, address string, city string, "
    "province string, created_at timestamp_ntz, landed_at timestamp_ntz",
    keys=(("customer_id",),),
    max_lengths=CUSTOMER_ADDRESSES.max_lengths,
)

SALES_MART = TableSpec(
    "dm_sales_summary",
    "periode string, class string, model string, total bigint, updated_at timestamp_ntz",
    keys=(("periode", "class", "model"),),
    max_lengths={"model": 50},
    required=("total", "updated_at"),
    codes=("periode", "class"),
)

SERVICE_MART = TableSpec(
    "dm_aftersales_summary",
    "periode string, vin string, customer_name string, address string, count_service int, "
    "priority string, updated_at timestamp_ntz",
    keys=(("periode", "vin"),),
    max_lengths={"vin": 20, "customer_name": 100},
    required=("count_service", "priority", "updated_at"),
    codes=("periode", "priority"),
)

SOURCE_TABLES = (CUSTOMERS_RAW, SALES_RAW, AFTER_SALES_RAW, CUSTOMER_ADDRESSES)
INPUT_TABLES = (*SOURCE_TABLES, ADDRESS_UPDATES)

# Clean tables have no declared schema: they inherit the raw tables' columns.
CUSTOMERS_CLEAN = "customers_clean"
SALES_CLEAN = "sales_clean"
AFTER_SALES_CLEAN = "after_sales_clean"

# Mart rows before key validation, so they may contain null or duplicate keys.
SALES_SUMMARY = "sales_summary"
SERVICE_SUMMARY = "aftersales_summary"

# Additive partial ticket counts per year, VIN and customer. Updates read these instead of visits.
SERVICE_VISIT_COUNTS = "service_tallies"
