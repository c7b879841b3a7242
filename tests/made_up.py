"""Generate small test extracts with many nulls, ties, duplicates and boundary values.

All names, addresses and numbers are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.schemas import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAMES = [
    *[
        None,
        "",
        " ",
        "Ana Lume",
        "ANA LUME",
        "Aná Lume",
        " ana\tlume ",
        "Anna Lume",
        "Ana Lumee",
    ],
    *[
        "Ana Lune",
        "na Lume",
        "Ana Lmue",
        "A",
        "B",
        "AB",
        "PT Orla",
        "pt\xa0orla niaga",
        "PT. Orla",
    ],
    *["Orla llc", "OPTIK", "Ana \U0001f697", "Ana \U0001f699", "x" * 100, "x" * 101],
]
BIRTH_DATES = [
    *[
        None,
        "",
        "1990-2-3",
        "03/02/1990",
        "\t3-2-1990 ",
        "1990/02/03",
        "1990-02/03",
        "31/02/1990",
    ],
    *[
        "1920-12-31",
        "1921-01-01",
        "2026-03-28",
        "2026-03-29",
        "2000-02-29",
        "29/2/2000",
    ],
    *["1990-02-03 10:00", "03/02/90", "١٩٩٠-02-03", "+1990-02-03"],
]
SOLD_VINS = [
    *[
        None,
        "",
        "AB12",
        "ab12",
        "AB12 ",
        "ÁB12",
        "AB13",
        "AB21",
        "AAB12",
        "CD34",
        "EF56",
        "A",
    ],
    *["V" * 21, *(f"GH{number:03d}" for number in range(60))],
]
UNMATCHED_VINS = [
    "AB1",
    "BA12",
    "AB14",
    "AB123",
    " cd34",
    "CD43",
    "XXXX",
    "B",
    " ",
    "GH0010",
    "GH01",
]
MODELS = [
    None,
    "",
    "ORVA",
    "orva",
    "ÓRVA",
    "ORVA ",
    "ORVA X",
    "ORVA2",
    "LUMO",
    "KEMB",
    "M" * 51,
]
PRICES = [
    *[
        None,
        "",
        "TBA",
        "Rp 5.000",
        "1e3",
        "9" * 20,
        "0",
        "-5.000",
        "+99.999.999",
        "100.000.000",
    ],
    *[
        "100,000,000",
        " 250000000\t",
        "250.000.001",
        "400.000.000",
        "400.000.001",
        "1.234,50",
    ],
    *["\xa0100", "1 000", "300.000.000,00", "215 jt", "Rp. 250.000.000,-"],
]
SERVICE_TYPES = [None, "", "ROUTINE", "routine", " ROUTINE ", "RÉPAIR", "REPAIR"]
STREETS = [
    *[
        None,
        "",
        " ",
        "Gang Ola No. 1",
        " Gang Ola No. 1 ",
        "GANG OLA NO. 1",
        "Gáng Ola No. 1",
    ],
    *[
        "\tGang  Ola No. 1\xa0",
        'Jln. Eru No. 2, Blok A/3 "rear"',
        "Ruko Ima; floor 2 \\ kiosk",
    ],
]
CITIES = [
    None,
    "",
    " ",
    "Kezu",
    "KEZU",
    " kezu\t",
    "Kézu",
    "Gala  Hulu",
    "Gala Hulu",
    "c" * 101,
]
PROVINCES = [None, "", "Wihe", "WIHE", "Wihe\xa0", "Dromu", "dromu"]

# Dates 14, 15, 30, 31 and 365 days apart, and on both sides of every cutoff.
DATES = [
    *[None, date(2020, 2, 29), date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 29)],
    *[date(2024, 3, 27), date(2024, 3, 28), date(2025, 3, 27), date(2025, 3, 28)],
    *[date(2025, 6, 1) + timedelta(days) for days in (0, 1, 15, 29, 30, 45, 60, 91)],
    *[date(2025, 12, 31), date(2026, 1, 1), date(2026, 2, 27), date(2026, 2, 28)],
    *[date(2026, 3, 27), date(2026, 3, 28), date(2026, 3, 29), date(2031, 1, 1)],
]
TIMESTAMPS = [
    *[
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 1),
        datetime(2025, 6, 29, 12),
    ],
    *[datetime(2025, 6, 30, 8, 0, 0, 123000), datetime(2025, 12, 25)],
    *[
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        datetime(2026, 1, 1),
        datetime(2026, 1, 8),
    ],
    *[datetime(2026, 1, 8, 0, 0, 0, 1), datetime(2026, 3, 27, 9)],
]


def generate_dirty_tables(seed):
    """Generate rows for every input table, sampling from small value pools to force collisions."""
    choice = random.Random(seed).choice
    customer_ids = [-3, 0, *range(1, 140), 2**40]
    buyer_ids = [None, None, 999, *[1] * 30, *customer_ids[:50], 2**40]

    def sample_rows(count, *value_pools):
        return [tuple(choice(values) for values in value_pools) for _ in range(count)]

    def add_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 8)] + [rows[0]] * 60

    batch_dates = [date(2025, 6, 1) + timedelta(days) for days in (0, 1, 2, 5, 15, 30)]
    tickets = [None, "", *(f"T{number}" for number in range(300))]
    sales = [
        *sample_rows(260, SOLD_VINS, buyer_ids, MODELS, DATES, PRICES, TIMESTAMPS),
        *sample_rows(
            160,
            SOLD_VINS[:8],
            [None, 1, 2],
            MODELS[:4],
            DATES[9:11],
            PRICES[8:11],
            TIMESTAMPS,
        ),
    ]
    visits = [
        *sample_rows(
            700,
            tickets,
            SOLD_VINS + UNMATCHED_VINS,
            buyer_ids,
            MODELS,
            DATES,
            SERVICE_TYPES,
            TIMESTAMPS,
        ),
        *sample_rows(
            500,
            tickets[:40],
            SOLD_VINS[:7],
            buyer_ids,
            MODELS[:4],
            DATES,
            SERVICE_TYPES,
            TIMESTAMPS,
        ),
    ]
    address_pools = (STREETS, CITIES, PROVINCES, TIMESTAMPS)
    return {
        "customers_raw": [
            (key, *sample_rows(1, NAMES, BIRTH_DATES, TIMESTAMPS)[0])
            for key in customer_ids
        ],
        "sales_raw": add_duplicates(sales) + [(None,) * 6] * 2,
        "after_sales_raw": add_duplicates(visits) + [(None,) * 7] * 2,
        "customer_addresses": [
            (3 * index, key, *sample_rows(1, *address_pools, TIMESTAMPS)[0])
            for index, key in enumerate(customer_ids)
            if index % 4
        ],
        "address_updates": [
            (
                choice(batch_dates),
                2 * line,
                *sample_rows(1, buyer_ids, *address_pools, TIMESTAMPS[1:])[0],
            )
            for line in range(300)
        ],
    }


def make_arrow_table(ddl, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in (field.split() for field in ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_extract(output_dir, tables):
    """Write each input table as three Parquet files so that duplicates span partitions."""
    for spec in INPUT_TABLES:
        table_dir = output_dir / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            rows = tables.get(spec.name, [])[part::3]
            pq.write_table(
                make_arrow_table(spec.ddl, rows), table_dir / f"part-{part}.parquet"
            )
    return str(output_dir)
