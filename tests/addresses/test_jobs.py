"""Tests for address job idempotency and address parsing. All addresses are synthetic."""

from datetime import date

import pytest

from forecourt.addresses import merging, parts, queries
from forecourt.defaults import RUN_TIME
from forecourt.schemas import ADDRESS_UPDATES, CUSTOMER_ADDRESSES
from forecourt.session import create_small_df
from tests.support import assert_rows_equal, get_physical_plan, make_table_df


@pytest.mark.parametrize(
    "job", [queries.merge_address_updates, queries.append_new_addresses]
)
def test_address_job_is_idempotent(spark, warehouse, messy_dir, job):
    first_run = (
        job(spark, messy_dir, warehouse_dir=warehouse.root).drop("action").collect()
    )
    job(spark, messy_dir, warehouse_dir=warehouse.root)
    assert_rows_equal(warehouse.read(CUSTOMER_ADDRESSES.name), first_run)


def test_small_batch_rewrites_only_affected_file(spark, warehouse):
    table = merging.get_or_create_address_table(warehouse)
    table.append(spark.range(0, 40, 1, 4).selectExpr("id", "id + 100 AS customer_id"))
    files_before = set(table.read().inputFiles())
    rows = [
        {"customer_id": key, "drop_date": date(2026, 1, 1), "line_no": key}
        for key in (105, 7)
    ]
    merged = merging.merge_updates(
        table, make_table_df(spark, ADDRESS_UPDATES, *rows), RUN_TIME
    )
    changed = merged.filter("action <> 'KEPT'").select("id", "customer_id", "action")
    assert_rows_equal(changed, [(5, 105, "UPDATED"), (40, 7, "INSERTED")])
    assert (merged.count(), len(files_before & set(table.read().inputFiles()))) == (
        41,
        3,
    )
    assert "Join" not in get_physical_plan(merged)


def test_splits_addresses_without_losing_text(spark):
    directions = ", ".join(["left at Pulo"] * 400)
    # Fields: street type, street name, house number, block, neighbourhood, unit and remarks.
    expected = {
        "Gang Ola No. 12, Blok H/15": "Gang|Ola|12|H/15|||",
        '\tJLN.ERU  RAYA NO 07b BLOK a-3 "rear"': "Jalan|Eru Raya|7B|A/3|||rear",
        "Komplék Noma No.4; floor 2": "Komplek|Noma|4||||floor 2",
        "Jl Sena 2, RT 01/RW 002": "Jalan|Sena|2||1/2||",
        "Jalan Sena V, RT 1/RW 2": "Jalan|Sena V|||1/2||",
        "Jl. Sena Raya 1 No 3": "Jalan|Sena Raya 1|3||||",
        "Jl Sena Indah": "Jalan|Sena Indah|||||",
        "Orla Tower, Jalan Sena Raya 12": "Jalan|Sena Raya|12||||Orla Tower",
        "Perum Ima, Jl. Sena 4, Unit No. 30f, rear": "Jalan|Sena|4|||30F|Perum Ima, rear",
        "Ruko Ima No. 9, behind Jalan Sena": "Ruko|Ima|9||||behind Jalan Sena",
        "Ruko Ima No. 9 \\ kiosk no 5": "Ruko|Ima|9||||kiosk no 5",
        f"Lorong Ema No. 1, {directions}": f"Lorong|Ema|1||||{directions}",
        "Orla Tower, by the bridge": "|Orla Tower|||||by the bridge",
        "No. 3": "||3||||",
        " ": "||||||",
        None: "||||||",
    }
    df = create_small_df(spark, [[address] for address in expected], "address string")
    expected_rows = [
        [text, *(part or None for part in fields.split("|"))]
        for text, fields in expected.items()
    ]
    assert_rows_equal(parts.split_addresses(df), expected_rows)


def test_nearly_all_sample_addresses_have_street_number_and_block(spark, sample_dir):
    parsed = queries.parse_address_parts(spark, sample_dir).filter(
        "address rlike '[A-Za-z]'"
    )
    complete = parsed.dropna(
        subset=["street_type", "street_name", "house_number", "block"]
    )
    assert complete.count() > 0.99 * parsed.count()


def test_groups_households_by_normalized_address(spark):
    addresses = {
        1: ("Jalan Eru No. 2, Blok A/3", "Kezu"),
        2: ("JL. ÉRU NO 02 BLOK A/3; floor 2", " kezu"),
        3: ("Jalan Eru No. 2, Blok A/4", "Kezu"),
        4: ("Jalan Eru No. 2, Blok A/3", "Gala"),
        5: ("Jalan Eru", "Kezu"),
        6: ("Jalan Eru", "Kezu"),
        7: (None, None),
        8: (None, None),
        9: ("Jalan Eru No 5, Unit 12A", "Kezu"),
        10: ("Jalan Eru No 5, Unit 30F", "Kezu"),
        11: ("Jl. Sena 12", "Kezu"),
        12: ("Orla Tower, Jalan Sena No. 12", "Kezu"),
    }
    rows = [
        {"customer_id": key, "address": a, "city": city}
        for key, (a, city) in addresses.items()
    ]
    households = parts.assign_households(
        make_table_df(spark, CUSTOMER_ADDRESSES, *rows)
    )
    singletons = [(key, key, 1) for key in range(3, 11)]
    assert_rows_equal(
        households, [(1, 1, 2), (2, 1, 2), *singletons, (11, 11, 2), (12, 11, 2)]
    )
