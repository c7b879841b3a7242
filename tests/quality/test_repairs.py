"""Test repair suggestions on synthetic values with deliberate data entry errors."""

from datetime import date, datetime

from forecourt.quality import repairs
from forecourt.schemas import AFTER_SALES_RAW, CUSTOMER_ADDRESSES, SALES_RAW
from tests.support import assert_rows_equal, make_table_df


def test_malformed_prices_are_repaired_and_validated_against_median(spark):
    expected = [
        ("Rp 231.500.000", 231_500_000, True),
        ("231.500.000,00", 231_500_000, True),
        ("231.500.000,-", 231_500_000, True),
        ("187 500 000", 187_500_000, True),
        ("215 jt", 215_000_000, True),
        ("231,500,000.00", 231_500_000, True),
        ("231500000.50", 231_500_000, True),
        ("231,5 jt", 231_500_000, True),
        ("Rp231.55 Juta", 231_550_000, True),
        ("Rp 231.500", 231_500, False),
    ]
    valid_prices = ["229.000.000", "230.000.000", "231,000,000", "232000000"]
    unrepairable_prices = ["231.500.00", "TBA", "jt", "9" * 20, "", None]
    prices = [price for price, *_ in expected] + valid_prices + unrepairable_prices
    sales = [
        {"model": "Orva", "invoice_date": date(2025, 1, 1), "price": text}
        for text in prices
    ]
    repaired_df = repairs.suggest_price_repairs(make_table_df(spark, SALES_RAW, *sales))
    assert_rows_equal(
        repaired_df.select("price", "repaired_price", "plausible"), expected
    )


def test_corrects_only_dates_offset_by_whole_years(spark):
    corrections = {
        date(2025, 1, 2): date(2026, 1, 2),
        date(2035, 12, 30): date(2025, 12, 30),
    }
    unchanged_dates = [date(2026, 1, 1), date(2025, 3, 1), date(2025, 1, 3), None]
    visits = [
        {"service_date": day, "created_at": datetime(2026, 1, 2)}
        for day in [*corrections, *unchanged_dates]
    ]
    corrected_df = repairs.find_misdated_visits(
        make_table_df(spark, AFTER_SALES_RAW, *visits)
    )
    assert_rows_equal(
        corrected_df.select("service_date", "corrected_date"), corrections.items()
    )


def test_city_misspelling_requires_much_more_frequent_match(spark):
    cities = ["Kezu"] * 30 + ["Kezo"] * 10 + ["KZEU", "Kez", "Gala", None]
    addresses_df = make_table_df(
        spark, CUSTOMER_ADDRESSES, *[{"city": city} for city in cities]
    )
    expected = [("kzeu", 1, "kezu", 30), ("kez", 1, "kezu", 30)]
    assert_rows_equal(repairs.find_misspelt_cities(addresses_df), expected)


def test_similar_city_in_another_province_is_not_flagged(spark):
    locations = [("Kezu", "North")] * 40 + [("Kezo", "South")] * 2 + [("Kezo", "North")]
    locations += [("Kezi", " NORTH"), ("Keza", None)]
    rows = [{"city": city, "province": province} for city, province in locations]
    misspellings_df = repairs.find_misspelt_cities(
        make_table_df(spark, CUSTOMER_ADDRESSES, *rows)
    )
    assert_rows_equal(
        misspellings_df, [("kezi", 1, "kezu", 40), ("keza", 1, "kezu", 40)]
    )
