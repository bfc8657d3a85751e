"""Small exact cases built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storeflow.operators import plates, records, sales, text
from storeflow.sources.tables import DEVICE_ORDERS, SYNTHETIC_DEVICES

SAMPLE_COLS = SYNTHETIC_DEVICES.fieldNames()


def sample_row(gender, age, unit, total, day, addons):
    values = dict.fromkeys(SAMPLE_COLS)
    values.update(customer_id="1", sku="S", gender=gender, age=age, unit_price=unit, total_price=total,
                  purchase_date=day, addons=addons)
    return tuple(values[c] for c in SAMPLE_COLS)


def orders(spark, rows):
    full = []
    for r in rows:
        values = dict.fromkeys(DEVICE_ORDERS.fieldNames())
        values.update(r)
        full.append(tuple(values[c] for c in DEVICE_ORDERS.fieldNames()))
    return spark.createDataFrame(full, DEVICE_ORDERS)


def test_preferred_payment_ties_and_nulls(spark):
    df = orders(spark, [
        {"customer_id": 1, "payment_method": "Cash"}, {"customer_id": 1, "payment_method": "Card"},
        {"customer_id": 1, "payment_method": "Cash"},
        {"customer_id": 2, "payment_method": "Cash"}, {"customer_id": 2, "payment_method": "Card"},
        {"customer_id": 3, "payment_method": None}, {"customer_id": 3, "payment_method": None},
        {"customer_id": 4, "payment_method": "CARD"}, {"customer_id": 4, "payment_method": "Card"},
    ])
    got = {r.customer_id: r.preferred_payment for r in sales.preferred_payment(df).collect()}
    assert got == {1: "Cash", 2: "Card", 3: None, 4: "CARD"}


def test_sums_of_only_nulls_are_zero_and_null_keys_form_no_group(spark):
    df = orders(spark, [
        {"customer_id": 1, "total_price": None, "shipping_type": None},
        {"customer_id": 1, "total_price": None, "shipping_type": "Express"},
    ])
    assert sales.customer_total_spend(df).collect()[0].total_spend == Decimal("0.00")
    assert [r.shipping_type for r in sales.revenue_by_shipping(df).collect()] == ["Express"]


def test_period_labels(spark):
    df = orders(spark, [{"customer_id": 1, "purchase_date": dt.date(2023, 12, 31)},
                        {"customer_id": 1, "purchase_date": dt.date(2024, 1, 1)}])
    got = {(r.purchase_date, r.purchase_month, r.purchase_quarter) for r in sales.derive_columns(df).collect()}
    assert got == {(dt.date(2023, 12, 31), "2023-12", "2023Q4"), (dt.date(2024, 1, 1), "2024-01", "2024Q1")}


def test_split_keeps_empty_entries(spark):
    df = orders(spark, [{"addons": "a,,b,"}, {"addons": ""}, {"addons": None}, {"addons": "Cable, Case"}])
    got = {r.addons: (r.entries, r.rows) for r in sales.token_count(df).collect()}
    assert got == {"a,,b,": (4, 1), "": (1, 1), None: (None, 1), "Cable, Case": (2, 1)}
    arrays = {r.addons: r.addon_names for r in sales.split_to_array(df).collect()}
    assert arrays["Cable, Case"] == ["Cable", " Case"]


def test_text_counts(spark):
    # made-up file bodies for the test
    df = spark.createDataFrame([(1, "é ab\tc\n1"), (2, ""), (3, "x\x0by\r\nz"), (4, "Привет мир\n\n"),
                                (5, "Ab" * 100_000 + "é1z"), (6, None)], "file_id bigint, body string")
    got = {r.file_id: (r.letters, r.words, r.lines) for r in text.text_stats(df).collect()}
    assert got == {1: (3, 4, 1), 2: (0, 0, 0), 3: (3, 3, 1), 4: (0, 2, 2), 5: (200_001, 1, 0), 6: (None, None, None)}
    report = text.text_stats(df).where("file_id = 1").first().report
    assert report == "Input file contains:\n3 letters\n4 words\n1 lines\n"


def test_letters_are_taken_out_in_whole_runs(spark, capsys):
    text.text_letter_count(spark.createDataFrame([(1, "abc")], "file_id bigint, body string")).explain()
    assert "[A-Za-z]+" in capsys.readouterr().out


def test_lines_split_only_at_line_feeds(spark):
    df = spark.createDataFrame([("a", "x\r\ny\n"), ("b", ""), ("c", "\n"), ("d", "p\n\nq")], "path string, body string")
    got = sorted((r.path, r.line_no, r.line) for r in text.explode_lines(df, "body", ["path"]).collect())
    assert got == [("a", 1, "x\r"), ("a", 2, "y"), ("c", 1, ""), ("d", 1, "p"), ("d", 2, ""), ("d", 3, "q")]


def record_file(file_id, lines, final_newline=True):
    return (file_id, f"f{file_id}", "\n".join(lines) + ("\n" if final_newline else ""))


def test_record_sorting_modes(spark):
    # made-up person records for the test
    recs = ["Ann Young 02 10 1990", "Bob Adams 5 9 1990", "Cy adams 31 2 1989"]
    files = spark.createDataFrame(
        [record_file(1, ["3", *recs, "date"]), record_file(2, ["3", *recs, "name"], False),
         record_file(3, ["3", *recs, "age"]), record_file(4, ["1", "name"])],
        "file_id bigint, path string, body string",
    )
    by_date = [r.line for r in records.sort_records_by_date(files).where("file_id = 1").orderBy("position").collect()]
    assert by_date == ["Cy adams 31.2.1989", "Bob Adams 5.9.1990", "Ann Young 2.10.1990"]
    by_name = [r.line for r in records.sort_records_by_name(files).where("file_id = 1").orderBy("position").collect()]
    assert by_name == ["Bob Adams 5.9.1990", "Ann Young 2.10.1990", "Cy adams 31.2.1989"]
    accepted, rejected = records.sort_by_mode(files)
    assert {r.file_id for r in accepted.collect()} == {1, 2}
    assert [(r.file_id, r.sort_mode) for r in rejected.collect()] == [(3, "age")]


def test_record_fields_default_to_zero(spark):
    files = spark.createDataFrame([record_file(1, ["2", "Ann  Lee 08 1x2 19x0", "Solo", "date"])],
                                  "file_id bigint, path string, body string")
    got = [(r.first_name, r.last_name, r.day, r.month, r.year)
           for r in records.parse_records(files).orderBy("line_no").collect()]
    assert got == [("Ann", "Lee", 8, 1, 19), ("Solo", "", 0, 0, 0)]


@pytest.mark.parametrize(
    "plate,valid,strict,number,region",
    [
        ("a222BС96", True, True, "A222BС", "96"),  # Cyrillic С
        ("АБ22ВВ193", False, False, None, None),
        ("Z123BC77", False, False, None, None),
        ("A123BC", False, False, None, None),
        ("A123BC1777x", True, False, "A123BC", "1777X"),
        ("A123BC77\n", True, False, "A123BC", "77\n"),
        ("A١٢٣BC77", True, True, "A١٢٣BC", "77"),  # Arabic-Indic digits are decimal digits
        ("A123 BC77", False, False, None, None),
        (None, False, False, None, None),
    ],
)
def test_plates(spark, plate, valid, strict, number, region):
    df = spark.createDataFrame([(plate,)], "plate_text string")
    row = plates.validate_plates(df).first()
    parts = plates.extract_plate_parts(df).first()
    assert (row.valid, row.strict_valid, parts.plate_number, parts.region) == (valid, strict, number, region)


def ledger_tables(spark, accounts, ops):
    acc = spark.createDataFrame(
        accounts, "account_id bigint, holder_name string, opening_balance decimal(18,2), opened_at timestamp"
    )
    op = spark.createDataFrame(
        ops, "op_id bigint, account_id bigint, seq bigint, ts timestamp, kind string, amount decimal(18,2)"
    )
    return acc, op
