"""Scalar column functions on hand-typed cells."""

import datetime as dt
from decimal import Decimal

from fundrecon.functions import flag_reading, is_false, normalize_text, parse_date, parse_id, parse_money
from fundrecon.functions.unicode import fund_name_key, owner_name_key

CELLS = [
    " 123 ",
    "123.0",
    "　false\t",
    "12.5",
    "#N/A",
    None,
    "9/2/2019",
    "09/02/2019",
    "2019-09-17",
    "2019-9-17",
    "02/30/2020",
    "1,000,000",
    "46784.355",
    " No",
    "",
    "TBD",
]


def _eval(spark, fn):
    df = spark.createDataFrame([(c,) for c in CELLS], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_trim_handles_unicode_spaces(spark):
    got = _eval(spark, normalize_text)
    assert got[0] == "123" and got[2] == "false" and got[13] == "No" and got[5] is None


def test_ids_are_whole_numbers_only(spark):
    got = _eval(spark, parse_id)
    assert got[:6] == [123, 123, None, None, None, None]
    assert got[14] is None and got[15] is None


def test_dates_iso_or_month_day_year(spark):
    got = _eval(spark, parse_date)
    assert got[6] == dt.date(2019, 9, 2) and got[7] == dt.date(2019, 9, 2)
    assert got[8] == dt.date(2019, 9, 17)
    assert got[9] is None and got[10] is None and got[15] is None


def test_money_rounds_to_cents_and_rejects_separators(spark):
    got = _eval(spark, parse_money)
    assert got[0] == Decimal("123.00") and got[3] == Decimal("12.50")
    assert got[11] is None and got[12] == Decimal("46784.36")


def test_flags(spark):
    assert _eval(spark, is_false)[2] is True
    assert _eval(spark, is_false)[5] is False
    readings = _eval(spark, flag_reading)
    assert readings[2] == "false" and readings[5] == "blank" and readings[13] == "false"
    assert readings[14] == "blank" and readings[15] == "other" and readings[0] == "other"


def test_name_keys():
    assert owner_name_key(" Ash  Family\tOffice ") == "ash family office"
    assert owner_name_key("ＡＳＨ") == "ash"
    assert fund_name_key("Fund XII, L.P.") == "fund xii l p"
    assert fund_name_key(None) is None
