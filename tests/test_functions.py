"""Edge cases of typing, keys, intervals and exclusions on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loanstar.functions.casts import text_to_date, text_to_decimal, text_to_timestamp
from loanstar.functions.keys import surrogate_key
from loanstar.operators.history import loan_history
from loanstar.operators.staging import IBRD, IDA, loan_candidates, stage_fx, stage_loans
from loanstar.functions.calendar import calendar_columns, date_spine


def test_lenient_decimal_and_date_typing(spark):
    rows = [("12.345",), ("-0.005",), ("10000000000",), ("n/a",), ("",), (None,), ("1e3",),
            (" 12",), ("0.40",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(
        text_to_decimal(F.col("t"), 12, 2)).collect()]
    assert got == [Decimal("12.35"), Decimal("-0.01"), None, None, None, None, Decimal("1000.00"),
                   None, Decimal("0.40")]
    dates = [("2026-04-30",), ("2026-04-30T00:00:00.000",), ("",), ("30-Apr-2026",), ("2026-02-30",),
             (None,)]
    got = [r[0] for r in spark.createDataFrame(dates, "t string").select(text_to_date(F.col("t"))).collect()]
    assert got == [dt.date(2026, 4, 30), dt.date(2026, 4, 30), None, None, None, None]
    ts = [("2026-06-01 22:00:05",), ("2026-06-01",), ("2026-13-01 00:00:00",)]
    got = [r[0] for r in spark.createDataFrame(ts, "t string").select(text_to_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 6, 1, 22, 0, 5), None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("IBRD00010", dt.date(2026, 4, 30), None, "KE")],
                               "n string, d date, b string, c string")
    r = df.select(surrogate_key("n", "d").alias("k1"), surrogate_key("b", "c").alias("k2")).first()
    assert r.k1 == "7221e79d17b9400cd5982c7590c3450c"
    assert r.k2 == "4b3dc1184ffb0184f6c2b7f186504d69"  # md5 of '_null_-KE'


def _landing(spark, docs):
    rows = [(f"loan-snapshots/x/{i}.json", dt.datetime(2026, 5, 2, 10, 0, i), d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "file_path string, file_modified timestamp_ntz, jsontext string")


def test_staging_collapses_to_latest_delivery_and_skips_bad_documents(spark):
    # Made-up loan documents: a restatement, a repeat inside one document, a truncated text.
    docs = [
        '{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-02", "loans": ['
        '{"loan_number": "IBRD1", "loan_type": "FSL", "disbursed_amount": 5, "end_of_period": "2026-03-31"},'
        '{"loan_number": "IBRD1", "loan_type": "FSL", "disbursed_amount": 6, "end_of_period": "2026-03-31"}]}',
        '{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-09", "loans": ['
        '{"loan_number": "IBRD1", "loan_type": "FSL", "disbursed_amount": "7.005", "end_of_period": "2026-03-31"}]}',
        '{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-10", "loans": [',
        '{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-11", "loans": []}',
        '{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-12"}',
    ]
    staged = stage_loans(_landing(spark, docs), IBRD).collect()
    assert len(staged) == 1
    assert staged[0].disbursed_amount_usd == Decimal("7.01")
    assert staged[0].uploaded_at == dt.date(2026, 5, 9)
    assert loan_candidates(_landing(spark, docs[:1]), IBRD).count() == 2


def test_ida_credit_type_and_amount_names(spark):
    doc = ('{"snapshot_date": "2026-04-30", "uploaded_at": "2026-05-02", "loans": ['
           '{"credit_number": "IDAB0010", "disbursed_amount_us_": 1, "credits_held_us_": 2,'
           ' "service_charge_rate": 0.75}]}')
    r = stage_loans(_landing(spark, [doc]), IDA).first()
    assert (r.credit_type, r.disbursed_amount_usd, r.credits_held_usd, r.service_charge_rate) == (
        "IDAB", Decimal("1.00"), Decimal("2.00"), Decimal("0.75"))


def test_fx_staging_keys_and_latest_fetch(spark):
    doc = ('{"uploaded_at": "2026-06-01 22:00:05", "data": {"base": "USD", "timestamp": 1780351200,'
           ' "rates": {"KES": 129.5, "EUR": 0.92}}}')
    later = doc.replace("22:00:05", "23:00:05").replace("129.5", "130")
    rows = {r.quote_currency: r for r in stage_fx(_landing(spark, [doc, later])).collect()}
    assert set(rows) == {"KES", "EUR"}
    assert rows["KES"].fx_rate_id == "b3d48c1dcccace11633069c48c9ea882"
    assert rows["KES"].reported_at == dt.datetime(2026, 6, 1, 22, 0, 0)
    assert rows["KES"].fx_rate == Decimal("130.00000000")


def _staged_rows(spark, rows, feed):
    spec = IBRD if feed == "ibrd" else IDA
    cols = spec.output_columns()
    schema = stage_loans(_landing(spark, []), spec).schema
    full = [{c: None for c in cols} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_validity_intervals_exclusions_and_ties(spark):
    d = dt.date
    ibrd = _staged_rows(spark, [
        {"loan_snapshot_id": "a", "loan_number": "L1", "loan_type": "FSL", "end_of_period": d(2026, 1, 31),
         "snapshot_date": d(2026, 2, 28)},
        {"loan_snapshot_id": "b", "loan_number": "L1", "loan_type": "FSL", "end_of_period": d(2026, 2, 28),
         "snapshot_date": d(2026, 3, 31)},
        {"loan_snapshot_id": "c", "loan_number": "L1", "loan_type": "FSL", "end_of_period": d(2026, 4, 30),
         "snapshot_date": d(2026, 5, 31)},
        {"loan_snapshot_id": "t1", "loan_number": "L2", "loan_type": "FSL", "end_of_period": d(2026, 4, 30),
         "snapshot_date": d(2026, 5, 31)},
        {"loan_snapshot_id": "t2", "loan_number": "L2", "loan_type": "FSL", "end_of_period": d(2026, 4, 30),
         "snapshot_date": d(2026, 6, 30)},
        {"loan_snapshot_id": "n1", "loan_number": "L3", "loan_type": "FSL", "end_of_period": d(2026, 4, 30),
         "snapshot_date": d(2026, 5, 31)},
        {"loan_snapshot_id": "n2", "loan_number": "L3", "loan_type": "FSL", "end_of_period": None,
         "snapshot_date": d(2026, 6, 30)},
        {"loan_snapshot_id": "g1", "loan_number": "G1", "loan_type": "GURB"},
        {"loan_snapshot_id": "g2", "loan_number": "G2", "loan_type": "GUBF"},
        {"loan_snapshot_id": "g3", "loan_number": "G3", "loan_type": None},
    ], "ibrd")
    ida = _staged_rows(spark, [
        {"loan_snapshot_id": "i1", "credit_number": "IDA00010", "credit_type": "IDA0"},
        {"loan_snapshot_id": "i2", "credit_number": "IDAB0010", "credit_type": "IDAB"},
        {"loan_snapshot_id": "i3", "credit_number": "IDAE0010", "credit_type": "IDAE",
         "service_charge_rate": Decimal("0.75")},
    ], "ida")
    hist = {r.loan_snapshot_id: r for r in loan_history(ibrd, ida).collect()}
    assert set(hist) == {"a", "b", "c", "t1", "t2", "n1", "n2", "g2", "i1"}
    assert [hist[k].valid_to for k in "abc"] == [d(2026, 2, 27), d(2026, 4, 29), d(9999, 12, 31)]
    assert [hist[k].is_current for k in "abc"] == [False, False, True]
    assert hist["t2"].is_current and not hist["t1"].is_current
    assert hist["t1"].valid_to < hist["t1"].valid_from
    assert hist["n1"].is_current and hist["n2"].is_current
    assert hist["i1"].interest_rate is None and hist["i1"].source_system == "IDA"


def test_calendar_rows(spark):
    days = date_spine(spark, dt.date(2016, 1, 1), dt.date(2037, 1, 1), "d")
    assert days.count() == 7671
    probe = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),), (dt.date(2020, 2, 29),),
                                   (dt.date(2024, 12, 30),), (dt.date(2036, 12, 31),)], "d date")
    rows = probe.select("d", *calendar_columns("d")).collect()
    got = [(r.week_of_year, r.day_of_week, r.week_start_date, r.week_end_date, r.month_end_date,
            r.quarter_end_date) for r in rows]
    d = dt.date
    assert got == [
        (53, 5, d(2015, 12, 28), d(2016, 1, 3), d(2016, 1, 31), d(2016, 3, 31)),
        (53, 0, d(2015, 12, 28), d(2016, 1, 3), d(2016, 1, 31), d(2016, 3, 31)),
        (9, 6, d(2020, 2, 24), d(2020, 3, 1), d(2020, 2, 29), d(2020, 3, 31)),
        (1, 1, d(2024, 12, 30), d(2025, 1, 5), d(2024, 12, 31), d(2024, 12, 31)),
        (1, 3, d(2036, 12, 29), d(2037, 1, 4), d(2036, 12, 31), d(2036, 12, 31)),
    ]
    assert [r.month_name for r in rows][:1] == ["January"] and rows[0].day_name == "Friday"
