import datetime as dt

from pyspark.sql import functions as F

from loanstar.functions.calendar import date_spine
from loanstar.operators.keys import check_keys
from loanstar.operators.marts import dim_date, fiscal_calendar
from loanstar.sources.seeds import COUNTRY_SEED_SCHEMA, read_seed_csv, write_seed_csv
from loanstar.sources.tables import read_landing_files


def test_seed_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up seed rows: a trailing space, 'NA' as a code, a quoted comma, an empty currency.
    rows = [("Namibia", "NAM", "NA", "Sub-Saharan Africa ", "Upper middle income", "IBRD", "NAD"),
            ("Bonaire, Sint Eustatius", "BES", "BQ", " Latin America", "High income", "Not classified", None)]
    seed = spark.createDataFrame(rows, COUNTRY_SEED_SCHEMA)
    write_seed_csv(seed, str(tmp_path / "seed"))
    back = read_seed_csv(spark, str(tmp_path / "seed"), COUNTRY_SEED_SCHEMA)
    assert sorted(back.collect()) == sorted(seed.collect())


def test_landing_files_read_whole_documents(spark, tmp_path):
    folder = tmp_path / "loan-snapshots" / "ibrd" / "2026-04-30"
    folder.mkdir(parents=True)
    # Made-up landing files for the test.
    (folder / "ibrd_a_04-30-2026.json").write_text('{"snapshot_date": "2026-04-30",\n "loans": []}')
    (folder / "ibrd_b_04-30-2026.json").write_text('{"snapshot_date": ')
    rows = read_landing_files(spark, str(tmp_path), "ibrd").collect()
    assert len(rows) == 2
    assert {r.jsontext for r in rows} == {'{"snapshot_date": "2026-04-30",\n "loans": []}', '{"snapshot_date": '}


def test_check_keys_finds_nulls_duplicates_and_orphans(spark):
    fact = spark.createDataFrame([("a", "X"), ("a", "Y"), (None, "X"), ("b", "Z")], "id string, code string")
    dim = spark.createDataFrame([("X",), ("Y",)], "code string")
    got = {(r.issue, r.key, r.detail, r.rows)
           for r in check_keys(fact, ["id"], {"country": (dim, "code")}).collect()}
    assert got == {("null_key", "\u0000", None, 1), ("duplicate_key", "a", None, 2),
                   ("missing_country", None, "Z", 1)}


def test_fiscal_calendar(spark):
    cal = fiscal_calendar(dim_date(spark, dt.date(2024, 6, 29), dt.date(2024, 7, 3)), start_month=7)
    got = [(r.calendar_date, r.date_key, r.fiscal_year) for r in cal.orderBy("calendar_date").collect()]
    assert got[1] == (dt.date(2024, 6, 30), 20240630, 2024)
    assert got[2] == (dt.date(2024, 7, 1), 20240701, 2025)
    assert date_spine(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 1)).count() == 0
    jan = fiscal_calendar(dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 2)), start_month=1)
    assert jan.select(F.col("fiscal_year")).first()[0] == 2024
