from pathlib import Path

from loanstar.operators.staging import IBRD, stage_loans
from loanstar.sources.tables import read_landing
from tests.oracle import assert_same, duck

SQL = Path(__file__).resolve().parents[1] / "loanstar" / "plans" / "sql"


def test_stage_ibrd_matches_oracle(spark, sf_mid):
    df = stage_loans(read_landing(spark, sf_mid, "ibrd"), IBRD)
    n = assert_same(df, duck(sf_mid), (SQL / "staged_ibrd_snapshots.sql").read_text())
    assert n > 0


def test_stage_fx_matches_oracle(spark, sf_small):
    from loanstar.operators.staging import stage_fx

    df = stage_fx(read_landing(spark, sf_small, "fx"))
    n = assert_same(df, duck(sf_small), (SQL / "staged_fx_rates.sql").read_text())
    assert n > 100000
