"""Reports and Silver steps against their DuckDB reference SQL, over the sf0.01 tables."""

import os

import pytest

from paysift.plans import warehouse, warehouse_sql
from tests.helpers import duck, rows_of_duck, rows_of_spark

REPORTS = sorted(n[:-4].lower() for n in vars(warehouse_sql) if n.endswith("_SQL") and hasattr(warehouse, n[:-4].lower())
                 and not n.startswith("GOLD_"))


def reference(name: str, module=warehouse_sql) -> str:
    return getattr(module, f"{name.upper()}_SQL")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, folder, name):
    df = getattr(warehouse, name)(spark, folder)
    con = duck(folder)
    got = rows_of_spark(df)
    want = rows_of_duck(con, reference(name), df.columns)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    df = getattr(warehouse, name)(spark, folder)
    assert rows_of_spark(df) == rows_of_duck(duck(folder), reference(name), df.columns), name


@pytest.mark.parametrize("metric", ["daily_gmv", "bank_performance", "fraud_summary", "upi_market_share",
                                    "amount_distribution"])
def test_gold_table_matches_reference_sql(spark, folder, metric):
    df = getattr(warehouse, f"gold_{metric}")(spark, folder)
    assert df.columns[-1] == "created_at"
    cols = [c for c in df.columns if c != "created_at"]
    got = rows_of_spark(df.select(*cols))
    want = rows_of_duck(duck(folder), reference(f"gold_{metric}"), cols)
    assert got == want


def test_layer_sums_add_up(spark, folder):
    silver = warehouse.silver_of(spark, folder)
    n = silver.count()
    for metric in ["daily_gmv", "bank_performance", "upi_market_share"]:
        df = getattr(warehouse, f"gold_{metric}")(spark, folder)
        assert df.agg({"total_transactions": "sum"}).first()[0] == n
    amounts = warehouse.gold_amount_distribution(spark, folder)
    assert amounts.agg({"transaction_count": "sum"}).first()[0] == n
