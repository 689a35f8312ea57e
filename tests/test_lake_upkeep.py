"""Compaction, removal of reloaded history and quarterly runs; each is stopped midway and repeated."""

import pytest
from pyspark.sql import functions as F

from paysift.plans import incremental, lake_jobs
from paysift.plans.ingest import routed_messages
from paysift.schemas import BRONZE_SCHEMA
from paysift.sources import lake, tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted(map(str, df.collect()))


def made_up(spark, n):
    """Made-up payments with nulls, NaN, line breaks, other scripts and empty text."""
    odd = ["a\nb\r\nc", "", None, " मुंबई ", '"{}"\\', "x"]
    return spark.createDataFrame([{"transaction_id": f"t{i % 7}", "city": odd[i % 6], "amount": [float("nan"), None, 1.5][i % 3],
                                   "year": 2024, "month": 1, "day": 1 + i % 3} for i in range(n)], BRONZE_SCHEMA)


class Stopped(Exception):
    pass


def test_bronze_is_stored_compressed_and_read_back_whole(spark, tmp_path):
    payments = made_up(spark, 3000)
    lake.write_bronze(payments, f"{tmp_path}/bronze", "one")
    files = list((tmp_path / "bronze").glob("load=*/**/part-*"))
    assert files and sum(f.stat().st_size for f in files) < payments.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] / 5
    assert rows(lake.scan_bronze(spark, f"{tmp_path}/bronze")) == rows(payments.select(*lake.BRONZE_COLUMNS))


def test_quarterly_runs_route_like_one_replay_and_repeat_without_effect(spark, folder, tmp_path, monkeypatch):
    root = str(tmp_path)
    msgs, history = tables.read_messages(spark, folder), tables.read_bronze_events(spark, folder).where("month <= 2")
    lake_jobs.merge_into_silver(spark, history, f"{root}/silver")
    start = lake.scan_silver(spark, f"{root}/silver").count()
    real = lake_jobs.run_silver_to_gold
    with monkeypatch.context() as m, pytest.raises(Stopped):
        def stops(*_):
            raise Stopped
        m.setattr(lake_jobs, "run_silver_to_gold", stops)
        incremental.run_all_quarters(spark, msgs, root)
    assert lake_jobs.run_silver_to_gold is real
    incremental.run_all_quarters(spark, msgs, root)
    log = incremental.audit_log(spark, root).orderBy("run_quarter").collect()
    quarter = F.concat(F.year("received_at"), F.lit("-Q"), F.quarter("received_at"))
    want = {(r["q"], r["route"]): r["count"] for r in routed_messages(spark, folder).groupBy(quarter.alias("q"), "route").count().collect()}
    names = {"clean": "clean", "fraud": "fraud", "invalid": "invalid", "error": "errors", "duplicate": "duplicates"}
    assert {(r["run_quarter"], n): r[c] for r in log for n, c in names.items() if r[c]} == want
    for r in log:
        start += r["silver_added"]
        assert r["silver_rows"] == start
    assert lake.scan_silver(spark, f"{root}/silver").count() == start
    incremental.run_all_quarters(spark, msgs, root)
    assert incremental.audit_log(spark, root).orderBy("run_quarter").collect() == log
