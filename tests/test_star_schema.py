"""The star schema: every payment once, steady keys, and names from the reference tables only."""

import os

from paysift import session
from paysift.plans import star_schema
from paysift.plans.warehouse import silver_of
from paysift.sources import tables


def test_star_holds_silver_and_a_second_load_changes_no_key(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    columns = ["transaction_id", *star_schema.DIMENSIONS.values(), *star_schema.MEASURES]
    silver = session.stored(silver_of(spark, folder, columns).select(columns), "silver")
    banks, merchants = tables.read_dim_bank(spark, folder), tables.read_dim_merchant(spark, folder)
    root = session.work_folder(spark, "star")
    star_schema.load_star(spark, silver.where("pmod(hash(transaction_id), 3) = 0"), banks, merchants, root)
    first = session.stored(star_schema.read_star(spark, root), "first")
    for _ in range(2):
        star_schema.load_star(spark, silver, banks, merchants, root)
        star = star_schema.read_star(spark, root)
        assert star.count() == silver.count() and star.select(columns).exceptAll(silver).isEmpty()
        assert first.exceptAll(star).isEmpty() and 0 < first.count() < star.count()
    for name, column in star_schema.DIMENSIONS.items():
        rows = spark.read.parquet(f"{root}/dim_{name}")
        assert rows.count() == rows.select(column).distinct().count() == rows.select(f"{name}_key").distinct().count()
    names = {r["bank_code"]: r["bank_name"] for r in banks.collect()}
    assert all(r["bank_name"] == names.get(r["sender_bank_code"]) for r in star.select("sender_bank_code", "bank_name").distinct().collect())
    assert spark.read.parquet(f"{root}/dim_bank").where("bank_name is not null").count() == len(names)
