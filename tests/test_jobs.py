"""Jobs that write tables: what they leave behind, and values at the edge of their types."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from storeflow.plans import ledger as ledger_plans


def test_ledger_job_writes_all_three_tables(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    balances = ledger_plans.ledger_batch_job(spark, folder, scratch)
    assert balances.exceptAll(ledger_plans.ledger_balances(spark, folder)).count() == 0
    for name, query in (("statement", ledger_plans.ledger_history), ("refusals", ledger_plans.ledger_rejections)):
        written, wanted = spark.read.parquet(f"{scratch}/{name}"), query(spark, folder)
        assert written.count() == wanted.count() > 0
        assert written.exceptAll(wanted).count() == 0
