"""Small hand-built billing tables for golden tests; every row they build is made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from tallybook.schemas import TABLE_SCHEMAS
from tallybook.sources.tables import Tables

D = Decimal


def form(account_id, form_id, months, usage, **measures):
    row = {f.name: None for f in TABLE_SCHEMAS["sheets_order_forms"].fields}
    row.update(account_id=account_id, order_form_id=form_id, lookup_months=months, hours_usage=usage, type="Standard")
    row.update({k: D(str(v)) for k, v in measures.items()})
    return row


def task(task_id, account_id, type_id, approved, hours, **extra):
    ts = datetime.datetime.fromisoformat(approved)
    row = {f.name: None for f in TABLE_SCHEMAS["project_tasks"].fields}
    row.update(id=task_id, account_id=account_id, task_type_id=type_id, created_at=ts - datetime.timedelta(days=5),
               done_at=ts - datetime.timedelta(days=1), approved_at=ts, is_done=1, is_approved=1, is_billable=1,
               hours=D(str(hours)), updated_at=ts)
    row.update(extra)
    return row


def tables(spark, **rows) -> Tables:
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        data = rows.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in data], schema)
    return Tables(spark, "unused", frames)
