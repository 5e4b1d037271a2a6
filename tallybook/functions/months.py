"""Column expressions over an order form's month list: comma-separated spreadsheet day serials."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of spreadsheet date serials (serial 45292 is 2024-01-01).
SERIAL_EPOCH = datetime.date(1899, 12, 30)

BLANK = r"(?U)^\s*$"


def serial_to_date(serial: Column) -> Column:
    """Calendar date of a day serial (NULL stays NULL).

    A serial that is not an integer fails the job, naming it, whatever the session's ANSI
    setting: silently dropping a contracted month would under-bill it."""
    days = (F.when(serial.isNull(), F.lit(None).cast("int"))
            .when(serial.rlike(r"^ *[+-]?[0-9]+ *$"), F.trim(serial).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("month serial is not an integer: '"), serial, F.lit("'"))).cast("int")))
    return F.date_add(F.lit(SERIAL_EPOCH), days)


def list_fields(months: Column) -> Column:
    """All ','-separated fields of the list, blank ones included; NULL for a NULL list."""
    return F.split(months, ",")


def list_token(months: Column, n: Column) -> Column:
    """The n-th field (1-based), spaces trimmed; '' past the end."""
    return F.trim(F.split_part(months, F.lit(","), n))


def list_count(months: Column) -> Column:
    """Months a list covers: 0 when NULL or blank, else the commas left after stripping outer commas, plus 1.

    Interior blank fields count, so '45292,,45352' is 3 months.
    """
    return (
        F.when(months.isNull() | months.rlike(BLANK), F.lit(0))
        .otherwise(F.regexp_count(F.btrim(months, F.lit(",")), F.lit(",")) + F.lit(1))
        .cast("int")
    )
