"""Column expressions over task attributes: roles, status labels, done times and truncations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def creator_role(job_title: Column, user_type_id: Column) -> Column:
    """Role of a task's creator; the first rule that matches wins, case-sensitively.

    An unknown creator (all inputs NULL) is 'Other'.
    """
    return (
        F.when(job_title.contains("Testing Manager"), "TM")
        .when(job_title.contains("Testing Coordinator"), "TC")
        .when(job_title.contains("Engagement Manager"), "EM")
        .when(user_type_id == 3, "TL")
        .when(user_type_id == 1, "Client")
        .otherwise("Other")
    )


def task_status_label(is_done: Column, is_approved: Column) -> Column:
    """Completion status; NULL for approved tasks and whenever a deciding flag is NULL."""
    return (
        F.when(is_done == 0, "allocated, not completed")
        .when((is_done == 1) & (is_approved == 0), "completed, not approved")
    )


def effective_done_time(foreign_key_type: Column, starts_at: Column, done_at: Column) -> Column:
    """Time reports count as done when they start; every other task when it is done."""
    return F.when(foreign_key_type == "time_reporting", starts_at).otherwise(done_at).cast("timestamp_ntz")


def truncate_to_day(ts: Column) -> Column:
    """Midnight of the same day, as a timestamp without zone."""
    return ts.cast("date").cast("timestamp_ntz")


def truncate_to_month(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, read off its own fields.

    Unlike casts through a zoned timestamp, this never consults the session's time zone, so
    differences are plain wall-clock differences even across daylight-saving changes."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * 86_400_000_000
            + F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
            + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint"))
