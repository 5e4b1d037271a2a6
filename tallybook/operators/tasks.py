"""Task filters and the joins that attach dimensions, people, runs and devices to tasks.

Every join here keeps the task row when nothing matches. Keys that are frequently NULL
(project, run, users, the polymorphic key) go through ``left_join_nullable`` so NULLs do not
pile into one partition; small lookup tables are broadcast by the planner when their size is
under ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joined beyond it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import creator_role
from tallybook.operators.devices import device_listagg
from tallybook.operators.joins import left_join_nullable

RESPONSE_TYPE = "task_list_response"


# -- filters ---------------------------------------------------------------------------------

def account_filter(account_ids: Iterable[int]) -> Column:
    """Row condition: the task belongs to one of the billed accounts."""
    return F.col("account_id").isin([int(a) for a in account_ids])


def after_cutoff(cutoff: str) -> Column:
    """Approved at or after the cutoff, or marked not approved (whatever its approval time)."""
    return (F.col("approved_at") >= F.lit(cutoff).cast("timestamp_ntz")) | (F.col("is_approved") == 0)


def filter_accounts(tasks: DataFrame, account_ids: Iterable[int] | None) -> DataFrame:
    """Tasks of the billed accounts; ``None`` keeps every account."""
    if account_ids is None:
        return tasks
    return tasks.where(account_filter(account_ids))


def keep_existing_accounts(tasks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Tasks whose account has a row in ``accounts`` (account ids are unique there)."""
    return tasks.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_semi")


def keep_unmanaged_projects(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Tasks with no project, or whose project exists and has ``managed_by_user = 0``."""
    unmanaged = projects.where(F.col("managed_by_user") == 0).select(
        F.col("id").alias("_project_id"), F.lit(True).alias("_unmanaged"))
    joined = left_join_nullable(tasks, unmanaged, "project_id", "_project_id")
    return joined.where(F.col("project_id").isNull() | F.col("_unmanaged")).drop("_unmanaged")


def keep_billable_categories(tasks: DataFrame, task_types: DataFrame, excluded: Iterable[int]) -> DataFrame:
    """Tasks whose type has a category id that is not NULL and not excluded; adds ``task_type_category_id``.

    Unmatched types and NULL category ids drop the task, as the report's ``NOT IN`` does.
    """
    types = task_types.where(
        F.col("task_type_category_id").isNotNull() & ~F.col("task_type_category_id").isin(list(excluded))
    ).select(F.col("id").alias("task_type_id"), "task_type_category_id")
    return tasks.join(types, "task_type_id", "inner")


def keep_after_cutoff(tasks: DataFrame, cutoff: str) -> DataFrame:
    """Tasks approved at or after the cutoff, plus every task with ``is_approved = 0``."""
    return tasks.where(after_cutoff(cutoff))


def keep_billable_done(df: DataFrame, approved_col: str = "approved_at") -> DataFrame:
    """Billable, done work carrying an approval time; ``is_approved`` is not consulted."""
    return df.where(F.col(approved_col).isNotNull() & (F.col("is_billable") == 1) & (F.col("is_done") == 1))


# -- joins -----------------------------------------------------------------------------------

def attach_category(tasks: DataFrame, categories: DataFrame, out: str = "task_type_category") -> DataFrame:
    """Category title by ``task_type_category_id``; NULL when the category row is missing."""
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("title").alias(out))
    return left_join_nullable(tasks, cats, "task_type_category_id", "_cat_id")


def attach_run(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """The test run's start and end dates by ``test_cycle_id``."""
    r = runs.select(F.col("id").alias("_run_id"), F.col("start_date").alias("run_start_date"),
                    F.col("end_date").alias("run_end_date"))
    return left_join_nullable(tasks, r, "test_cycle_id", "_run_id")


def response_match(tasks_fk_type: str = "foreign_key_type"):
    """Row condition: the polymorphic key points at a task-list response (exact type name)."""
    return F.col(tasks_fk_type) == F.lit(RESPONSE_TYPE)


def resolve_response(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve the polymorphic ``foreign_key`` to a task-list response, only for exact type
    ``task_list_response``; other tasks keep NULL ``response_id`` and ``task_list_id``."""
    r = responses.select(F.col("id").alias("_resp_key"), F.col("id").alias("response_id"), "task_list_id")
    return left_join_nullable(tasks, r, "foreign_key", "_resp_key", matchable=response_match())


def response_devices(responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Each existing response with its device string (NULL when it has no described device)."""
    agg = device_listagg(devices)
    return responses.select(F.col("id").alias("_resp_key")).join(
        agg.withColumnRenamed("task_list_response_id", "_resp_key"), "_resp_key", "left")


def attach_devices(tasks: DataFrame, responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Device string of the task's resolved response. Devices are reached only through an
    existing response, so keys of other types or missing responses give NULL."""
    return left_join_nullable(tasks, response_devices(responses, devices), "foreign_key", "_resp_key",
                              matchable=response_match())


def attach_assignee(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Assignee's country and user type; one row per matching user row (ids may repeat)."""
    u = users.select(F.col("id").alias("_assignee"), F.col("user_country").alias("assignee_country"),
                     F.col("user_type").alias("assignee_user_type"))
    return left_join_nullable(tasks, u, "assigned_to_user_id", "_assignee")


def attach_approver(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Approver's user type; one row per matching user row (ids may repeat)."""
    u = users.select(F.col("id").alias("_approver"), F.col("user_type").alias("approver_user_type"))
    return left_join_nullable(tasks, u, "approved_by", "_approver")


def attach_creator(tasks: DataFrame, users: DataFrame, with_details: bool = False) -> DataFrame:
    """Creator's role (and optionally job title and user type id); unknown creators are 'Other'."""
    cols = [F.col("id").alias("_creator"), creator_role(F.col("job_title"), F.col("user_type_id")).alias("creator_role")]
    if with_details:
        cols += [F.col("job_title").alias("creator_job_title"), F.col("user_type_id").alias("creator_user_type_id")]
    joined = left_join_nullable(tasks, users.select(*cols), "created_by", "_creator")
    return joined.withColumn("creator_role", F.coalesce("creator_role", F.lit("Other")))


def attach_team(tasks: DataFrame, teams: DataFrame) -> DataFrame:
    """The account's primary team names; a second team row doubles the account's rows."""
    t = teams.select(F.col("account_id").alias("_team_account"), "team_name")
    return tasks.join(t, F.col("account_id") == F.col("_team_account"), "left").drop("_team_account")
