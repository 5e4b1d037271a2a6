"""Predictive jobs: task hours, monthly delivered-hours forecast and overage risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.tasks import truncate_to_month
from tallybook.operators.stats import exact_median
from tallybook.operators.tasks import attach_category, keep_billable_done
from tallybook.operators.versions import current_tasks
from tallybook.plans.delivery import billable_tasks
from tallybook.plans.orders import orders_monthly
from tallybook.session import ensure_checkpoint_dir
from tallybook.sources.tables import Tables

# Candidate backoff chains for the hours model, each most specific first; the one with the
# lowest validation error is used. Every chain ends at the task type, then the overall median.
HOURS_MODEL_CANDIDATES = [
    [["task_type_id", "foreign_key_type", "account_id"], ["task_type_id", "account_id"], ["task_type_id"]],
    [["task_type_id", "foreign_key_type"], ["task_type_id"]],
    [["task_type_id", "assignee_user_type"], ["task_type_id"]],
    [["task_type_id", "project_id"], ["task_type_id"]],
    [["task_type_id"]],
]


def _backoff_predict(train: DataFrame, scored: DataFrame, levels: list[list[str]], min_support: int):
    """Score rows with the median hours of the most specific level with enough training rows."""
    preds = []
    for i, keys in enumerate(levels):
        med = exact_median(train, keys, "hours", f"_m{i}", count_col=f"_n{i}")
        med = med.withColumnsRenamed({k: f"_k{i}_{k}" for k in keys})
        # Keys may be NULL (an unknown origin or project); they match as values.
        scored = scored.join(med, [F.col(k).eqNullSafe(F.col(f"_k{i}_{k}")) for k in keys], "left")
        preds.append(F.when(F.col(f"_n{i}") >= min_support, F.col(f"_m{i}")))
    # Last resort for unseen types: the median of all training rows, as a scalar subquery.
    overall = exact_median(train.withColumn("_all", F.lit(0)), ["_all"], "hours", "_m").select("_m").scalar()
    return scored, F.greatest(F.coalesce(*preds, overall), F.lit(0.0))


def task_hours_model(t: Tables, holdout_mod: int = 10, min_support: int = 30, folds: int = 5) -> DataFrame:
    """Predict each task's hours as the median hours of similar training tasks.

    Similarity is a backoff chain of groupings (type with origin, account, assignee type or
    project, down to type alone, then all tasks), using the most specific group with at least
    ``min_support`` training tasks; medians minimize absolute error. The chain is chosen by
    validation: each candidate is fitted on the training tasks outside one hash fold and scored
    on that fold, and the best is refitted on all training tasks. Tasks whose id is divisible by
    ``holdout_mod`` are never trained on and are flagged. Every median is exact, computed from a
    value histogram, so no group is gathered in one place. The tasks are reduced to these few columns
    once and kept for all fits.
    """
    ensure_checkpoint_dir(t.project_tasks.sparkSession)
    users = t.sheets_users.groupBy(F.col("id").alias("assigned_to_user_id")).agg(
        F.min("user_type").alias("assignee_user_type"))
    tasks = (current_tasks(t.project_tasks)
             .select("id", "task_type_id", "foreign_key_type", "account_id", "project_id", "assigned_to_user_id",
                     "hours")
             .join(users, "assigned_to_user_id", "left")
             .withColumn("is_holdout", F.pmod(F.col("id"), F.lit(holdout_mod)) == 0)
             .checkpoint())
    train = tasks.where(~F.col("is_holdout") & F.col("hours").isNotNull())
    in_fold = F.pmod(F.xxhash64("id"), F.lit(folds)) == 0
    fit, check = train.where(~in_fold), train.where(in_fold)
    errors = []
    for levels in HOURS_MODEL_CANDIDATES:
        scored, pred = _backoff_predict(fit, check, levels, min_support)
        errors.append(scored.select(F.avg(F.abs(F.col("hours") - pred))).first()[0])
    best = HOURS_MODEL_CANDIDATES[min(range(len(errors)), key=lambda i: (errors[i] is None, errors[i]))]
    scored, pred = _backoff_predict(train, tasks, best, min_support)
    return scored.select(F.col("id").alias("task_id"), pred.alias("predicted_hours"), "is_holdout")


def _delivered_history(t: Tables) -> DataFrame:
    """Hours that the report bills, over all accounts, per account, lower-cased category title and approval month."""
    work = attach_category(keep_billable_done(billable_tasks(t, account_ids=None)), t.task_type_categories)
    hist = (work.where(F.col("task_type_category").isNotNull())
            .groupBy("account_id", F.lower("task_type_category").alias("type_key"),
                     truncate_to_month(F.col("approved_at")).alias("month"))
            .agg(F.coalesce(F.sum("hours"), F.lit(0)).cast("double").alias("hours")))
    ensure_checkpoint_dir(hist.sparkSession)
    return hist.checkpoint()


def _last_complete_month(hist: DataFrame) -> Column:
    """The last month with at least half the hours of a usual month (the median over all months). Later months still
    wait for most of their approvals."""
    months = hist.groupBy("month").agg(F.sum("hours").alias("hours"))
    usual = months.agg(F.median("hours")).first()[0] or 0.0
    return F.lit(months.where(F.col("hours") >= usual / 2).agg(F.max("month")).first()[0]).cast("date")


# Forecast methods compared by backtest: name -> trailing months averaged (1 carries the last month).
FORECAST_METHODS = {"last_month": 1, "mean_3": 3, "mean_6": 6, "mean_12": 12}
GROUP_KEYS = ["account_id", "type_key"]


def _flat_forecast(hist: DataFrame, origin: Column, months: int) -> DataFrame:
    """Per group with history up to ``origin``: mean monthly hours over the ``months`` ending
    there, months without delivered work counting as zero."""
    upto = hist.where(F.col("month") <= origin)
    groups = upto.select(*GROUP_KEYS).distinct()
    recent = (upto.where(F.col("month") > F.add_months(origin, -months))
              .groupBy(*GROUP_KEYS).agg((F.sum("hours") / months).alias("forecast_hours")))
    return groups.join(recent, GROUP_KEYS, "left").select(
        *GROUP_KEYS, F.coalesce("forecast_hours", F.lit(0.0)).alias("forecast_hours"))


def monthly_hours_forecast(t: Tables, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of delivered billable hours per account and work type.

    The forecast starts after the last complete month. Candidate methods (last
    month carried forward, trailing means over 3, 6 or 12 months) are backtested: each forecasts
    the ``horizon`` months before the origin from the data before them, and the one with the
    lowest mean absolute error over all groups and months is used. Contracted allowance for each
    forecast month is attached with the overage it implies.
    """
    hist = _delivered_history(t)
    origin = _last_complete_month(hist)
    back = F.add_months(origin, -horizon)
    actual = hist.where((F.col("month") > back) & (F.col("month") <= origin)).select(
        *GROUP_KEYS, "month", F.col("hours").alias("_actual"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step")
    errors = {}
    for name, months in FORECAST_METHODS.items():
        f = _flat_forecast(hist, back, months).select(*GROUP_KEYS, "forecast_hours", steps)
        f = f.withColumn("month", F.add_months(back, F.col("_step")))
        e = f.join(actual, GROUP_KEYS + ["month"], "left").select(
            F.avg(F.abs(F.col("forecast_hours") - F.coalesce("_actual", F.lit(0.0)))).alias("mae"))
        errors[name] = e.first()["mae"]
    best = min(errors, key=lambda n: (errors[n] is None, errors[n] if errors[n] is not None else 0.0))
    ahead = _flat_forecast(hist, origin, FORECAST_METHODS[best]).select(*GROUP_KEYS, "forecast_hours", steps)
    ahead = ahead.withColumn("forecast_month", F.add_months(origin, F.col("_step")))
    allowance = (orders_monthly(t.sheets_order_forms)
                 .groupBy("account_id", F.lower("order_type").alias("type_key"),
                          F.col("order_month").alias("forecast_month"))
                 .agg(F.sum("hours_included_monthly").alias("allowance")))
    out = ahead.join(allowance, GROUP_KEYS + ["forecast_month"], "left")
    return out.select(*GROUP_KEYS, "forecast_month", "forecast_hours", "allowance",
                      F.greatest(F.col("forecast_hours") - F.coalesce(F.col("allowance").cast("double"), F.lit(0.0)),
                                 F.lit(0.0)).alias("expected_overage"),
                      F.lit(best).alias("method"))


def overage_risk_model(t: Tables, window: int = 6) -> DataFrame:
    """Risk score in [0, 1] that a contracted account month and work type goes over its allowance.

    From the ``window`` months before the contracted month (zero when nothing was delivered), or the last complete
    months when the contracted month lies beyond them:
    mean and standard deviation of monthly delivered hours, then a logistic approximation of
    P(hours > allowance) under a normal model. Each contract row is expanded to its ``window``
    prior months and equi-joined on them, so it meets at most ``window`` history rows.
    """
    hist = _delivered_history(t)
    contracts = (orders_monthly(t.sheets_order_forms).where(F.col("hours_included_monthly") > 0)
                 .select("account_id", "order_month", "order_type", F.lower("order_type").alias("type_key"),
                         "hours_included_monthly").distinct())
    beyond = F.add_months(_last_complete_month(hist), 1)
    # Each contract row expands to exactly its ``window`` prior months, then an equi-join on month.
    prior = (contracts.withColumn("_back", F.explode(F.sequence(F.lit(1), F.lit(window))))
             .withColumn("month", F.add_months(F.least("order_month", beyond), -F.col("_back"))))
    j = prior.join(hist, ["account_id", "type_key", "month"], "left")
    g = j.groupBy("account_id", "order_month", "order_type", "hours_included_monthly").agg(
        (F.coalesce(F.sum("hours"), F.lit(0.0)) / window).alias("expected_hours"),
        (F.coalesce(F.sum(F.col("hours") * F.col("hours")), F.lit(0.0)) / window).alias("_sq"))
    std = F.sqrt(F.greatest(F.col("_sq") - F.col("expected_hours") ** 2, F.lit(0.0)))
    z = (F.col("expected_hours") - F.col("hours_included_monthly").cast("double")) / F.greatest(std, F.lit(1.0))
    return g.select("account_id", "order_month", "order_type", "hours_included_monthly", "expected_hours",
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-1.702 * z))).alias("risk_score"))
