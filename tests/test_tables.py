"""Declared tables and published reports: overwrite, rollback, and reruns after a partial run."""

from tallybook import jobs
from tallybook.plans.publish import publish_report, read_published
from tests.oracle import spark_rows


def test_publish_job_equals_one_report(spark, sf001):
    assert spark_rows(jobs.billing_report_publish(spark, sf001)) == spark_rows(jobs.billing_report(spark, sf001))
