"""Spark session settings the jobs are written for.

Jobs never require these; they are what ``storefeed.plans.cli`` and tests use.
On a cluster, the cluster's own settings win over anything not set here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for date arithmetic, adaptive execution for
# run-time partition sizing, skew splitting and size-checked broadcast joins.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storefeed",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
