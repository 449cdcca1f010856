"""From raw feed lines to published reports and the list of policies to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import profile
from claimlens.plans import reports
from claimlens.plans.policy_history import PLACEHOLDER_ID, recover_placeholder_policies
from claimlens.schema import POLICY_COLUMNS
from claimlens.sources import feed as feed_src
from claimlens.sources.publish import publish, table_name


def typed_policies(feed: DataFrame, registry_dir: str) -> DataFrame:
    """The first line of each id, and every line under the placeholder id with an id of its own."""
    named = feed_src.first_typed_per_id(feed).where(F.col("id") != PLACEHOLDER_ID)
    recovered = recover_placeholder_policies(feed, registry_dir).withColumnRenamed("new_id", "id")
    return named.unionByName(recovered.select(*POLICY_COLUMNS))


def review_feed(feed: DataFrame, registry_dir: str) -> DataFrame:
    """Load the feed, then publish its audit, rejected rows, seven reports and review list.

    Every table replaces that of an earlier run whole.  Returns the tables' names
    and row counts.
    """
    loaded = publish(typed_policies(feed, registry_dir), "typed_policies")
    policies = feed_src.as_numbers(loaded)
    written = {
        "typed_policies": loaded,
        "load_completeness_audit": publish(profile.completeness(policies), "load_completeness_audit"),
        "invalid_policy_quarantine": publish(reports.invalid_rows(policies), "invalid_policy_quarantine"),
    }
    counts = reports.publish_reports(policies).withColumnRenamed("report_name", "table_name")
    base = feed.sparkSession.table(table_name("policy_base"))
    written["claim_review_queue"] = publish(reports.claim_review_queue(base), "claim_review_queue")
    for name, table in written.items():
        counts = counts.unionByName(table.agg(F.count(F.lit(1)).alias("row_count"))
                                    .select(F.lit(name).alias("table_name"), "row_count"))
    return counts
