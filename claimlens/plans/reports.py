"""Claim-workload reports over the typed policy table.

All reports start from the policy base: one row per valid policy whose id is
not repeated, with claim and tenure bands.  Each report groups first (partial
aggregation, one small shuffle on the group keys) and derives portfolio totals
from the grouped rows with a window over that small result, so no report joins
totals back to policy-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.bands import claim_band, tenure_band
from claimlens.functions.scalar import fold_text, ratio
from claimlens.operators import validate
from claimlens.operators.concentration import (
    bucket_of_position,
    cumulative_share,
    equal_count_buckets,
    rank_desc,
)
from claimlens.operators.running import running_totals
from claimlens.schema import REPORT_COLUMNS, SEGMENT_KEYS

BASE_COLUMNS = ["policy_id", "premium_amount", "previous_claims", "insurance_duration",
                "policy_type", "property_type", "location", "claim_band", "tenure_band",
                "is_valid_duration", "is_valid_previous_claims", "is_valid_premium_amount",
                "is_id_redundant"]


def policy_base(policies: DataFrame) -> DataFrame:
    """One row per valid policy with an unrepeated id, with bands and flags.

    Repeated ids are decided over every input row before any filter, so an
    invalid twin still disqualifies its id.
    """
    rows = policies.select(*REPORT_COLUMNS)
    # Filter on the rules themselves (not on the 0/1 flags) so the comparisons
    # reach the Parquet scan as pushed filters; the flags are then all 1.
    rules = validate.validity_rules()
    valid = rules["is_valid_duration"] & rules["is_valid_previous_claims"] & rules["is_valid_premium_amount"]
    flagged = validate.validity_flags(rows.where(valid))
    kept = validate.drop_repeated_keys(flagged, policies.select("id"), "id")
    return kept.select(
        F.col("id").alias("policy_id"), "premium_amount", "previous_claims",
        "insurance_duration", "policy_type", "property_type", "location",
        claim_band(F.col("previous_claims")).alias("claim_band"),
        tenure_band(F.col("insurance_duration")).alias("tenure_band"),
        "is_valid_duration", "is_valid_previous_claims", "is_valid_premium_amount",
        F.lit(0).alias("is_id_redundant"))


def portfolio_kpis(base: DataFrame) -> DataFrame:
    """One row of portfolio baseline figures over the policy base."""
    n = F.count(F.lit(1))
    c = F.sum("previous_claims")
    p = F.sum("premium_amount")
    agg = base.agg(
        n.alias("total_policies"),
        p.cast("double").alias("total_premium"),
        c.cast("bigint").alias("total_claims"),
        F.count_if(F.col("previous_claims") == 0).alias("_zero"),
        F.count_if(F.col("previous_claims") >= 3).alias("_three"),
    )
    return agg.select(
        "total_policies", "total_premium", "total_claims",
        ratio(F.col("total_claims"), F.col("total_policies")).alias("avg_claims_per_policy"),
        ratio(F.col("total_claims"), F.col("total_premium"), 1000).alias("claims_per_1k_premium"),
        ratio(F.col("_zero"), F.col("total_policies"), 100).alias("pct_policies_0_claims"),
        ratio(F.col("_three"), F.col("total_policies"), 100).alias("pct_policies_3plus_claims"),
    )


def _segment_totals(base: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, c, p per group, with portfolio N, C, P from a window over the groups."""
    grouped = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("previous_claims").cast("bigint").alias("c"),
        F.sum("premium_amount").cast("double").alias("p"))
    everything = Window.partitionBy()
    return grouped.withColumns({
        "all_n": F.sum("n").over(everything),
        "all_c": F.sum("c").over(everything),
        "all_p": F.sum("p").over(everything),
    })


def segment_benchmark(base: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Claim rate, premium share, claim share and lift per segment, by lift."""
    t = _segment_totals(base, keys)
    lift = F.try_divide(ratio(F.col("c"), F.col("n")), ratio(F.col("all_c"), F.col("all_n")))
    return (t.select(
        *keys,
        ratio(F.col("c"), F.col("n")).alias("claims_per_policy"),
        F.col("c").alias("total_claims"),
        F.col("p").alias("total_premium"),
        ratio(F.col("p"), F.col("all_p"), 100).alias("premium_share_pct"),
        ratio(F.col("c"), F.col("all_c"), 100).alias("claim_share_pct"),
        lift.alias("lift_vs_portfolio_claims_per_policy"))
        .orderBy(F.desc_nulls_last("lift_vs_portfolio_claims_per_policy"), *keys))


def fold_segments(base: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Replace segment keys by their folded text (trimmed, lower case, no accents)."""
    return base.withColumns({k: fold_text(F.col(k)) for k in keys})


def segment_pareto(policies: DataFrame, base: DataFrame, valid_only: bool = False,
                   keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Segments ranked by claim share, with a running total of shares.

    By default the numerator covers every input row (invalid and repeated ones
    included) while the denominator C covers the policy base only, so shares
    can total more than 100; ``valid_only`` uses the policy base for both.
    ``total_claim`` is the segment's row count.
    """
    rows = base if valid_only else policies
    big_c = base.agg(F.sum("previous_claims").cast("bigint").alias("all_c"))
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_claim"),
        F.sum("previous_claims").cast("bigint").alias("c"))
    # C is a one-row aggregate: attach it through a window-free scalar subquery.
    with_c = grouped.withColumn("all_c", big_c.scalar())
    shared = with_c.withColumn("claim_share_pct", ratio(F.col("c"), F.col("all_c"), 100))
    ranked = rank_desc(shared, "claim_share_pct", "ranking")
    out = cumulative_share(ranked, "claim_share_pct", "cumulative_sum")
    return (out.select(*keys, "total_claim", "claim_share_pct", "ranking", "cumulative_sum")
            .orderBy(F.asc_nulls_last("cumulative_sum"), *keys))


def claim_deciles(base: DataFrame, n: int = 10) -> DataFrame:
    """Ten equal-count buckets of policies by claims, most first, with claim shares."""
    buckets = equal_count_buckets(base, "previous_claims", n=n)
    return (buckets.withColumn(
        "claim_share_pct_bucket",
        ratio(F.col("claims_in_bucket"), F.sum("claims_in_bucket").over(Window.partitionBy()), 100))
        .select("claim_bucket", "policies_in_policies", "claims_in_bucket",
                "claim_share_pct_bucket")
        .orderBy("claim_bucket"))


def tenure_cohorts(base: DataFrame) -> DataFrame:
    """Claims and premium shares per tenure band."""
    t = _segment_totals(base, ["tenure_band"])
    return t.select(
        F.col("tenure_band").alias("tenure_bands"),
        F.col("n").alias("policy_count"),
        F.col("c").alias("total_claim"),
        ratio(F.col("c"), F.col("n")).alias("claims_per_policy_band"),
        ratio(F.col("c"), F.col("all_c"), 100).alias("claim_share_percent"),
        ratio(F.col("p"), F.col("all_p"), 100).alias("premium_share_percent"))


def segment_stability(base: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Spread of claims within each segment: population std and its ratio to the mean."""
    g = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_policy_count"),
        F.avg("previous_claims").alias("average_claims"),
        F.stddev_pop("previous_claims").alias("standard_deviation_claims"))
    return g.withColumn("coefficient_of_variation",
                        F.try_divide(F.col("standard_deviation_claims"), F.col("average_claims")))


def top_bucket_share(deciles: DataFrame, top: int = 3) -> DataFrame:
    """Claim share and policy count of the first ``top`` buckets."""
    head = deciles.where(F.col("claim_bucket") <= top)
    return head.agg(
        F.sum("claim_share_pct_bucket").alias("top_bucket_claim_share_pct"),
        F.coalesce(F.sum("policies_in_policies"), F.lit(0)).cast("bigint").alias("top_bucket_policies"))


def claim_review_queue(base: DataFrame, n: int = 10, top: int = 3) -> DataFrame:
    """The policies of the first ``top`` of ``n`` equal-count buckets by claims, most first.

    Counts per claim value tell how many claims a listed policy has at least,
    so only the policies on the list, and those that tie with its last, are sorted.
    """
    counts = base.groupBy("previous_claims").agg(F.count(F.lit(1)).alias("k"))
    upto = Window.orderBy(F.desc("previous_claims")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    laid = counts.select("previous_claims", "k", F.sum("k").over(upto).alias("upto"), F.sum("k").over(everything).alias("all_n"),
                         F.sum(F.col("previous_claims") * F.col("k")).over(everything).alias("all_c"))
    listed = F.floor(F.col("all_n") / n) * top + F.least(F.col("all_n") % n, F.lit(top))
    cut = laid.where(F.col("upto") - F.col("k") < listed).agg(
        F.min("previous_claims").alias("least"), F.first("all_n").alias("all_n"), F.first("all_c").alias("all_c"),
        F.first(listed).alias("listed")).first()
    rows = base.select("policy_id", "policy_type", "location", "previous_claims", "premium_amount").where(
        F.col("previous_claims") >= F.lit(cut["least"]))
    ranked = running_totals(rows, [F.desc("previous_claims"), F.asc("policy_id")], {"previous_claims": "claims_so_far"}, "review_rank")
    return ranked.where(F.col("review_rank") <= F.lit(cut["listed"])).select(
        "review_rank", "policy_id",
        bucket_of_position(F.col("review_rank") - 1, F.lit((cut["all_n"] or 0) // n), F.lit((cut["all_n"] or 0) % n)).alias("claim_bucket"),
        "policy_type", "location", "previous_claims", "premium_amount",
        ratio(F.col("claims_so_far"), F.lit(cut["all_c"]), 100).alias("cumulative_claim_share_pct"))


def invalid_rows(policies: DataFrame) -> DataFrame:
    """Every row the reports reject, with its reasons in a fixed order."""
    dups = validate.repeated_keys(policies.select("id"), "id").select("id", F.lit(True).alias("_dup"))
    tagged = policies.join(dups, "id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_dup"), F.lit("duplicate_id")),
        F.when(F.col("previous_claims").isNull() | (F.col("previous_claims") < 0), F.lit("invalid_claims")),
        F.when(F.col("premium_amount").isNull() | (F.col("premium_amount") <= 0), F.lit("invalid_premium")),
        F.when(F.col("insurance_duration").isNull() | (F.col("insurance_duration") < 0),
               F.lit("invalid_duration"))))
    return (tagged.withColumn("reasons", reasons)
            .where(F.size("reasons") > 0)
            .select(*policies.columns, "reasons"))


REPORT_NAMES = ["policy_base", "portfolio_kpis", "segment_benchmark", "segment_pareto",
                "claim_deciles", "tenure_cohorts", "segment_stability"]


def all_reports(policies: DataFrame) -> dict[str, DataFrame]:
    """The seven claim-workload reports, sharing one policy base."""
    base = policy_base(policies)
    return {
        "policy_base": base,
        "portfolio_kpis": portfolio_kpis(base),
        "segment_benchmark": segment_benchmark(base),
        "segment_pareto": segment_pareto(policies, base),
        "claim_deciles": claim_deciles(base),
        "tenure_cohorts": tenure_cohorts(base),
        "segment_stability": segment_stability(base),
    }


def publish_reports(policies: DataFrame, prefix: str = "") -> DataFrame:
    """Publish the seven reports as tables and return each one's row count.

    The policy base is published first and the other reports read it back, so
    the repeated-key shuffle runs once.  Each run writes new table versions
    and re-points the tables at them, replacing earlier report tables whole.
    """
    from claimlens.sources.publish import publish
    base = publish(policy_base(policies), prefix + "policy_base")
    tables = {"policy_base": base}
    builders = {
        "portfolio_kpis": lambda: portfolio_kpis(base),
        "segment_benchmark": lambda: segment_benchmark(base),
        "segment_pareto": lambda: segment_pareto(policies, base),
        "claim_deciles": lambda: claim_deciles(base),
        "tenure_cohorts": lambda: tenure_cohorts(base),
        "segment_stability": lambda: segment_stability(base),
    }
    for name, build in builders.items():
        tables[name] = publish(build(), prefix + name)
    counts = None
    for name in REPORT_NAMES:
        one = tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
