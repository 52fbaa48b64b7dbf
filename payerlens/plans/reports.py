"""Cost and utilization reports over the payer tables.

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Filters are written before joins so they reach the Parquet scan, and every
aggregate is a built-in one so Spark combines partial results map-side before
the shuffle.  Exact distinct counts use ``count_distinct``, which Spark plans as
a two-level aggregation keyed by (group, value), so a hot group such as the
large multispecialty provider is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import DateLike, half_up_mean, trailing_year_start
from payerlens.operators.joins import bounded_broadcast, one_row_per_key
from payerlens.operators.ranking import balanced_running_sum, top_k
from payerlens.session import materialize

# Chunks per tenfold step of a provider's mean payment when ranking within a specialty.
PAID_CHUNKS_PER_DECADE = 16


def top_conditions_by_cost(members: DataFrame, medical_claims: DataFrame, k: int = 5) -> DataFrame:
    """Chronic conditions ranked by approved medical paid amount, with claim and member counts.

    Every pairing of a members row with an approved claim counts, as in a plain
    inner join; the string 'None' is an ordinary condition and NULL its own group.
    """
    approved = medical_claims.where(F.col("claim_status") == "Approved").select("member_id", "claim_id", "paid_amt")
    joined = members.select("member_id", "chronic_condition").join(approved, "member_id", "inner")
    grouped = joined.groupBy("chronic_condition").agg(
        F.sum("paid_amt").alias("total_paid_amt"),
        F.count_distinct("claim_id").alias("claim_count"),
        F.count_distinct("member_id").alias("member_count"),
    )
    return top_k(grouped, [F.col("total_paid_amt").desc_nulls_last(), F.col("chronic_condition").asc_nulls_last()], k)


def pharmacy_spend_by_drug_class(pharmacy_claims: DataFrame) -> DataFrame:
    """Spend, distinct fills and mean cost per fill (rounded half up to cents) per drug class."""
    return (
        pharmacy_claims.groupBy("drug_class")
        .agg(
            F.sum("paid_amt").alias("total_pharmacy_spend"),
            F.count_distinct("rx_id").alias("fill_count"),
            half_up_mean("paid_amt", 2).alias("avg_cost_per_fill"),
        )
        .orderBy(F.col("total_pharmacy_spend").desc_nulls_last(), F.col("drug_class").asc_nulls_last())
    )


def members_without_preventive_visit(members: DataFrame, medical_claims: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Active members (NULL enrollment end) with no preventive claim since ``as_of`` minus a year.

    Claim status is ignored, so a denied preventive claim still counts as a
    visit, and there is no upper bound on the service date.  The exclusion is a
    left anti join on member_id.
    """
    active = members.where(F.col("enrollment_end").isNull()).select("member_id").distinct()
    visits = medical_claims.where(
        (F.col("service_type") == "Preventive") & (F.col("service_date") >= trailing_year_start(as_of))
    ).select("member_id")
    left = active.join(visits, "member_id", "left_anti")
    return left.agg(F.count(F.lit(1)).cast("bigint").alias("members_without_preventive_visit"))


def provider_avg_cost_by_specialty_in_network(providers: DataFrame, medical_claims: DataFrame) -> DataFrame:
    """Mean approved paid amount per claim by specialty of in-network providers.

    Every pairing of a providers row with an approved claim counts.  The claims
    side is heavily skewed toward one provider; the filtered provider side is
    small, so the planner broadcasts it when its statistics allow, and adaptive
    skew handling splits the hot partition otherwise.
    """
    in_network = providers.where(F.col("network_status") == "In-Network").select("provider_id", "specialty")
    approved = medical_claims.where(F.col("claim_status") == "Approved").select("provider_id", "claim_id", "paid_amt")
    joined = in_network.join(approved, "provider_id", "inner")
    return (
        joined.groupBy("specialty")
        .agg(
            half_up_mean("paid_amt", 2).alias("avg_paid_per_claim"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.count_distinct("provider_id").alias("provider_count"),
        )
        .orderBy(F.col("avg_paid_per_claim").desc_nulls_last(), F.col("specialty").asc_nulls_last())
    )


def provider_efficiency(providers: DataFrame, medical_claims: DataFrame) -> DataFrame:
    """Each provider's approved claim volume and mean payment against its specialty's benchmark cost.

    One row per distinct provider.  ``claim_count`` counts distinct approved
    claims and ``avg_paid`` is the mean paid amount of their rows (repeated
    rows counted), rounded half up to cents.  ``specialty_benchmark`` is the
    mean ``avg_cost_per_visit`` of the specialty's providers (NULL specialty is
    a group of its own), ``ratio`` is ``avg_paid`` over it, and
    ``rank_in_specialty`` ranks by ``avg_paid``, highest first, NULL last, with
    ties sharing the lower number.

    Claims are summed per (provider, claim) first, so the hot provider's lines
    spread over all tasks before the per-provider totals.  The benchmark table
    has one row per specialty and is broadcast after a row-count check.  The
    rank is one plus the number of providers of the specialty paid more,
    a running count over the distinct payments of a specialty chunked by
    magnitude, so a specialty holding most providers is not ranked in one task.
    The scored providers are checkpointed, so the claims are scanned once.
    """
    profile = one_row_per_key(providers, "provider_id", ["specialty", "avg_cost_per_visit"])
    approved = medical_claims.where(F.col("claim_status") == "Approved").select("provider_id", "claim_id", "paid_amt")
    per_claim = approved.groupBy("provider_id", "claim_id").agg(
        F.sum("paid_amt").alias("paid_sum"), F.count("paid_amt").alias("paid_n")
    )
    n = F.sum("paid_n").cast("decimal(20,0)")
    per_provider = per_claim.groupBy("provider_id").agg(
        F.count("claim_id").alias("claim_count"),
        F.round(F.try_divide(F.sum("paid_sum"), F.nullif(n, F.lit(0).cast("decimal(20,0)"))), 2)
        .cast("decimal(14,2)")
        .alias("avg_paid"),
    )
    benchmark = profile.groupBy("specialty").agg(F.avg("avg_cost_per_visit").alias("specialty_benchmark"))
    # One row per provider, read by both the tie counts and the join back, so it is checkpointed once.
    scored = materialize(
        profile.join(per_provider, "provider_id", "left")
        .join(bounded_broadcast(benchmark.withColumnRenamed("specialty", "_bs")), F.col("specialty").eqNullSafe(F.col("_bs")), "left")
        .select(
            "provider_id",
            "specialty",
            F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
            "avg_paid",
            F.col("specialty_benchmark").cast("decimal(14,6)").alias("specialty_benchmark"),
        )
    )
    ratio = F.when(F.col("specialty_benchmark") != 0, F.col("avg_paid").cast("double") / F.col("specialty_benchmark").cast("double"))
    paid = F.col("avg_paid")
    ties = scored.groupBy("specialty", "avg_paid").agg(F.count(F.lit(1)).alias("_n"))
    # Chunks never decrease from the highest payment down; NULL payments form the last chunk.
    magnitude = F.floor(F.log10(F.greatest(paid, F.lit(0)).cast("double") + 1) * PAID_CHUNKS_PER_DECADE)
    chunk = F.when(paid.isNull(), F.lit(1)).otherwise(F.lit(0) - magnitude)
    ranked_ties = balanced_running_sum(
        ties, ["specialty"], [paid.desc_nulls_last()], F.col("_n"), "_through", [chunk]
    ).select(
        F.col("specialty").alias("_rs"),
        F.col("avg_paid").alias("_rp"),
        (F.col("_through") - F.col("_n") + 1).cast("int").alias("rank_in_specialty"),
    )
    on = F.col("specialty").eqNullSafe(F.col("_rs")) & F.col("avg_paid").eqNullSafe(F.col("_rp"))
    return scored.join(ranked_ties, on, "inner").select(
        "provider_id",
        "specialty",
        "claim_count",
        "avg_paid",
        "specialty_benchmark",
        ratio.alias("ratio"),
        "rank_in_specialty",
    )


def monthly_pharmacy_trend(pharmacy_claims: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Spend and distinct fills per calendar month from ``as_of`` minus a year, oldest month first."""
    kept = pharmacy_claims.where(F.col("fill_date") >= trailing_year_start(as_of))
    return (
        kept.groupBy(F.trunc("fill_date", "MM").alias("month"))
        .agg(F.sum("paid_amt").alias("total_pharmacy_spend"), F.count_distinct("rx_id").alias("fill_count"))
        .orderBy("month")
    )


def monthly_medical_trend(medical_claims: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Paid amount and distinct claims per calendar month and claim status from ``as_of`` minus a year."""
    kept = medical_claims.where(F.col("service_date") >= trailing_year_start(as_of))
    return (
        kept.groupBy(F.trunc("service_date", "MM").alias("month"), "claim_status")
        .agg(F.sum("paid_amt").alias("total_paid_amt"), F.count_distinct("claim_id").alias("claim_count"))
        .orderBy("month", "claim_status")
    )


def diabetes_members_top_pharmacy_spend(members: DataFrame, pharmacy_claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members flagged 'Diabetes' with the highest pharmacy spend over all their fills."""
    flagged = members.where(F.col("chronic_condition") == "Diabetes").select("member_id", "name", "chronic_condition")
    fills = pharmacy_claims.select("member_id", "rx_id", "paid_amt")
    grouped = (
        flagged.join(fills, "member_id", "inner")
        .groupBy("member_id", "name", "chronic_condition")
        .agg(F.sum("paid_amt").alias("total_pharmacy_spend"), F.count_distinct("rx_id").alias("fill_count"))
    )
    order = [
        F.col("total_pharmacy_spend").desc_nulls_last(),
        F.col("member_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]
    return top_k(grouped, order, k)


def top_providers_by_claim_volume(medical_claims: DataFrame, k: int = 20) -> DataFrame:
    """Providers billing the most distinct claims, with paid amount and share of all claims.

    The share's denominator (distinct claims in the whole table) is a scalar
    subquery, so no join is needed to attach it.  The per-provider distinct
    count is keyed by (provider, claim) in its first shuffle, which spreads the
    hot provider's rows over all tasks.
    """
    all_claims = medical_claims.agg(F.count_distinct("claim_id").alias("n")).scalar()
    per_provider = (
        medical_claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count_distinct("claim_id").alias("claim_count"), F.sum("paid_amt").alias("total_paid"))
    )
    ranked = top_k(per_provider, [F.col("claim_count").desc(), F.col("provider_id").asc()], k)
    return ranked.select(
        "provider_id", "claim_count", "total_paid", (F.col("claim_count") / all_claims).cast("double").alias("share")
    )


def paid_quantiles_by_drug_class(pharmacy_claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of paid amount per fill for each drug class.

    Uses Spark's mergeable quantile sketch, so each task summarises its rows and
    only sketches are shuffled; with the default accuracy the rank error is at
    most 1/10,000 of the class's fills, and each reported value is an input value.
    """
    paid = pharmacy_claims.where(F.col("paid_amt").isNotNull())
    q = F.percentile_approx("paid_amt", [0.5, 0.9], accuracy)
    return paid.groupBy("drug_class").agg(F.count("paid_amt").alias("fills"), q.alias("_q")).select(
        "drug_class",
        "fills",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def monthly_utilizers_approx(medical_claims: DataFrame, lg_config_k: int = 18) -> DataFrame:
    """Claim rows per service month (exact) and an approximate count of distinct members.

    The member count is a HyperLogLog sketch with 2^18 buckets (relative
    standard error about 0.2%, so every month stays well inside 2%).  Each task
    builds one compact sketch per month and only sketches are shuffled, so the
    member ids never move; small months are counted exactly by the sketch.
    """
    dated = medical_claims.where(F.col("service_date").isNotNull())
    return (
        dated.groupBy(F.trunc("service_date", "MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).cast("bigint").alias("approx_members"),
        )
        .orderBy("month")
    )


def row_count_audit(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Labelled row counts of the four payer tables, repeated and NULL-holding rows included."""
    parts = [
        ("members", members),
        ("medical_claims", medical_claims),
        ("pharmacy_claims", pharmacy_claims),
        ("providers", providers),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("tbl"), "row_count") for name, df in parts]
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out
