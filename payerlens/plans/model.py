"""The semantic model of the payer tables and the jobs that evaluate it.

The model names 30 dimensions and 13 measures over four tables and declares
three one-to-many relationships (members to medical claims, members to
pharmacy claims, providers to medical claims).  :func:`metric_query` slices any
measures by any dimensions without double counting: each measure is
aggregated at the grain of its own table, parents are reduced to one row per
(key, dimensions) before joining, and the per-table results are merged with a
null-safe full outer join on the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlens.functions.columns import half_up_mean
from payerlens.operators.joins import one_row_per_key, stored_row_per_key

MEMBERS, MEDICAL, PHARMACY, PROVIDERS = "members", "medical_claims", "pharmacy_claims", "providers"


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    column: str
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    name: str
    table: str
    build: Callable[[], Column]
    kind: str  # "count" measures default to 0 when a merge leaves them missing
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    parent: str
    child: str
    parent_key: str
    child_key: str


# Dimensions of the model: name, table, column and the synonyms users say for it.
DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("member_id", MEMBERS, "member_id", ("member", "enrollee", "patient id", "member number", "member identifier")),
    Dimension("member_name", MEMBERS, "name", ("member name", "enrollee name", "patient name", "name")),
    Dimension("gender", MEMBERS, "gender", ("sex", "member gender", "enrollee gender")),
    Dimension("date_of_birth", MEMBERS, "dob", ("dob", "birth date", "date of birth", "birthday")),
    Dimension("plan_type", MEMBERS, "plan_type", ("health plan type", "insurance type", "plan", "coverage type", "benefit type")),
    Dimension("plan_name", MEMBERS, "plan_name", ("plan", "insurance plan", "benefit plan", "health plan", "product")),
    Dimension("plan_id", MEMBERS, "plan_id", ("plan code", "plan identifier")),
    Dimension(
        "chronic_condition",
        MEMBERS,
        "chronic_condition",
        ("condition", "diagnosis", "disease", "health condition", "comorbidity", "chronic disease", "primary condition"),
    ),
    Dimension("pcp", MEMBERS, "pcp", ("primary care physician", "primary care provider", "primary doctor", "assigned physician", "PCP name")),
    Dimension("smoker_ind", MEMBERS, "smoker_ind", ("smoker", "smoking status", "tobacco use", "tobacco user")),
    Dimension(
        "enrollment_start",
        MEMBERS,
        "enrollment_start",
        ("enrollment date", "member since", "start date", "effective date", "coverage start"),
    ),
    Dimension(
        "enrollment_end",
        MEMBERS,
        "enrollment_end",
        ("termination date", "disenrollment date", "end date", "coverage end", "term date"),
    ),
    Dimension("claim_id", MEDICAL, "claim_id", ("claim number", "claim identifier", "medical claim")),
    Dimension(
        "service_date",
        MEDICAL,
        "service_date",
        ("date of service", "visit date", "service date", "claim date", "date seen", "appointment date"),
    ),
    Dimension(
        "icd10_code",
        MEDICAL,
        "icd10_code",
        ("diagnosis code", "ICD code", "diagnosis", "condition code", "ICD-10", "principal diagnosis"),
    ),
    Dimension("procedure_code", MEDICAL, "procedure_code", ("CPT code", "procedure", "service code", "billing code")),
    Dimension("claim_status", MEDICAL, "claim_status", ("status", "claim result", "payment status", "adjudication status")),
    Dimension(
        "service_type",
        MEDICAL,
        "service_type",
        ("type of service", "place of service", "visit type", "care setting", "care type", "encounter type"),
    ),
    Dimension("rx_id", PHARMACY, "rx_id", ("prescription id", "pharmacy claim id", "fill id", "Rx number")),
    Dimension("drug_name", PHARMACY, "drug_name", ("drug", "medication", "prescription", "medicine", "drug brand", "brand name")),
    Dimension("ndc_code", PHARMACY, "ndc_code", ("NDC", "national drug code", "drug code", "NDC number")),
    Dimension(
        "drug_class",
        PHARMACY,
        "drug_class",
        ("drug category", "therapeutic class", "medication class", "drug type", "therapeutic area", "formulary tier category"),
    ),
    Dimension(
        "fill_date",
        PHARMACY,
        "fill_date",
        ("dispensed date", "fill date", "prescription date", "refill date", "date filled"),
    ),
    Dimension(
        "days_supply",
        PHARMACY,
        "days_supply",
        ("supply", "days", "prescription days", "refill days", "days dispensed"),
    ),
    Dimension("provider_id", PROVIDERS, "provider_id", ("provider identifier", "doctor id", "physician id", "provider number")),
    Dimension("provider_name", PROVIDERS, "name", ("doctor", "physician", "provider name", "clinician", "doctor name")),
    Dimension(
        "specialty",
        PROVIDERS,
        "specialty",
        ("specialization", "provider type", "medical specialty", "specialty type", "clinical specialty"),
    ),
    Dimension("npi", PROVIDERS, "npi", ("NPI", "national provider identifier", "provider NPI", "NPI number")),
    Dimension(
        "network_status",
        PROVIDERS,
        "network_status",
        ("in-network", "out-of-network", "network", "participation", "contracted", "network participation"),
    ),
    Dimension("location", PROVIDERS, "location", ("city", "address", "location", "where", "geographic area", "state", "market")),
)

# Measures of the model: name, owning table, aggregate and the synonyms users say for it.
MEASURES: tuple[Measure, ...] = (
    Measure(
        "member_count",
        MEMBERS,
        lambda: F.count_distinct("member_id"),
        "count",
        ("number of members", "total members", "member population", "headcount", "enrolled members", "lives"),
    ),
    Measure(
        "active_member_count",
        MEMBERS,
        lambda: F.count_distinct(F.when(F.col("enrollment_end").isNull(), F.col("member_id"))),
        "count",
        ("active members", "currently enrolled", "active enrollees", "active lives"),
    ),
    Measure(
        "total_paid_amount",
        MEDICAL,
        lambda: F.sum("paid_amt"),
        "sum",
        (
            "paid amount",
            "plan paid",
            "amount paid",
            "total cost",
            "medical cost",
            "claims cost",
            "medical spend",
            "healthcare cost",
            "cost of care",
        ),
    ),
    Measure(
        "total_billed_amount",
        MEDICAL,
        lambda: F.sum("billed_amt"),
        "sum",
        ("billed amount", "charged amount", "total billed", "provider charges"),
    ),
    Measure(
        "total_allowed_amount",
        MEDICAL,
        lambda: F.sum("allowed_amt"),
        "sum",
        ("allowed amount", "contracted rate", "negotiated rate", "allowable"),
    ),
    Measure(
        "claim_count",
        MEDICAL,
        lambda: F.count_distinct("claim_id"),
        "count",
        ("number of claims", "claim volume", "claims", "visits", "encounters", "utilization"),
    ),
    Measure(
        "avg_paid_per_claim",
        MEDICAL,
        lambda: half_up_mean("paid_amt", 6),
        "mean",
        ("average claim cost", "cost per visit", "average paid", "average cost per claim"),
    ),
    Measure(
        "total_pharmacy_spend",
        PHARMACY,
        lambda: F.sum("paid_amt"),
        "sum",
        (
            "pharmacy cost",
            "drug spend",
            "Rx cost",
            "pharmacy paid",
            "medication cost",
            "prescription cost",
            "pharmacy expense",
        ),
    ),
    Measure(
        "rx_count",
        PHARMACY,
        lambda: F.count_distinct("rx_id"),
        "count",
        ("prescriptions", "fills", "number of prescriptions", "claim count", "Rx volume", "fills count"),
    ),
    Measure(
        "avg_days_supply",
        PHARMACY,
        lambda: F.avg(F.col("days_supply").cast("double")),
        "mean",
        ("average days supply", "refill frequency", "average supply"),
    ),
    Measure(
        "avg_pharmacy_cost_per_fill",
        PHARMACY,
        lambda: half_up_mean("paid_amt", 6),
        "mean",
        ("average cost per fill", "average drug cost", "average Rx cost"),
    ),
    Measure(
        "avg_cost_benchmark",
        PROVIDERS,
        lambda: half_up_mean("avg_cost_per_visit", 6),
        "mean",
        (
            "average cost",
            "cost per visit",
            "benchmark cost",
            "typical cost",
            "average cost per visit",
            "provider cost benchmark",
        ),
    ),
    Measure(
        "provider_count",
        PROVIDERS,
        lambda: F.count_distinct("provider_id"),
        "count",
        ("number of providers", "provider volume", "count of doctors", "provider headcount"),
    ),
)

# Declared one-to-many relationships, all evaluated as left outer joins from the parent.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship(MEMBERS, MEDICAL, "member_id", "member_id"),
    Relationship(MEMBERS, PHARMACY, "member_id", "member_id"),
    Relationship(PROVIDERS, MEDICAL, "provider_id", "provider_id"),
)

TABLE_KEYS = {MEMBERS: "member_id", MEDICAL: "claim_id", PHARMACY: "rx_id", PROVIDERS: "provider_id"}

_DIMS = {d.name: d for d in DIMENSIONS}
_MEASURES = {m.name: m for m in MEASURES}


def dimension(name: str) -> Dimension:
    if name not in _DIMS:
        raise KeyError(f"unknown dimension {name!r}")
    return _DIMS[name]


def measure(name: str) -> Measure:
    if name not in _MEASURES:
        raise KeyError(f"unknown measure {name!r}")
    return _MEASURES[name]


def _parents(table: str) -> list[Relationship]:
    return [r for r in RELATIONSHIPS if r.child == table]


def _children(table: str) -> list[Relationship]:
    return [r for r in RELATIONSHIPS if r.parent == table]


def _d(name: str) -> str:
    """Internal name a dimension travels under until the final projection."""
    return f"__d_{name}"


def _fact_with_parent_dims(tables: dict[str, DataFrame], fact: str, dims: list[Dimension], extra: list[str]) -> DataFrame:
    """Fact rows with the requested dimensions of the fact and its parents.

    Each parent is reduced to its distinct (key, dimensions) before the left
    join, so a fact row is repeated once per distinct dimension combination of
    its parent and never by repeated parent rows; orphan facts keep NULLs.
    """
    own = [d for d in dims if d.table == fact]
    rels = [r for r in _parents(fact) if any(d.table == r.parent for d in dims)]
    df = tables[fact].select(
        *[F.col(c) for c in dict.fromkeys(extra)],
        *[F.col(r.child_key).alias(f"__fk_{r.child_key}") for r in rels],
        *[F.col(d.column).alias(_d(d.name)) for d in own],
    )
    for rel in rels:
        pdims = [d for d in dims if d.table == rel.parent]
        bridge = tables[rel.parent].select(
            F.col(rel.parent_key).alias("__pk"), *[F.col(d.column).alias(_d(d.name)) for d in pdims]
        ).distinct()
        df = df.join(bridge, df[f"__fk_{rel.child_key}"] == bridge["__pk"], "left").drop("__pk", f"__fk_{rel.child_key}")
    return df


def _measure_base(tables: dict[str, DataFrame], table: str, dims: list[Dimension], source_cols: list[str]) -> DataFrame:
    """Rows over which the measures of ``table`` are aggregated; dimensions carry internal names."""
    owners = {d.table for d in dims}
    parents = {r.parent for r in _parents(table)}
    if owners <= {table} | parents:
        if table in (MEDICAL, PHARMACY):
            return _fact_with_parent_dims(tables, table, dims, source_cols)
        return tables[table].select(*source_cols, *[F.col(d.column).alias(_d(d.name)) for d in dims])
    # A parent measure sliced by a fact's dimensions: find a fact under this
    # table that reaches every requested dimension, reduce it to distinct
    # (parent key, dimensions), then join the distinct parent values a measure needs.
    for rel in _children(table):
        fact = rel.child
        fact_reach = {fact} | {r.parent for r in _parents(fact)}
        if owners <= fact_reach:
            key = rel.parent_key
            fact_dims = [d for d in dims if d.table != table]
            own_dims = [d for d in dims if d.table == table]
            bridge = (
                _fact_with_parent_dims(tables, fact, fact_dims, [rel.child_key])
                .select(F.col(rel.child_key).alias("__fk"), *[F.col(_d(d.name)) for d in fact_dims])
                .distinct()
            )
            cols = sorted({*source_cols, *[d.column for d in own_dims]} - {key})
            # A key with several spans or plans keeps each of them, so no slice loses it.
            parent = tables[table].select(key, *cols).distinct()
            joined = parent.join(bridge, parent[key] == bridge["__fk"], "left")
            return joined.select(
                *source_cols,
                *[F.col(d.column).alias(_d(d.name)) for d in own_dims],
                *[F.col(_d(d.name)) for d in fact_dims],
            )
    raise ValueError(f"measures of {table} have no defined grain for dimensions {[d.name for d in dims]}")


_SOURCE_COLUMNS = {
    "member_count": ["member_id"],
    "active_member_count": ["member_id", "enrollment_end"],
    "total_paid_amount": ["paid_amt"],
    "total_billed_amount": ["billed_amt"],
    "total_allowed_amount": ["allowed_amt"],
    "claim_count": ["claim_id"],
    "avg_paid_per_claim": ["paid_amt"],
    "total_pharmacy_spend": ["paid_amt"],
    "rx_count": ["rx_id"],
    "avg_days_supply": ["days_supply"],
    "avg_pharmacy_cost_per_fill": ["paid_amt"],
    "avg_cost_benchmark": ["avg_cost_per_visit"],
    "provider_count": ["provider_id"],
}


@dataclass(frozen=True)
class Between:
    """A filter that keeps values from ``first`` to ``last``, both included; None leaves that side open."""

    first: object = None
    last: object = None


def _matches(value: Column, wanted: object) -> Column:
    """Whether a dimension passes a filter: a single value, a list of values or a range."""
    if isinstance(wanted, Between):
        kept = F.lit(True) if wanted.first is None else value >= F.lit(wanted.first)
        return kept if wanted.last is None else kept & (value <= F.lit(wanted.last))
    if isinstance(wanted, (list, tuple, set, frozenset)):
        known = [w for w in wanted if w is not None]
        return value.isin(known) | value.isNull() if len(known) < len(wanted) else value.isin(known)
    return value.eqNullSafe(F.lit(wanted))


# Units a date dimension can be grouped by, as the date each unit starts on.
GRAINS = {"month": "MM", "quarter": "QUARTER", "year": "YEAR"}


@dataclass
class _Slice:
    table: str
    measures: list[Measure] = field(default_factory=list)


def metric_query(
    tables: dict[str, DataFrame],
    measures: list[str],
    dimensions: list[str] = (),
    filters: dict[str, object] | None = None,
    order: list[tuple[str, bool]] | None = None,
    limit: int | None = None,
    grains: dict[str, str] | None = None,
) -> DataFrame:
    """Named measures sliced by named dimensions.

    ``tables`` maps the four table names to DataFrames.  ``filters`` maps a
    dimension name to a value the dimension must equal (NULL matches NULL), a list of
    such values, or a range (:class:`Between`).  ``grains`` groups a date dimension by
    ``month``, ``quarter`` or ``year``; it then holds the first day, while filters still see the date.
    ``order`` lists (name, descending) pairs; NULLs sort last.  Raises
    ``ValueError`` when a measure cannot be sliced by a dimension, such as
    pharmacy spend by service type, because the two tables share no grain.
    """
    filters = dict(filters or {})
    grains = dict(grains or {})
    for name, unit in grains.items():
        if unit not in GRAINS or name not in dimensions:
            raise ValueError(f"cannot group {name!r} by {unit!r}")
    dims = [dimension(n) for n in dimensions]
    filter_dims = [dimension(n) for n in filters if n not in dimensions]
    wanted = [measure(n) for n in measures]
    slices: dict[str, _Slice] = {}
    for m in wanted:
        slices.setdefault(m.table, _Slice(m.table)).measures.append(m)

    results = []
    for sl in slices.values():
        source = sorted({c for m in sl.measures for c in _SOURCE_COLUMNS[m.name]})
        base = _measure_base(tables, sl.table, dims + filter_dims, source)
        for name, value in filters.items():
            base = base.where(_matches(F.col(_d(name)), value))
        for name, unit in grains.items():
            base = base.withColumn(_d(name), F.trunc(_d(name), GRAINS[unit]))
        aggs = [m.build().alias(m.name) for m in sl.measures]
        if dims:
            agg = base.groupBy(*[_d(d.name) for d in dims]).agg(*aggs)
            agg = agg.select(*[F.col(_d(d.name)).alias(d.name) for d in dims], *[m.name for m in sl.measures])
        else:
            agg = base.agg(*aggs)
        results.append(agg)

    merged = results[0]
    for df in results[1:]:
        if dims:
            cond = [merged[d.name].eqNullSafe(df[d.name]) for d in dims]
            joined = merged.alias("_l").join(df.alias("_r"), cond, "full")
            keep = [F.coalesce(F.col(f"_l.{d.name}"), F.col(f"_r.{d.name}")).alias(d.name) for d in dims]
            others = [F.col(f"_l.{c}") for c in merged.columns if c not in dimensions]
            others += [F.col(f"_r.{c}") for c in df.columns if c not in dimensions]
            merged = joined.select(*keep, *others)
        else:
            merged = _attach_row(merged, df)
    counts = [m.name for m in wanted if m.kind == "count"]
    if counts:
        merged = merged.fillna(0, subset=counts)
    merged = merged.select(*[d.name for d in dims], *[m.name for m in wanted])
    if order:
        merged = merged.orderBy(*[(F.col(n).desc_nulls_last() if desc else F.col(n).asc_nulls_last()) for n, desc in order])
    if limit is not None:
        merged = merged.limit(limit)
    return merged


def _attach_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to another one-row aggregate as scalar subqueries."""
    packed = right.select(F.struct(*right.columns).alias("_r")).scalar()
    return left.select(*left.columns, *[packed.getField(c).alias(c) for c in right.columns])


def _payer_tables(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame, providers: DataFrame) -> dict:
    return {MEMBERS: members, MEDICAL: medical_claims, PHARMACY: pharmacy_claims, PROVIDERS: providers}


def measure_totals(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame, providers: DataFrame) -> DataFrame:
    """All thirteen measures over whole tables, each at its own table's grain, as one row."""
    tables = _payer_tables(members, medical_claims, pharmacy_claims, providers)
    out = metric_query(tables, [m.name for m in MEASURES])
    return out.select(
        F.col("member_count").cast("bigint"),
        F.col("active_member_count").cast("bigint"),
        "total_paid_amount",
        "total_billed_amount",
        "total_allowed_amount",
        F.col("claim_count").cast("bigint"),
        "avg_paid_per_claim",
        "total_pharmacy_spend",
        F.col("rx_count").cast("bigint"),
        F.col("avg_days_supply").cast("double"),
        "avg_pharmacy_cost_per_fill",
        "avg_cost_benchmark",
        F.col("provider_count").cast("bigint"),
    )


def cost_by_plan_type(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """Member count, medical and pharmacy totals by plan type, each at its own table's grain."""
    tables = {MEMBERS: members, MEDICAL: medical_claims, PHARMACY: pharmacy_claims}
    out = metric_query(
        tables,
        ["member_count", "total_paid_amount", "claim_count", "total_pharmacy_spend", "rx_count"],
        ["plan_type"],
    )
    return out.select(
        "plan_type",
        F.col("member_count").cast("bigint"),
        "total_paid_amount",
        F.col("claim_count").cast("bigint"),
        "total_pharmacy_spend",
        F.col("rx_count").cast("bigint"),
    )


def member_360(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """One row per member with medical, pharmacy and combined paid amounts and counts.

    Each claim table is aggregated per member on its own (partial aggregation
    before the shuffle), and the three member-keyed results are joined, so the
    two claim tables never multiply each other.
    """
    people = one_row_per_key(members, "member_id", ["name", "plan_id", "chronic_condition"])
    med = medical_claims.groupBy("member_id").agg(
        F.sum("paid_amt").alias("medical_paid"), F.count_distinct("claim_id").alias("medical_claims")
    )
    rx = pharmacy_claims.groupBy("member_id").agg(F.sum("paid_amt").alias("pharmacy_paid"), F.count_distinct("rx_id").alias("fills"))
    out = people.join(med, "member_id", "left").join(rx, "member_id", "left")
    zero = F.lit(0).cast("decimal(20,2)")
    total = F.when(
        F.col("medical_paid").isNull() & F.col("pharmacy_paid").isNull(), F.lit(None).cast("decimal(21,2)")
    ).otherwise(F.coalesce("medical_paid", zero) + F.coalesce("pharmacy_paid", zero))
    return out.select(
        "member_id",
        "name",
        "plan_id",
        "chronic_condition",
        "medical_paid",
        F.coalesce("medical_claims", F.lit(0)).cast("bigint").alias("medical_claims"),
        "pharmacy_paid",
        F.coalesce("fills", F.lit(0)).cast("bigint").alias("fills"),
        total.cast("decimal(21,2)").alias("total_paid"),
    )


def claim_detail_view(medical_claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Claim lines with their member's and provider's named dimensions; no claim is dropped or repeated."""
    mem = stored_row_per_key(members, "member_id", ["name", "gender", "plan_type", "chronic_condition"]).withColumnRenamed(
        "name", "member_name"
    )
    prv = stored_row_per_key(providers, "provider_id", ["name", "specialty", "network_status"]).withColumnRenamed(
        "name", "provider_name"
    )
    claims = medical_claims.select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "icd10_code",
        "procedure_code",
        "claim_status",
        "service_type",
        "paid_amt",
    )
    return claims.join(mem, "member_id", "left").join(prv, "provider_id", "left").select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "icd10_code",
        "procedure_code",
        "claim_status",
        "service_type",
        "paid_amt",
        "member_name",
        "gender",
        "plan_type",
        "chronic_condition",
        "provider_name",
        "specialty",
        "network_status",
    )


def members_without_claims(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """Members lacking medical claims, pharmacy fills, or both, with flags saying which."""
    ids = members.select("member_id").distinct()
    med = medical_claims.select("member_id").distinct().withColumn("has_medical", F.lit(True))
    rx = pharmacy_claims.select("member_id").distinct().withColumn("has_pharmacy", F.lit(True))
    out = ids.join(med, "member_id", "left").join(rx, "member_id", "left").select(
        "member_id",
        F.coalesce("has_medical", F.lit(False)).alias("has_medical"),
        F.coalesce("has_pharmacy", F.lit(False)).alias("has_pharmacy"),
    )
    return out.where(~(F.col("has_medical") & F.col("has_pharmacy")))


def active_member_roster(members: DataFrame) -> DataFrame:
    """Currently enrolled (NULL end date) members per plan with their earliest start date."""
    active = members.where(F.col("enrollment_end").isNull())
    return active.groupBy("member_id", "plan_id").agg(
        F.min("plan_type").alias("plan_type"), F.min("enrollment_start").alias("enrollment_start")
    )


def key_violations(members: DataFrame, providers: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """Duplicate keys and orphan foreign keys against the model's declared keys and relationships."""

    def duplicates(name: str, df: DataFrame, key: str) -> DataFrame:
        held = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return held.agg(
            F.lit(f"{name}_duplicate_key").alias("check"),
            F.count(F.lit(1)).alias("keys"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        )

    def orphans(name: str, fact: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
        keys = parent.select(F.col(pk).alias(fk)).distinct()
        missing = fact.where(F.col(fk).isNotNull()).select(fk).join(keys, fk, "left_anti")
        return missing.agg(
            F.lit(name).alias("check"), F.count_distinct(fk).alias("keys"), F.count(F.lit(1)).alias("rows")
        )

    parts = [
        duplicates("members", members, "member_id"),
        duplicates("providers", providers, "provider_id"),
        duplicates("medical_claims", medical_claims, "claim_id"),
        duplicates("pharmacy_claims", pharmacy_claims, "rx_id"),
        orphans("medical_claims_orphan_member", medical_claims, "member_id", members, "member_id"),
        orphans("medical_claims_orphan_provider", medical_claims, "provider_id", providers, "provider_id"),
        orphans("pharmacy_claims_orphan_member", pharmacy_claims, "member_id", members, "member_id"),
        orphans("pharmacy_claims_orphan_prescriber", pharmacy_claims, "prescriber_id", providers, "provider_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("keys").cast("bigint"), F.col("rows").cast("bigint"))


def fill_detail_view(pharmacy_claims: DataFrame, members: DataFrame, providers: DataFrame, formulary: DataFrame) -> DataFrame:
    """Fills with their member's dimensions, prescriber specialty and formulary tier; no fill is dropped or repeated.

    The formulary is a fixed rule table, reduced to one row per dash-free NDC
    and broadcast after a size check; members and providers are reduced to
    one row per key before their left joins.
    """
    from payerlens.functions.columns import ndc_key
    from payerlens.operators.joins import bounded_broadcast

    mem = stored_row_per_key(members, "member_id", ["name", "plan_type", "chronic_condition"]).withColumnRenamed("name", "member_name")
    prv = stored_row_per_key(providers, "provider_id", ["specialty"]).select(
        F.col("provider_id").alias("prescriber_id"), F.col("specialty").alias("prescriber_specialty")
    )
    form = one_row_per_key(formulary.withColumn("_ndc", ndc_key("ndc_code")), "_ndc", ["tier", "is_maintenance"])
    fills = pharmacy_claims.select(
        "rx_id", "member_id", "drug_name", "ndc_code", "drug_class", "days_supply", "paid_amt", "fill_date", "prescriber_id"
    ).withColumn("_ndc", ndc_key("ndc_code"))
    out = (
        fills.join(mem, "member_id", "left")
        .join(prv, "prescriber_id", "left")
        .join(bounded_broadcast(form), "_ndc", "left")
    )
    return out.select(
        "rx_id",
        "member_id",
        "drug_name",
        "ndc_code",
        "drug_class",
        "days_supply",
        "paid_amt",
        "fill_date",
        "prescriber_id",
        "member_name",
        "plan_type",
        "chronic_condition",
        "prescriber_specialty",
        "tier",
        "is_maintenance",
    )
