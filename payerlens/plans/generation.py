"""Synthetic payer tables of any size, drawn from the distributions of given ones.

Every generated row takes its categories, codes and amounts from a donor row of the
given table, so shares, correlations and dirty values stay as they are, at any size.
Ids, names, dates, birthdays and amounts are made anew.

* Members and providers are drawn systematically: the donors are sorted by their main
  category and otherwise by chance, and the new rows pick donors at equal steps.  No
  share can drift by more than a few rows, however many are wanted.
* A member's number of claims and fills comes from a given member at the same place of
  the same order, so it fits the member's condition.
* Each claim and fill draws a donor by a hash of its id.

Donors are found by their number, which spreads evenly, so no table that grows is
broadcast or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlens.operators.numbering import dense_index
from payerlens.session import write_aside
from payerlens.sources.tables import PAYER_COLUMNS, PAYER_TABLES

ID_PREFIX = {"members": "MBR", "providers": "PRV", "medical_claims": "CLM", "pharmacy_claims": "RX"}
ID_DIGITS = {"members": 9, "providers": 9, "medical_claims": 11, "pharmacy_claims": 11}

# Claims and fills are dealt out to 2 ** SLICE_BITS slices when they are drawn as donors.
SLICE_BITS = 12

# Fields whose shares the report compares.
REPORTED = {
    "members": ("gender", "plan_type", "chronic_condition"),
    "providers": ("specialty", "network_status"),
    "medical_claims": ("claim_status", "service_type"),
    "pharmacy_claims": ("drug_class", "days_supply"),
}
PER_MEMBER = {"claims_per_member": ("medical_claims", "claim_id"), "fills_per_member": ("pharmacy_claims", "rx_id")}


def numbered_id(table: str, number: Column) -> Column:
    """An id such as MBR000000042; numbers beyond the usual width keep all their digits."""
    digits, width = number.cast("string"), ID_DIGITS[table]
    return F.concat(F.lit(ID_PREFIX[table]), F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits))


def next_number(df: DataFrame, key: str) -> int:
    """The first number above those in the ids of ``df``, so that new ids are new."""
    return (df.agg(F.max(F.regexp_extract(key, r"(\d{1,18})$", 1).try_cast("long"))).first()[0] or 0) + 1


def _chance(*of: Column | str) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.pmod(F.xxhash64(*of), F.lit(2**40)) / float(2**40)


def _within(index: Column, wanted: int, available: int) -> Column:
    """The donor at the same relative place as row ``index`` of ``wanted``."""
    return F.floor((index.cast("double") + 0.5) / wanted * available).cast("long")


def _new_name(first: Column, last: Column) -> Column:
    """The first word of one name with the last word of another; without one of them, the other's."""
    words = lambda name: F.split(F.trim(name), r"\s+")
    return F.coalesce(F.concat_ws(" ", F.element_at(words(first), 1), F.element_at(words(last), -1)), first, last)


def _moved(date: Column, seed: Column, days: int) -> Column:
    """The date moved by up to ``days`` either way."""
    return F.date_add(date, (F.floor(seed * (2 * days + 1)) - days).cast("int"))


def _same_month(date: Column, seed: Column) -> Column:
    """Another day of the month, so that seasons stay."""
    return F.date_add(F.trunc(date, "MM"), F.floor(seed * F.dayofmonth(F.last_day(date))).cast("int"))


def _scaled(amount: Column, seed: Column) -> Column:
    """The amount lowered by up to a tenth; missing and negative ones count as 0."""
    return F.round(F.greatest(F.coalesce(amount, F.lit(0).cast("decimal(10,2)")), F.lit(0)) * (F.lit(1) - seed / 10), 2).cast("decimal(10,2)")


def uses_per_member(members: DataFrame, medical_claims: DataFrame, pharmacy_claims: DataFrame) -> DataFrame:
    """For every distinct member: ``claims_per_member`` and ``fills_per_member``, 0 included."""
    facts = {"medical_claims": medical_claims, "pharmacy_claims": pharmacy_claims}
    out = members.select("member_id").distinct()
    for name, (table, key) in PER_MEMBER.items():
        # Dealt out by member first, rows are shuffled once, not by id and then by member.
        rows = facts[table].where(F.col("member_id").isNotNull()).select("member_id", key).repartition("member_id")
        used = rows.groupBy("member_id").agg(F.count_distinct(key).alias(name))
        out = out.join(used, "member_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return out


def _people(given: dict[str, DataFrame], members: int) -> DataFrame:
    """New members with the number of claims and fills each will have."""
    place = [F.col("chronic_condition"), F.xxhash64("member_id", "plan_id", "enrollment_start")]
    rows = dense_index(given["members"], place, "donor")
    known = given["members"].groupBy("member_id").agg(F.min("chronic_condition").alias("condition"), F.min("name").alias("other_name"))
    uses = uses_per_member(given["members"], given["medical_claims"], given["pharmacy_claims"]).join(known, "member_id")
    persons = dense_index(uses.drop("member_id"), [F.col("condition"), F.xxhash64("other_name", "claims_per_member")], "person")
    start = next_number(given["members"], "member_id")
    spark = rows.sparkSession
    new = spark.range(members).select(
        "id", _within(F.col("id"), members, rows.count()).alias("donor"), _within(F.col("id"), members, persons.count()).alias("person")
    )
    drawn = new.join(rows, "donor").join(persons, "person")
    seed = lambda what: _chance("id", F.lit(what))
    begin = _moved(F.col("enrollment_start"), seed("start"), 15)
    made = {
        "member_id": numbered_id("members", F.col("id") + start),
        "name": _new_name(F.col("name"), F.col("other_name")),
        "dob": _moved(F.col("dob"), seed("dob"), 180),
        "enrollment_start": begin,
        "enrollment_end": F.greatest(_moved(F.col("enrollment_end"), seed("end"), 15), F.when(F.col("enrollment_end").isNotNull(), begin)),
    }
    columns = [made.get(c, F.col(c)).alias(c) for c, _, _ in PAYER_COLUMNS["members"]]
    return drawn.select("id", "claims_per_member", "fills_per_member", *columns)


def _doctors(given: DataFrame, providers: int) -> DataFrame:
    donors = dense_index(given, [F.col("specialty"), F.xxhash64("provider_id", "npi")], "donor")
    count = donors.count()
    others = donors.select(F.pmod(F.col("donor") + 1 + count // 2, F.lit(max(1, count))).alias("donor"), F.col("name").alias("other_name"))
    start = next_number(given, "provider_id")
    new = donors.sparkSession.range(providers).select("id", _within(F.col("id"), providers, count).alias("donor"))
    cost = F.when(F.col("avg_cost_per_visit").isNotNull(), _scaled(F.col("avg_cost_per_visit"), _chance("id", F.lit("cost"))))
    made = {
        "provider_id": numbered_id("providers", F.col("id") + start),
        "name": _new_name(F.col("name"), F.col("other_name")),
        "npi": F.when(F.col("npi").isNotNull(), F.lpad(F.floor(_chance("id", F.lit("npi")) * 10**10).cast("string"), 10, "1")),
        "avg_cost_per_visit": cost,
    }
    return new.join(donors, "donor").join(others, "donor").select(*[made.get(c, F.col(c)).alias(c) for c, _, _ in PAYER_COLUMNS["providers"]])


def with_donors(new: DataFrame, donors: DataFrame, by: list[str]) -> DataFrame:
    """Each ``number`` of ``new`` with the row of ``donors`` at place ``donor`` in the order of a hash of ``by``.

    The first bits of the hash cut the donors into slices.  Their sizes tell which slice holds a place, so
    numbers and donors meet there in one shuffle, and donors are numbered only where they have arrived.
    """
    hashed = donors.withColumn("_hash", F.xxhash64(*by)).withColumn("_slice", F.shiftright("_hash", 64 - SLICE_BITS))
    # One row per slice, so these tables stay small.
    sizes = hashed.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    end = F.sum("_rows").over(Window.orderBy("_slice"))
    step = max(1, donors.count() >> SLICE_BITS)
    block = lambda place: F.floor(place / step)
    slices = sizes.select("_slice", (end - F.col("_rows")).alias("_start"), end.alias("_end"))
    slices = slices.withColumn("_block", F.explode(F.sequence(block(F.col("_start")), block(F.col("_end") - 1))))
    asking = new.withColumn("_block", block(F.col("donor"))).join(F.broadcast(slices), "_block")
    asking = asking.where((F.col("donor") >= F.col("_start")) & (F.col("donor") < F.col("_end")))
    asking = asking.select("_slice", "number", (F.col("donor") - F.col("_start")).alias("_place"))

    given = hashed.select("_slice", "_hash", F.struct(*[c for c in donors.columns if c not in by]).alias("_donor"))
    rows = given.unionByName(asking, allowMissingColumns=True)
    is_number, here = F.col("number").isNotNull(), Window.partitionBy("_slice")
    rows = rows.withColumn("_place", F.coalesce("_place", F.row_number().over(here.orderBy(is_number, "_hash")) - 1))
    upto = here.orderBy("_place", is_number).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_donor", F.last("_donor", ignorenulls=True).over(upto)).where(is_number).select("number", "_donor.*")


def _events(people: DataFrame, count: str, table: str, given: dict[str, DataFrame], providers: int) -> DataFrame:
    """One row per claim or fill of the new members, each with a donor row and a new provider.

    The donor's provider has as many successors as there are new providers for each given
    one, so a provider with many claims leaves successors with many.
    """
    key, provider = PAYER_COLUMNS[table][0][0], "provider_id" if table == "medical_claims" else "prescriber_id"
    most = people.agg(F.max(count)).first()[0] or 0
    first = next_number(given[table], key)
    events = people.where(F.col(count) > 0).select("id", F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias("k"))
    new = events.select((F.col("id") * most + F.col("k") + first).alias("number"))
    new = new.withColumn("donor", F.floor(_chance("number", F.lit(table)) * given[table].count()).cast("long"))
    successors = max(1, round(providers / max(1, given["providers"].select("provider_id").distinct().count())))
    successor = F.floor(_chance("number", F.lit("provider")) * successors)
    chosen = F.pmod(F.xxhash64(F.coalesce(provider, F.col("number").cast("string")), successor), F.lit(providers))
    first_provider = next_number(given["providers"], "provider_id")
    # The number tells whose event it is, so no member ids are shuffled.
    member = F.floor((F.col("number") - first) / max(1, most)) + next_number(given["members"], "member_id")
    # Ids in order take much less room in the stored table and where it is shuffled.
    return with_donors(new, given[table], [key, "member_id"]).sortWithinPartitions("number").select(
        "*", numbered_id("members", member).alias("new_member"), numbered_id("providers", chosen + first_provider).alias("new_provider")
    )


def _claims(events: DataFrame) -> DataFrame:
    seed = lambda what: _chance("number", F.lit(what))
    denied = F.coalesce(F.upper(F.trim("claim_status")) == "DENIED", F.lit(False))
    paid = F.when(denied, F.lit(0).cast("decimal(10,2)")).otherwise(_scaled(F.col("paid_amt"), seed("amount")))
    allowed = F.greatest(_scaled(F.col("allowed_amt"), seed("amount")), paid)
    made = {
        "claim_id": numbered_id("medical_claims", F.col("number")),
        "member_id": F.col("new_member"),
        "provider_id": F.col("new_provider"),
        "service_date": _same_month(F.col("service_date"), seed("date")),
        "paid_amt": paid,
        "allowed_amt": allowed,
        "billed_amt": F.greatest(_scaled(F.col("billed_amt"), seed("amount")), allowed),
    }
    return events.select(*[made.get(c, F.col(c)).alias(c) for c, _, _ in PAYER_COLUMNS["medical_claims"]])


def _fills(events: DataFrame) -> DataFrame:
    seed = lambda what: _chance("number", F.lit(what))
    made = {
        "rx_id": numbered_id("pharmacy_claims", F.col("number")),
        "member_id": F.col("new_member"),
        "prescriber_id": F.col("new_provider"),
        "fill_date": _same_month(F.col("fill_date"), seed("date")),
        "paid_amt": F.when(F.col("paid_amt").isNotNull(), _scaled(F.col("paid_amt"), seed("amount"))),
    }
    return events.select(*[made.get(c, F.col(c)).alias(c) for c, _, _ in PAYER_COLUMNS["pharmacy_claims"]])


def generate(spark: SparkSession, given: dict[str, DataFrame], members: int, providers: int, target: str) -> dict[str, DataFrame]:
    """Write ``members`` members, ``providers`` providers and their claims and fills to ``<target>/<table>.parquet``.

    Earlier tables there are replaced.  Every claim and fill names a generated member
    and provider; every claim has billed >= allowed >= paid >= 0, and denied ones pay 0.
    The folder can be read like the given one.  Needs at least one given row in each
    table that is to get rows.
    """
    path = lambda table: f"{target}/{table}.parquet"

    def stored(df: DataFrame, table: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path(table))
        return spark.read.parquet(path(table))

    people = write_aside(_people(given, members), "people")
    out = {"members": stored(people.drop("id", "claims_per_member", "fills_per_member"), "members")}
    out["providers"] = stored(_doctors(given["providers"], providers), "providers")
    for table, count, finish in (("medical_claims", "claims_per_member", _claims), ("pharmacy_claims", "fills_per_member", _fills)):
        out[table] = stored(finish(_events(people, count, table, given, providers)), table)
    return out


def distribution(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, field and value (as text) of the reported fields, and members per number of claims and fills."""
    parts = []
    for table in PAYER_TABLES:
        fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in REPORTED[table]])
        parts.append(tables[table].select(F.lit(table).alias("tbl"), F.explode(fields).alias("f")).select("tbl", "f.*"))
    uses = uses_per_member(tables["members"], tables["medical_claims"], tables["pharmacy_claims"])
    counts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in PER_MEMBER])
    parts.append(uses.select(F.lit("members").alias("tbl"), F.explode(counts).alias("f")).select("tbl", "f.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("tbl", "field", "value").agg(F.count(F.lit(1)).alias("rows"))


def compare_distributions(given: dict[str, DataFrame], generated: dict[str, DataFrame]) -> DataFrame:
    """Each field's values with their rows in the given and the generated tables."""
    side = lambda tables, source: distribution(tables).select("tbl", "field", "value", F.col("rows").alias("n"), F.lit(source).alias("source"))
    both = side(given, True).unionByName(side(generated, False))
    rows = lambda source: F.coalesce(F.sum(F.when(F.col("source") == source, F.col("n"))), F.lit(0)).cast("long")
    return both.groupBy("tbl", "field", "value").agg(rows(True).alias("source_rows"), rows(False).alias("generated_rows"))
