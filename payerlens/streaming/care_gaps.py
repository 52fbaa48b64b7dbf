"""Keep the care-gap worklist current while medical claims, fills and lab results stream in.

The three fact streams are united into one, so one query with one checkpoint
orders all updates.  Evidence and worklist are stored by member bucket, a hash of the
member id.  Each micro-batch:

1. appends its rows to per-source evidence stores, partitioned by bucket and batch id
   (a replayed batch overwrites its own partitions, so nothing is counted twice);
2. recomputes the seven measures only for the members the batch touches, over
   their complete evidence so far (a member's measures depend only on that
   member's rows plus the fixed members, providers and code set tables);
3. writes a new version of the touched buckets: their previous version
   without the touched members, plus their recomputed gaps.

Buckets that a batch doesn't touch are neither read nor written, so a small batch stays
cheap however long the history is.  Late claims for earlier dates simply become evidence of
their member at the next batch, closing the gap; repeated rows change no measure.  The worklist
starts from the members table with no evidence, so members without any
claims still show their open gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from payerlens.operators.joins import one_row_per_key
from payerlens.plans import quality
from payerlens.session import write_aside
from payerlens.sources.tables import PAYER_COLUMNS

LAB_SCHEMA = "lab_id bigint, member_id string, result_date date, test string, result_value decimal(5,1), unit string"
SOURCES = {
    "medical_claims": ", ".join(f"{n} {k}" for n, k, _ in PAYER_COLUMNS["medical_claims"]),
    "pharmacy_claims": ", ".join(f"{n} {k}" for n, k, _ in PAYER_COLUMNS["pharmacy_claims"]),
    "labs": LAB_SCHEMA,
}
BUCKETS = 32
TASKS_PER_BUCKET = 8
GAP_SCHEMA = "member_id string, pcp string, gap_count int, open_gaps array<string>"


def _gaps(results: DataFrame, members: DataFrame) -> DataFrame:
    gaps = (
        results.where(F.col("open_gap"))
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set("measure")).alias("open_gaps"))
        .withColumn("gap_count", F.size("open_gaps").cast("int"))
    )
    pcp = one_row_per_key(members, "member_id", ["pcp"])
    return gaps.join(pcp, "member_id", "left").select("member_id", "pcp", "gap_count", "open_gaps")


def _bucket(member_id: Column) -> Column:
    return F.pmod(F.xxhash64(member_id), F.lit(BUCKETS)).cast("int")


def _write_buckets(df: DataFrame, path: str, part: str, value: int) -> None:
    """Write rows with a ``bucket`` under the partition ``part`` = ``value``, replacing only those partitions.

    Large buckets are written by several tasks; small ones are put together again, so they don't leave many small files.
    """
    rows = df.withColumn(part, F.lit(value).cast("long")).repartition("bucket", F.pmod(F.hash("member_id"), F.lit(TASKS_PER_BUCKET)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", part).parquet(path)


def stored_evidence(spark: SparkSession, target: str, source: str, buckets: list[int]) -> DataFrame:
    """All rows of ``source`` that have arrived for the members of ``buckets``; other buckets' files are not read."""
    try:
        store = spark.read.schema(SOURCES[source] + ", bucket int, batch_id long").parquet(f"{target}/store/{source}")
    except AnalysisException:
        return spark.createDataFrame([], SOURCES[source])
    return store.where(F.col("bucket").isin(buckets)).drop("bucket", "batch_id")


def _latest_versions(spark: SparkSession, target: str, before: int | None = None) -> dict[int, int]:
    """The newest finished version of each bucket, of those before batch ``before`` if given."""
    try:
        versions = spark.read.schema("bucket int, version long").parquet(f"{target}/versions")
    except AnalysisException:
        return {}
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return {r.bucket: r.version for r in versions.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def _state(spark: SparkSession, target: str, versions: dict[int, int]) -> DataFrame:
    """The gaps of the given buckets at the given versions."""
    try:
        state = spark.read.schema(GAP_SCHEMA + ", bucket int, version long").parquet(f"{target}/state")
    except AnalysisException:
        return spark.createDataFrame([], GAP_SCHEMA + ", bucket int")
    wanted = F.lit(False)
    for version in sorted(set(versions.values())):
        wanted = wanted | ((F.col("version") == version) & F.col("bucket").isin([b for b, v in versions.items() if v == version]))
    return state.where(wanted).drop("version")


def _write_state(df: DataFrame, target: str, version: int, buckets: list[int]) -> None:
    """Write one version of ``buckets``, then record it apart from its rows: a bucket without any gap has a version too."""
    _write_buckets(df, f"{target}/state", "version", version)
    done = df.sparkSession.createDataFrame([(b, version) for b in buckets], "bucket int, version long")
    done.coalesce(1).write.mode("append").parquet(f"{target}/versions")


def start_rolling_care_gaps(
    spark: SparkSession,
    landing: dict[str, str],
    members: DataFrame,
    providers: DataFrame,
    code_sets: DataFrame,
    year: int,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the rolling worklist over landing folders for ``medical_claims``, ``pharmacy_claims`` and ``labs``."""
    if not _latest_versions(spark, target):
        empty = {s: spark.createDataFrame([], SOURCES[s]) for s in SOURCES}
        initial = quality.all_measures(
            members, empty["medical_claims"], empty["pharmacy_claims"], providers, empty["labs"], code_sets, year
        )
        _write_state(_gaps(initial, members).withColumn("bucket", _bucket(F.col("member_id"))), target, -1, list(range(BUCKETS)))

    streams = []
    for source, path in landing.items():
        reader = spark.readStream.schema(SOURCES[source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        rows = reader.parquet(path)
        # A row fills the column of its source and leaves the others empty.
        columns = [(F.struct(*rows.columns) if s == source else F.lit(None).cast(f"struct<{SOURCES[s]}>")).alias(s) for s in SOURCES]
        streams.append(rows.select("member_id", *columns))
    envelope = streams[0]
    for s in streams[1:]:
        envelope = envelope.unionByName(s)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            for source in SOURCES:
                rows = batch.where(F.col(source).isNotNull()).select(f"{source}.*").withColumn("bucket", _bucket(F.col("member_id")))
                _write_buckets(rows, f"{target}/store/{source}", "batch_id", batch_id)
            # Many steps below ask for these members, which are few beside the rows of the batch.
            touched = write_aside(batch.where(F.col("member_id").isNotNull()).select("member_id").distinct(), "touched-members")
            buckets = sorted(r.bucket for r in touched.select(_bucket(F.col("member_id")).alias("bucket")).distinct().collect())
            evidence = {s: stored_evidence(session, target, s, buckets).join(touched, "member_id", "left_semi") for s in SOURCES}
            scoped_members = members.join(touched, "member_id", "left_semi")
            results = quality.all_measures(
                scoped_members,
                evidence["medical_claims"],
                evidence["pharmacy_claims"],
                providers,
                evidence["labs"],
                code_sets,
                year,
            )
            previous = {b: v for b, v in _latest_versions(session, target, before=batch_id).items() if b in buckets}
            kept = _state(session, target, previous).join(touched, "member_id", "left_anti")
            found = _gaps(results, scoped_members).withColumn("bucket", _bucket(F.col("member_id")))
            _write_state(kept.unionByName(found), target, batch_id, buckets)
        finally:
            batch.unpersist()

    writer = envelope.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_worklist(spark: SparkSession, target: str) -> DataFrame:
    """The latest worklist version, ranked within each PCP by gap count then member id."""
    return quality.rank_worklist(_state(spark, target, _latest_versions(spark, target)).drop("bucket"))
