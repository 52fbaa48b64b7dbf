from pyspark.sql import functions as F

from payerlens.plans import quality
from payerlens.sources.tables import Tables
from payerlens.streaming import care_gaps


def test_closing_the_last_gap_empties_the_worklist(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    results = quality.all_measures(t.members, t.medical_claims, t.pharmacy_claims, t.providers, t.labs, t.code_sets, 2024)
    no_evidence = quality.all_measures(
        t.members, t.medical_claims.limit(0), t.pharmacy_claims.limit(0), t.providers, t.labs.limit(0), t.code_sets, 2024
    )
    closed = no_evidence.where("open_gap").select("member_id").distinct().join(
        results.where("open_gap").select("member_id"), "member_id", "left_anti"
    )
    member = closed.agg(F.min("member_id")).first()[0]
    only = t.members.where(F.col("member_id") == member)
    landing = {}
    for name in care_gaps.SOURCES:
        landing[name] = f"{tmp_path}/{name}"
        getattr(t, name).where(F.col("member_id") == member).coalesce(1).write.parquet(landing[name])

    def update(paths):
        care_gaps.start_rolling_care_gaps(
            spark, paths, only, t.providers, t.code_sets, 2024, f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return care_gaps.current_worklist(spark, f"{tmp_path}/out").count()

    assert care_gaps._latest_versions(spark, f"{tmp_path}/out") == {}
    assert update(landing) == 0
    bucket = spark.range(1).select(care_gaps._bucket(F.lit(member))).first()[0]
    versions = care_gaps._latest_versions(spark, f"{tmp_path}/out")
    assert {b for b, v in versions.items() if v >= 0} == {bucket}
    assert care_gaps._state(spark, f"{tmp_path}/out", {bucket: -1}).count() == 1


def test_a_batch_reads_only_its_buckets(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"M{i}", None, "HBA1C", None, None) for i in range(200)], care_gaps.LAB_SCHEMA)
    care_gaps._write_buckets(rows.withColumn("bucket", care_gaps._bucket(F.col("member_id"))), f"{tmp_path}/store/labs", "batch_id", 0)
    some = care_gaps.stored_evidence(spark, str(tmp_path), "labs", [3, 4])
    expected = rows.where(care_gaps._bucket(F.col("member_id")).isin(3, 4))
    assert sorted(r.lab_id for r in some.collect()) == sorted(r.lab_id for r in expected.collect())
    folders = {f.split("/bucket=")[1].split("/")[0] for f in some.select("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert folders <= {"3", "4"}
    pruned = some._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert pruned.startswith("[bucket")


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(4000).select(F.concat(F.lit("M"), "id").alias("member_id"), F.lit(1).alias("bucket"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        care_gaps._write_buckets(rows, f"{tmp_path}/store", "batch_id", 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{tmp_path}/store")
    assert stored.count() == 4000
    assert stored.select("_metadata.file_path").distinct().count() > 1
