"""Only rows whose keys are repeated or asked for are brought together; all others stay where they lie."""

from pyspark.sql import functions as F

from skyledger import schema as S
from skyledger.operators import clean
from skyledger.operators.clean import sort_tasks, sorted_history
from skyledger.operators.history import one_row_per_key
from skyledger.sinks.mart_store import RAW, write_mart
from tests.helpers import observation_rows


def _rows(spark):
    """Keys 0 to 999, of which 0 to 9 come twice, in four partitions."""
    return spark.range(0, 1010, 1, 4).select((F.col("id") % 1000).alias("key"), F.col("id").alias("seq"))


def test_rows_of_single_keys_are_not_moved(spark):
    sizes = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for size in sizes:
        spark.conf.set(size, "-1")
    try:
        rows = _rows(spark).withColumn("was_in", F.spark_partition_id())
        for latest, ends in ((False, range(1000)), (True, range(10, 1010))):
            kept = one_row_per_key(rows, latest, ["key"], "seq").withColumn("is_in", F.spark_partition_id()).collect()
            assert sorted(r["seq"] for r in kept) == list(ends)
            assert sum(r["was_in"] == r["is_in"] for r in kept) >= 980
    finally:
        for size in sizes:
            spark.conf.unset(size)


def test_a_large_history_is_sorted_by_many_tasks_in_one_order(spark):
    hour = F.timestamp_seconds(F.col("id") * 17 % 3000 * 3600).cast("timestamp_ntz")
    history = spark.range(0, 3000, 1, 4).select(F.concat(F.lit("place "), F.col("id") % 7).alias(S.PROVINCE),
                                                F.when(F.col("id") % 50 > 0, hour).alias(S.TS))
    ordered = sorted_history(history, rows=2_950_000)
    assert ordered.rdd.getNumPartitions() == 30
    got = [tuple(r) for r in ordered.collect()]
    assert len(got) == 3000 and got == sorted(got, key=lambda r: (r[0], r[1] is None, str(r[1])))
    assert [sort_tasks(n) for n in (0, 250_000, 174_000_000, 900_000_000)] == [1, 3, 200, 901]


def test_a_year_of_the_mart_is_sorted_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_A_TASK", 50)
    times = [f"2020-01-{day:02d} {hour:02d}:00" for day in range(1, 11) for hour in range(24)] + ["no time"]
    landed = observation_rows(spark, [(i, "A", text, float(i), 0.0, 1.0, 1.0) for i, text in enumerate(times)])
    mart = write_mart(spark, landed, scratch + "/mart")
    files = mart.objects[RAW].groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.min(S.TS).alias("first"), F.max(S.TS).alias("last")).orderBy("first").collect()
    assert len(files) >= 4 and sum(f["n"] for f in files) == 240
    assert all(a["last"] < b["first"] for a, b in zip(files, files[1:]))
    assert (mart.rows_read, mart.rows_dropped) == (241, 1)
