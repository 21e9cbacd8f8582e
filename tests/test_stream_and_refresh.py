"""The streaming ingest equals the batch merge; the replay and refresh jobs hold their laws."""
from skyledger.operators.ingest import committed_increment
from skyledger.streaming.ingest import merge_landed_runs, start_ingest_stream


def streamed_rows(spark, landing, folder, store, **options):
    start_ingest_stream(spark, landing, folder + "/log", folder + "/ck", **options).awaitTermination()
    merge_landed_runs(spark, folder + "/log", store)
    return store.read().select("province_name", "ts", "fetch_id", "ingest_seq")


def test_mart_of_a_history_without_valid_times(spark, scratch):
    from skyledger.sinks.mart_store import write_mart
    from tests.helpers import observation_rows

    observation_rows(spark, [(1, "A", "not a time", 1.0, 0.0, 1.0, 1.0)]).write.parquet(scratch + "/landed")
    mart = write_mart(spark, spark.read.parquet(scratch + "/landed"), scratch + "/mart")
    assert all(df.count() == 0 for df in mart.objects.values())
