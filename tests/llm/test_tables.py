from pyspark.sql import functions as F

from skyledger.llm.tables import stored_by


def test_joins_read_bucketed_rows_where_they_lie(spark):
    rows = spark.range(1000).select(F.col("id").alias("set"), F.concat(F.lit("text "), "id").alias("text"))
    kept = stored_by("set", rows, "bucketed_texts")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))
    asked = spark.range(0, 1000, 7).withColumnRenamed("id", "set").hint("merge")
    joined = kept.join(asked, "set")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert joined.count() == 143


def test_an_empty_table_keeps_its_columns(spark):
    kept = stored_by("set", spark.createDataFrame([], "set long, text string"), "bucketed_texts")
    assert kept.columns == ["set", "text"] and kept.count() == 0
