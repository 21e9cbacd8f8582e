import datetime as dt

from pyspark.sql import types as T

from skyledger import schema as S


def observation_rows(spark, rows):
    """Observations built from (seq, province, obs_time, temperature, precipitation, dmax, dmin) tuples.

    Every other measure is null; ``landed_at`` and ``chunk_file`` are fixed.
    """
    fields = [T.StructField("ingest_seq", T.LongType()), T.StructField(S.PROVINCE, T.StringType())]
    fields += [T.StructField(c, T.IntegerType()) for c in S.INT_MEASURES]
    fields += [T.StructField(c, T.DoubleType()) for c in S.DOUBLE_MEASURES]
    fields += [T.StructField(c, T.StringType()) for c in S.SUN_COLUMNS]
    fields += [T.StructField("obs_time", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
               T.StructField("chunk_file", T.StringType())]
    schema = T.StructType(fields)
    out = []
    for seq, prov, time_text, temp, rain, dmax, dmin in rows:
        rec = {f.name: None for f in fields}
        rec.update({"ingest_seq": seq, S.PROVINCE: prov, "obs_time": time_text, "temperature_2m": temp,
                    "precipitation": rain, "daily_temperature_2m_max": dmax, "daily_temperature_2m_min": dmin,
                    "landed_at": dt.datetime(2025, 1, 1), "chunk_file": "climate_data/chunks/c0.csv"})
        out.append(tuple(rec[f.name] for f in fields))
    return spark.createDataFrame(out, schema)


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]
