"""Runnable jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``observations``, ``locations``, ``fetch_results``,
``manifests`` and ``gazetteer``. Jobs that store tables or files write into
a fresh folder under the session's shared output folder (see
:mod:`skyledger.session`) and return a small report read back from what they
wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import climate as C
from .operators import corrections as K
from .operators import gaps
from .operators import history as H
from .operators import ingest as I
from .operators import mart as M
from .operators import payloads as P
from .operators import places as N
from .operators.clean import clean_observations as _clean, count_invalid_times, drop_invalid_times as _drop_invalid
from .session import is_local, new_run_dir as _run_dir, shared_root
from .sources import geocode as G
from .sources import snapshot as SN
from .sources import tables as TB


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_observations(spark, data_dir)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily facts without place ids, which the summaries do not need: one pass over the history."""
    return M.daily_aggregates(_clean(_obs(spark, data_dir)))


def _with_report(result: DataFrame, report: DataFrame, name: str) -> DataFrame:
    """``result``, after ``report`` has been stored in a new run folder of the job ``name``."""
    report.write.parquet(_run_dir(result.sparkSession, name))
    return result


# Stored history: keys, marks, quality.

def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid time and its date per place."""
    return H.high_water_marks(_obs(spark, data_dir))


def drop_invalid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid time: ``ingest_seq`` and ``ts``. Stores how many rows were read and dropped."""
    obs = _obs(spark, data_dir)
    counts = obs.agg(F.count(F.lit(1)).alias("rows_read"), count_invalid_times().alias("rows_dropped"))
    return _with_report(_drop_invalid(obs).select("ingest_seq", "ts"), counts, "dropped_rows")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean hourly rows on which the mart is built, by place and time. Stores how many rows were dropped."""
    from .operators.clean import sorted_history

    obs = _obs(spark, data_dir)
    counts = obs.agg(F.count(F.lit(1)).alias("rows_read"), count_invalid_times().alias("rows_dropped"))
    return _with_report(sorted_history(_clean(obs).drop("landed_at", "chunk_file"), obs.count()), counts, "dropped_rows")


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival and number of copies per place and hour."""
    return H.deduplicate(_obs(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, rows, distinct hours and days, repeated rows per place."""
    return H.history_summary(_obs(spark, data_dir))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated place-hours whose later copies carry values the first-arrival rule ignores."""
    return H.ignored_corrections(_obs(spark, data_dir))


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-days with fewer than 24 observed hours."""
    return H.incomplete_days(_obs(spark, data_dir))


def missing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of dates without data between each place's first and last day."""
    return H.missing_date_ranges(_obs(spark, data_dir))


def invalid_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per place whose time text is missing or unreadable."""
    return H.invalid_time_report(_obs(spark, data_dir))


def null_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every history column."""
    return H.null_measure_profile(_obs(spark, data_dir))


def daily_bounds_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-days with hourly temperatures outside the row's daily extremes."""
    return H.daily_bounds_violations(_obs(spark, data_dir))


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and the worst delay per place."""
    return H.out_of_order_arrivals(_obs(spark, data_dir))


def unknown_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """History names missing from the place list, with their likely listed name."""
    return H.unknown_places(_obs(spark, data_dir), TB.read_locations(spark, data_dir))


def repair_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per true place and hour. Stores the history under the true names, and the names that no place has."""
    obs, run = _obs(spark, data_dir), _run_dir(spark, "repair_place_names")
    names = N.true_names(obs, TB.read_locations(spark, data_dir))
    names.write.parquet(run + "/names")
    names = spark.read.parquet(run + "/names")
    names.where("not listed").select("province_name").write.parquet(run + "/unlisted_names")
    renamed = N.under_true_names(obs, names)
    H.one_row_per_key(renamed).write.parquet(run + "/history")
    return N.repaired_hours(renamed)


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for outages of up to six hours in the hourly series."""
    return gaps.fill_short_gaps(_obs(spark, data_dir))


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose facts change when the latest delivery of each hour wins.

    Stores that history, and a mart of first deliveries in which only these days are restated.
    """
    from .sinks.history_store import HistoryStore, buckets_for
    from .sinks.mart_store import restate_days, write_mart

    obs, run = _obs(spark, data_dir), _run_dir(spark, "apply_corrections")
    write_mart(spark, H.deduplicated_history(obs), run + "/mart")
    HistoryStore(spark, run + "/history").create(K.latest_history(obs), buckets_for(obs))
    K.corrected_days(obs).write.parquet(run + "/days")
    days = spark.read.parquet(run + "/days")
    K.restated_facts(obs, days, latest=True).write.parquet(run + "/restated")
    restated = spark.read.parquet(run + "/restated")
    restate_days(spark, run + "/mart", restated)
    return K.before_and_after(days, K.restated_facts(obs, days, latest=False), restated)


# Crawl planning and the fetch log.

def pending_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range still to fetch per listed place."""
    return I.pending_ranges(TB.read_locations(spark, data_dir), _obs(spark, data_dir))


def plan_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request blocks of 366 days tiling each pending range."""
    return I.plan_blocks(pending_ranges(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and array lengths of every successful answer. Stores the rejected answers with their verdict."""
    verdicts = _run_dir(spark, "payload_verdicts")
    checked = P.with_verdicts(TB.read_fetch_results(spark, data_dir), verdicts)
    return _with_report(spark.read.parquet(verdicts), P.rejected_payloads(checked), "rejected_payloads")


def payload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid answers that do not cover their requested block."""
    return P.payload_coverage(TB.read_fetch_results(spark, data_dir))


def commit_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests a run may commit: ok and before its first exhausted request."""
    return I.commit_partial(TB.read_fetch_results(spark, data_dir))


def skipped_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that added nothing, with the reason."""
    return I.skipped_blocks(TB.read_fetch_results(spark, data_dir))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by outcome, attempts and request times per run and place."""
    return I.fetch_status_summary(TB.read_fetch_results(spark, data_dir))


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks requested more than once and whether their answers differ."""
    return I.duplicate_requests(TB.read_fetch_results(spark, data_dir))


def merge_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every place-hour when all accepted answers merge into the stored history."""
    fr = TB.read_fetch_results(spark, data_dir)
    return I.merge_increment(_obs(spark, data_dir), P.attach_daily(fr, P.ACCEPTED_VERDICTS))


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each listed place from the geocoder's best answer. Stores the names without one.

    Places found by an earlier run over the same folder are not looked up again.
    """
    names, answers = TB.read_locations(spark, data_dir), TB.read_gazetteer(spark, data_dir)
    saved = f"{shared_root(spark)}/geocoded_places/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    found = G.resolve_locations(spark, names, answers, saved)
    return _with_report(found, G.unresolved_names(names, answers), "unresolved_names")


# Snapshots.

def load_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest chunk manifest, once per listed position. Stores its failed chunks and row counts."""
    manifests, obs = TB.read_manifests(spark, data_dir), _obs(spark, data_dir)
    return _with_report(SN.load_latest_snapshot(manifests, obs), SN.snapshot_report(manifests, obs), "snapshot_report")


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest against the chunks present."""
    return SN.snapshot_reconciliation(TB.read_manifests(spark, data_dir), _obs(spark, data_dir))


def read_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows from the latest snapshot, or from the local file when it has none."""
    obs = _obs(spark, data_dir)
    return SN.read_with_fallback(TB.read_manifests(spark, data_dir), obs, obs)


# Mart objects.

def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place dimension of the clean history."""
    return M.location_dim(_clean(_obs(spark, data_dir)))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension of the observed dates."""
    return M.date_dim(_clean(_obs(spark, data_dir)))


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts per place. The history is aggregated once and stored before the place ids are derived from it."""
    path = _run_dir(spark, "daily_aggregates")
    _days(spark, data_dir).write.parquet(path)
    days = spark.read.parquet(path)
    return M.attach_location(days, M.location_dim_from_days(days)).select(*M.FACT_COLUMNS)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary per place."""
    return M.monthly_summary(_days(spark, data_dir))


def rainfall_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rainfall per place and season."""
    return M.rainfall_patterns(_days(spark, data_dir))


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures with 30-row moving averages."""
    return M.temperature_trends(_days(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly report measures per place."""
    return M.dashboard_measures(_days(spark, data_dir))


def latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent daily mean temperature per place."""
    return M.latest_temperature(_days(spark, data_dir))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run monthly climate per place."""
    return M.climate_normals(_days(spark, data_dir))


def seasonal_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall per place, year and season."""
    return M.seasonal_rainfall(_days(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet and dry spells of each place."""
    return C.rain_spells(_days(spark, data_dir))


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's temperature and rain against what is normal for the place."""
    return C.climate_anomalies(_days(spark, data_dir))


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and coordinates of each listed place with a history."""
    return C.temperature_map(_days(spark, data_dir), TB.read_locations(spark, data_dir))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage, shortage and runoff of each place's soil per day."""
    return C.soil_water_balance(_obs(spark, data_dir))


# Jobs that store tables or files. Each writes into a fresh run folder.

def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures that neighbouring places contradict. Stores them for review."""
    from .operators.neighbours import suspect_readings as find

    path = _run_dir(spark, "suspect_readings")
    find(_obs(spark, data_dir), TB.read_locations(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms over neighbouring places: when each began and ended, how far it spread and how much fell."""
    from .operators.storms import storm_events as find

    return find(_days(spark, data_dir), TB.read_locations(spark, data_dir), _run_dir(spark, "storm_events"))


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each place's mean temperature one day ahead. Stores the model and its error."""
    from .operators import forecast as FC

    run = _run_dir(spark, "forecast_temperature")
    FC.days_ahead(_days(spark, data_dir)).write.parquet(run + "/days")
    days = spark.read.parquet(run + "/days")
    FC.fit(days).write.parquet(run + "/model")
    found = FC.forecasts(days, spark.read.parquet(run + "/model"))
    FC.errors(found).write.parquet(run + "/errors")
    return found.drop("previous")


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the mart built from the history; one row per object with its row count."""
    from .sinks.mart_store import write_mart

    mart = write_mart(spark, _obs(spark, data_dir), _run_dir(spark, "build_mart") + "/mart")
    return mart.report()


def _export(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    from .sinks.export import export_mart
    from .sinks.mart_store import write_mart

    run = _run_dir(spark, f"export_{fmt}")
    mart = write_mart(spark, _obs(spark, data_dir), run + "/mart")
    return export_mart(spark, mart, run + "/exports", fmt)


def export_mart_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the six mart objects as Parquet; status per object."""
    return _export(spark, data_dir, "parquet")


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the six mart objects as CSV; status per object."""
    return _export(spark, data_dir, "csv")


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest rows of a Parquet export of the mart."""
    import datetime as _dt

    from .sinks.export import export_folder, export_mart, read_export_manifest
    from .sinks.mart_store import write_mart

    run = _run_dir(spark, "export_manifest")
    mart = write_mart(spark, _obs(spark, data_dir), run + "/mart")
    day = _dt.date.today()
    export_mart(spark, mart, run + "/exports", "parquet", day)
    return read_export_manifest(spark, export_folder(run + "/exports", "parquet", day), "parquet")


def write_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated history as interchange CSV rows (labelled columns, time as text)."""
    from .operators.clean import sorted_history
    from .sinks.csv import to_interchange

    obs = _obs(spark, data_dir)
    return to_interchange(sorted_history(H.deduplicated_history(obs), obs.count()))


def write_snapshot_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated history as CSV chunks plus a manifest; one row per chunk."""
    from .sinks.chunks import write_snapshot_chunks as write_chunks

    from .operators.clean import sorted_history

    obs = _obs(spark, data_dir)
    history = sorted_history(H.deduplicated_history(obs), obs.count())
    report, _ = write_chunks(spark, history, _run_dir(spark, "snapshot"))
    return report


def infer_sql_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational type of each of the 45 interchange columns, from all rows."""
    from .sinks.jdbc import infer_sql_types as infer, interchange_columns

    return infer(interchange_columns(_obs(spark, data_dir)))


def _jdbc_target(spark: SparkSession, job: str) -> tuple[str, dict[str, str], str]:
    """JDBC URL, properties and dialect: the session's settings, else an in-process database."""
    import uuid

    url = spark.conf.get("spark.skyledger.jdbc.url", None)
    if url:
        dialect = "postgresql" if url.startswith("jdbc:postgresql") else "derby"
        props = {}
        for k in ("user", "password", "driver"):
            v = spark.conf.get(f"spark.skyledger.jdbc.{k}", None)
            if v:
                props[k] = v
        return url, props, dialect
    if not is_local(spark):
        raise RuntimeError("set spark.skyledger.jdbc.url: executors do not share a database inside a process")
    name = f"{job}_{uuid.uuid4().hex[:8]}"
    return f"jdbc:derby:memory:{name};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, "derby"


def bulk_load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every history row, labelled, to a relational table created with inferred types."""
    from .sinks.csv import to_interchange
    from .sinks.jdbc import bulk_load, infer_sql_types as infer, interchange_columns

    url, props, dialect = _jdbc_target(spark, "history")
    rows = interchange_columns(_obs(spark, data_dir))
    types = [(r["column_name"], r["sql_type"]) for r in infer(rows).orderBy("position").collect()]
    from . import schema as S2

    labelled = rows.select(*[F.col(c).alias(S2.CSV_LABELS[c]) for c in S2.HISTORY_COLUMNS])
    labelled_types = [(S2.CSV_LABELS[n], t) for n, t in types]
    report = bulk_load(spark, labelled, url, "climate_data", props, dialect, types=labelled_types)
    return report.select("rows_read", "rows_inserted", "table_rows")


# Crawl, refresh and streaming.

def attach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of every accepted answer with their day's values."""
    return P.attach_daily(TB.read_fetch_results(spark, data_dir), P.ACCEPTED_VERDICTS)


def crawl_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged history of one crawl: 45 columns, one row per place and hour."""
    from .plans.refresh import crawl_increment as merge

    return merge(_obs(spark, data_dir), TB.read_fetch_results(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the crawl, rebuilds the mart on the merged history and publishes it."""
    from .plans.refresh import daily_refresh as refresh

    mart, _ = refresh(spark, _obs(spark, data_dir), TB.read_fetch_results(spark, data_dir),
                      _run_dir(spark, "daily_refresh"))
    return mart.report()


def replay_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the crawl runs in order and reports what each added per place."""
    from .plans.refresh import replay_crawl_runs as replay

    return replay(spark, _obs(spark, data_dir), TB.read_fetch_results(spark, data_dir),
                  _run_dir(spark, "replay_crawl_runs"))


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetch log into a fresh history store; returns each key's origin afterwards.

    Output: ``province_name``, ``ts``, ``origin`` (``stored`` or ``fetched``)
    and ``source_id`` (``ingest_seq`` or ``fetch_id``), as the batch merge of
    committed valid answers gives.
    """
    from .sinks.history_store import seed_history
    from .streaming.ingest import merge_landed_runs, start_ingest_stream

    run = _run_dir(spark, "ingest_stream")
    store = seed_history(_obs(spark, data_dir), run + "/history")
    table = TB.table_path(data_dir, TB.FETCH_RESULTS)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        landing, glob = table, None
    else:
        landing, glob = data_dir, f"{TB.FETCH_RESULTS}.parquet"
    start_ingest_stream(spark, landing, run + "/landed", run + "/checkpoint", glob=glob).awaitTermination()
    merge_landed_runs(spark, run + "/landed", store)
    return store.read().select(
        "province_name", "ts",
        F.when(F.col("fetch_id").isNull(), F.lit(I.STORED)).otherwise(F.lit(I.FETCHED)).alias("origin"),
        F.coalesce(F.col("ingest_seq"), F.col("fetch_id")).alias("source_id"),
    )


def mart_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw rows, fact rows, places, first and last fact date of a stored mart, and its size in GiB."""
    from .sinks.mart_store import FACTS, RAW, stored_bytes, write_mart

    mart = write_mart(spark, _obs(spark, data_dir), _run_dir(spark, "mart_statistics") + "/mart")
    found = M.mart_statistics(mart.objects[RAW], mart.objects[FACTS])
    return found.withColumn("size_gib", F.round(F.lit(stored_bytes(spark, mart) / 1024 ** 3), 4))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts with both dimensions attached, the wide table a report tool models."""
    path = _run_dir(spark, "daily_aggregates")
    _days(spark, data_dir).write.parquet(path)
    days = spark.read.parquet(path)
    places = M.location_dim_from_days(days)
    return M.star_join(M.attach_location(days, places).select(*M.FACT_COLUMNS), places, M.date_dim_from_days(days))


def export_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes only the daily fact table as Parquet; status of that one object."""
    from .sinks.export import EXPORT_OBJECTS, export_mart
    from .sinks.mart_store import FACTS, write_mart

    run = _run_dir(spark, "export_facts")
    mart = write_mart(spark, _obs(spark, data_dir), run + "/mart")
    return export_mart(spark, mart, run + "/exports", "parquet", objects=[o for o in EXPORT_OBJECTS if o[0] == FACTS])


def daily_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh over a stored, deduplicated history and an existing mart.

    Seeds the store with the stored first arrivals and builds the mart on it,
    then appends the crawl's new keys to both, re-aggregating only the years
    they touch. Returns the mart objects with their row counts.
    """
    from .plans.refresh import refresh_store
    from .sinks.mart_store import write_mart
    from .sinks.history_store import seed_history

    run = _run_dir(spark, "daily_refresh_incremental")
    seed_history(_obs(spark, data_dir), run + "/store")
    write_mart(spark, spark.read.parquet(run + "/store"), run + "/mart")
    mart, _, _ = refresh_store(spark, run + "/store", TB.read_fetch_results(spark, data_dir), run + "/refresh",
                               mart_root=run + "/mart")
    return mart.report()


def yearly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the expected hours each place has per year, inside its observed span."""
    return H.yearly_completeness(_obs(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hottest and three wettest days of each place."""
    return M.extreme_days(_days(spark, data_dir))


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each listed place lies from its geocoder's best answer, in km."""
    return G.coordinate_drift(TB.read_locations(spark, data_dir), TB.read_gazetteer(spark, data_dir))
