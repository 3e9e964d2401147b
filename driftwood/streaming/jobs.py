"""Streaming jobs over the export: typed syncs, restarts, merges and stateful
reports.  Each job runs its streams to completion over the available input
(trigger availableNow) and returns the resulting table.

Input arrives in a landing folder.  To run from a table of landed rows, the rows
are staged into a fresh landing folder in waves of landing time; each wave is
followed by a run of the same streams on the same checkpoints, as after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood import workspace
from driftwood.functions import bson
from driftwood.plans.schemas import load_schema
from driftwood.sources.lines import only_readable, with_document
from driftwood.sources.tables import doc_lines
from driftwood.streaming import stateful
from driftwood.streaming.ingest import ingest, read_batches, stage_landing, write_parquet_batch
from driftwood.streaming.keyed_table import merge_rows, table_rows
from driftwood.streaming.sync import SyncPaths, quarantine_rows, shape_batch, sync_collection, target_rows


def landing_cut(rows: DataFrame) -> object:
    """A landing time that splits the rows into two waves (approximate median)."""
    return rows.agg(F.percentile_approx("landed_at", 0.5).alias("c")).first()["c"]


def in_waves(spark: SparkSession, rows: DataFrame, landing_dir: str, run, cut=None) -> None:
    """Stage the files that first landed before ``cut``, whole; run; stage the rest, run again."""
    cut = landing_cut(rows) if cut is None else cut
    waves = [rows]
    if cut is not None:
        early = rows.groupBy("file_name").agg(F.min("landed_at").alias("first")).where(F.col("first") < F.lit(cut))
        waves = [rows.join(early, "file_name", how) for how in ("left_semi", "left_anti")]
    for n, wave in enumerate(waves, start=1):
        stage_landing(wave, landing_dir)
        run(n)


def synced_table(spark: SparkSession, base_dir: str, namespace: str, schema_name: str,
                 job: str, root: str | None = None, **options) -> tuple[DataFrame, DataFrame, T.StructType]:
    """Sync one namespace under a declared schema; (target rows, quarantine rows, schema).

    The sync keeps its files in ``root``, or else in a new folder.  ``options`` go to ``sync_collection``.
    """
    schema = load_schema(spark, base_dir, schema_name)
    root = root or workspace.run_dir(spark, job)
    paths = SyncPaths(root)
    landing = os.path.join(root, "landing")
    rows = doc_lines(spark, base_dir).where(F.col("ns") == namespace)
    in_waves(spark, rows, landing, lambda n: sync_collection(spark, landing, paths, schema, namespace, **options))
    return target_rows(spark, paths, schema), quarantine_rows(spark, paths), schema


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def stream_read_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """iot.devices as a typed stream under devices_v1: existing documents, then new ones."""
    target, _, schema = synced_table(spark, base_dir, "iot.devices", "devices_v1", "stream_read_collection")
    return _declared(target, schema)


def sync_collection_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """iot.readings synced into a lake table typed by readings_v1; violating lines quarantined."""
    target, _, schema = synced_table(spark, base_dir, "iot.readings", "readings_v1", "lake.readings")
    return _declared(target, schema)


def sync_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """app.events synced under events_v1, then daily counts and value totals by event type."""
    target, _, _ = synced_table(spark, base_dir, "app.events", "events_v1", "lake.events")
    return (target.groupBy(bson.col(bson.utc_date("at")).alias("event_day"), F.col("type").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.sum("value").alias("total_value")))


def merge_by_id(spark: SparkSession, table: str, rows: DataFrame, batch_id: int) -> list[int]:
    """Merges ``rows`` into ``table``: one row per ``_id``, that of the latest line in (file_name, line_no) order.

    Merging the same lines again, or in other batches, gives the same table.  Returns the buckets that were written.
    """
    def latest(both: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in ("_id", "file_name", "line_no")]
        return both.groupBy("_id").agg(F.max(F.struct("file_name", "line_no", *others)).alias("l")).select("_id", "l.*").select(*rows.columns)

    return merge_rows(spark, table, "_id", rows, batch_id, latest)


def merge_into_lake_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """lake.devices: one row per device _id with the fields of its latest exported version.

    Every micro-batch is merged into the stored table by _id.
    """
    schema = load_schema(spark, base_dir, "devices_v1")
    root = workspace.run_dir(spark, "merge_into_lake_table")
    landing, table, checkpoint = (os.path.join(root, n) for n in ("landing", "lake.devices", "checkpoint"))
    columns = "_id string, file_name string, line_no bigint, model string, active boolean, installed timestamp, site string, floor int"

    def merge(lines: DataFrame, batch_id: int) -> None:
        good, _, cached = shape_batch(lines, schema)
        try:
            merge_by_id(spark, table, good.select(
                "_id", "file_name", "line_no", "model", "active", "installed", F.col("loc.site").alias("site"),
                F.col("loc.floor").cast("int").alias("floor")), batch_id)
        finally:
            for frame in cached:
                frame.unpersist()

    rows = doc_lines(spark, base_dir).where(F.col("ns") == "iot.devices")
    in_waves(spark, rows, landing, lambda n: ingest(spark, landing, checkpoint, merge, ["iot.devices"]))
    return table_rows(spark, table, spark.createDataFrame([], columns).schema).drop("file_name", "line_no")


def resume_sync_after_restart(spark: SparkSession, base_dir: str, cut=None) -> DataFrame:
    """Two runs of the readings sync on one checkpoint; the second reads only files that landed later."""
    root = workspace.run_dir(spark, "resume_sync_after_restart")
    landing, out, checkpoint = (os.path.join(root, n) for n in ("landing", "out", "checkpoint"))
    rows = doc_lines(spark, base_dir).where(F.col("ns") == "iot.readings")
    if cut is None:
        firsts = rows.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        cut = landing_cut(firsts)

    def run(n: int) -> None:
        def write(lines: DataFrame, batch_id: int) -> None:
            doc = with_document(lines).select(
                F.lit(n).alias("run"), "file_name", "line_no",
                bson.col(bson.oid_hex(bson.get("doc", "_id"))).alias("oid"))
            doc.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
        ingest(spark, landing, checkpoint, write, ["iot.readings"])

    in_waves(spark, rows, landing, run, cut)
    return read_batches(spark, out, "run int, file_name string, line_no bigint, oid string, batch_id int").drop(
        "batch_id")


def ingest_lines(spark: SparkSession, base_dir: str, namespaces: list[str] | None, job: str) -> tuple[str, str]:
    """Ingest landing waves into a lines table; returns (run folder, lines folder)."""
    root = workspace.run_dir(spark, job)
    landing, lines_root, checkpoint = (os.path.join(root, n) for n in ("landing", "lines", "ingest"))
    rows = doc_lines(spark, base_dir)
    if namespaces is not None:
        rows = rows.where(F.col("ns").isin(namespaces))
    in_waves(spark, rows, landing,
             lambda n: ingest(spark, landing, checkpoint, write_parquet_batch(lines_root), namespaces))
    return root, lines_root


def reading_fields(lines: DataFrame) -> DataFrame:
    docs = only_readable(with_document(lines))
    device, ts = bson.get("doc", "device"), bson.get("doc", "ts")
    kept = docs.where(bson.col(f"{bson.is_type(device, 'string')} AND {bson.is_type(ts, 'date_time')}"))
    typed = kept.select("file_name", "line_no", bson.col(bson.string_value(device)).alias("device"),
                        bson.col(bson.instant(bson.date_millis(ts))).alias("ts"),
                        bson.col(bson.get("doc", "temp")).alias("temp_x"),
                        bson.col(bson.oid_hex(bson.get("doc", "_id"))).alias("oid"))
    typed = typed.withColumn("temp_t", bson.col(bson.bson_type("temp_x")))
    return typed.select("file_name", "line_no", "device", "ts",
                        bson.col(bson.double_value("temp_x", "temp_t")).alias("temp"), "oid")


def device_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, kept as streaming state: reading count and the latest reading by event time."""
    root, lines_root = ingest_lines(spark, base_dir, ["iot.readings"], "device_latest_state")
    out, checkpoint = stateful.output_dirs(root, "state")
    readings = reading_fields(stateful.read_lines_stream(spark, lines_root))
    state = readings.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_readings"),
        stateful.latest_by(F.struct("ts", "file_name", "line_no"), F.col("ts"), F.col("temp"), F.col("oid"))
        .alias("last"))
    flat = state.select("device", "n_readings", F.col("last.ts").alias("last_ts"),
                        F.col("last.temp").alias("last_temp"), F.col("last.oid").alias("last_oid"))
    stateful.run_update_query(flat, out, checkpoint)
    return stateful.current_rows(spark, out, ["device"], "device string, n_readings bigint, last_ts timestamp, "
                                                         "last_temp double, last_oid string")


def hourly_readings_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly tumbling-window statistics per device by event time; late readings update their window."""
    root, lines_root = ingest_lines(spark, base_dir, ["iot.readings"], "hourly_readings_by_device")
    out, checkpoint = stateful.output_dirs(root, "hourly")
    readings = reading_fields(stateful.read_lines_stream(spark, lines_root))
    finite = F.when(~F.isnan("temp") & (F.abs("temp") != F.lit(float("inf"))), F.col("temp"))
    agg = (readings.withColumn("t", finite)
           .groupBy("device", F.window("ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("n_lines"), F.count("t").alias("n_temp"),
                F.avg("t").alias("avg_temp"), F.max("t").alias("max_temp")))
    flat = agg.select("device", F.col("w.start").alias("hour_start"), "n_lines", "n_temp", "avg_temp", "max_temp")
    stateful.run_update_query(flat, out, checkpoint)
    return stateful.current_rows(spark, out, ["device", "hour_start"],
                                 "device string, hour_start timestamp, n_lines bigint, n_temp bigint, "
                                 "avg_temp double, max_temp double")


def stored_type_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts, per landing day, of the stored types of each top-level field."""
    root, lines_root = ingest_lines(spark, base_dir, None, "stored_type_drift_by_day")
    out, checkpoint = stateful.output_dirs(root, "drift")
    docs = only_readable(with_document(stateful.read_lines_stream(spark, lines_root)))
    entries = docs.select("ns", bson.col(bson.utc_date("first_landed_at")).alias("land_day"),
                          bson.col("explode(try_variant_get(doc, '$', 'map<string,variant>'))").alias("field_name", "x"))
    counts = (entries.groupBy("ns", "land_day", "field_name", bson.col(bson.bson_type("x")).alias("stored_type"))
              .agg(F.count(F.lit(1)).alias("n_values")))
    stateful.run_update_query(counts, out, checkpoint)
    return stateful.current_rows(spark, out, ["ns", "land_day", "field_name", "stored_type"],
                                 "ns string, land_day date, field_name string, stored_type string, n_values bigint")


def enrich_readings_with_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings stream joined with the device directory known before it starts."""
    from driftwood.operators.joins import device_directory, enrich_readings
    devices = device_directory(doc_lines(spark, base_dir)).persist()
    root, lines_root = ingest_lines(spark, base_dir, ["iot.readings"], "enrich_readings_with_devices")
    out = os.path.join(root, "enriched")
    readings = only_readable(with_document(stateful.read_lines_stream(spark, lines_root)))
    joined = enrich_readings(readings, devices)
    query = (joined.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(root, "enrich_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    devices.unpersist()
    return spark.read.parquet(out)


def sessionize(events: DataFrame, gap_ms: int, chunk_ms: int = 86_400_000) -> DataFrame:
    """Sessions of (user_id, ms, type) events: a new session starts after a gap above ``gap_ms``.

    Events are cut into sessions inside each (user, time chunk) first, so a user
    holding a large share of the events is spread over many tasks; then the first
    session of a chunk is joined to the last one of the previous chunk when the gap
    between them is small enough, using a small per-chunk summary.
    """
    ev = events.withColumn("chunk", F.floor(F.col("ms") / F.lit(chunk_ms)))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("ms")
    gap = F.col("ms") - F.lag("ms").over(in_chunk)
    local = (ev.withColumn("starts", F.when(gap.isNull() | (gap > gap_ms), 1).otherwise(0))
             .withColumn("local_session", F.sum("starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))))
    chunks = local.groupBy("user_id", "chunk").agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"),
                                                   F.max("local_session").alias("n_local"))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    continues = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(by_chunk) <= gap_ms, F.lit(False))
    chunks = (chunks.withColumn("continues", continues)
              .withColumn("new_sessions", F.col("n_local") - F.when(F.col("continues"), 1).otherwise(0))
              .withColumn("offset", F.coalesce(F.sum("new_sessions").over(
                  by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    labelled = local.join(chunks.select("user_id", "chunk", "continues", "offset"), ["user_id", "chunk"])
    session = (F.col("offset") + F.col("local_session") - F.when(F.col("continues"), 1).otherwise(0))
    return (labelled.groupBy("user_id", session.alias("session"))
            .agg(F.min("ms").alias("first"), F.max("ms").alias("last"),
                 F.count(F.lit(1)).alias("n_events"), F.countDistinct("type").alias("n_types"))
            .select("user_id", bson.col(bson.instant("first")).alias("session_start"),
                    bson.col(bson.instant("last")).alias("session_end"), "n_events", "n_types"))


def user_event_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user over the synced event lines, split by gaps above ``gap_minutes``.

    Sessions are cut over the whole synced table, so a late line joins the session
    its time belongs to (and may merge two sessions).
    """
    _, lines_root = ingest_lines(spark, base_dir, ["app.events"], "user_event_sessions")
    docs = only_readable(with_document(spark.read.parquet(lines_root)))
    user, at, typ = (bson.get("doc", k) for k in ("user", "at", "type"))
    typed = docs.select(bson.col(user).alias("user_x"), bson.col(bson.bson_type(user)).alias("user_t"),
                        bson.col(bson.is_type(at, "date_time")).alias("at_ok"),
                        bson.col(bson.date_millis(at)).alias("ms"),
                        bson.col(f"CASE WHEN {bson.is_type(typ, 'string')} THEN {bson.string_value(typ)} END")
                        .alias("type"))
    ev = (typed.where(bson.col("user_t IN ('int32', 'int64') AND at_ok"))
          .select(bson.col(bson.integer_value("user_x")).alias("user_id"), "ms", "type"))
    return sessionize(ev, gap_minutes * 60_000)


def preview_collection_to_console(spark: SparkSession, base_dir: str, rows_per_batch: int = 20) -> DataFrame:
    """Job sync-readings-v2: iot.readings under readings_v2, typed rows shown per micro-batch."""
    target, _, schema = synced_table(spark, base_dir, "iot.readings", "readings_v2", "sync-readings-v2",
                                     target_kind="console", console_rows=rows_per_batch)
    return _declared(target, schema)


def sync_waves(spark: SparkSession, waves: list[DataFrame], schema: T.StructType, namespace: str,
               job: str) -> DataFrame:
    """Sync raw document lines that arrive in waves through one checkpointed stream.

    Each wave (rows of ns, file_name, line_no, value, landed_at) lands as new
    files, then the same sync runs again on the same checkpoint.  Returns the
    synced table.
    """
    root = workspace.run_dir(spark, job)
    paths = SyncPaths(root)
    landing = os.path.join(root, "landing")
    for wave in waves:
        stage_landing(wave, landing)
        sync_collection(spark, landing, paths, schema, namespace)
    return target_rows(spark, paths, schema)


def daily_totals(table: DataFrame, ts: str, kind: str, value: str) -> DataFrame:
    """Per (UTC day of ``ts``, ``kind``): rows and the sum of ``value`` as a double, null when every value is null.

    Values are rounded half-up to cents and summed exactly.  Those too large for cents, infinite or not a number
    are summed as doubles.
    """
    cents = F.col(value).try_cast("decimal(28,2)")
    others = F.sum(F.when(cents.isNull(), F.col(value).cast("double")))
    exact = F.sum(cents).cast("double")
    total = F.when(others.isNull(), exact).otherwise(others + F.coalesce(exact, F.lit(0.0)))
    return (table.groupBy(bson.col(bson.utc_date(ts)).alias("event_day"), F.col(kind).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n_events"), total.alias("total_value")))
