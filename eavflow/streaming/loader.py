"""Streaming incremental loads.

A stream is judged against the facts present when it started: at the first start the distinct
loaded days of that fact version are written once as a key table, laid out by month, and every
micro-batch is anti-joined with the days of its own months. Rows of one stock-day that arrive in different batches therefore all
load, as a single batch load of the whole table would. Each micro-batch is appended to the fact
table under a tag made of the stream name and batch id; Spark replays an unfinished batch with
the same id and files after a restart, and the tagged append writes it at most once, so every
row's facts are appended exactly once. Progress lives in the stream's checkpoint folder and in
the lake, both under the shared work folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eavflow.operators.registry import describe_columns, lookup_dict, new_attributes
from eavflow.operators.reshape import to_facts
from eavflow.operators.selection import find_pending
from eavflow.plans.jobs import sync_attributes
from eavflow.plans.target import FACT, REGISTRY, Migration
from eavflow.sources.lake import month_of
from eavflow.spec import WideSource


def _stream_dir(m: Migration, name: str) -> str:
    return f"{m.lake.root}/_streams/{name}"


def stream_base(m: Migration, name: str) -> str:
    """Table of days loaded when stream ``name`` first started; created once, reused on restart."""
    table = f"loaded_days__{name}"
    if not m.lake.exists(table):
        meta = f"{_stream_dir(m, name)}/base.json"
        m.lake.files.create(meta, json.dumps({"fact_version": m.lake.state(FACT).version}))
        m.lake.create(table, "instrument_id bigint, trade_date date", month_col="trade_date")
    if not m.lake.tagged(table, "base"):
        version = json.loads(m.lake.files.read(f"{_stream_dir(m, name)}/base.json"))["fact_version"]
        days = (m.lake.read_state(m.lake.state_at(FACT, version))
                .select("instrument_id", "trade_date").distinct())
        m.lake.append(table, days, tag="base")
    return table


def loaded_days(m: Migration, table: str, batch: DataFrame, source: WideSource) -> DataFrame:
    """The days of ``table`` in the months that ``batch`` has rows of; only their segments are read."""
    month = F.trunc(F.col(source.date_col).cast("date"), "month")
    months = batch.select(month.alias("month")).where("month is not null").distinct().collect()
    return m.lake.read(table, {month_of(r["month"]) for r in months})


def _batch_loader(m: Migration, source: WideSource, name: str, base_table: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        lookup = lookup_dict(m.registry, batch)
        base = loaded_days(m, base_table, batch, source)
        facts = to_facts(find_pending(batch, m.tables.stock, base, source), source, lookup)
        m.lake.append(FACT, facts, tag=f"{name}-{batch_id}")
    return load


def start_stream(m: Migration, source: WideSource, input_dir: str, schema: str, name: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start loading Parquet files of ``source`` arriving in ``input_dir`` into the facts.

    The registry is synced from the declared ``schema`` before the first batch. With
    ``available_now`` the stream processes what is there and stops; otherwise it keeps running.
    """
    sync_attributes(m)
    base_table = stream_base(m, name)
    reader = m.spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(input_dir).writeStream
              .foreachBatch(_batch_loader(m, source, name, base_table))
              .option("checkpointLocation", f"{_stream_dir(m, name)}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start()


def start_evolving_stream(m: Migration, source: WideSource, input_dir: str, name: str,
                          max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Like ``start_stream``, for files whose columns grow over time.

    The stream tracks arriving file paths only (file contents are not read by the listing).
    Each micro-batch reads its files with the schema they carry, registers measure columns seen
    for the first time, and loads them, so a new column is loaded without restarting.
    """
    sync_attributes(m)
    base_table = stream_base(m, name)
    spark = m.spark

    def load(paths: DataFrame, batch_id: int) -> None:
        tag = f"{name}-{batch_id}"
        if m.lake.tagged(FACT, tag):
            return
        # One micro-batch names at most ``max_files_per_trigger`` files: bounded metadata.
        files = [r["path"] for r in paths.select("path").collect()]
        if not files:
            return
        batch = spark.read.option("mergeSchema", "true").parquet(*files)
        registry = m.registry
        m.lake.append(REGISTRY, new_attributes(registry, describe_columns(spark, [(source, batch)])),
                      tag=f"{tag}-registry")
        lookup = lookup_dict(m.registry, batch)
        facts = to_facts(find_pending(batch, m.tables.stock, loaded_days(m, base_table, batch, source), source), source, lookup)
        m.lake.append(FACT, facts, tag=tag)

    listing = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (spark.readStream.format("binaryFile").schema(listing).option("pathGlobFilter", "*.parquet")
              .option("maxFilesPerTrigger", max_files_per_trigger))
    writer = (reader.load(input_dir).select("path").writeStream.foreachBatch(load)
              .option("checkpointLocation", f"{_stream_dir(m, name)}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start()


def appended_since_start(m: Migration, name: str) -> DataFrame:
    """Facts the stream ``name`` appended: the segments committed under its batch tags."""
    st = m.lake.state(FACT)
    paths = [p for p in st.paths if f"/seg-{name}-" in p]
    if not paths:
        return m.spark.createDataFrame([], st.schema)
    return m.spark.read.schema(st.schema).parquet(*paths)
