"""Continuous normalisation of raw event documents as they arrive.

Two streaming queries share the document stream: unreadable lines are appended to
a quarantine table, and readable documents pass a stateful ``dropDuplicates`` on
their event id (the seen ids live in the checkpoint's state store), are normalised
and appended to the summary table. Both sinks are Spark's file sink, whose commit
log makes each batch's output appear exactly once, also after a restart.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.functions.values import with_parsed
from clickgem.operators.normalize import summary_columns
from clickgem.sources.raw_events import classify_docs, keyed_events


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start queries with the RocksDB state store unless the session already chose one.

    The dedupe state holds one entry per event id; RocksDB keeps it on local disk
    instead of the executor heap. The provider is recorded in the checkpoint, so a
    restarted query keeps it; the session's setting is restored after the start.
    """
    previous = spark.conf.get(STATE_PROVIDER_CONF, None)
    default = previous is None or previous.endswith("HDFSBackedStateStoreProvider")
    if default:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if default:
            if previous is None:
                spark.conf.unset(STATE_PROVIDER_CONF)
            else:
                spark.conf.set(STATE_PROVIDER_CONF, previous)


def start_normalize_stream(docs: DataFrame, root: str, trigger_available_now: bool = True):
    """Start both queries over a streaming DataFrame of ``doc`` lines; returns them."""
    root = root.rstrip("/")
    parsed = classify_docs(docs)
    bad = parsed.filter(F.col("reject_reason").isNotNull()).select("doc", "reject_reason")
    good = keyed_events(parsed).dropDuplicates(["event_id"])
    summary = with_parsed(good, "doc", "_v").select(*summary_columns("_v", "doc"))

    def start(df: DataFrame, name: str):
        w = (df.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/{name}")
             .option("path", f"{root}/{name}"))
        w = w.trigger(availableNow=True) if trigger_available_now else w
        return w.start()

    with rocksdb_state(docs.sparkSession):
        return start(summary, "summary"), start(bad, "quarantine")


def run_normalize_stream(docs: DataFrame, root: str) -> None:
    """Consume every available document once and wait for both queries."""
    for q in start_normalize_stream(docs, root):
        q.awaitTermination()


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/summary")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/quarantine")
