"""Loading landing-bucket exports into the three raw tables, each file exactly once.

Object notifications arrive at least once, sometimes many times and sometimes for
a rewritten generation of a file. A file name is loaded once: with the generation
of its earliest notice (ties: the lower generation); later notices load nothing.

The same decision function serves the batch path (:func:`loaded_lines`, used to
build tables from a complete notice log) and the streaming path
(:class:`LandingLoader`, a ``foreachBatch`` sink with a ledger of loaded names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickgem.sources.tables import broadcast_if_small

LANDING_PREFIX = "shopdata/processed/"
# Target raw table and schema mode per export folder.
ROUTES = (
    ("summary", "fixed"),
    ("ip_locations", "inferred"),
    ("product_details", "inferred"),
)
RAW_TABLES = tuple(t for t, _ in ROUTES)
LOADED_LINE_COLUMNS = ("table_name", "file_name", "line_no", "line")


def route_table(file_name: Column) -> Column:
    """Target table of an object path, or NULL when the object is not an export."""
    out = None
    for table, _ in ROUTES:
        hit = file_name.startswith(f"{LANDING_PREFIX}{table}/") & file_name.endswith(".jsonl")
        out = F.when(hit, F.lit(table)) if out is None else out.when(hit, F.lit(table))
    return out


def schema_mode(table: Column) -> Column:
    out = None
    for t, mode in ROUTES:
        out = F.when(table == t, F.lit(mode)) if out is None else out.when(table == t, F.lit(mode))
    return out


def route_landing_files(arrivals: DataFrame) -> DataFrame:
    """One row per announced (bucket, file_name) with its route and number of notices."""
    per = arrivals.groupBy("bucket", "file_name").agg(F.count(F.lit(1)).alias("notices"))
    table = route_table(F.col("file_name"))
    return per.select("bucket", "file_name", table.alias("table_name"),
                      schema_mode(table).alias("schema_mode"), "notices")


def first_notices(arrivals: DataFrame) -> DataFrame:
    """Per routed file name: its earliest notice's generation and time, and the notice count."""
    routed = arrivals.withColumn("table_name", route_table(F.col("file_name"))).filter(
        F.col("table_name").isNotNull())
    return routed.groupBy("file_name", "table_name").agg(
        F.min(F.struct("arrived_at", "generation")).alias("first"), F.count(F.lit(1)).alias("notices"),
    ).select("file_name", "table_name", "first.generation", "first.arrived_at", "notices")


def lines_of(loads: DataFrame, contents: DataFrame) -> DataFrame:
    """The content lines of each chosen (file_name, generation).

    The load list is one row per file, far smaller than the bucket's lines; it is
    broadcast after a size check, else both sides shuffle on the file name.
    """
    picks = broadcast_if_small(loads.select("file_name", "generation", "table_name"))
    return contents.join(picks, ["file_name", "generation"]).select(*LOADED_LINE_COLUMNS)


def loaded_lines(arrivals: DataFrame, contents: DataFrame) -> DataFrame:
    """Every line the loader appends, from a complete notice log: table_name, file_name, line_no, line."""
    return lines_of(first_notices(arrivals), contents)


def load_once(arrivals: DataFrame, contents: DataFrame) -> DataFrame:
    """Per routed file name: the generation loaded, all its notices and the lines it contributed."""
    loads = first_notices(arrivals)
    counts = contents.groupBy("file_name", "generation").agg(F.count(F.lit(1)).alias("lines_loaded"))
    return loads.join(counts, ["file_name", "generation"], "left").select(
        "file_name", "table_name", "generation", "notices",
        F.coalesce(F.col("lines_loaded"), F.lit(0)).cast("bigint").alias("lines_loaded"))


def table_lines(arrivals: DataFrame, contents: DataFrame, table: str) -> DataFrame:
    """Loaded lines of one raw table, read in place: file_name, line_no, line, notices.

    The scan is narrowed to the table's folder. ``notices`` comes from the load list, so a
    check that uses it cannot run on lines that were never loaded.
    """
    loads = first_notices(arrivals.filter(F.col("file_name").startswith(f"{LANDING_PREFIX}{table}/")))
    picks = broadcast_if_small(loads.select("file_name", "generation", "notices"))
    own = contents.filter(F.col("file_name").startswith(f"{LANDING_PREFIX}{table}/"))
    return own.join(picks, ["file_name", "generation"]).select("file_name", "line_no", "line", "notices")


LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
MARKER_SCHEMA = T.StructType(LEDGER_SCHEMA.fields[:-1])
LOADED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
])


def _read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table that was never written reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class LandingLoader:
    """``foreachBatch`` sink that appends each announced export file exactly once.

    ``root/loaded`` holds the loaded lines, partitioned by ``batch_id`` and
    ``table_name``; ``root/ledger`` holds the loaded file names per batch and is the
    commit record of a batch. Batch ``b`` consults only ledger entries of earlier
    batches, skips itself when its ledger entry exists, and writes its lines with
    overwrite into ``batch_id=b``, so a batch replayed after a failure rewrites the
    same rows instead of adding copies. A notice that turns out to be earlier than the one a
    file was loaded for loads its generation too, and readers take the earliest entry of each
    file, so the result does not depend on batching. State grows with the number of files,
    not lines.
    """

    def __init__(self, root: str, contents: DataFrame):
        self.root = root.rstrip("/")
        self.contents = contents

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def loaded_path(self) -> str:
        return f"{self.root}/loaded"

    def read_ledger(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The earliest entry of each file, or that of the batches ``before`` one:
        file_name, table_name, generation, arrived_at, batch_id."""
        entries = _read_or_empty(spark, LEDGER_SCHEMA, self.ledger_path)
        if before is not None:
            entries = entries.filter(F.col("batch_id") < before)
        entry = F.struct("arrived_at", "generation", "batch_id", "table_name")
        return entries.groupBy("file_name").agg(F.min(entry).alias("e")).select(
            "file_name", "e.table_name", "e.generation", "e.arrived_at", "e.batch_id")

    def __call__(self, notices: DataFrame, batch_id: int) -> None:
        spark = notices.sparkSession
        marker = f"{self.ledger_path}/batch_id={batch_id}"
        committed = _read_or_empty(spark, MARKER_SCHEMA, marker)
        if committed.limit(1).count() > 0:
            return
        notice = F.struct("arrived_at", "generation")
        done = self.read_ledger(spark, before=batch_id).select("file_name", notice.alias("done"))
        new = first_notices(notices).withColumn("notice", notice).join(done, "file_name", "left").filter(
            F.col("done").isNull() | (F.col("notice") < F.col("done"))).select(*MARKER_SCHEMA.names)
        # Cut the lineage at a written table: the load list of this batch.
        staged = f"{self.root}/staged/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(staged)
        new = spark.read.parquet(staged)
        # The range of the batch's file names lets the scan skip the rest of the bucket.
        low, high = new.agg(F.min("file_name"), F.max("file_name")).first()
        near = self.contents.filter(F.col("file_name").between(F.lit(low).cast("string"), F.lit(high).cast("string")))
        lines = near.join(broadcast_if_small(new), ["file_name", "generation"])
        lines.select("file_name", "generation", "line_no", "line", "table_name").write.mode(
            "overwrite").partitionBy("table_name").parquet(f"{self.loaded_path}/batch_id={batch_id}")
        new.write.mode("overwrite").parquet(marker)

    def read_loaded(self, spark: SparkSession) -> DataFrame:
        """All loaded lines of committed batches: table_name, file_name, line_no, line."""
        loaded = _read_or_empty(spark, LOADED_SCHEMA, self.loaded_path)
        return loaded.join(self.read_ledger(spark), ["batch_id", "file_name"], "left_semi").select(*LOADED_LINE_COLUMNS)


def run_landing_stream(notices: DataFrame, contents: DataFrame, root: str) -> LandingLoader:
    """Consume every available notice once (``availableNow``) and return the loader.

    Restarting with the same ``root`` resumes from its checkpoint: consumed notices
    are not read again, and files already in the ledger are not loaded again.
    """
    loader = LandingLoader(root, contents)
    q = (notices.writeStream.foreachBatch(loader)
         .option("checkpointLocation", f"{loader.root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return loader


def running_event_counts(loader: LandingLoader, spark: SparkSession, root: str) -> DataFrame:
    """Running count of loaded events per collection, driven by the loader's commits.

    The ledger (one folder per committed loader batch) is read as a file stream, so
    only committed files are counted and each exactly once. Each micro-batch counts
    the summary lines of the files it names and writes the counts per file into its
    own ``epoch=`` folder with overwrite, so a replayed micro-batch rewrites the same
    counts; the running totals are the sum over the files that still stand in the
    ledger. Only the committed batch ids of one micro-batch reach the driver.
    """
    root = root.rstrip("/")
    ledger = spark.readStream.schema(LEDGER_SCHEMA).parquet(loader.ledger_path)
    partial_path = f"{root}/partial_counts"

    def count_batches(commits: DataFrame, epoch: int) -> None:
        ids = [r.batch_id for r in commits.select("batch_id").distinct().collect()]
        loaded = _read_or_empty(spark, LOADED_SCHEMA, loader.loaded_path)
        summary = loaded.filter(F.col("batch_id").isin(ids) & (F.col("table_name") == "summary"))
        coll = F.from_json(F.col("line"), "struct<collection:string>").getField("collection")
        named = summary.join(commits.select("batch_id", "file_name"), ["batch_id", "file_name"], "left_semi")
        counts = named.groupBy("batch_id", "file_name", coll.alias("collection")).agg(F.count(F.lit(1)).alias("event_count"))
        counts.write.mode("overwrite").parquet(f"{partial_path}/epoch={epoch}")

    q = (ledger.writeStream.foreachBatch(count_batches)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    partial = _read_or_empty(
        spark, T.StructType.fromDDL("batch_id long, file_name string, collection string, event_count long"), partial_path)
    standing = partial.join(loader.read_ledger(spark), ["batch_id", "file_name"], "left_semi")
    return standing.groupBy("collection").agg(F.sum("event_count").cast("bigint").alias("event_count"))


# DuckDB statement of the loaded lines, as reusable CTEs over file_arrivals and landing_lines:
# loaded (table_name, file_name, line_no, line), summary_lines, location_lines, product_lines.
ROUTE_TABLE_SQL = """CASE
    WHEN starts_with(file_name, 'shopdata/processed/summary/') AND ends_with(file_name, '.jsonl') THEN 'summary'
    WHEN starts_with(file_name, 'shopdata/processed/ip_locations/') AND ends_with(file_name, '.jsonl') THEN 'ip_locations'
    WHEN starts_with(file_name, 'shopdata/processed/product_details/') AND ends_with(file_name, '.jsonl') THEN 'product_details'
    END"""

LOADED_LINES_SQL = f"""routed AS (SELECT *, {ROUTE_TABLE_SQL} AS table_name FROM file_arrivals),
firsts AS (
    SELECT file_name, table_name, first(generation ORDER BY arrived_at, generation) AS generation,
           count(*) AS notices
    FROM routed WHERE table_name IS NOT NULL GROUP BY file_name, table_name
),
loaded AS (
    SELECT f.table_name, l.file_name, l.line_no, l.line
    FROM landing_lines l JOIN firsts f ON l.file_name = f.file_name AND l.generation = f.generation
),
summary_lines AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM loaded WHERE table_name = 'summary'),
location_lines AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM loaded WHERE table_name = 'ip_locations'),
product_lines AS (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM loaded WHERE table_name = 'product_details')"""

ROUTE_LANDING_FILES_SQL = f"""SELECT bucket, file_name, {ROUTE_TABLE_SQL} AS table_name,
       CASE {ROUTE_TABLE_SQL} WHEN 'summary' THEN 'fixed' WHEN 'ip_locations' THEN 'inferred'
            WHEN 'product_details' THEN 'inferred' END AS schema_mode,
       count(*) AS notices
FROM file_arrivals GROUP BY bucket, file_name"""

LOAD_ONCE_SQL = f"""WITH {LOADED_LINES_SQL}
SELECT f.file_name, f.table_name, f.generation, f.notices,
       (SELECT count(*) FROM landing_lines l WHERE l.file_name = f.file_name AND l.generation = f.generation) AS lines_loaded
FROM firsts f"""

LOAD_LANDING_FILES_SQL = f"""WITH {LOADED_LINES_SQL}
SELECT table_name, file_name, line_no, line FROM loaded"""


def bucket_stream(spark: SparkSession, bucket_root: str) -> DataFrame:
    """One file stream over a landing folder laid out like the bucket, routed by path.

    Reads the ``*.jsonl`` objects under ``<bucket_root>/shopdata/processed/*/`` as lines
    (``table_name, file_name, line``), where ``file_name`` is the object path from
    ``shopdata/`` on and ``table_name`` comes from :func:`route_table`; objects of
    other prefixes or suffixes are dropped. Spark's file source records every file it
    has read in the query checkpoint, so a file is loaded once and a rewritten path
    is not read again. The glob path lets a route folder appear later.
    """
    root = bucket_root.rstrip("/")
    lines = (spark.readStream.format("text").option("pathGlobFilter", "*.jsonl")
             .load(f"{root}/{LANDING_PREFIX}*/"))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"(shopdata/.*)$", 1)
    routed = lines.select(route_table(name).alias("table_name"), name.alias("file_name"),
                          F.col("value").alias("line"))
    return routed.filter(F.col("table_name").isNotNull())


def load_bucket_once(stream: DataFrame, out_root: str) -> str:
    """Append the routed lines to the raw tables through Spark's file sink.

    The output is partitioned by ``table_name``; the sink's commit log and the
    source's file log, both in the checkpoint, make every file land exactly once
    across restarts. Returns the output folder.
    """
    root = out_root.rstrip("/")
    q = (stream.writeStream.format("parquet").partitionBy("table_name")
         .option("path", f"{root}/tables").option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{root}/tables"
