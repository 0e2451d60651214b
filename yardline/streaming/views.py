"""Structured Streaming jobs over page views, cart items and orders.

* :func:`start_view_ingest` - views into a clean view table, re-deliveries
  dropped by a watermarked de-duplication, written by the file sink whose
  commit log makes each micro-batch visible exactly once across restarts.
* :func:`car_view_counts`, :func:`daily_view_facts`, :func:`funnel_members`
  - streaming aggregates kept in state; :func:`start_serving` appends each
  micro-batch's changed rows (absolute values) to a :class:`ServingTable`,
  whose reader takes the latest value per key, so a replayed batch changes
  nothing and a batch costs only the rows it changed.

Views may arrive up to ``LATENESS`` behind the newest view seen; where state
can expire, the watermark bounds it by that horizon instead of by the whole
history.  State lives in RocksDB, on the executors' disks: held in memory, tens
of millions of ids leave no room for the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yardline.functions.domains import FUNNEL_EXCLUDED, kept_order
from yardline.operators.funnel import STAGES
from yardline.session import pin_utc
from yardline.sources.store import TableStore

# Views may be 21 days late; a row exactly as old as the watermark is dropped, so that lies a day behind.
LATENESS = "22 days"
# Day-truncated times lag the row's own time by up to a day.
DAY_LATENESS = "23 days"
# Parts that the ids of one day are dealt to.
PARTS = 64

_STATE = "spark.sql.streaming.stateStore"
STATE_CONF = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the stored rows would cost a second lookup for each one written.
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
    # Expired state is dropped with the next new rows, not by a batch of its own.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

VIEW_SCHEMA = T.StructType([
    T.StructField("product_view_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("car_id", T.LongType()), T.StructField("view_timestamp", T.TimestampType()),
    T.StructField("time_on_page_seconds", T.IntegerType()), T.StructField("source", T.StringType())])
CART_ITEM_SCHEMA = T.StructType([
    T.StructField("cart_item_id", T.LongType()), T.StructField("cart_id", T.LongType()),
    T.StructField("car_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("added_date", T.TimestampType())])
ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()), T.StructField("total_amount_jpy", T.DecimalType(15, 2)),
    T.StructField("order_status", T.StringType()), T.StructField("payment_status", T.StringType()),
    T.StructField("currency", T.StringType()), T.StructField("exchange_rate_at_order_time", T.DecimalType(10, 6)),
    T.StructField("managed_by_employee_id", T.LongType())])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a declared schema."""
    pin_utc(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start a query with ``STATE_CONF``, which it copies from the session; saved progress keeps the store it began with."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        return writer.start(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unique_views(views: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Views with re-deliveries (same product_view_id) dropped.

    Views without a time can't expire, so the ids of those are kept for good.
    """
    timed = views.where("view_timestamp IS NOT NULL").withWatermark("view_timestamp", lateness)
    untimed = views.where("view_timestamp IS NULL").dropDuplicates(["product_view_id"])
    return timed.dropDuplicatesWithinWatermark(["product_view_id"]).unionByName(untimed)


def start_view_ingest(views: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each new view once to the clean view table at ``table_path``."""
    writer = (unique_views(views).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start(views.sparkSession, writer, available_now, table_path)


def car_view_counts(views: DataFrame) -> DataFrame:
    """Per car: distinct views and the latest view time, updated as views arrive.

    State holds the ids of a car's views as one set, 8 bytes for each, so a view
    counts once however late it or its copy comes.
    """
    return views.groupBy("car_id").agg(F.size(F.collect_set("product_view_id")).cast("bigint").alias("views"),
                                       F.max("view_timestamp").alias("last_view_at"))


def daily_view_facts(views: DataFrame) -> DataFrame:
    """Per (day, kind) counts of distinct views and distinct viewers.

    Each view yields two facts, its own id and its customer's.  ``kind`` names
    what ``n`` counts and one of ``PARTS`` parts of the ids, whose counts add up.
    State holds the ids of a day's part as one set, which takes a small part of
    the room and time that a row for each id would, and no day meets in one task.
    """
    day = F.date_trunc("day", F.col("view_timestamp"))
    facts = views.filter(F.col("view_timestamp").isNotNull()).select(day.alias("day_ts"), F.explode(F.array(
        F.struct(F.lit("views").alias("name"), F.col("product_view_id").alias("id")),
        F.struct(F.lit("viewers").alias("name"), F.col("customer_id").alias("id")))).alias("f"))
    part = F.pmod(F.xxhash64("f.id"), F.lit(PARTS)).cast("int")
    facts = facts.select("day_ts", F.struct("f.name", part.alias("part")).alias("kind"), "f.id")
    return facts.withWatermark("day_ts", DAY_LATENESS).groupBy("day_ts", "kind").agg(
        F.size(F.collect_set("id")).cast("bigint").alias("n"))


def funnel_members(views: DataFrame, cart_items: DataFrame, carts: DataFrame, orders: DataFrame,
                   excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Distinct customers per funnel stage, counted as the three streams arrive.

    ``carts`` is a static table looked up by cart_id.
    """
    v = views.select(F.lit(1).alias("stage_order"), "customer_id")
    c = cart_items.select("cart_id").join(carts.select("cart_id", "customer_id"), "cart_id").select(
        F.lit(2).alias("stage_order"), "customer_id")
    o = orders.filter(kept_order(F.col("order_status"), excluded)).select(F.lit(3).alias("stage_order"),
                                                                          "customer_id")
    members = v.unionByName(c).unionByName(o).dropDuplicates(["stage_order", "customer_id"])
    return members.groupBy("stage_order").agg(F.count(F.lit(1)).alias("customers"))


class ServingTable:
    """A table of the latest value per key, fed by a streaming aggregate's updates.

    Each micro-batch appends its changed rows, tagged with the batch id, to
    a change log partitioned by batch id, so a batch costs only its changed
    rows.  A replayed batch appends the same absolute values again, which the
    reader's latest-per-key pick absorbs.  Every ``compact_every`` batches
    the current values are published as a snapshot version of ``store``;
    readers combine the latest snapshot with the newer changes.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str], compact_every: int = 50):
        self.store = store
        self.name = name
        self.keys = keys
        self.compact_every = compact_every
        self.changes = f"{store.root}/{name}_changes"

    def append(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # or the check would update the state a second time
        try:
            if batch.isEmpty():
                return
            (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").partitionBy("batch_id").parquet(self.changes))
        finally:
            batch.unpersist()
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _snapshot(self):
        version = self.store.latest()
        if version is None:
            return None, -1
        return self.store.read(self.name, version=version), self.store.read_marker(version)["upto_batch"]

    def read(self, upto_batch: int | None = None) -> DataFrame | None:
        snapshot, done = self._snapshot()
        parts = []
        if snapshot is not None:
            parts.append(snapshot.withColumn("batch_id", F.lit(done).cast("long")))
        if self.store._fs.exists(self.store._Path(self.changes)):
            newer = self.store.spark.read.parquet(self.changes).filter(F.col("batch_id") > done)
            if upto_batch is not None:
                newer = newer.filter(F.col("batch_id") <= upto_batch)
            parts.append(newer)
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self, upto_batch: int) -> None:
        current = self.read(upto_batch)
        run = self.store.begin()
        run.write(self.name, current)
        run.publish({"upto_batch": upto_batch})


def start_serving(aggregate: DataFrame, table: ServingTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` current with the streaming aggregate's updated rows."""
    writer = (aggregate.writeStream.outputMode("update").foreachBatch(table.append)
              .option("checkpointLocation", checkpoint))
    return _start(aggregate.sparkSession, writer, available_now)


def daily_viewers_table(served: DataFrame) -> DataFrame:
    """The served counts as one row per day."""
    return served.groupBy(F.to_date("day_ts").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("kind.name") == "viewers", F.col("n"))), F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce(F.sum(F.when(F.col("kind.name") == "views", F.col("n"))), F.lit(0)).cast("bigint").alias("views"))


def funnel_table(spark: SparkSession, served: DataFrame | None) -> DataFrame:
    """The three stage rows, 0 for a stage nothing has reached yet."""
    stages = spark.createDataFrame([(o, n) for o, n in STAGES], "stage_order int, stage string")
    if served is None:
        return stages.select("stage_order", "stage", F.lit(0).cast("bigint").alias("customers"))
    return stages.join(served, "stage_order", "left").select(
        "stage_order", "stage", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
