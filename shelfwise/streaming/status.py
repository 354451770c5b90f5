"""Order status changes logged as status updates stream in.

The last status and sequence number per order are kept as a state table
written per micro-batch. An update whose seq is not above the order's last
seq is quarantined; the rest are applied in seq order with the same job the
batch form uses, so only real changes (new differs from old, neither NULL)
are logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.changes import status_changes
from shelfwise.streaming.batches import ensure_table, latest, read_table, write_batch

STATE_SCHEMA = "order_id bigint, status string, seq bigint"
LOG_SCHEMA = "order_id bigint, old_status string, new_status string, changed_at timestamp_ntz"
QUARANTINE_SCHEMA = "seq bigint, order_id bigint, status string, changed_at timestamp_ntz"


def start_status_stream(updates: DataFrame, initial: DataFrame, folder: str, checkpoint: str,
                        trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Log status changes from a stream of (seq, order_id, status, changed_at) updates.

    `initial` holds each order's status before the feed (order_id, status).
    """
    spark = updates.sparkSession
    state_t, log_t, quarantine_t = f"{folder}/state", f"{folder}/log", f"{folder}/quarantine"
    for path, schema in [(state_t, STATE_SCHEMA), (log_t, LOG_SCHEMA), (quarantine_t, QUARANTINE_SCHEMA)]:
        ensure_table(spark, path, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("seq", "order_id", "status", "changed_at").checkpoint(eager=True)
        prior = latest(read_table(spark, state_t, before=batch_id), ["order_id"], ["status", "seq"])
        start = (initial.select("order_id", F.col("status").alias("_init"))
                 .join(b.select("order_id").distinct(), "order_id", "left_semi")
                 .join(prior.select("order_id", F.col("status").alias("_last"), F.col("seq").alias("_last_seq"),
                                    F.lit(True).alias("_seen")), "order_id", "left")
                 .select("order_id", F.when(F.col("_seen"), F.col("_last")).otherwise(F.col("_init")).alias("status"),
                         F.coalesce("_last_seq", F.lit(-1)).alias("_last_seq")))
        checked = b.join(start.select("order_id", "_last_seq"), "order_id", "left") \
            .withColumn("_last_seq", F.coalesce("_last_seq", F.lit(-1))) \
            .withColumn("_copy", F.row_number().over(Window.partitionBy("order_id", "seq").orderBy("changed_at", "status")))
        stale = (F.col("seq") <= F.col("_last_seq")) | (F.col("_copy") > 1)
        write_batch(checked.filter(stale).select("seq", "order_id", "status", "changed_at"),
                    quarantine_t, batch_id)
        valid = checked.filter(~stale).drop("_last_seq", "_copy")
        write_batch(status_changes(start.select("order_id", "status"), valid), log_t, batch_id)
        last = Window.partitionBy("order_id").orderBy(F.desc("seq"))
        write_batch(valid.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
                    .select("order_id", "status", "seq"), state_t, batch_id)

    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def status_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder}/log").drop("batch_id")
