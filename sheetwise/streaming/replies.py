"""Streaming scores of stored model replies per (period, agent).

Replies arrive by creation time and some arrive hours or days late. The aggregation
is keyed by (period, agent), not by an event-time window, so a late reply updates
its own group and is never dropped; state stays bounded by periods x agents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sheetwise.operators.replies import outer_score
from sheetwise.streaming.snapshots import latest_snapshot, snapshot_writer

SCORES_SCHEMA = "period string, agent string, replies bigint, parsed bigint, mean_score double"


def reply_scores(replies: DataFrame) -> DataFrame:
    """Per (period, agent): non-NULL replies, replies with an object (outer mode), mean score (50 default)."""
    parsed, score = outer_score(F.col("reply"))
    rows = replies.filter(F.col("reply").isNotNull()).select("period", "agent", parsed.alias("_p"), score.alias("_s"))
    return rows.groupBy("period", "agent").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if("_p").alias("parsed"),
        F.avg(F.col("_s").cast("double")).alias("mean_score"))


def start_reply_stream(spark: SparkSession, folder: str, schema: StructType, out_dir: str, checkpoint_dir: str,
                       file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 16)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    scores = reply_scores(reader.parquet(folder))
    writer = (scores.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(snapshot_writer(f"{out_dir}/scores")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reply_scores_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_snapshot(spark, f"{out_dir}/scores", SCORES_SCHEMA)
