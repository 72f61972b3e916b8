"""REST document requests as a stream: land each successful fetch exactly
once, as it arrives.

Each micro-batch adds to the (source, day) folders of the raw zone the requests
that they do not hold yet. However late a request arrives, it lands; copies and
replayed micro-batches add nothing; and a batch landing can rewrite the same
folders at any time."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelens.plans.api_documents import API_DOCUMENTS_LANDING_SQL, DATASET, api_documents_landing, read_landed
from lakelens.session import shared_root
from lakelens.sources import lake
from lakelens.streaming import batch_limit

API_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])


def read_request_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return (spark.readStream.schema(API_DOCUMENTS_SCHEMA).options(**batch_limit(files_per_batch)).parquet(source_dir))


def land_batch(requests: DataFrame, root: str) -> None:
    """Add the successful requests that the raw zone does not hold yet."""
    spark = requests.sparkSession
    new = api_documents_landing(requests).checkpoint()
    days = [r[0] for r in new.select("snapshot_date").distinct().collect()]  # days of one micro-batch
    if not days:
        return
    try:
        held = read_landed(spark, root).where(F.col("snapshot_date").isin(days)).select("request_id")
        new = new.join(held, "request_id", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # nothing has landed yet
            raise
    (new.repartition("source", "snapshot_date").write.mode("append").partitionBy("source", "snapshot_date")
     .json(lake.dataset_path(root, lake.RAW, DATASET)))


def start_document_stream(requests: DataFrame, root: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    shared_root(requests.sparkSession)
    writer = (requests.writeStream.foreachBatch(lambda batch, _: land_batch(batch, root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root)


# Reference SQL (DuckDB): once every request has arrived, the landed rows
# equal the batch landing.
API_DOCUMENTS_STREAM_LANDING_SQL = API_DOCUMENTS_LANDING_SQL
