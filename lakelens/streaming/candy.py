"""Candy counts as a stream: running bags and piece totals per (state,
colour).

The aggregation state lives in the checkpoint's state store, so a restart
resumes from the last committed batch without counting a row twice. Each
micro-batch writes the complete current totals over the previous table, an
idempotent replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelens.plans.candy import CANDY_ALL_STATE_TOTALS_SQL, candy_all_state_totals
from lakelens.streaming import batch_limit

CANDY_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("pieces", T.IntegerType()),
])


def read_candy_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return (spark.readStream.schema(CANDY_SCHEMA).options(**batch_limit(files_per_batch)).parquet(source_dir))


def start_candy_totals_stream(candy: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (candy_all_state_totals(candy).writeStream.outputMode("complete")
              .foreachBatch(replace_totals).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Reference SQL (DuckDB): once every bag has arrived, the totals equal the
# batch totals.
CANDY_STREAM_TOTALS_SQL = CANDY_ALL_STATE_TOTALS_SQL
