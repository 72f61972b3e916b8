"""The feed API followed as a stream: runs come due, and each one's pages are fetched,
logged and landed once.

Every micro-batch (``foreachBatch``) takes the runs that came due and fetches them in steps
of a few pages per run, all runs in parallel. A step's pages are parsed where they were
fetched and added to a log in one write that counts as a whole (:mod:`lakelens.sources.runs`).
The log is the position reached in each run: whenever the stream stops, the next start
delivers the unfinished micro-batch again and goes on behind the last logged page, so no
logged page is asked for again. Once its runs are done, the batch lands their records by
feed and day, and reports failed runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakelens.plans import feed, feed_api
from lakelens.session import shared_root
from lakelens.sources import lake, rest, runs
from lakelens.streaming import batch_limit

DUE_RUN = T.StructType([T.StructField("feed", T.StringType()), T.StructField("run_date", T.DateType())])
PAGE_LOG = "feed_page_log"
LOG_SCHEMA = T.StructType([
    *DUE_RUN.fields,
    T.StructField("page", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("missing", T.BooleanType()),  # the API has no such page
    T.StructField("records", T.IntegerType()),  # 0: the page is not good
    T.StructField("results", T.ArrayType(feed.RECORD_JSON)),
])


def read_due_runs(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs (feed, run_date) that come due, as Parquet files arriving in ``source_dir``."""
    return spark.readStream.schema(DUE_RUN).options(**batch_limit(files_per_batch)).parquet(source_dir)


def logged_pages(spark: SparkSession, root: str) -> DataFrame:
    return runs.read_runs(spark, lake.dataset_path(root, lake.RAW, PAGE_LOG), LOG_SCHEMA).drop("run")


def unfinished_runs(due: DataFrame, log: DataFrame, start_page: int, end_page: int) -> DataFrame:
    """The due runs that need more pages, with the ``next_page`` of each."""
    reached = log.groupBy("feed", "run_date").agg(
        F.max("page").alias("reached"), (F.min("records") > 0).alias("goes_on"))
    return (due.join(reached, ["feed", "run_date"], "left")
            .where(F.col("reached").isNull() | (F.col("goes_on") & (F.col("reached") < end_page)))
            .select("feed", "run_date", F.coalesce(F.col("reached") + 1, F.lit(start_page)).alias("next_page")))


def fetch_due_runs(due: DataFrame, ask: Callable[[str, str, int, int], rest.Answer | None], root: str, start_page: int = 1,
                   end_page: int = 500, pages_per_step: int = 20, **limits: float) -> None:
    """Fetch, log and land one batch of due runs, going on where an earlier try stopped.
    ``limits`` are the ``attempts`` and ``backoff`` of :func:`rest.fetch_runs`."""
    spark = due.sparkSession
    shared_root(spark)
    due = due.select("feed", "run_date").distinct().checkpoint()
    records = F.when(F.col("results").isNull(), 0).otherwise(F.size("results"))
    missing = F.coalesce((F.col("http_status") == 404) & F.col("body").isNull(), F.lit(False))
    while not (todo := unfinished_runs(due, logged_pages(spark, root), start_page, end_page).checkpoint()).isEmpty():
        fetched = rest.fetch_runs(todo, ask, start_page, end_page, pages_per_run=pages_per_step, keep_missing=True, **limits)
        parsed = feed_api.parse_pages(fetched.withColumn("missing", missing)).withColumn("records", records)
        runs.write_run(parsed.select(*LOG_SCHEMA.names), lake.dataset_path(root, lake.RAW, PAGE_LOG))
    pages = logged_pages(spark, root).where("NOT missing").join(due, ["feed", "run_date"], "left_semi")
    feed_api.land_runs(feed_api.judge_pages(pages).checkpoint(), root)


def start_run_stream(due: DataFrame, ask: Callable[[str, str, int, int], rest.Answer | None], root: str, checkpoint: str,
                     available_now: bool = False, **limits: float) -> StreamingQuery:
    """Follow a stream of due runs; ``limits`` are those of :func:`fetch_due_runs`."""
    writer = (due.writeStream.foreachBatch(lambda batch, _: fetch_due_runs(batch, ask, root, **limits))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_page_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per page that a run needed, up to its first page that isn't good: the tries it
    took, the answer's status, its records and whether they were landed."""
    pages = feed_api.judge_pages(logged_pages(spark, root).where("NOT missing"))
    return pages.where(F.col("first_bad").isNull() | (F.col("page") <= F.col("first_bad"))).select(
        "feed", "run_date", "page", "attempts", "http_status", F.col("records").cast("long").alias("records"),
        F.col("kept").alias("landed"))


# Reference SQL (DuckDB) over ``feed_answers``, which holds the API's answer to every try.
FEED_API_STREAM_FETCH_SQL = r"""
WITH answered AS (
    SELECT feed, run_date, page, coalesce(min(attempt) FILTER (http_status IS NOT NULL), max(attempt)) AS attempts,
        arg_min(http_status, attempt) AS http_status, arg_min_null(body, attempt) FILTER (http_status IS NOT NULL) AS body
    FROM feed_answers WHERE attempt <= 6 GROUP BY feed, run_date, page),
parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
        THEN json_array_length(body, '$.results') ELSE 0 END AS records FROM answered),
needed AS (
    SELECT * FROM parsed
    QUALIFY page = row_number() OVER (PARTITION BY feed, run_date ORDER BY page)
        AND coalesce(min(records) OVER (PARTITION BY feed, run_date ORDER BY page
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) > 0)
SELECT feed, run_date, page, CAST(attempts AS INTEGER) AS attempts, CAST(http_status AS INTEGER) AS http_status,
    CAST(records AS BIGINT) AS records,
    records > 0 AND NOT bool_or(http_status IS NULL) OVER (PARTITION BY feed, run_date) AS landed
FROM needed
"""
