"""Opaque REST documents (weather, matches, competitions): landing the
successful fetches into the raw zone without secrets, and daily fetch health.

A request is a success when its status is 200 and its payload is valid JSON.
URLs may carry access keys in their query string, so only the part before the
first ``?`` is ever written or shown."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.functions.parsing import from_json_typed, is_json, parse_json_field
from lakelens.session import shared_root
from lakelens.sources import lake, rest
from lakelens.sources.tables import read_table

DATASET, FAILURES = "api_documents", "api_document_failures"


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields.items()])


WEATHER_JSON = _struct(name=T.StringType(), dt=T.DoubleType(), main=_struct(temp=T.DoubleType()))
COMPETITION_JSON = _struct(competition=_struct(code=T.StringType()))
MATCH_JSON = _struct(id=T.LongType(), homeTeam=_struct(name=T.StringType()), awayTeam=_struct(name=T.StringType()),
                     score=_struct(fullTime=_struct(home=T.LongType(), away=T.LongType())))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def url_path(url: str | Column) -> Column:
    """The URL up to, not including, the first '?'."""
    url = F.col(url) if isinstance(url, str) else url
    return F.substring_index(url, "?", 1)


def succeeded(status: str = "http_status", payload: str = "payload") -> Column:
    return F.coalesce((F.col(status) == 200) & is_json(payload), F.lit(False))


def api_documents_landing(api_documents: DataFrame) -> DataFrame:
    """One row per successful request: its source, UTC request day, URL
    without query string, and the payload text as received. Rows sharing a
    request_id are copies and land once."""
    ok = api_documents.where(succeeded()).dropDuplicates(["request_id"])
    return ok.select("request_id", "source", utc_date("requested_at").alias("snapshot_date"),
                     url_path("url").alias("url_path"), "payload")


def land_api_documents(landed: DataFrame, root: str) -> None:
    """Write landed documents to the raw zone as JSON partitioned by source
    and day; a rerun replaces only the (source, day) partitions it covers."""
    lake.write_days(landed, root, lake.RAW, DATASET, "json", ("source", "snapshot_date"))


def fetch_and_land(requests: DataFrame, ask: Callable[[int, str], rest.Answer] | None, root: str) -> DataFrame:
    """Fetch every request (request_id, source, url, requested_at), land the successful
    documents under ``root`` and return what the raw zone holds then.

    All answers are kept in the shared checkpoint folder before anything lands, so a task
    that is run again never lands another answer. Failed requests land nothing; they are
    listed, without query strings, in the usage table ``api_document_failures``."""
    spark = requests.sparkSession
    shared_root(spark)
    fetched = rest.fetch_documents(requests, ask=ask).checkpoint()
    land_api_documents(api_documents_landing(fetched.withColumnRenamed("url_path", "url")), root)
    failed = fetched.where(~succeeded()).select(
        "request_id", "source", utc_date("requested_at").alias("snapshot_date"), "url_path", "http_status", "error")
    lake.write_days(failed, root, lake.USAGE, FAILURES, "parquet", ("source", "snapshot_date"))
    return read_landed(spark, root)


def api_documents_daily_status(api_documents: DataFrame) -> DataFrame:
    """Requests, successes, failures, connection errors and distinct URLs per
    (UTC request day, source)."""
    requests = api_documents.dropDuplicates(["request_id"])
    return (requests.groupBy(utc_date("requested_at").alias("request_date"), "source").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(succeeded().cast("int")).cast("bigint").alias("succeeded"),
        F.sum(F.col("http_status").isNull().cast("int")).cast("bigint").alias("connection_errors"),
        F.countDistinct("url").alias("urls"))
        .select("request_date", "source", "requests", "succeeded",
                (F.col("requests") - F.col("succeeded")).alias("failed"), "connection_errors", "urls"))


def weather_city_daily(landed: DataFrame) -> DataFrame:
    """Observations and mean, least and greatest temperature per city and UTC day of
    the observation (not of the request). Fields that are missing or of another JSON
    type are NULL, and NULL is a city and a day of its own."""
    is_object = F.col("payload").rlike(r"^\s*\{")
    seen = landed.where(F.col("source") == "weather").select(
        F.when(is_object, from_json_typed("payload", WEATHER_JSON)).alias("w"))
    day = F.date_from_unix_date(F.floor(F.col("w.dt") / 86400).try_cast("int"))
    temp = F.col("w.main.temp")
    return seen.groupBy(F.col("w.name").alias("city"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg(temp).alias("avg_temp"),
        F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"))


def team_match_records(api_documents: DataFrame) -> DataFrame:
    """Each team's matches won, drawn and lost, and goals, per competition.

    A match is listed in many documents; its newest listing counts (latest request,
    then larger request id, then later in the document). Without both teams and both
    goal counts it is not played yet. The pick is a grouped maximum, so a match that
    every document lists costs one row per task."""
    listed = api_documents.where((F.col("source") == "matches") & succeeded()).select(
        "requested_at", "request_id", from_json_typed("payload", COMPETITION_JSON)["competition"]["code"].alias("competition"),
        F.posexplode(parse_json_field("payload", "matches", MATCH_JSON)).alias("position", "m"))
    newest = F.max_by(F.struct(
        "competition", F.col("m.homeTeam.name").alias("home"), F.col("m.awayTeam.name").alias("away"),
        F.col("m.score.fullTime.home").alias("home_goals"), F.col("m.score.fullTime.away").alias("away_goals")),
        F.struct("requested_at", "request_id", "position"))
    played = (listed.where(F.col("m.id").isNotNull()).groupBy("m.id").agg(newest.alias("match")).select("match.*")
              .dropna(subset=["home", "away", "home_goals", "away_goals"]))

    def side(team: str, own: str, other: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(own).alias("own"), F.col(other).alias("other"))

    sides = played.select("competition", F.explode(F.array(
        side("home", "home_goals", "away_goals"), side("away", "away_goals", "home_goals"))).alias("s")).select("competition", "s.*")
    return sides.groupBy("competition", "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"), F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("goals_for"), F.sum("other").alias("goals_against"))


LANDED_SCHEMA = ("request_id BIGINT, url_path STRING, payload STRING, source STRING, "
                 "snapshot_date DATE")


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema(LANDED_SCHEMA).json(lake.dataset_path(root, lake.RAW, DATASET))
            .select("request_id", "source", "snapshot_date", "url_path", "payload"))


def api_documents_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land into a fresh raw zone and return the landed rows."""
    from lakelens.session import fresh_folder
    root = fresh_folder(spark, "lake")
    land_api_documents(api_documents_landing(read_table(spark, tables_dir, "api_documents")), root)
    return read_landed(spark, root)


def api_documents_daily_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_documents_daily_status(read_table(spark, tables_dir, "api_documents"))


def weather_city_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_city_daily(api_documents_landing(read_table(spark, tables_dir, "api_documents")))


def team_match_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_match_records(read_table(spark, tables_dir, "api_documents"))


# Reference SQL (DuckDB) over the input tables, stating what the queries return.

API_DOCUMENTS_LANDING_SQL = """
SELECT DISTINCT request_id, source, CAST(timezone('UTC', requested_at) AS DATE) AS snapshot_date,
    split_part(url, '?', 1) AS url_path, payload
FROM api_documents WHERE http_status = 200 AND json_valid(payload)
"""

API_DOCUMENTS_DAILY_STATUS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_documents)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, source,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (WHERE http_status = 200 AND coalesce(json_valid(payload), false))
        AS succeeded,
    count(DISTINCT request_id) - count(DISTINCT request_id)
        FILTER (WHERE http_status = 200 AND coalesce(json_valid(payload), false)) AS failed,
    count(DISTINCT request_id) FILTER (WHERE http_status IS NULL) AS connection_errors,
    count(DISTINCT url) AS urls
FROM r GROUP BY 1, 2
"""
