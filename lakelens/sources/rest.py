"""REST sources: paginated feed pages and single JSON documents.

* ``feed_rest`` is a Python Data Source. Its reader splits the page range
  into blocks, one input partition each, so pages are fetched in parallel by
  the executors; the number of blocks caps the concurrent requests. The blocks of
  very many run dates share ``MOST_PARTITIONS`` input partitions. Every
  fetch becomes a row shaped like ``feed_pages``, so the same cut-off rule
  (keep pages before the first failed or empty one) applies to fetched and
  stored pages alike.
* :func:`fetch_documents` fetches one document per URL of a request table with
  ``mapInPandas``.

Access keys are sent but never written: URLs are reduced to their path in
every output column and error message. A ``file://`` base URL reads saved
responses instead of calling the network; a response for page ``n`` (or a
document) is the text file in ``<base>/.../http_status=<status>/``."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors receive the reader and fetch code by value, so they need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_ROW = ("fetch_id long, feed string, run_date date, page int, requested_at timestamp, "
            "http_status int, body string")
DOCUMENT_ROW = ("request_id long, source string, url_path string, requested_at timestamp, "
                "http_status int, payload string, error string")
PAGE = pa.schema([("feed", pa.string()), ("run_date", pa.date32()), ("page", pa.int32()), ("attempts", pa.int32()),
                  ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())])
RETRY_STATUSES = {429, 500, 502, 503}

# Input partitions of one read. Each task is sent the whole list of run dates, so their
# number must not grow with that list.
MOST_PARTITIONS = 1000


def strip_query(text: str) -> str:
    """Remove every URL query string (and any key it carries) from text."""
    return re.sub(r"\?[^\s'\")]*", "", text)


def _read_saved(folder: str) -> tuple[int | None, str | None, str | None]:
    """A saved response: ``<folder>/http_status=<s>/part-*`` holds the body."""
    found = sorted(glob.glob(os.path.join(folder, "http_status=*", "part-*")))
    if not found:
        return 404, None, "not found"
    status = int(os.path.basename(os.path.dirname(found[0])).split("=", 1)[1])
    with open(found[0], encoding="utf-8") as f:
        body = f.read().rstrip("\n")
    return status, body, None if status == 200 else f"HTTP {status}"


def http_get(url: str, headers: dict[str, str] | None = None, timeout: float = 30.0,
             attempts: int = 3, backoff: float = 1.0) -> tuple[int | None, str | None, str | None]:
    """GET ``url`` -> (status, body, error). Retries rate limits and server
    errors; a connection failure gives status None. Errors never carry the
    query string."""
    if url.startswith("file://"):
        return _read_saved(urllib.parse.urlsplit(url).path)
    last: tuple[int | None, str | None, str | None] = (None, None, "not attempted")
    for attempt in range(attempts):
        try:
            req = urllib.request.Request(url, headers=headers or {})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            last = (e.code, e.read().decode("utf-8", "replace"), f"HTTP {e.code}")
            if e.code not in RETRY_STATUSES:
                return last
        except (urllib.error.URLError, OSError) as e:
            last = (None, None, strip_query(f"{type(e).__name__}: {e}"))
        time.sleep(backoff * (2 ** attempt))
    return last


def page_url(base: str, page: int, run_date: str, params: dict[str, str]) -> str:
    if base.startswith("file://"):
        return f"{base.rstrip('/')}/run_date={run_date}/page={page}"
    return f"{base}?{urllib.parse.urlencode({**params, 'page': page})}"


class PageBlocks(InputPartition):
    """Blocks of pages that one task fetches: (run date, first page, last page)."""

    def __init__(self, blocks: list[tuple[str, int, int]]):
        self.blocks = blocks


class FeedRestReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["url"]
        self.feed = options.get("feed", "movie/popular")
        self.run_dates = options["run_date"].split(",")
        self.start = int(options.get("start_page", 1))
        self.end = int(options.get("end_page", 5))
        self.block = int(options.get("pages_per_partition", 10))
        # One JSON option, since option names lose their upper case.
        self.params = json.loads(options.get("query", "{}"))

    def partitions(self) -> list[PageBlocks]:
        blocks = [(day, p, min(p + self.block - 1, self.end))
                  for day in self.run_dates for p in range(self.start, self.end + 1, self.block)]
        each = -(-len(blocks) // MOST_PARTITIONS) or 1
        return [PageBlocks(blocks[at:at + each]) for at in range(0, len(blocks), each)]

    def read(self, partition: PageBlocks) -> Iterator[tuple]:
        for run_date, first, last in partition.blocks:
            day = dt.date.fromisoformat(run_date)
            for page in range(first, last + 1):
                requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body, error = http_get(page_url(self.base, page, run_date, self.params))
                if status is None:  # no answer at all must not pass for the end of the day
                    raise ConnectionError(f"page {page} of {run_date}: {error}")
                if status == 404 and body is None:
                    continue
                yield (page, self.feed, day, page, requested_at, status, body)


class FeedRestSource(DataSource):
    """``spark.read.format("feed_rest")``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "feed_rest"

    def schema(self) -> str:
        return FEED_ROW

    def reader(self, schema) -> FeedRestReader:
        return FeedRestReader(self.options)


def source_rest_pages(spark: SparkSession, url: str, run_date: dt.date | str | list[dt.date], start_page: int = 1,
                      end_page: int = 5, feed: str = "movie/popular", pages_per_partition: int = 10,
                      **params: str) -> DataFrame:
    """Fetch ``start_page..end_page`` of a feed for ``run_date`` in parallel. Saved
    responses of several run dates can be fetched at once by giving a list of them.
    Extra keyword arguments (such as an API key) go into the query string as they
    are named. A page that gets no answer after all attempts stops the job."""
    spark.dataSource.register(FeedRestSource)
    days = ",".join(map(str, run_date if isinstance(run_date, list) else [run_date]))
    reader = (spark.read.format("feed_rest").option("url", url).option("run_date", days)
              .option("start_page", start_page).option("end_page", end_page).option("feed", feed)
              .option("pages_per_partition", pages_per_partition).option("query", json.dumps(params)))
    return reader.load()


def feed_rest_fetch(spark: SparkSession, url: str, run_date: dt.date | str | list[dt.date], start_page: int = 1,
                    end_page: int = 5, feed: str = "movie/popular", **params: str) -> DataFrame:
    """Fetched pages reduced to the raw snapshot: records of the pages before
    the first failed or empty one of each run date. The fetched pages are checkpointed first,
    so the remote API is called once per page even though the cut-off and
    the records read them twice."""
    from lakelens.plans.feed import feed_raw_ingest
    from lakelens.session import shared_root
    shared_root(spark)
    pages = source_rest_pages(spark, url, run_date, start_page, end_page, feed, **params)
    return feed_raw_ingest(pages.checkpoint(eager=True), feed, start_page, end_page)


Answer = tuple[int | None, str | None, str | None]  # status, body, error


def feed_connection(base_url: str, **params: str) -> Callable[[str, str, int, int], Answer]:
    """Asks a feed API for one page of a feed, once: ``GET <base_url>/<feed>?page=...``."""
    def ask(feed: str, run_date: str, page: int, attempt: int) -> Answer:
        return http_get(f"{base_url.rstrip('/')}/{feed}?{urllib.parse.urlencode({**params, 'page': page})}", attempts=1)

    return ask


def may_go_on(status: int | None, body: str | None) -> bool:
    """Whether a page may be good, so that its run goes on to the next one."""
    try:
        results = json.loads(body or "", strict=False)["results"] if status == 200 else None
    except (ValueError, KeyError, TypeError):
        return False
    return isinstance(results, list) and len(results) > 0


def fetch_runs(runs: DataFrame, ask: Callable[[str, str, int, int], Answer | None], start_page: int = 1, end_page: int = 500,
               attempts: int = 6, backoff: float = 0.0, pages_per_run: int | None = None, keep_missing: bool = False) -> DataFrame:
    """Fetch the pages that each run of ``runs`` (feed, run_date) needs: the first page and
    the following ones up to the first that is missing, failed or empty. Runs are fetched in
    parallel, each one page after the other.

    ``ask(feed, run_date, page, attempt)`` makes one try. A page without an answer is tried
    again, ``attempts`` times at most or until ``ask`` returns None, which refuses the try; if
    no answer comes its row has no status, and the run stops. A page that the API doesn't have
    (404 without a body) has no row, unless ``keep_missing``. One row per page: feed,
    run_date, page, attempts, http_status, body, error. Errors carry no query string.

    To go on with runs that were fetched in part, ``runs`` has a column ``next_page``;
    ``pages_per_run`` limits how far each run gets this time."""
    def pages(feed: str, run_date: dt.date, first: int) -> Iterator[tuple]:
        for page in range(first, min(end_page, first + (pages_per_run or end_page) - 1) + 1):
            tries, status, body, error = 0, None, None, None
            while status is None and tries < attempts:
                try:
                    answer = ask(feed, run_date.isoformat(), page, tries + 1)
                except OSError as e:
                    answer = None, None, f"{type(e).__name__}: {e}"
                if answer is None:
                    break
                tries += 1
                status, body, error = answer
                if status is None:
                    time.sleep(backoff * tries)
            if status == 404 and body is None and not keep_missing:
                return
            yield feed, run_date, page, tries, status, body, None if error is None else strip_query(error)
            if not may_go_on(status, body):
                return

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                rows = list(pages(run["feed"], run["run_date"], run.get("next_page", start_page)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PAGE)], schema=PAGE)

    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reached = [c for c in runs.columns if c == "next_page"]
    return (runs.select("feed", "run_date", *reached).distinct().repartition(tasks, "feed", "run_date")
            .mapInArrow(fetch, "feed string, run_date date, page int, attempts int, http_status int, body string, error string"))


def fetch_documents(requests: DataFrame, token: str | None = None,
                    ask: Callable[[int, str], Answer] | None = None) -> DataFrame:
    """One fetch per row of ``requests`` (request_id, source, url), in
    parallel across partitions; an optional token goes in the
    ``X-Auth-Token`` header. ``ask(request_id, url)`` fetches one document in another way.
    ``requested_at`` is that of the request if it has one, else the time of the fetch.
    Output URLs keep only their path."""
    headers = {"X-Auth-Token": token} if token else {}
    given = ["requested_at"] if "requested_at" in requests.columns else []

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            times = batch["requested_at"] if given else [None] * len(batch)
            for request_id, source, url, due in zip(batch["request_id"], batch["source"], batch["url"], times):
                requested_at = due if given else pd.Timestamp.now(tz="UTC").tz_localize(None)
                status, body, error = http_get(url, headers) if ask is None else ask(request_id, url)
                out.append((request_id, source, url.split("?", 1)[0], requested_at, status,
                            body, None if error is None else strip_query(error)))
            yield pd.DataFrame(out, columns=["request_id", "source", "url_path", "requested_at",
                                             "http_status", "payload", "error"])

    return requests.select("request_id", "source", "url", *given).mapInPandas(fetch, DOCUMENT_ROW)
