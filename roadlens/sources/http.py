"""Fetch feed responses over HTTP as a Spark data source (a few URLs per partition).

Each fetch is one GET with no paging or cursor; the whole response body is
kept as text with its status code and fetch time, exactly as the landed
response tables hold it, so the same parsing jobs read fetched and landed
responses. The batch reader fetches every URL once; the stream reader
fetches every URL once per micro-batch, so with a ``processingTime`` trigger
of five minutes it polls every five minutes, and runs missed while a batch
was late are not replayed.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
import uuid
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Readers run in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "roadlens_http"
RESPONSE_SCHEMA = "response_id bigint, url string, fetched_at timestamp_ntz, status_code int, body string"


def _fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as err:
        return None, str(err)


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _urls(options: dict) -> list[str]:
    return json.loads(options.get("urls", "[]"))


class _FetchPartition(InputPartition):
    """Some of the URLs, which follow each other in the list; their responses' ids count up from ``first_id``."""

    def __init__(self, urls: list[str], first_id: int):
        super().__init__(first_id)
        self.urls = urls
        self.first_id = first_id


class _Fetcher:
    """The URLs and how to fetch them. Tasks get the URLs of their partition, not the whole list.

    Up to ``tasks`` URLs have a partition each. More are shared out evenly, at
    most ``most`` to a partition, so a lost task repeats little.
    """

    def __init__(self, options: dict, most: int = 64):
        self.urls = _urls(options)
        self.timeout = float(options.get("timeout", "30"))
        self.size = min(max(-(-len(self.urls) // int(options.get("tasks", "32"))), 1), most)

    def __getstate__(self):
        return {**self.__dict__, "urls": []}

    def split(self, first_id: int) -> list[_FetchPartition]:
        return [_FetchPartition(self.urls[k:k + self.size], first_id + k) for k in range(0, len(self.urls), self.size)]

    def read(self, partition):
        for k, url in enumerate(partition.urls):
            status, body = _fetch(url, self.timeout)
            yield (partition.first_id + k, url, _now(), status, body)


class _BatchReader(_Fetcher, DataSourceReader):
    def partitions(self):
        return self.split(0)


class _StreamReader(_Fetcher, DataSourceStreamReader):
    """Every micro-batch fetches every URL once.

    An offset is the time of a poll in microseconds, so a restarted stream goes
    on after the offset its checkpoint holds. A response's id is that time plus
    the URL's place in the list, which no later poll repeats.
    """

    last = 0

    def initialOffset(self):
        return {"polled_at": 0}

    def latestOffset(self):
        self.last = max(time.time_ns() // 1000, self.last + len(self.urls))
        return {"polled_at": self.last}

    def partitions(self, start, end):
        return self.split(int(end["polled_at"]))


class HttpFeedSource(DataSource):
    """``spark.read.format('roadlens_http').option('urls', '["u1", "u2"]')``: one row per fetched URL, of a JSON list."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark: SparkSession) -> str:
    """Make the source known to the session and return its name there.

    Sessions begun after another one registered the source can neither read it
    nor register it again, so there it gets a name of its own.
    """
    try:
        spark.dataSource.register(HttpFeedSource)
        return SOURCE_NAME
    except AnalysisException as err:
        if err.getCondition() != "DATA_SOURCE_ALREADY_EXISTS":
            raise
    name = f"{SOURCE_NAME}_{uuid.uuid4().hex}"
    spark.dataSource.register(type("NamedFeedSource", (HttpFeedSource,), {"name": classmethod(lambda cls: name)}))
    return name


def _tasks(spark: SparkSession) -> int:
    """Four for each core, as pages take unequal time."""
    return 4 * spark.sparkContext.defaultParallelism


def fetch_responses(spark: SparkSession, urls: list[str], first_response_id: int = 0,
                    timeout: float = 30.0) -> DataFrame:
    """Fetch every URL once, as landed responses: ``response_id`` counts up from ``first_response_id``."""
    fetched = spark.read.format(register(spark)).option("urls", json.dumps(urls)).option("timeout", str(timeout)).option("tasks", str(_tasks(spark))).load()
    return fetched.withColumn("response_id", F.col("response_id") + first_response_id)


def poll_responses(spark: SparkSession, urls: list[str], timeout: float = 30.0) -> DataFrame:
    """A stream of responses: every micro-batch fetches every URL once."""
    return (spark.readStream.format(register(spark)).option("urls", json.dumps(urls))
            .option("timeout", str(timeout)).option("tasks", str(_tasks(spark))).load())
