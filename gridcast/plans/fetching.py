"""Fetching the weather of every site, with stored responses standing in for the weather service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import scratch_path
from gridcast.sources.fetch import WEATHER_VARIABLES, fetch_outcomes
from gridcast.sources.tables import read_table

REQUEST = ["run_date", "site_id", "endpoint"]


def recorded_answers(payloads: DataFrame, max_tries: int) -> DataFrame:
    """Per request (day, site, endpoint): what its first ``max_tries`` tries got, in order, copies left out."""
    tried = Window.partitionBy(*REQUEST).orderBy("fetched_at", "fetch_id")
    answer = F.struct("try", "status", "body")
    return (payloads.withColumn("run_date", F.to_date("fetched_at"))
            .withColumn("copy", F.coalesce(F.lag("fetch_id").over(tried) == F.col("fetch_id"), F.lit(False)))
            .withColumn("try", F.dense_rank().over(tried))
            .where(~F.col("copy") & (F.col("try") <= max_tries))
            .groupBy(*REQUEST).agg(F.array_sort(F.collect_list(answer)).alias("answers")))


def site_requests(sites: DataFrame, payloads: DataFrame) -> DataFrame:
    """One request per site, endpoint and day on which anything was fetched."""
    days = payloads.select(F.to_date("fetched_at").alias("run_date")).distinct()
    endpoints = F.explode(F.array(*[F.lit(e) for e in WEATHER_VARIABLES])).alias("endpoint")
    return sites.select("site_id").crossJoin(F.broadcast(days)).select("run_date", "site_id", endpoints)


def replay(request: dict, attempt: int) -> tuple[int | None, str | None]:
    """The recorded answer to a try; none came beyond the last recorded one."""
    answers = request["answers"] or []
    return (answers[attempt - 1]["status"], answers[attempt - 1]["body"]) if attempt <= len(answers) else (None, None)


def weather_fetch(spark: SparkSession, folder: str, max_tries: int = 3, per_second: float = 2_000.0,
                  store: str | None = None) -> DataFrame:
    """Fetch every site's history and forecast for each refresh day, with retries, from stored responses.

    A request is tried up to ``max_tries`` times, and all sites together are
    asked at most ``per_second`` times a second. The outcomes, failures
    included, are written to ``store``, a new folder (by default under the
    checkpoint folder), and read back from there, so that nothing is fetched twice.
    """
    if max_tries < 1:
        raise ValueError("max_tries must be at least 1")
    payloads = read_table(spark, folder, "weather_payloads")
    requests = (site_requests(read_table(spark, folder, "weather_sites"), payloads)
                .join(recorded_answers(payloads, max_tries), REQUEST, "left"))
    outcomes = fetch_outcomes(requests, replay, REQUEST, max_tries, backoff_s=0.0, per_second=per_second)
    store = store or scratch_path(spark, "weather-fetch")
    outcomes.write.parquet(store)
    return spark.read.schema(outcomes.schema).parquet(store)
