"""Fetch forecasts for a table of locations from a live service or recorded responses."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from driftwell.functions.numbers import format_decimal
from driftwell.functions.times import timestamp_literal
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import keep_latest
from driftwell.session import materialize
from driftwell.sources.forecast_payloads import HOURLY_VARIABLES

REQUEST_TIMEOUT_SECONDS = 30.0

# Takes a URL and a timeout in seconds, and returns the HTTP status code and response body.
Transport = Callable[[str, float], tuple[int, str]]


class ForecastService(Protocol):
    """Interface for fetching responses to forecast requests."""

    def answer(self, requests_df: DataFrame, clock: datetime) -> DataFrame:
        """Return at most one response per row of `requests_df`, which has location_id and query columns."""


def build_requests(locations: DataFrame) -> DataFrame:
    """Build one query string per location, requesting one day of hourly variables in UTC."""
    query_expr = f"""concat('latitude=', {format_decimal("latitude")}, '&longitude=', {format_decimal("longitude")},
        '&hourly={",".join(HOURLY_VARIABLES)}&timezone=UTC&forecast_days=1')"""
    return locations.select("location_id", *named_columns(query=query_expr))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class LiveService:
    """Sends requests from executors with bounded concurrency per task. Failures are returned as rows, not retried."""

    url: str
    timeout: float = REQUEST_TIMEOUT_SECONDS
    requests_per_task: int = 8
    transport: Transport = http_get

    def answer(self, requests_df: DataFrame, clock: datetime) -> DataFrame:
        fetch = partial(
            _fetch_forecast,
            self.transport,
            f"{self.url}{'&' if '?' in self.url else '?'}",
            self.timeout,
        )
        num_partitions = requests_df.sparkSession.sparkContext.defaultParallelism
        responses_df = requests_df.repartition(
            num_partitions, "location_id"
        ).mapInPandas(
            partial(_fetch_batches, fetch, self.requests_per_task),
            "location_id long, http_status int, error_text string, payload string",
        )
        fetched_at = timestamp_literal(clock)
        # Materialize immediately so that downstream actions do not resend the requests.
        return materialize(
            responses_df.selectExpr(
                f"shiftrightunsigned(xxhash64(location_id, {fetched_at}), 1) AS fetch_id",
                "location_id",
                f"{fetched_at} AS fetched_at",
                *("http_status", "error_text", "payload"),
            )
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest recorded response for each location as of `clock`, whether or not it is valid."""

    recordings: DataFrame

    def answer(self, requests_df: DataFrame, clock: datetime) -> DataFrame:
        as_of_df = self.recordings.where(f"fetched_at <= {timestamp_literal(clock)}")
        latest_df = keep_latest(as_of_df, ["location_id"], ["fetched_at", "fetch_id"])
        return latest_df.join(requests_df.select("location_id"), "location_id")


def _fetch_batches(
    ask: Callable[[str], dict], threads: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            responses_pdf = pd.DataFrame(pool.map(ask, batch["query"]), dtype=object)
            yield responses_pdf.assign(location_id=batch["location_id"].to_numpy())


def _fetch_forecast(
    transport: Transport, prefix: str, timeout: float, query: str
) -> dict:
    try:
        status, body = transport(prefix + query, timeout)
    except Exception as error:
        return {
            "http_status": None,
            "error_text": f"{type(error).__name__}: {error}",
            "payload": None,
        }
    return {"http_status": status, "error_text": None, "payload": body}
