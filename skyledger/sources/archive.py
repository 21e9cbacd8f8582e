"""Requests to the remote archive, run inside Spark tasks.

Planned blocks are spread over tasks by place; each task requests its places'
blocks in date order through a transport and records status, attempts and
the answer. The retry policy: up to six attempts; after a failed connection
wait 10 s times the attempt, after HTTP 429 wait 60 s times the attempt plus
up to 60 s of jitter, after 500, 502, 503 or 504 wait 20 s times the attempt;
any other status skips the block. When the attempts run out the place's
remaining blocks are not requested in this run, so the next run resumes right
after the last stored block. The number of partitions caps how many requests
run at once.
"""

from __future__ import annotations

import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S

TIMEZONE = "Asia/Ho_Chi_Minh"
MAX_ATTEMPTS = 6
RETRY_STATUSES = (500, 502, 503, 504)

# Seconds to wait between two blocks of a place, and before the next place.
BLOCK_PAUSE = (5.0, 10.0)
PLACE_PAUSE = (40.0, 80.0)

RESULT_SCHEMA = (
    "fetch_id long, run_id long, province_name string, lat double, lon double, block_start date, block_end date, "
    "status string, http_status int, attempts int, requested_at timestamp, payload string"
)
RESULT_COLUMNS = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]


class HttpTransport:
    """Requests one block from the archive service at ``url``; returns (http status, body).

    Asks for the hourly and daily variables of the history in local time, with
    temperatures in Celsius, wind in m/s and pressure in hPa.
    """

    def __init__(self, url: str, timeout: float = 120.0):
        self.url = url
        self.timeout = timeout

    def __call__(self, lat: float, lon: float, start: str, end: str) -> tuple[int | None, str | None]:
        params = {
            "latitude": lat, "longitude": lon, "start_date": start, "end_date": end,
            "hourly": ",".join([S.SERVICE_CODE, *S.HOURLY_DOUBLES]),
            "daily": ",".join([S.SERVICE_CODE, *S.DAILY_DOUBLES, *S.DAILY_SUN]),
            "timezone": TIMEZONE, "wind_speed_unit": "ms", "temperature_unit": "celsius",
            "pressure_unit": "hPa",
        }
        req = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, ConnectionError):
            return None, None


def wait_seconds(http_status: int | None, attempt: int, rng: random.Random) -> float | None:
    """Seconds to wait before the next attempt, or None when the block is skipped."""
    if http_status is None:
        return 10.0 * attempt
    if http_status == 429:
        return 60.0 * attempt + rng.uniform(0, 60)
    if http_status in RETRY_STATUSES:
        return 20.0 * attempt
    return None


def request_block(transport, lat, lon, start, end, sleep: Callable[[float], None], rng: random.Random,
                  max_attempts: int = MAX_ATTEMPTS) -> tuple[str, int | None, int, str | None]:
    """Applies the retry policy to one block: (status, http status, attempts, payload)."""
    code = None
    for attempt in range(1, max_attempts + 1):
        code, body = transport(lat, lon, start, end)
        if code == 200 and body is not None:
            return "ok", code, attempt, body
        wait = wait_seconds(code, attempt, rng)
        if wait is None:
            return "skipped", code, attempt, None
        if attempt < max_attempts:
            sleep(wait)
    return "exhausted", code, max_attempts, None


def _crawl(transport_factory, sleep, seed: int, block_pause: tuple[float, float], place_pause: tuple[float, float]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        rng = random.Random(seed)
        last, stopped = None, None
        for b in batches:
            for r in b.itertuples(index=False):
                if r.province_name == stopped:
                    continue
                if last is not None:
                    sleep(rng.uniform(*(block_pause if r.province_name == last else place_pause)))
                last = r.province_name
                requested_at = pd.Timestamp.now(tz="UTC")
                status, code, attempts, payload = request_block(transport, r.lat, r.lon, str(r.block_start),
                                                                str(r.block_end), sleep, rng)
                if status == "exhausted":
                    stopped = r.province_name
                yield pd.DataFrame([(*r, status, code, attempts, requested_at, payload)], columns=RESULT_COLUMNS).astype(
                    {"http_status": "Int32", "attempts": "Int32"})
    return run


def fetch_blocks(blocks: DataFrame, transport_factory: Callable[[], Callable], run_id: int = 0,
                 partitions: int | None = None, sleep: Callable[[float], None] = time.sleep, seed: int = 0,
                 block_pause: tuple[float, float] = BLOCK_PAUSE,
                 place_pause: tuple[float, float] = PLACE_PAUSE) -> DataFrame:
    """Requests every planned block; one output row per request made.

    All blocks of a place go to one task, in date order, because a place's
    crawl must stop at its first exhausted block. ``transport_factory`` builds
    the transport once per task, e.g. ``lambda: HttpTransport(url)``. A request's
    id follows from its run, place and first day. Store the result before using it:
    each evaluation of this frame asks the service again.
    """
    n = partitions or blocks.sparkSession.sparkContext.defaultParallelism
    named = blocks.select(F.xxhash64(F.lit(run_id), S.PROVINCE, "block_start").alias("fetch_id"),
                          F.lit(run_id).cast("long").alias("run_id"), S.PROVINCE, "lat", "lon", "block_start", "block_end")
    ordered = named.repartition(n, S.PROVINCE).sortWithinPartitions(S.PROVINCE, "block_start")
    return ordered.mapInPandas(_crawl(transport_factory, sleep, seed, block_pause, place_pause), RESULT_SCHEMA)
