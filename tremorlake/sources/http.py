"""HTTP requests sent from Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tremorlake.schemas import INT, TEXT

HttpResponse = tuple[int | None, str | None]

CONNECTIONS = 8
_TIMEOUT_SECONDS = 30


def http_get(url: str) -> HttpResponse:
    """Send a GET request and return its status and body, or ``(None, None)`` if no response was received."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpClient:
    """Sends requests from ``connections`` Spark tasks, which caps the number of concurrent requests."""

    get: Callable[[str], HttpResponse] = http_get
    connections: int = CONNECTIONS
    attempts: int = 3
    backoff_seconds: float = 1.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send one request per row and replace ``url`` and the ``parameters`` map with ``http_status`` and ``body``.

        Null parameters are omitted. Every action on the result resends the requests, so materialize it before reuse.
        """
        passthrough_fields = [
            field
            for field in requests.schema
            if field.name not in ("url", "parameters")
        ]
        schema = StructType(
            [
                *passthrough_fields,
                StructField("http_status", INT),
                StructField("body", TEXT),
            ]
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    row = batch.slice(index, 1)
                    parameters = [
                        (name, value)
                        for name, value in row["parameters"][0].as_py()
                        if value is not None
                    ]
                    status, body = self._send(
                        f"{row['url'][0].as_py()}?{urlencode(parameters)}"
                    )
                    row = row.drop_columns(["url", "parameters"])
                    row = row.append_column(
                        "http_status", pa.array([status], pa.int32())
                    )
                    yield row.append_column("body", pa.array([body], pa.string()))

        return requests.repartition(self.connections).mapInArrow(
            fetch_partition, schema
        )

    def _send(self, url: str) -> HttpResponse:
        """Send a request, retrying connection failures, rate limits and server errors with exponential backoff."""
        for attempt in range(1, self.attempts + 1):
            status, body = self.get(url)
            is_retryable = status is None or status == 429 or status >= 500
            if not is_retryable or attempt == self.attempts:
                break
            sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return status, body
