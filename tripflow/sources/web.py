"""HTTP client that fetches URLs on the executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Serialize this module's code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class WebClient:
    """An HTTP client with retries. ``connections`` limits concurrent requests across the whole cluster."""

    connections: int = 8
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Replace the ``url`` column with the response ``body``, which is null if the resource is not found.

        Every evaluation repeats the requests, so materialize the result before reusing it.
        """

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                url_index = batch.schema.get_field_index("url")
                urls = batch.column(url_index)
                # Yield one response at a time, since a whole batch of them may not fit in memory.
                for row_index, url in enumerate(urls.to_pylist()):
                    yield batch.slice(row_index, 1).set_column(
                        url_index, "body", pa.array([self.get(url)], urls.type)
                    )

        schema = requests_df.withColumnRenamed("url", "body").schema.toNullable()
        return requests_df.repartition(self.connections).mapInArrow(
            fetch_partition, schema
        )

    def get(self, url: str) -> str | None:
        """Return the response body, or None if not found. Retry network errors, 429 and 5xx with exponential backoff."""
        attempt = 0
        while True:
            try:
                with urlopen(
                    Request(url, headers=dict(self.headers)),
                    timeout=self.timeout_seconds,
                ) as response:
                    return response.read().decode("utf-8", errors="replace")
            except (OSError, HTTPException) as error:
                if _is_not_found(error):
                    return None
                if attempt + 1 >= self.attempts or not _is_retryable(error):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt)
            attempt += 1


def _is_not_found(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code == HTTPStatus.NOT_FOUND
    return isinstance(getattr(error, "reason", None), FileNotFoundError)


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return True
