"""Readers for APIs that accept a batch of keys and return a JSON object mapping each key to its record."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.json_values import variant_to_map, parse_document
from tripflow.operators.frames import prevent_inlining
from tripflow.sources.web import WebClient

# Keys are numbered within hash buckets of about this many requests to avoid a single-partition window.
_REQUESTS_PER_GROUP = 100


class KeyedSource(Protocol):
    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return the ``request_id`` and response ``body`` for each request (``request_id``, ``keys``)."""


@dataclass(frozen=True)
class WebRecords:
    """An HTTP source whose URL template has a ``{keys}`` placeholder for a comma-separated key list."""

    url_template: str
    client: WebClient = WebClient()

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        encoded_keys = F.array_join(
            F.transform("keys", lambda key: F.url_encode(key)), ","
        )
        url = F.replace(F.lit(self.url_template), F.lit("{keys}"), encoded_keys)
        return self.client.fetch(requests_df.select("request_id", url.alias("url")))


@dataclass(frozen=True)
class RecordedResponses:
    """A source that replays recorded API responses from a DataFrame with ``request_id`` and ``body``."""

    responses: DataFrame

    def requests(self) -> DataFrame:
        """Reconstruct the requests from the keys in each recorded response."""
        return self.responses.select(
            "request_id", F.map_keys(_parse_records()).alias("keys")
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        return self.responses.join(requests_df, "request_id", "left_semi")


def batch_keys(
    keys_df: DataFrame, batch_size: int, first_request_id: int = 1
) -> DataFrame:
    """Group the distinct values of a single-column DataFrame into requests of at most ``batch_size`` keys."""
    keys_df = keys_df.toDF("key").dropna()
    num_buckets = max(
        1, math.ceil(keys_df.count() / (batch_size * _REQUESTS_PER_GROUP))
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(num_buckets))
    position = F.row_number().over(Window.partitionBy(bucket).orderBy("key")) - 1
    request_id = (
        first_request_id + F.floor(position / batch_size) * num_buckets + bucket
    )
    batched_df = keys_df.distinct().withColumn("request_id", request_id)
    return batched_df.groupBy("request_id").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )


def _parse_records() -> Column:
    return variant_to_map(parse_document(F.col("body")))


def parse_keyed_records(
    responses_df: DataFrame, key_column: str, record_column: str
) -> DataFrame:
    """Return one row per ``request_id`` and key, with the record as a variant. Non-object values are dropped."""
    parsed_df = responses_df.select(
        "request_id", prevent_inlining(_parse_records()).alias("records")
    )
    records_df = parsed_df.select(
        "request_id", F.explode("records").alias(key_column, record_column)
    )
    return records_df.filter(variant_to_map(F.col(record_column)).isNotNull())


def unreadable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses whose body is not a single valid JSON object."""
    return responses_df.filter(_parse_records().isNull())
