"""Enrichment from a keyed reply service: fetch each distinct key once, join the replies back.

A reply is ``(key, status, body)``. The service can be HTTP (``http_fetcher``, run on the
executors with ``mapInPandas``) or any DataFrame function, such as a table of stored
replies. Failed replies are returned as rows with their status, never raised, so the
caller decides whether to reject or fail.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldline.functions.jsonlines import strict_json

REPLY_SCHEMA = "key BIGINT, status INT, body STRING"
USER_FIELDS = (("id", "BIGINT"), ("email", "STRING"), ("first_name", "STRING"), ("last_name", "STRING"), ("avatar", "STRING"))

Fetcher = Callable[[DataFrame], DataFrame]


def http_fetcher(
    url_template: str, timeout: float = 10.0, retries: int = 3, open_url: Callable = urllib.request.urlopen
) -> Fetcher:
    """A fetcher that GETs ``url_template.format(key=...)`` for each distinct key.

    Requests run inside executor tasks, a batch of keys at a time, with a timeout and
    bounded retries; concurrency is bounded by the number of partitions of the keys.
    ``open_url`` can add what a service needs, such as credentials or a proxy.
    """

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies = [], []
            for key in batch["key"]:
                status, body = 0, ""
                for _ in range(max(1, retries)):
                    try:
                        with open_url(url_template.format(key=key), timeout=timeout) as resp:
                            status, body = resp.status, resp.read().decode("utf-8", "replace")
                        break
                    except urllib.error.HTTPError as err:
                        status, body = err.code, err.read().decode("utf-8", "replace")
                        if err.code < 500:
                            break
                    except (urllib.error.URLError, TimeoutError, OSError) as err:
                        status, body = 0, str(err)
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({"key": batch["key"], "status": statuses, "body": bodies})

    def fetch(keys: DataFrame) -> DataFrame:
        return keys.mapInPandas(fetch_batches, REPLY_SCHEMA)

    return fetch


def stored_fetcher(replies: DataFrame, key: str = "user_id") -> Fetcher:
    """A fetcher answering from a table of stored replies ``(key, status, body)``.

    Keys without a stored reply answer status 404 with an empty body.
    """
    stored = replies.select(F.col(key).cast("bigint").alias("key"), "status", "body")

    def fetch(keys: DataFrame) -> DataFrame:
        found = keys.join(stored, "key", "left")
        return found.select(
            "key", F.coalesce("status", F.lit(404)).alias("status"), F.coalesce("body", F.lit("")).alias("body")
        )

    return fetch


def decode_user_reply(body: Column | str, fields=USER_FIELDS) -> dict[str, Column]:
    """``has_data`` and the typed user fields of the reply's ``data`` object."""
    v = strict_json(body)
    has_data = F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, "$.data", "variant")).startswith("OBJECT<"), F.lit(False)
    )
    out = {"has_data": has_data}
    for name, typ in fields:
        out[name] = F.when(has_data, F.try_variant_get(v, f"$.data.{name}", typ))
    return out


def fetch_distinct(df: DataFrame, key: str, fetch: Fetcher) -> DataFrame:
    """Replies for the distinct non-null values of ``df[key]``: one request per distinct key."""
    keys = df.select(F.col(key).cast("bigint").alias("key")).where(F.col("key").isNotNull()).distinct()
    return fetch(keys)


def with_replies(df: DataFrame, key: str, replies: DataFrame, prefix: str = "reply_") -> DataFrame:
    """Left-join fetched replies back by key; the reply table has one row per distinct key."""
    r = replies.select(
        F.col("key").alias(f"{prefix}key"), F.col("status").alias(f"{prefix}status"), F.col("body").alias(f"{prefix}body")
    )
    return df.join(r, F.col(key).cast("bigint") == F.col(f"{prefix}key"), "left").drop(f"{prefix}key")
