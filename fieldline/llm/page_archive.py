"""A web archive that stores every payload once, by its digest, apart from the record headers.

The archive is two tables: ``payloads`` (digest, bytes, the record that answers for them)
and ``records`` (the exact header text of every record and the digest of its payload). Joins
on the digest rebuild the original records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.session import run_instant, work_path

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as archive headers write it."""
    digest = F.sha1(payload)
    signs = []
    for group in range(8):  # 20 bits, 5 hexadecimal digits, make 4 signs
        bits = F.conv(F.substring(digest, 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            sign = F.shiftright(bits, shift).bitwiseAND(31) + 1
            signs.append(F.substring(F.lit(_BASE32), sign, F.lit(1)))
    return F.concat(*signs)


def _header(date: str) -> Column:
    """The header of one record; line breaks in an address are percent-encoded."""
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    first = F.col("page_id").isNull() | F.col("page_id").eqNullSafe(F.col("response_id"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce("page_id", F.lit(-1)))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~first, F.concat(F.lit("WARC-Refers-To: "), name(F.col("response_id")))),
        F.when(~first, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("size").cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, as_of: dt.datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) in ``folder``, one record per row.

    Of records with equal payloads the one with the smallest page_id is the response; the
    others revisit it. Null html is an empty payload, archived like any other; a null url
    leaves out its header line; a row without page_id is a response of its own. A page listed
    twice has two records, both of the kind that its page_id gives them. A digest that stands
    for two different payloads stops the job.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    check = F.struct(F.octet_length("payload"), F.xxhash64("payload"))
    stored = rows.groupBy("digest").agg(
        F.min("page_id").alias("response_id"),
        F.first("payload").alias("payload"),
        (F.min(check) == F.max(check)).alias("same"),
    )
    sound = F.when(F.col("same"), F.col("payload")).otherwise(F.raise_error(F.lit("one digest stands for two payloads")))
    stored.select("digest", "response_id", sound.alias("payload")).withColumn("sha1", base32_sha1(F.col("payload"))).write.parquet(
        f"{folder}/payloads"
    )
    known = spark.read.parquet(f"{folder}/payloads").select("digest", "response_id", "sha1", F.octet_length("payload").alias("size"))
    date = run_instant(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.select("page_id", "url", "digest").join(known, "digest")
    records.select("page_id", "digest", _header(date).alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, header and payload of every record; a payload that fails its digest stops the job."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    )
    checked = payloads.select("digest", sound.alias("payload"))
    return spark.read.parquet(f"{folder}/records").join(checked, "digest").select("page_id", "header", "payload")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as plain WARC text files that other archive tools read."""
    record = F.concat("header", F.col("payload").cast("string"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record."""
    folder = work_path(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    field = lambda name: F.regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1)
    refers = F.regexp_extract(field("WARC-Refers-To"), "([-0-9]+)>", 1)
    return read_archive(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers.cast("long")).alias("refers_to"),
    )
