"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256 digest. The exact header
block of every record is stored apart from them, with the digest of its
payload. Joining both by digest gives back the original WARC records byte for
byte; every payload's digest is computed again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import materialize

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data, the digest form of WARC headers."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _record_id(key: Column) -> Column:
    """A stable UUID-shaped identifier of the record of a page."""
    h = F.sha1(F.concat(F.lit("record:"), key.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws(
        "-", *[F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z", least_shared_bytes: int = 0,
) -> None:
    """Archive every row of `pages` as a record: `path`/payloads and `path`/headers.

    Of records with equal payloads of at least `least_shared_bytes` bytes the
    one with the smallest key is the response and the others revisit it; smaller
    payloads are all responses, though their bytes are stored once as well. A
    null payload is empty. A null URL gives a record without a target; line
    breaks in URLs are percent-encoded. Keys are expected to be unique and not null.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("payload"))
    named = rows.withColumn("digest", F.sha2("payload", 256))
    # Written before the join: Spark splits a frequent digest only where no aggregate stands between shuffle and join.
    firsts = materialize(named.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    # Equal payloads are dropped inside each task first, so a payload crosses the network about once.
    named.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    records = named.select(
        "id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    ).join(firsts, "digest")
    revisit = (F.col("id") != F.col("first")) & (F.col("bytes") >= least_shared_bytes)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END * 2))
    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
    ]
    head = F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), http)
    records.select(
        "id", "digest", head.cast("binary").alias("head"), F.when(revisit, F.col("first")).alias("refers_to")
    ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: `id, refers_to, payload` and `record`, its original WARC bytes.

    A revisit's record holds headers only; its `payload` is that of the record
    it refers to. A payload that no longer has its digest fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    block = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "id", "refers_to", "payload", F.concat("head", block, F.lit((_END * 2).encode())).alias("record"))


def header_field(record: Column, name: str) -> Column:
    """A named field of a record's WARC header, or null; only a line feed ends a line."""
    head = F.substring_index(F.decode(record, "ISO-8859-1"), _END * 2, 1)
    return F.nullif(F.regexp_extract(head, rf"(?md)^{name}: ([^\r\n]*)", 1), F.lit(""))
