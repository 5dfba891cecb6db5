"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest; the exact WARC and
HTTP headers of each record are stored apart.  A record is its headers, its
payload and an empty line, put together by a join, and every payload is held
against its digest when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.session import scratch_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages carry no capture time.
CAPTURED = "1970-01-01T00:00:00Z"


def base32(hexadecimal: Column) -> Column:
    """Base32 of 40 hexadecimal digits: every five of them make four signs."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                  key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive ``pages`` below ``path`` as the tables payloads and headers.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the smallest key is a response and the others revisit it; shorter
    payloads are always responses.  A null page is an empty payload, a null url
    leaves out the target.  Line ends in a url are percent-encoded.  A row that
    repeats another's key and payload revisits it; null keys come last.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    hashed = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                          F.sha2(payload, 256).alias("digest"))
    hashed.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    known = stored(hashed.select("id", "url", "digest", base32(F.sha1("payload")).alias("sha1"), F.octet_length("payload").alias("size"),
                                 F.monotonically_increasing_id().alias("entry")), "records")
    first = known.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("entry"))).alias("first"))
    record = lambda page, entry: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), entry.cast("string"), F.lit(">"))
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("entry") != F.col("first.entry"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), lines(("Content-Type", F.lit("text/html; charset=utf-8")),
                                                       ("Content-Length", F.col("size").cast("string"))), F.lit("\r\n"))
    target = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = F.concat(F.lit("WARC/1.1\r\n"), lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record(F.col("id"), F.col("entry"))),
        ("WARC-Date", F.lit(CAPTURED)),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record(F.col("first.id"), F.col("first.entry")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"))), F.lit("\r\n"))
    known.join(first, "digest").select("digest", F.concat(warc, http).alias("head")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its parsed headers, its payload and its exact bytes.

    payload, payload_bytes and payload_digest are of the full payload, also for
    a revisit, whose record holds none of it.  Fails if a payload does not have
    the digest it is stored under.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("bigint"))
    payloads = payloads.select("digest", "payload", sound.alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"))

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("head", rf"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    kind = field("WARC-Type", r"(\w+)")
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*):\d+>").cast("bigint").alias("page_id"),
        kind.alias("record_type"), field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*):\d+>").cast("bigint").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("stated_digest"),
        "payload_bytes", "payload_digest", "payload",
        F.concat(F.col("head").cast("binary"), F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")),
                 F.lit(b"\r\n\r\n")).alias("record"))


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder and reads their records back."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
