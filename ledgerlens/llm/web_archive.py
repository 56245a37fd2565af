"""A content-addressed web archive: WARC records whose payloads are stored once.

The archive has two tables. ``headers`` keeps the exact header of every record;
``payloads`` keeps the bytes of each distinct payload once, under its SHA-256. Pages
with equal payloads become one response and, for the others, revisit records that
refer to it. Joining the tables gives the original records back, byte for byte.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive(NamedTuple):
    """``headers``: record_id, header, address. ``payloads``: address, payload."""

    headers: DataFrame
    payloads: DataFrame


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers state it: four letters for each five hex digits."""
    parts = [F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    letter = lambda part, shift: F.substring(F.lit(BASE32), F.shiftright(part, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.concat(*[letter(part, shift) for part in parts for shift in (15, 10, 5, 0)])


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> Archive:
    """Archive ``pages`` (page_id, url, html) in a new ``folder`` and return its tables.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the smallest
    page_id is the response and the others revisit it; smaller payloads are all responses.
    A null html is an empty payload, a null url an empty target. Rows that repeat a page_id
    give equal records. The record of a page without one is named by a digest of url and
    payload; if no page with that payload has an id, all are responses. ``date`` is the
    crawl time in the headers.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("address")
    )
    light = hashed.select("page_id", "url", "address", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("digest"))
    firsts = light.groupBy("address").agg(F.min("page_id").alias("response"))
    # Only ids and digests are joined by payload, so a page that thousands repeat stays cheap.
    records = light.join(firsts, "address").withColumn(
        "refers_to", F.when((F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    )
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    own_name = F.coalesce(name(F.col("page_id")), F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat("address", "url"), 256), F.lit(">")))
    revisit = F.col("refers_to").isNotNull()
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", own_name),
        line("WARC-Date", F.lit(date)),
        # A line break in a url would end the header early.
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT)), line("WARC-Refers-To", name(F.col("refers_to"))))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
    )
    records.select(own_name.alias("record_id"), header.alias("header"), "address").write.parquet(f"{folder}/headers")
    hashed.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{folder}/payloads")
    return open_archive(pages.sparkSession, folder)


def open_archive(spark, folder: str) -> Archive:
    """The tables of an archive written before. A payload that no longer has its digest stops the job that reads it."""
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(
        F.sha2("payload", 256) == F.col("address"), F.col("payload")
    ).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")))
    return Archive(spark.read.parquet(f"{folder}/headers"), payloads)


def header_field(name: str) -> Column:
    """The value of a field in the column ``header``, null where the record has none."""
    value = F.regexp_extract("header", rf"(?s)\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(F.contains("header", F.lit(f"\r\n{name}: ")), value)


def records(archive: Archive) -> DataFrame:
    """(record_id, header, record): every record as it stands in a WARC file. Revisits have an empty body."""
    whole = archive.headers.where(header_field("WARC-Type") == "response")
    body = whole.join(archive.payloads, "address").select(
        "record_id", "header", F.concat(F.encode("header", "UTF-8"), "payload", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record")
    )
    revisits = archive.headers.where(header_field("WARC-Type") == "revisit")
    return body.unionByName(revisits.select("record_id", "header", F.encode(F.concat("header", F.lit("\r\n\r\n")), "UTF-8").alias("record")))


def catalog(archive: Archive) -> DataFrame:
    """What the archive holds of each page, read from its headers and payloads.

    page_id, payload_bytes and payload_digest (of the full payload, also for revisits),
    record_type, and refers_to: the page a revisit points to. page_id is null for pages without one.
    """
    stored = archive.payloads.select("address", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    page = lambda field: F.nullif(F.regexp_extract(field, "urn:page:(-?[0-9]+)", 1), F.lit("")).cast("long")
    return archive.headers.join(stored, "address").select(
        page(header_field("WARC-Record-ID")).alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), page(header_field("WARC-Refers-To")).alias("refers_to"),
    )
