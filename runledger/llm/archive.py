"""A content-addressed web archive: each payload is stored once, record headers apart from it.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload under its
SHA-256. ``headers`` holds one row per record with its exact header block and the SHA-256 of its
payload. Joining them gives back every record byte for byte, in WARC 1.1 form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of at least this many bytes are kept as one response and revisits of it.
REVISIT_BYTES = 1000
RECORD_DATE = "1970-01-01T00:00:00Z"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _header(page: Column, url: Column, sha1: Column, size: Column, refers_to: Column, date: str) -> Column:
    """The header block of a record, up to where its payload follows. A null value leaves its line out."""
    safe_url = F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = refers_to.isNotNull()
    record = lambda id_: F.concat(F.lit(f"<{_RECORD}"), id_.cast("string"), F.lit(">"))
    lines = [
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", record(page)),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", safe_url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        _line("WARC-Refers-To", record(refers_to)),
        F.when(revisit, _line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(size)).cast("string")),
    ]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit("\r\n" + HTTP_HEAD))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    date: str = RECORD_DATE,
) -> None:
    """Write one record per page to ``path``.

    Of the pages with an equal payload of at least ``revisit_bytes``, the one with the largest id is
    a response, the others revisit it; smaller payloads are always responses. A null page counts as
    an empty payload, a null url leaves its header line out, and rows that repeat a page id each have
    a record. Pages without an id are never revisited unless all copies lack one. Only ids and
    digests are compared; pages travel once, to the place where their payload is stored.
    """
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    narrow = rows.select("page", "url", "sha256", F.sha1("payload").alias("sha1"), F.length("payload").cast("long").alias("size"))
    newest = narrow.groupBy("sha256").agg(F.max("page").alias("newest"))
    refers_to = F.when((F.col("size") >= revisit_bytes) & ~F.col("page").eqNullSafe(F.col("newest")), F.col("newest"))
    (
        narrow.join(newest, "sha256")
        .select("page", "sha256", _header(F.col("page"), F.col("url"), F.col("sha1"), F.col("size"), refers_to, date).alias("header"))
        .write.parquet(f"{path}/headers", compression="zstd")
    )
    # Join and grouping share one key, so payloads move once; a null page equals a null one inside a struct.
    stored = newest.select(F.struct(F.col("newest").alias("page"), "sha256").alias("record"))
    kept = rows.select(F.struct("page", "sha256").alias("record"), "payload").join(stored, "record", "left_semi")
    # Rows that repeat the newest page's id leave one copy.
    one = kept.groupBy("record").agg(F.any_value("payload").alias("payload"))
    one.select("record.sha256", "payload").write.parquet(f"{path}/payloads", compression="zstd")


def read_archive(spark: SparkSession, path: str, id_col: str = "page_id") -> DataFrame:
    """One row per record: the page's id, ``header`` and ``payload`` (in full, for revisits too).

    Every payload is checked against the digest it is stored under; a damaged one raises an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    checked = payloads.select(
        "sha256", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("payload")
    )
    return spark.read.parquet(f"{path}/headers").join(checked, "sha256").select(F.col("page").alias(id_col), "header", "payload")


def header_field(header: Column, name: str) -> Column:
    """The value of a named field of a header block, or null."""
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1), F.lit(""))


def record_bytes(header: Column, payload: Column) -> Column:
    """The whole record as a WARC file holds it; a revisit's payload isn't repeated."""
    body = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n\r\n"))


def referred_page(header: Column) -> Column:
    return F.regexp_extract(header_field(header, "WARC-Refers-To"), f"{_RECORD}(.*)>", 1).try_cast("long")
