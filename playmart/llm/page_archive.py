"""A content-addressed archive of web records in WARC form.

A payload is stored once, under its SHA-256; the header of every record is stored exactly as
it reads in a WARC file. Joining the two by digest gives the original records back, also for
revisits, whose own records carry no payload. Every payload is hashed again when it is read.

An archive is a folder with two Parquet tables: ``headers (header, digest)`` and
``payloads (digest, payload)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(key: Column, url: Column, first: Column, digest: Column, length: Column, crawled: str) -> Column:
    """The WARC header of a record; ``first`` is set for revisits. An absent field leaves no line."""
    revisit = first.isNotNull()

    def record_id(k: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), F.url_encode(F.coalesce(k.cast("string"), F.lit(""))), F.lit(">"))

    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(key),
        "WARC-Date": F.lit(crawled),
        "WARC-Target-URI": F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Refers-To": F.when(revisit, record_id(first)),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.when(revisit, F.lit(0)).otherwise(length).cast("string"),
    }
    return F.concat_ws(END, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_revisit: int = 100, crawled: str = "1970-01-01T00:00:00Z",
) -> None:
    """Stores a record for each row of ``pages`` in a new archive at ``path``.

    Of records with equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest key is the response and the others revisit it; smaller payloads are always
    responses. Null HTML is an empty payload. Rows that repeat the smallest key are responses
    too; rows without a key revisit one that has a key. ``crawled`` is the records' date.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    pages.groupBy(digest.alias("digest")).agg(F.first(payload).alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    records = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), digest.alias("digest"), F.octet_length(payload).alias("length"))
    firsts = records.groupBy("digest").agg(F.min("key").alias("first"))
    first = F.when((F.col("length") >= least_revisit) & ~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    records.join(firsts, "digest").select(
        _header(F.col("key"), F.col("url"), first, F.col("digest"), F.col("length"), crawled).alias("header"), "digest"
    ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str, key_type: str = "long") -> DataFrame:
    """``key, url, record_type, refers_to, payload_digest, payload_bytes, header, payload``.

    ``payload`` is the full payload, of revisits too. Reading fails if a payload is missing or
    doesn't match its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    verified = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload"))
    verified = verified.select("digest", "payload", F.octet_length("payload").cast("long").alias("bytes"))
    missing = F.raise_error(F.concat(F.lit("no payload with digest "), F.col("digest")))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))

    def key(name: str) -> Column:
        return F.nullif(F.url_decode(F.regexp_extract("header", rf"\r\n{name}: <urn:record:([^>]*)>", 1)), F.lit("")).cast(key_type)

    return spark.read.parquet(f"{path}/headers").join(verified, "digest", "left").select(
        key("WARC-Record-ID").alias("key"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        key("WARC-Refers-To").alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.coalesce("bytes", missing.cast("long")).alias("payload_bytes"),
        "header",
        "payload",
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Writes records from ``read_archive`` as plain WARC files, revisits without their payload."""
    block = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    # Two line ends close a header, and two more a record; the writer adds the latter.
    records.select(F.concat("header", F.lit(END * 2), block)).write.option("lineSep", END * 2).text(path)
