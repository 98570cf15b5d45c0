"""Content-addressed WARC archive.

Crawls fetch the same bytes again and again.  The archive stores every distinct
payload once, under its SHA-256 digest, and the exact header block of every
record separately.  Original records come back by joining the two on the digest
and are checked against it.

Of records with equal payloads of at least ``least_bytes``, the one with the
smallest id is the ``response``; the others are ``revisit`` records that refer
to it.  Smaller payloads are always responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # as the format names it


def _field(name: str, value: Column | str) -> Column:
    """A header line, empty if the value is NULL.  Line breaks would end it
    early, so they are percent-encoded."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_END)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``;
    other columns are ignored) to ``folder``, which must not exist yet.

    ``headers`` gets ``page_id``, ``digest`` and the ``header`` block,
    ``payloads`` each digest with its bytes.  A NULL html is an empty payload
    and a NULL url has no header line.  A row without ``page_id``, or repeating
    the id of the response, is a response as well.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    facts = records.withColumn("bytes", F.length("payload").cast("long")).drop("payload")
    first = facts.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = F.coalesce((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first_id")), F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1" + _END),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", date),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _field("Content-Type", "text/html; charset=utf-8"),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(_END),
    )
    facts.join(first, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an archive: ``page_id``, the exact ``header``, what it says
    (``record_type``, ``refers_to``, ``url``), the ``payload``, and
    ``payload_digest`` and ``payload_bytes`` computed from the stored bytes.

    A payload that no longer has its digest makes the read fail.  The payload
    itself is joined only if it is selected.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    id_type = headers.schema["page_id"].dataType

    def said(name: str, pattern: str = "(.*)") -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    computed = F.sha2("payload", 256)
    intact = F.when(computed == F.col("digest"), computed).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", intact.alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"), "payload"
    )
    return headers.join(payloads, "digest").select(
        "page_id",
        "header",
        said("WARC-Type").alias("record_type"),
        said("WARC-Refers-To", "<urn:page:(.*)>").cast(id_type).alias("refers_to"),
        said("WARC-Target-URI").alias("url"),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
