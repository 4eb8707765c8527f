"""Write web pages as WARC 1.1 archives with payload deduplication."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.expressions import let, text_or_empty
from encore.operators.joins import Lookup, join_lookup, union_by_name
from encore.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the conventional WARC encoding."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    capture_time: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``, one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response and the others as revisits that refer to it. Rows tied for the highest ID are all responses, as are
    duplicates whose IDs are all null. Null HTML becomes an empty payload, a null URL becomes 'about:blank', and line
    breaks in URLs are percent-encoded. ``capture_time`` defaults to now. Spark's built-in writer commits the files, so
    task retries leave no partial or duplicate output.
    """
    warc_date = (
        (capture_time or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select("page_id", "url", text_or_empty("html").alias("payload"))
    df = df.withColumn("digest", payload_digest(F.col("payload")))
    by_digest = df.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    by_digest = by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    )
    df = Lookup.stored(by_digest.filter(F.col("pages") > 1), "revisits").attach(
        df, ["digest"], "left"
    )

    is_revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(
        F.col("page_id")
    )
    stored_payload = F.when(is_revisit, "").otherwise(F.col("payload"))
    block = F.concat(
        F.lit(_HTTP_HEAD),
        F.octet_length("payload").cast("string"),
        F.lit(_BLANK_LINE),
        stored_payload,
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("response_id"))),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    record = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines), F.lit(_BLANK_LINE), block
    )
    df.select(record).write.text(output_dir, compression="none", lineSep=_BLANK_LINE)


def extract_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for WARC records.

    Size and digest are computed from the stored payload. A revisit uses the payload of the response it refers to, and
    both values are null if that response is missing from ``records``.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == REVISIT
    summaries = records.select(
        headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "holder"
        ),
    )
    summaries = materialize(summaries, "records")
    responses = summaries.filter(F.col("record_type") == RESPONSE)
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = summaries.filter(is_revisit).select("page_id", "record_type", "holder")
    return union_by_name(
        [responses, join_lookup(revisits, response_lookup, ["holder"], "left")]
    ).drop("holder")


def _record_id(page_id: Column) -> Column:
    """Build a deterministic UUID from the page ID and payload digest, so a revisit can reference its response."""
    hex_digest = F.md5(F.concat_ws(":", page_id, "digest"))
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
