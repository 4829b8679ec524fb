"""Web archives (WARC): writing pages as records, and reassembling segmented records on reading.

Bodies longer than a segment are written as a first record and continuation records, which may
stand in any archive.  Reading groups continuation records by the record they continue, orders
them by segment number, verifies the total length, and decodes the chunked transfer framing.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.scratch import Scratch

BREAK = "\r\n\r\n"
CHUNK_BYTES = 4096
PAGES_PER_ARCHIVE = 2000

RECORDS = "page_id long, url string, record_type string, refers_to long, digest string, number int, total long, block binary"


def page_uri(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def header(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + BREAK.encode()


def pieces(data: bytes, most: int) -> Iterator[bytes]:
    """``data`` in parts of at most ``most`` bytes, cut between UTF-8 characters."""
    begin = 0
    while begin < len(data):
        end = min(begin + most, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[begin:end]
        begin = end


def records_of(page_id: int, url: str | None, digest: str, refers_to: int | None, payload: bytes, segment_bytes: int) -> list[bytes]:
    """The records of one page, without the line breaks that end each."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_uri(page_id),
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": page_uri(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [header(fields, head + b"\r\n") + head + b"\r\n"]
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in pieces(payload, CHUNK_BYTES))
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"
    if len(block) <= segment_bytes:
        return [header(fields, block) + block]
    first, *rest = pieces(block, segment_bytes)
    result = [header(fields | {"WARC-Segment-Number": 1}, first) + first]
    for number, part in enumerate(rest, 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:page:{page_id}:{number}>",
            "WARC-Segment-Origin-ID": page_uri(page_id),
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(rest) + 1 else None,
        }
        result.append(header(more, part) + part)
    return result


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        fields = {}
        while line := archive.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != BREAK.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, without its chunked framing."""
    head, _, body = block.partition(BREAK.encode())
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) != size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        at = end + 4 + size


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 1 << 14, least_revisit: int = 1000) -> None:
    """Write (page_id, url, html) as gzipped archives into the new folder ``folder``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the largest id is
    written as a response; the others become revisits that refer to it.  A null html counts as
    empty, null ids are an error, and rows that agree in id and html are one page.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page_id = F.when(F.col("page_id").isNull(), F.raise_error(F.lit("page_id is null"))).otherwise(F.col("page_id").cast("long"))
    named = pages.select(page_id.alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    scratch = Scratch(pages.sparkSession, "warc")
    roles = scratch.store("pages", named.groupBy("page_id", "digest").agg(F.min("url").alias("url"), F.max(F.length("payload")).alias("size")))
    shared = roles.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("times"))
    shared = scratch.store("shared", shared.where("times > 1").select("digest", "original"))
    roles = scratch.store("roles", roles.join(shared, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN original != page_id THEN original END")))
    responses = (
        named.select("page_id", "digest", "payload")
        .join(roles.where("refers_to IS NULL").select("page_id", "digest", "url"), ["page_id", "digest"])
        .dropDuplicates(["page_id", "digest"])
        .select("page_id", "url", "digest", F.lit(None).cast("long").alias("refers_to"), "payload")
    )
    revisits = roles.where("refers_to IS NOT NULL").select("page_id", "url", "digest", "refers_to", F.lit(None).cast("binary").alias("payload"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 100):
                rows = batch.slice(begin, 100).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([r.decode() for x in rows for r in records_of(**x, segment_bytes=segment_bytes)], pa.string())], names=["value"])

    written = responses.unionByName(revisits).mapInArrow(of_batches, "value string")
    written.write.option("lineSep", BREAK).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives; ``number`` is null unless the record is a segment."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(fields: dict[str, str], block: bytes) -> dict[str, object]:
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            page, refers_to = (fields.get(x, "").strip("<>").removeprefix("urn:page:") for x in ("warc-segment-origin-id", "warc-refers-to"))
            return {
                "page_id": int(page or fields["warc-record-id"].strip("<>").removeprefix("urn:page:")),
                "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": int(refers_to) if refers_to else None,
                "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "number": number and int(number),
                "total": total and int(total),
                "block": block,
            }

        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("digest", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
        )
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    rows.append(row(fields, block))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content").mapInArrow(of_batches, RECORDS)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, digest, payload) of all responses, segmented ones reassembled.

    Missing segments, a wrong total length or a wrong payload digest fail the job.
    """
    records = read_records(spark, folder)
    join = F.arrow_udf(lambda lists: pa.array([b"".join(x) for x in lists.to_pylist()], pa.binary()), "binary")
    whole = records.where("record_type = 'response' AND number IS NULL").select("page_id", "url", "digest", "block")
    parts = (
        records.where("number IS NOT NULL")
        .groupBy("page_id")
        .agg(
            F.max("url").alias("url"),
            F.max("digest").alias("digest"),
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
        )
        .withColumn("block", join("parts.block"))
        .withColumn("complete", F.expr("total <=> length(block) AND parts[size(parts) - 1].number = size(parts)"))
        .select(
            "page_id",
            "url",
            "digest",
            F.when(F.col("complete"), F.col("block")).otherwise(F.raise_error(F.format_string("segments of page %d are missing", "page_id")).cast("binary")).alias("block"),
        )
    )
    decode = F.arrow_udf(lambda blocks: pa.array([payload_of(x) for x in blocks.to_pylist()], pa.binary()), "binary")
    decoded = whole.unionByName(parts).select("page_id", "url", "digest", decode("block").alias("payload"))
    wrong = F.raise_error(F.format_string("the payload of page %d does not match its digest", "page_id")).cast("string")
    return decoded.withColumn("digest", F.when(F.sha1("payload") == F.col("digest"), F.col("digest")).otherwise(wrong))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for each archived page.

    A revisit has the payload of the response that it refers to.
    """
    scratch = Scratch(spark, "warc-index")
    responses = scratch.store("responses", read_responses(spark, folder).select("page_id", F.length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest")))
    revisits = read_records(spark, folder).where("record_type = 'revisit'").select("page_id", "refers_to")
    revisited = scratch.store("revisits", revisits).join(responses.withColumnRenamed("page_id", "refers_to"), "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    first = responses.withColumn("record_type", F.lit("response")).withColumn("refers_to", F.lit(None).cast("long"))
    return first.select(columns).unionByName(revisited.withColumn("record_type", F.lit("revisit")).select(columns))
