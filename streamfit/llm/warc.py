"""Web archives: one gzip member per record, read back sequentially with digest checks.

Tasks write archives under unique names and return a manifest. Spark commits the manifest, so the
files of a failed or repeated task attempt are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.llm.common import file_store, read_corpus, staged
from streamfit.session import new_run_dir

RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
CHUNK = 1 << 20


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", _sha1(payload)), ("WARC-Block-Digest", _sha1(block)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if revisit:
        fields += [("WARC-Refers-To", _urn(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_members(stream) -> Iterator[bytes]:
    """The gzip members of ``stream``, inflated one by one from bounded reads."""
    unzip, member, partial = zlib.decompressobj(31), bytearray(), False
    while data := stream.read(CHUNK):
        while data:
            member += unzip.decompress(data)
            partial = not unzip.eof
            data = unzip.unused_data
            if unzip.eof:
                yield bytes(member)
                unzip, member = zlib.decompressobj(31), bytearray()
    if partial:
        raise ValueError("archive ends inside a record")


def decode_record(member: bytes) -> dict:
    """Header fields, HTTP header and payload of one record; raises when a length or digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not an archive record")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("record length differs from Content-Length")
    block = rest[:length]
    if _sha1(block) != fields["warc-block-digest"]:
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])
    if fields["warc-type"] == "response" and (_sha1(payload) != fields["warc-payload-digest"] or len(payload) != size):
        raise ValueError("payload digest or length differs")
    return fields | {"payload": payload, "payload_bytes": size}


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Columns page_id, url, payload, refers_to: pages whose payload a larger page_id also has revisit it.

    Payloads below ``min_bytes`` never do; null html is an empty payload. Rows that share the
    largest page_id are all responses. A null page_id never is the response that others refer to.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.sha1(F.col("payload").cast("binary")))
    groups = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    return rows.join(groups, "digest", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to"))


def write_archives(marked: DataFrame, folder: str, max_bytes: int = 256 << 20) -> DataFrame:
    """Write archives of about ``max_bytes`` below ``folder``; returns their manifest (file, records)."""
    def write(batches):
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c] for c in batch.columns)):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = encode_record(None if pd.isna(page_id) else int(page_id), url, payload.encode(),
                                     None if pd.isna(refers_to) else int(refers_to))
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= max_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "records": [count]})
    exact = marked.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return staged(exact.mapInPandas(write, "file string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in ``manifest``, checked while reading."""
    def read(batches):
        store, root = file_store(folder)
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in map(decode_record, read_members(stream)):
                        digest = base64.b32decode(record["warc-payload-digest"][5:]).hex()
                        rows.append((_page_id(record["warc-record-id"]), record.get("warc-target-uri"),
                                     record["payload_bytes"], digest, record["warc-type"],
                                     _page_id(record.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield _frame(rows)
                            rows = []
                yield _frame(rows)
    files = manifest.select("file").repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return files.mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    folder = new_run_dir(spark, "warc")
    manifest = write_archives(mark_revisits(read_corpus(spark, data_dir, "pages")), folder)
    return read_archives(manifest, folder)
