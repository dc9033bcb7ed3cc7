"""Web archives: WARC files compressed record by record with a shared dictionary.

Each file begins with a skippable Zstandard frame that holds the dictionary,
followed by one frame per record, so a record can be read alone from its
offset.  The dictionary is built from a bounded sample of the records.  A page
whose payload equals that of another page becomes a revisit record, which
refers to the one response that keeps the payload.

Tasks write their files to the shared folder under names of their own, and only
files in the returned manifest count: what a lost or repeated task left behind
is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.tables import saved
from eventrecon.session import new_output_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112 << 10
MAX_FILE_BYTES = 64 << 20
SAMPLE_RECORDS = 2000
SAMPLE_BYTES = 8 << 10
MANIFEST = "path string, n_records long"


def _namespace(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the response's headers and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    # Line breaks in an address would end the header.
    target = "".join(c for c in url or "" if c not in "\r\n")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _namespace(page_id)),
              ("WARC-Target-URI", target), ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _namespace(refers_to))]
    block = http if refers_to is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}, rest


def parse(data: bytes) -> dict[str, object]:
    """The page that a record describes; the payload of a revisit is null."""
    warc, rest = _headers(data)
    http, body = _headers(rest[: int(warc["content-length"])])
    number = {k: warc.get(k, "")[len("<urn:page:"):-1] for k in ("warc-record-id", "warc-refers-to")}
    revisit = warc["warc-type"] == "revisit"
    return {
        "page_id": int(number["warc-record-id"]) if number["warc-record-id"] else None,
        "url": warc["warc-target-uri"],
        "payload_bytes": int(http["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": warc["warc-type"],
        "refers_to": int(number["warc-refers-to"]) if number["warc-refers-to"] else None,
        "payload": None if revisit else body,
    }


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the beginnings of up to ``SAMPLE_RECORDS`` random pages."""
    part = F.substring(F.col("payload"), 1, SAMPLE_BYTES)
    share = min(1.0, 1.5 * SAMPLE_RECORDS / max(1, pages.count()))
    rows = pages.sample(share, seed=1).select("page_id", "digest", part.alias("part")).limit(SAMPLE_RECORDS).collect()
    samples = [record(r.page_id, "", bytes(r.part), r.digest, None) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples to train on
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n"


def _writer(folder: str, dictionary: bytes):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        out, path, size, n = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    path, size, n = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    # By default the stream would compress the whole file again because of its name.
                    out = store.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = compressor.compress(record(_number(page_id), url, payload, digest, _number(refers_to)))
                out.write(frame)
                size, n = size + len(frame), n + 1
                if size >= MAX_FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "n_records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "n_records": [n]})
    return of_batches


def _number(value: object) -> int | None:
    return None if value is None or value == "" else int(value)


def write_archives(pages: DataFrame, min_bytes: int = 1000, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write one record per row of ``pages`` and return the folder's address and the manifest of its files.

    ``pages`` needs ``page_id``, ``url`` and ``html``; the payload is the html
    in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``min_bytes``, the one with the largest ``page_id`` is the response and the
    others revisit it; rows that repeat that id are all responses.  A page
    without an id is always a response.  An empty table gives no files.
    """
    folder = folder or new_output_dir(pages.sparkSession, "archives")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = rows.where((F.length("payload") >= min_bytes) & F.col("page_id").isNotNull())
    first = (large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("other"))
             .where("keeper <> other").select("digest", "keeper"))
    joined = rows.join(first, "digest", "left")
    refers_to = F.when(F.col("page_id") < F.col("keeper"), F.col("keeper")).cast("string")
    ready = joined.select(F.col("page_id").cast("string"), "url", "payload", "digest", refers_to.alias("refers_to"))
    where = fs.FileSystem.from_uri(folder)
    where[0].create_dir(where[1], recursive=True)
    manifest = saved(ready.mapInPandas(_writer(folder, _dictionary(rows)), MANIFEST), "manifest")
    return folder, manifest


def _reader(folder: str):
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(path, compression=None) as source:
                    yield from _pages(source)
    return of_batches


def _pages(source) -> Iterator[pd.DataFrame]:
    kind, size = struct.unpack("<II", source.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    shared = zstandard.ZstdCompressionDict(source.read(size))
    rows, held, rest = [], 0, b""
    while True:
        frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not frame.eof:
            data = rest or source.read(1 << 20)
            if not data:
                break
            parts.append(frame.decompress(data))
            rest = frame.unused_data if frame.eof else b""
        if not frame.eof:
            break
        rows.append(parse(b"".join(parts)))
        held += rows[-1]["payload_bytes"]
        if held > 8 << 20:
            yield _frame(rows)
            rows, held = [], 0
    if rows:
        yield _frame(rows)


# Beyond this many archives, a task reads several.
MOST_TASKS = 10_000


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows)
    for name in ("page_id", "refers_to"):
        frame[name] = pd.array([r[name] for r in rows], "Int64")
    if any(r["payload"] is not None and hashlib.sha1(r["payload"]).hexdigest() != r["payload_digest"] for r in rows):
        raise ValueError("a payload does not match its digest")
    return frame


def read_archives(folder: str, manifest: DataFrame) -> DataFrame:
    """One row per record of the manifest's files, each payload checked against its digest.

    The paths are few and short, so they are dealt over a stated number of tasks; left to
    adaptive execution, one task would read all files.
    """
    tasks = min(max(1, manifest.count()), MOST_TASKS)
    return manifest.select("path").repartition(tasks).mapInPandas(
        _reader(folder), "page_id long, url string, payload_bytes long, payload_digest string, "
                         "record_type string, refers_to long, payload binary")
