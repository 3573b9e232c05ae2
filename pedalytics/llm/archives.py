"""Legacy ARC archives converted to WARC.

An ARC file begins with a version block. Version 1 gives each record a header
line of five fields, version 2 one of ten; the last field always declares how
many bytes follow. The converter reads the files twice. The first pass lists
every record with the digest of its payload. Of records with equal payloads of
at least ``least_bytes``, one keeps the payload, and the others become revisits
that refer to it. The second pass writes one WARC file for each ARC file, with
identifiers that depend only on the record's place, so a task that runs again
writes the same file.

Results for odd rows: an empty payload is a record like any other; an ARC file
without records becomes a WARC file with only its warcinfo record. A declared
length beyond the end of the file raises an error that names the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored
from pedalytics.llm.token_frames import storage

FIELDS = {1: ("url", "ip", "date", "type", "length"),
          2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "name", "length")}
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class ArcRecord(NamedTuple):
    place: int
    url: str
    ip: str
    date: str
    type: str
    content: bytes

    def parts(self) -> tuple[bytes, bytes]:
        """The HTTP header with its blank line (empty for other protocols), and the payload."""
        if not self.content.startswith(b"HTTP/"):
            return b"", self.content
        head, blank, payload = self.content.partition(b"\r\n\r\n")
        return head + blank, payload


def _open(path: str):
    store, name = storage(path)
    raw = store.open_input_stream(name, compression=None)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 20)


def read_arc(file, name: str = "") -> Iterator[ArcRecord]:
    """The records after the version block of an ARC file."""
    def content(length: str) -> bytes:
        data = file.read(int(length))
        if len(data) < int(length):
            raise ValueError(f"{name}: a record is shorter than it declares")
        return data

    first = file.readline()
    if not first:
        return
    version = int(content(first.split()[-1].decode()).split(maxsplit=1)[0])
    fields, place = FIELDS[version], 0
    while line := file.readline():
        if line.strip():
            values = dict(zip(fields, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1), strict=True))
            yield ArcRecord(place, values["url"], values["ip"], values["date"], values["type"], content(values["length"]))
            place += 1


def record_id(path: str, place: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f"{path}#{place}")}>"


def warc_name(path: str) -> str:
    """The name of the WARC file for an ARC file; files of one name in different folders keep apart."""
    name = path.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc")
    return f"{name}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"


def warc_date(date: str) -> str:
    """14 digits as an ISO 8601 time; missing digits count as the earliest."""
    d = date[:14] + "00000101000000"[len(date[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _digest(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def _record(fields: list[tuple[str, str | None]], content: bytes) -> bytes:
    """A WARC record as a gzip member of its own."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(content)))] if v)
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n") + pack.flush()


def _list_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "place", "url", "date", "http", "size", "digest"]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            with _open(path) as file:
                for r in read_arc(file, path):
                    head, payload = r.parts()
                    rows.append((path, r.place, r.url, r.date, head.decode("latin-1"), len(payload), hashlib.sha1(payload).hexdigest()))
            rows = rows or [(path, None, None, None, None, None, None)]
            for lo in range(0, len(rows), 5000):
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64() if n in ("place", "size") else pa.string())
                                                  for n, c in zip(names, zip(*rows[lo:lo + 5000], strict=True), strict=True)], names)


def convert(spark: SparkSession, arc_files: DataFrame, folder: str, least_bytes: int = 1000,
            prefer: Column | None = None) -> DataFrame:
    """Write the ARC files in the column ``path`` as WARC files to ``folder``; returns their paths.

    Among equal payloads the record with the largest ``prefer`` keeps it: an expression over url,
    date and http (the HTTP header), by default the date."""
    archives = max(1, arc_files.count())
    index = stored(arc_files.select("path").repartition(archives).mapInArrow(
        _list_records, "path string, place long, url string, date string, http string, size long, digest string"), "records")
    ranked = index.select("*", F.struct((F.col("date") if prefer is None else prefer).alias("by"), "path", "place", "url", "date").alias("me"))
    keepers = (ranked.where(F.col("size") >= least_bytes).groupBy("digest")
               .agg(F.max("me").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("digest", "keeper"))
    same = (F.col("keeper.path") == F.col("path")) & (F.col("keeper.place") == F.col("place"))
    plan = ranked.join(keepers, "digest", "left").select(
        "path", "place", "digest", F.when((F.col("size") >= least_bytes) & ~same, F.struct(
            "keeper.path", "keeper.place", "keeper.url", "keeper.date")).alias("refers"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = storage(folder)
        store.create_dir(base)
        path = source = records = out = own = None

        def finish() -> str:
            out.close()
            source.close()
            store.move(own, f"{base}/{warc_name(path)}")
            return f"{folder.rstrip('/')}/{warc_name(path)}"

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    if path is not None:
                        done.append(finish())
                    path, source = row["path"], _open(row["path"])
                    records, own = read_arc(source, path), f"{base}/_{uuid.uuid4().hex}-{TaskContext.get().taskAttemptId()}"
                    out = store.open_output_stream(own, compression=None)
                    out.write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(path, -1)),
                                       ("WARC-Date", warc_date(row["date"] or "")), ("Content-Type", "application/warc-fields")],
                                      f"converted-from: {path.rsplit('/', 1)[-1]}\r\n".encode()))
                if row["place"] is not None:
                    out.write(_converted(path, next(records), row["digest"], row["refers"]))
            yield pa.RecordBatch.from_pydict({"path": pa.array(done, pa.string())})
        if path is not None:
            yield pa.RecordBatch.from_pydict({"path": [finish()]})

    return stored(plan.join(index.select("path", "place", "date"), ["path", "place"], "left")
                  .repartition(archives, "path").sortWithinPartitions("path", "place").mapInArrow(write, "path string"), "warc_files")


def _converted(path: str, record: ArcRecord, digest: str, refers: dict | None) -> bytes:
    head, payload = record.parts()
    fields = [("WARC-Type", "revisit" if refers else "response" if head else "resource"),
              ("WARC-Record-ID", record_id(path, record.place)), ("WARC-Date", warc_date(record.date)),
              ("WARC-Target-URI", record.url), ("WARC-IP-Address", record.ip if record.ip != "0.0.0.0" else None),
              ("WARC-Payload-Digest", _digest(digest)), ("WARC-Payload-Length", str(len(payload)))]
    if refers:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", record_id(refers["path"], refers["place"])),
                   ("WARC-Refers-To-Target-URI", refers["url"]), ("WARC-Refers-To-Date", warc_date(refers["date"]))]
    content = head if refers else record.content
    fields += [("WARC-Block-Digest", _digest(hashlib.sha1(content).hexdigest())),
               ("Content-Type", "application/http; msgtype=response" if head else record.type)]
    return _record(fields, content)


def read_warc(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (by lower-case name) and the content of each record."""
    while line := file.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def read_records(warc_files: DataFrame) -> DataFrame:
    """Every record but warcinfo: id, type, url, date, http, size and digest (hexadecimal SHA-1) of the
    full payload, payload (null for revisits) and refers_to. Stored payloads are held against their digest."""
    names = ["id", "type", "url", "date", "http", "size", "digest", "payload", "refers_to"]
    kinds = dict.fromkeys(names, pa.string()) | {"size": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[n]) for k, n in enumerate(names)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with _open(path) as file:
                    for f, content in read_warc(file):
                        if f["warc-type"] == "warcinfo":
                            continue
                        head, blank, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
                        digest = base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex()
                        revisit = f["warc-type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: {f['warc-record-id']} does not match its digest")
                        rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f["warc-date"], (head + blank).decode("latin-1"),
                                     int(f["warc-payload-length"]), digest, None if revisit else payload, f.get("warc-refers-to")))
                        if len(rows) == 500:
                            yield out(rows)
                            rows = []
                yield out(rows)

    return warc_files.select("path").repartition(max(1, warc_files.count())).mapInArrow(
        read, "id string, type string, url string, date string, http string, size long, digest string, payload binary, refers_to string")
