"""Web captures as WARC records, each compressed on its own so that it can be read alone."""

from __future__ import annotations

import gzip
import uuid
from hashlib import sha256

from pyarrow import fs

FILE_BYTES = 1 << 30  # an archive that has reached this size is closed
URN = "urn:page:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (a plain path or any uri that pyarrow knows), and the path there."""
    return fs.FileSystem.from_uri(path)


def record(page: int | None, url: str | None, day: str, payload: bytes, payload_digest: str, refers_to: int | None = None) -> bytes:
    """A compressed response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{URN}{'' if page is None else page}>",
        f"WARC-Date: {day}",
        *([] if url is None else ["WARC-Target-URI: " + " ".join(url.splitlines())]),
        f"WARC-Payload-Digest: sha256:{payload_digest}",
        *([f"WARC-Refers-To: <{URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page(header: dict[str, str], name: str) -> int | None:
    number = header.get(name, "").removeprefix("<" + URN).removesuffix(">")
    return int(number) if number else None


def parse(raw: bytes) -> dict:
    """``page_id, url, date, record_type, refers_to, payload`` of one compressed record; a revisit has no payload."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(header["Content-Length"])]
    kind = header["WARC-Type"]
    return {
        "page_id": _page(header, "WARC-Record-ID"), "url": header.get("WARC-Target-URI"), "date": header["WARC-Date"], "record_type": kind,
        "refers_to": _page(header, "WARC-Refers-To"), "payload": block.partition(b"\r\n\r\n")[2] if kind == "response" else None,
    }


def checksum(payload: bytes) -> str:
    return sha256(payload).hexdigest()


class ArchiveWriter:
    """Writes records below a folder, to a new archive whenever one is full.

    Names are unique, so a task that is run again leaves the files of its
    first try unlisted, not damaged.
    """

    def __init__(self, folder: str, file_bytes: int = FILE_BYTES) -> None:
        self.store, self.folder = open_store(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.file_bytes, self.file, self.name, self.size = file_bytes, None, "", 0

    def write(self, raw: bytes) -> tuple[str, int]:
        """The name of the archive that got the record, and where the record begins."""
        if self.file is None or self.size >= self.file_bytes:
            self.close()
            self.name, self.size = f"{uuid.uuid4().hex}.warc.gz", 0
            self.file = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        at, self.size = self.size, self.size + len(raw)
        self.file.write(raw)
        return self.name, at

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None
