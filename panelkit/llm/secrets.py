"""Secrets in texts: patterns of assignments and access keys, and encoded keys confirmed by their structure.

A run of base64 or hex characters is no secret by itself. It is decoded, and
reported only if the bytes are what a key file or a signed token must be:
nested lengths that fill the value exactly, or a token header that names its
algorithm. Line breaks inside a key do not matter, be they real or written as
``\\n``, nor does base64 around a whole PEM file.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.texts import text_function

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# Starts only where a run starts, and never gives characters back, so that long runs are read once.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*")
# What may stand between the lines of an encoded value, in a file or in a quoted string.
GAP = re.compile(r"(?:\s|\\[nrt]?)++")
OPENSSH = b"openssh-key-v1\0"
# Where a key can begin: a DER sequence with its length, or the name of the OpenSSH format.
BASE64_KEY = re.compile(rf"M(?=[A-P])|{base64.b64encode(OPENSSH).decode()}")
HEX_KEY = re.compile(rf"30(?=(?:[0-7].|81..|82.{{4}}|83.{{6}}|84.{{8}})0201)|{OPENSSH.hex()}", re.IGNORECASE)
BASE64_RUN, HEX_DIGITS = re.compile(r"[A-Za-z0-9+/_-]++"), re.compile(r"[0-9a-fA-F]++")
# The lines of an OpenSSH key that ends too early: long ones, and a short one before the end of a PEM block.
CUT_KEY = re.compile(r"[A-Za-z0-9+/_-]++(?:(?:\s|\\[nrt]?)++[A-Za-z0-9+/_-]{40,}+)*+"
                     r"(?:(?:\s|\\[nrt]?)++[A-Za-z0-9+/]++(?==*+(?:\s|\\[nrt]?)*+-----END))?={0,2}")
PADDING = re.compile(r"={0,2}")
PEM_FILE = re.compile(r"-----BEGIN (?:[A-Z]++ )*?PRIVATE KEY-----[^-]++-----END (?:[A-Z]++ )*?PRIVATE KEY-----\s*+")
# "PRIVATE KEY-----" in base64, for each of its three places in a group of three bytes.
ENCODED_MARKS = ("UFJJVkFURSBLRVktLS0tL", "BSSVZBVEUgS0VZLS0tLS", "QUklWQVRFIEtFWS0tLS0t")
# Fields in a private key at most, those of PKCS#1 with more than two primes.
MOST_FIELDS = 10
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")


# Bytes ``first`` to ``last`` of a decoded value; fewer where it ends or stops being encoded.
Reader = Callable[[int, int], bytes]


def der_items(read: Reader, at: int, stop: int) -> list[tuple[int, int, int]] | None:
    """Tag, first and last byte of the DER values from ``at`` to ``stop``.

    None if their lengths do not fill the space exactly, or if there are more than any key has.
    """
    items = []
    while at < stop and len(items) < MOST_FIELDS:
        head = read(at, min(at + 6, stop))
        width = head[1] & 0x7F if head[1:2] >= b"\x80" else 0
        if len(head) < 2 + width or width > 4 or head[1] == 0x80:
            return None
        at += 2 + width
        length = int.from_bytes(head[2:2 + width]) if width else head[1]
        items.append((head[0], at, at + length))
        at += length
    return items if at == stop else None


def der_key_size(read: Reader) -> int:
    """Length of the private key that a value starts with, in DER as PKCS#1, PKCS#8 or SEC 1 nest it; 0 if there is none."""
    head = read(0, 9)
    width = head[1] & 0x7F if head[1:2] >= b"\x80" else 0
    if head[:1] != b"\x30" or head[2 + width:4 + width] != b"\2\1":  # the first item is no version number
        return 0
    size = 2 + width + (int.from_bytes(head[2:2 + width]) if width else head[1])
    fields = der_items(read, 2 + width, size)
    if not fields:
        return 0
    tags = [tag for tag, _, _ in fields]
    integers = len(tags) >= 9 and tags[:9] == [2] * 9
    wrapped = len(tags) >= 3 and tags[1:3] == [0x30, 4] and bool(der_items(read, *fields[1][1:]))
    curve = (len(tags) >= 2 and tags[1] == 4 and read(*fields[0][1:]) == b"\1"
             and fields[1][2] - fields[1][1] in (24, 28, 32, 48, 66))
    return size if integers or wrapped or curve else 0


def openssh_key_size(read: Reader) -> int | None:
    """Length of the OpenSSH key that a value starts with; 0 if there is none, None if only its beginning is left."""
    at = len(OPENSSH)

    def number() -> int | None:
        digits = read(at, at + 4)
        return int.from_bytes(digits) if len(digits) == 4 else None

    for _ in range(3):  # cipher, derivation and its options, each behind its length
        length = number()
        if length is None:
            return 0
        at += 4 + length
    if number() != 1:  # the format allows for more keys, but no program writes or reads them
        return 0
    at += 4
    for _ in range(2):  # the public and the private part
        length = number()
        if length is None:
            return None
        at += 4 + length
    return at


def from_base64(run: str) -> bytes:
    """The decoded run, standard or URL-safe, padded as needed; empty if it does not decode."""
    run = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_token_header(part: str) -> bool:
    """Whether the first part of a signed token is a JSON object that names its algorithm."""
    try:
        header = json.loads(from_base64(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def reader(run: str, start: int, bits: int) -> Reader:
    """Reads parts of the value that is encoded from ``start`` to the end of ``run``: base64 (6 bits a digit) or hex (4)."""

    def read(first: int, last: int) -> bytes:
        if bits == 4:
            digits = run[start + 2 * first:start + 2 * last]
            return bytes.fromhex(digits[:len(digits) // 2 * 2])
        skipped = first // 3
        digits = run[start + 4 * skipped:start - 4 * last // -3]
        return from_base64(digits[:len(digits) - (len(digits) % 4 == 1)])[first - 3 * skipped:last - 3 * skipped]

    return read


def keys_in(joined: str) -> Iterator[tuple[int, int | None]]:
    """Start and end of every base64 or hex private key in a text without gaps; no end for one cut short.

    Only the lengths in a key are decoded, up to the first that no key has, so
    the time does not grow with the length that a value claims.
    """
    for starts, runs, bits in ((BASE64_KEY, BASE64_RUN, 6), (HEX_KEY, HEX_DIGITS, 4)):
        last = 0
        run = None
        for m in starts.finditer(joined):
            at = m.start()
            if at < last:
                continue
            if run is None or at >= run.end():
                run = runs.match(joined, at)
                digits = run[0]
            openssh = len(m[0]) > 2
            size = (openssh_key_size if openssh else der_key_size)(reader(digits, at - run.start(), bits))
            end = at - (size or 0) * 8 // -bits
            if size and end <= run.end():
                last = end
                yield at, end
            elif openssh and size != 0:
                yield at, None


def encoded_files(joined: str) -> Iterator[tuple[int, int]]:
    """Start and end of every PEM private key that is encoded in base64 as a whole, in a text without gaps."""
    if not any(mark in joined for mark in ENCODED_MARKS):
        return
    for run in BASE64_RUN.finditer(joined):
        if any(mark in run[0] for mark in ENCODED_MARKS):
            for first in range(4):  # words before the file shift its groups of four
                digits = run[0][first:]
                data = from_base64(digits[:len(digits) - (len(digits) % 4 == 1)]).decode("latin-1")
                for m in PEM_FILE.finditer(data):
                    if any(keys_in(GAP.sub("", m[0]))):
                        at = run.start() + first
                        yield at + m.start() * 4 // 3, at - m.end() * 4 // -3


def confirmed_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of private keys in base64 or hex: bare or in PEM blocks, on one line or several, or as encoded PEM files."""
    joined = GAP.sub("", text)
    found = [*keys_in(joined), *encoded_files(joined)]
    if not found:
        return
    # The gaps before each place in the joined text lead back to the text.
    places, gaps = [0], [0]
    for gap in GAP.finditer(text):
        places.append(gap.start() - gaps[-1])
        gaps.append(gaps[-1] + len(gap[0]))

    def place(at: int) -> int:
        return at + gaps[bisect_right(places, at) - 1]

    cut = 0
    for start, end in found:
        first = place(start)
        if end is not None:
            yield first, PADDING.match(text, place(end - 1) + 1).end()
        elif first >= cut:  # one that begins inside another is part of it
            cut = CUT_KEY.match(text, first).end()
            yield first, cut


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then kind; null texts have none."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    found += [("private_key", *span) for span in confirmed_keys(text)]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
                  if is_token_header(m[0].partition(".")[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping secrets become one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_spans(text: Column | str) -> Column:
    """Array column of the secrets of a text column."""
    return text_function(lambda: find_secrets, "array<struct<kind:string,start:int,end:int>>")(text)


def masked_text(text: Column | str) -> Column:
    """The text column with its secrets masked."""
    return text_function(lambda: masked, "string")(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id``, ``text``); spans are empty where nothing is found."""
    return docs.select("doc_id", secret_spans("text").alias("spans"))


def listed(spans: Column | str, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end`` joined by commas, of all kinds or of ``kinds`` only."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
