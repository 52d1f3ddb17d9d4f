"""Find credentials in texts: pattern matches, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.tables import read_table

#: Kinds in reporting order. The first three are pattern matches, the others are confirmed by structure.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "jwt", "key")

# Assignments to names that hold credentials, access key ids, and long hexadecimal runs.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_ASSIGNED, SHORTEST_ACCESS = 6, 20

# Candidates: three base64url parts; armoured blocks; base64 or hex of a structure that starts
# with a long sequence tag, or of the magic word of the OpenSSH key format.
SIGNED_TOKEN = re.compile(r"(?<![\w.-])eyJ[\w-]*\.[\w-]+\.[\w-]*", re.ASCII)
ARMOUR = re.compile(r"-----BEGIN ([A-Z0-9 ]{0,40})KEY-----((?:[^-]++|-(?!----))++)-----END \1KEY-----", re.ASCII)
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nr]))(?:M|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_-]{30,}={0,2}")
# What stands between the lines of a key: a line break, also one written out as in JSON and source
# strings, and the end and start of quoted lines.
BREAK = r"""(?:\\+[nr]|\\?[\r\n])+(?:["'][\s+,.\\]*["'])?[ \t]*"""
NEXT_LINE = re.compile(BREAK + r"([A-Za-z0-9+/_-]+={0,2})")
WRITTEN_BREAK = re.compile(r"""\\+[nr]|\\(?=[\r\n])""")
QUOTED_LINES = re.compile(r"""["'][\s+,.\\]*["']""")
HEADER_LINE = re.compile(r"^[ \t]*[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)
ENCRYPTED = re.compile(r"^[ \t]*DEK-Info:[ \t]*[A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})[ \t]*$", re.MULTILINE)
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d7631)[0-9A-Fa-f]{60,}")
OPENSSH_MAGIC = b"openssh-key-v1\x00"
SEQUENCE, INTEGER, BITS, OCTETS, OBJECT = 0x30, 0x02, 0x03, 0x04, 0x06

Span = tuple[int, int, str, str]


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the tag-length-value elements that fill the bytes exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            count = length & 0x7F
            if not 1 <= count <= 4 or at + count > len(data):
                return None
            length, at = int.from_bytes(data[at : at + count], "big"), at + count
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def key_format(data: bytes) -> str | None:
    """Name of the private or public key encoding that the bytes hold, judged by nested lengths and tags."""
    if data.startswith(OPENSSH_MAGIC):
        return "openssh" if _ssh_fields(data[len(OPENSSH_MAGIC) :]) else None
    outer = elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return None
    inner = elements(outer[0][1])
    if not inner:
        return None
    tags = [tag for tag, _ in inner]
    if len(tags) >= 9 and tags[:9] == [INTEGER] * 9:
        return "rsa"
    if tags[:2] == [INTEGER, OCTETS] and inner[0][1] == b"\x01":
        return "ec"
    if len(tags) == 6 and tags == [INTEGER] * 6:
        return "dsa"
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and _names_algorithm(inner[1][1]):
        return "pkcs8"
    if tags == [SEQUENCE, OCTETS] and _names_algorithm(inner[0][1]):
        return "encrypted pkcs8"
    if tags == [SEQUENCE, BITS] and _names_algorithm(inner[0][1]):
        return "public"
    return None


def _names_algorithm(content: bytes) -> bool:
    parts = elements(content)
    return bool(parts) and parts[0][0] == OBJECT and len(parts[0][1]) > 0


def _ssh_fields(data: bytes) -> bool:
    """Cipher, key derivation and its options as length-prefixed fields, then a key count."""
    at = 0
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return 1 <= int.from_bytes(data[at : at + 4], "big") <= 16


def _from_base64(text: str) -> bytes:
    plain = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _armoured_format(body: str) -> str | None:
    """Name of the key encoding between armour lines; what is encrypted must fill whole blocks of its cipher."""
    lines = QUOTED_LINES.sub("\n", WRITTEN_BREAK.sub("\n", body)).replace("\r", "\n")
    data = _from_base64(HEADER_LINE.sub("", lines))
    if start := ENCRYPTED.search(lines):
        return "encrypted" if data and len(data) % (len(start[1]) // 2) == 0 else None
    return key_format(data)


def _wrapped_key(text: str, start: int, end: int) -> tuple[int, str] | None:
    """End and encoding of a base64 key that goes on over lines as long as its first; the last may be shorter."""
    width = end - start
    joined, last = [text[start:end]], width
    ends = [end]
    while last == width and (line := NEXT_LINE.match(text, ends[-1])) and len(line[1]) <= width:
        joined.append(line[1])
        ends.append(line.end())
        last = len(line[1])
    # A text line after the key can look like one more of its lines.
    for count in (len(joined), len(joined) - 1):
        if count > 1 and (name := key_format(_from_base64("".join(joined[:count])))):
            return ends[count - 1], name
    return None


def signed_token(text: str) -> str | None:
    """Signature algorithm of a signed web token, if its header and claims decode to JSON objects."""
    header, claims, _ = text.split(".")
    try:
        head, body = json.loads(_from_base64(header)), json.loads(_from_base64(claims))
    except (ValueError, RecursionError):
        return None
    return str(head["alg"]) if isinstance(head, dict) and isinstance(body, dict) and "alg" in head else None


def secrets_in(text: str) -> list[Span]:
    """Start, end, kind and detail of every secret, by start and then by kind; ends are exclusive."""
    found: list[Span] = [(m.start(), m.end(), "assign", "") for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", "") for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [(m.start(), m.end(), "hex", "") for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(m.start(), m.end(), "jwt", alg) for m in SIGNED_TOKEN.finditer(text) if (alg := signed_token(m[0]))]
    armoured = []
    if "-----BEGIN " in text:
        for m in ARMOUR.finditer(text):
            if name := _armoured_format(m[2]):
                found.append((m.start(), m.end(), "key", name))
                armoured.append((m.start(), m.end()))
    for pattern, decode in ((BASE64_KEY, _from_base64), (HEX_KEY, lambda t: bytes.fromhex(t[: len(t) // 2 * 2]))):
        for m in pattern.finditer(text):
            if any(a <= m.start() < b for a, b in armoured):
                continue
            wrapped = _wrapped_key(text, m.start(), m.end()) if pattern is BASE64_KEY else None
            if wrapped:
                found.append((m.start(), wrapped[0], "key", wrapped[1]))
                armoured.append((m.start(), wrapped[0]))
            elif name := key_format(decode(m[0])):
                found.append((m.start(), m.end(), "key", name))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("detail", pa.string())]))


def secret_spans(text: Column | str) -> Column:
    """Secrets of each text as an array of (kind, start, end, detail).

    Positions are code points, with the end exclusive; the array is ordered by start, then by
    kind as in ``KINDS``. A null or empty text has none. Base64 and hexadecimal candidates are
    reported only if they decode to a key encoding whose nested lengths add up, signed tokens
    only if their header names an algorithm.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,detail:string>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    [{"kind": k, "start": s, "end": e, "detail": d} for s, e, k, d in secrets_in(t.as_py() or "")]
                    for t in texts
                ],
                SPANS,
            )

    return find(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
