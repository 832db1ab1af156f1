"""Finding secrets in texts: patterns first, then proof from the decoded structure.

Assignments, access keys and long hex strings are recognised by their form
alone. Everything else that merely looks random is decoded (base64 or hex) and
reported only if the bytes parse as what they claim to be: a signed token whose
header names an algorithm, or a private key whose nested lengths add up.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in reporting order; the first three are found by form alone.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
SECRETS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A whole run of token characters with another one after a dot. Starting at whole runs only keeps long runs cheap.
_FIRST_PART = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{11,}+(?=\.[A-Za-z0-9_-])")
_ARMOR = re.compile(r"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----([^-]*)-----END \1PRIVATE KEY-----")
_BLOB = re.compile(r"[A-Za-z0-9+/]{64,}={0,2}")
_HEX_BLOB = re.compile(r"[0-9A-Fa-f]{96,}")
#: What files and source code put between the lines of a key: white space and escaped line breaks, then quotes and what joins them.
_BREAKS = re.compile(r"\s+|\\++[nr]?")
_QUOTES = re.compile(r"""["'][+.,]?["']|["']""")


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without padding; empty if it is none."""
    text = re.sub(r"\s+", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _signed_header(token: str) -> bool:
    """The first part decodes to a JSON object that names a signing algorithm."""
    try:
        head = json.loads(_decoded(token.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the tokens of three parts that begin like encoded JSON and name an algorithm."""
    end = 0
    for part in _FIRST_PART.finditer(text):
        at = text.find("eyJ", part.start(), part.end() - 8)
        if at >= end and (m := _SIGNED.match(text, at)):
            end = m.end()
            if _signed_header(m[0]):
                yield m.span()


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER elements that fill ``data`` exactly, else None."""
    parts, i = [], 0
    while i < len(data):
        if i + 2 > len(data):
            return None
        tag, size, i = data[i], data[i + 1], i + 2
        if size >= 128:
            wide = size - 128
            if not 1 <= wide <= 4 or i + wide > len(data):
                return None
            size, i = int.from_bytes(data[i : i + wide], "big"), i + wide
        if i + size > len(data):
            return None
        parts.append((tag, data[i : i + size]))
        i += size
    return parts


def _is_private_key(data: bytes) -> bool:
    """A DER sequence that begins with a small version number and holds key material, or an OpenSSH key."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        i = len(magic)
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            size = int.from_bytes(data[i : i + 4], "big")
            i += 4 + size
            if i > len(data):
                return False
        return int.from_bytes(data[i : i + 4], "big") >= 1
    outer = _der_parts(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _der_parts(outer[0][1])
    if not inner or len(inner) < 3 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    return all(tag in (0x02, 0x04, 0x30, 0x31, 0xA0, 0xA1) for tag, _ in inner) and any(len(c) >= 16 for _, c in inner)


def _is_encrypted_key(data: bytes) -> bool:
    """A DER sequence of the cipher, which begins with its identifier, and the encrypted key."""
    outer = _der_parts(data) if data[:1] == b"\x30" else None
    inner = _der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    return bool(inner) and [tag for tag, _ in inner] == [0x30, 0x04] and inner[0][1][:1] == b"\x06" and len(inner[1][1]) >= 16


def _is_armored_key(body: str) -> bool:
    """Whether the text between the armor lines is a key. Only there, as digests in signatures are built like encrypted keys."""
    data = _decoded(_QUOTES.sub("", _BREAKS.sub("", body)))
    return _is_private_key(data) or _is_encrypted_key(data)


def secrets_in(text: str | None) -> list[dict]:
    """Secrets of one text by start, then kind; positions count characters, the end is exclusive."""
    if not text:
        return []
    found = {("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6}
    found |= {("hex", *m.span()) for m in _HEX.finditer(text)}
    if "AKIA" in text:
        found |= {("access", *m.span()) for m in _ACCESS.finditer(text)}
    if "eyJ" in text:
        found |= {("signed_token", *span) for span in _signed_tokens(text)}
    if "PRIVATE KEY-----" in text:
        found |= {("private_key", *m.span()) for m in _ARMOR.finditer(text) if _is_armored_key(m[2])}
    armored = [s[1:] for s in found if s[0] == "private_key"]
    for pattern, decode in ((_BLOB, _decoded), (_HEX_BLOB, lambda t: bytes.fromhex(t[: len(t) // 2 * 2]))):
        for m in pattern.finditer(text):
            if _is_private_key(decode(m[0])) and not any(a <= m.start() < b for a, b in armored):
                found.add(("private_key", *m.span()))
    return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))]


_ARROW_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(text: str | Column) -> Column:
    """The secrets of each text (``SECRETS``); null and empty texts have none."""

    @F.arrow_udf(SECRETS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((secrets_in(t.as_py()) for t in texts), _ARROW_SECRETS)

    return scan(text)


def redact_secrets(text: str | Column, mask: str = "[secret]") -> Column:
    """Each text with its secrets replaced by ``mask``; overlapping ones become one mask, null stays null."""

    def clean(t: str | None) -> str | None:
        if not t:
            return t
        parts, at = [], 0
        for s in secrets_in(t):
            if s["start"] >= at:
                parts += [t[at : s["start"]], mask]
            at = max(at, s["end"])
        return "".join([*parts, t[at:]]) if parts else t

    @F.arrow_udf("string")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((clean(t.as_py()) for t in texts), pa.string())

    return scan(text)
