"""Secrets: patterns against a plain restatement, and the structures that confirm a candidate.

All credentials here are made up for the test.
"""

from __future__ import annotations

import base64
import json
import time

import pytest

from shopstar.llm import secret_scan


def _der(tag: int, content: bytes) -> bytes:
    n = len(content)
    size = bytes([n]) if n < 128 else bytes([0x82]) + n.to_bytes(2, "big")
    return bytes([tag]) + size + content


def _key_bytes() -> bytes:
    """A sequence shaped like an RSA key: version 0 and two long numbers."""
    return _der(0x30, _der(2, b"\0") + _der(2, b"\x01" * 130) + _der(2, b"\x03" * 130))


def _token(header: bytes) -> str:
    part = lambda b: base64.urlsafe_b64encode(b).rstrip(b"=").decode()
    return ".".join([part(header), part(b'{"sub":"made up"}'), "c2lnbmF0dXJl"])


def _kinds(text: str) -> list[tuple[str, str]]:
    return [(s["kind"], text[s["start"] : s["end"]]) for s in secret_scan.secrets_in(text)]


def test_patterns_report_character_positions():
    text = "é password: 'hunter22' AKIA" + "Q7" * 8 + " " + "0a" * 12
    assert _kinds(text) == [("assign", "password: 'hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0a" * 12)]


@pytest.mark.parametrize("text", [None, "", "password: short", "AKIA" + "Q" * 15, "0a" * 11, "ſecret=abcdefgh"])
def test_what_is_too_short_or_empty_is_no_secret(text):
    assert secret_scan.secrets_in(text) == []


def test_the_leftmost_match_is_taken_even_if_its_value_is_too_short():
    # The first match takes "token" as its value, so the second assignment has lost its keyword.
    assert _kinds("secret=token=abcdef") == [("assign", "secret=token=abcdef")]
    assert _kinds("secret=abc token=abcdef") == [("assign", "token=abcdef")]


def test_signed_tokens_need_a_header_that_names_an_algorithm():
    good, bad = _token(json.dumps({"alg": "HS256"}).encode()), _token(json.dumps({"kid": "number one"}).encode())
    assert ("signed_token", good) in _kinds(f"see {good} there")
    assert not [k for k, _ in _kinds(f"see {bad} there") if k == "signed_token"]


def test_a_megabyte_of_token_beginnings_takes_no_longer_than_other_text():
    good = _token(json.dumps({"alg": "HS256"}).encode())
    text = "eyJ" * 350_000 + f" x.{good} eyJ.eyJ." + "eyJ" * 9
    begin = time.perf_counter()
    assert _kinds(text) == [("signed_token", good)]
    assert time.perf_counter() - begin < 3


def test_private_keys_need_lengths_that_add_up():
    data = _key_bytes()
    for text in (base64.b64encode(data).decode(), data.hex()):
        assert "private_key" in [k for k, _ in _kinds(f"x {text} y")]
    broken = bytearray(data)
    broken[3] ^= 1
    for text in (base64.b64encode(bytes(broken)).decode(), bytes(broken).hex()):
        assert "private_key" not in [k for k, _ in _kinds(f"x {text} y")]


def test_an_armored_key_is_one_secret():
    body = "\n".join(base64.encodebytes(_key_bytes()).decode().split())
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    assert _kinds(f"a {text} b") == [("private_key", text)]


@pytest.mark.parametrize("between", ["\\n", "\\r\\n", "\\\\n", '\\n"\n    "', "\\n' +\n  '", "\\n\\\n"])
def test_an_armored_key_with_escaped_line_breaks_is_one_secret(between):
    lines = base64.encodebytes(_key_bytes()).decode().split()
    text = between.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
    assert _kinds(f'{{"key": "{text}"}}') == [("private_key", text)]


def test_encrypted_keys_count_in_armor_only():
    cipher = _der(0x30, _der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d") + _der(0x30, b""))
    body = base64.b64encode(_der(0x30, cipher + _der(4, b"\x05" * 160))).decode()
    text = f"-----BEGIN ENCRYPTED PRIVATE KEY-----\n{body}\n-----END ENCRYPTED PRIVATE KEY-----"
    assert _kinds(f"a {text} b") == [("private_key", text)]
    assert _kinds(f"a {body} b") == []


def test_columns_over_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "token = abcdefg"), (3, "token = abcdefg"), (4, "x" * 200_000 + " token = abcdefg")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(2)
    found = docs.select("doc_id", secret_scan.find_secrets("text").alias("s"), secret_scan.redact_secrets("text").alias("t")).collect()
    assert sorted((r.doc_id, len(r.s)) for r in found) == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 1)]
    assert {r.t for r in found} == {None, "", "[secret]", "x" * 200_000 + " [secret]"}
    assert docs.limit(0).select(secret_scan.find_secrets("text")).collect() == []
