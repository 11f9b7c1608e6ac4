"""Secret scanning. Every key, token and password here is made up for the tests."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.key_formats import match_private_key
from cupel.llm.secret_scan import find_confirmed_secrets, find_secrets, scan
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *members):
    body = b"".join(members)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    body = textwrap.fill(b64(data), 64)
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


def make_jwt(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*strings):
    return b"".join(len(value).to_bytes(4) + value for value in strings)


ALGORITHM = encode_der(0x30, encode_der(0x06, random_bytes(9)), encode_der(0x05))
RSA = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    *(encode_der(0x02, random_bytes(40 + n)) for n in range(8)),
)
KEYS = {
    "rsa_private_key": RSA,
    "pkcs8_private_key": encode_der(
        0x30, encode_der(0x02, b"\0"), ALGORITHM, encode_der(0x04, RSA)
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "openssh_private_key": (
        b"openssh-key-v1\0"
        + encode_length_prefixed(b"none", b"none", b"")
        + b"\0\0\0\1"
        + encode_length_prefixed(random_bytes(51), RSA)
    ),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(140)))
SIGNED_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)


def extract_confirmed_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_confirmed_secrets(text)
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_private_keys_are_confirmed_in_every_encoding(kind):
    pem = encode_pem("PRIVATE KEY", KEYS[kind])
    plain_base64 = b64(KEYS[kind])
    wrapped_base64 = "\n  ".join(textwrap.wrap(plain_base64, 64))
    for encoded_key in (
        pem,
        pem.replace("\n", "\\n"),
        plain_base64,
        wrapped_base64,
        KEYS[kind].hex().upper(),
    ):
        assert extract_confirmed_secrets(f"é key: {encoded_key}\nnext line") == [
            (kind, encoded_key)
        ]
    assert extract_confirmed_secrets(f"data: {b64(pem.encode())}") == [
        (f"encoded_{kind}", b64(pem.encode()))
    ]


def test_finds_key_among_other_base64_values():
    text = "\n".join(map(b64, [random_bytes(48), random_bytes(33), RSA]))
    assert extract_confirmed_secrets(text) == [("rsa_private_key", b64(RSA))]


def test_jwt_algorithm_must_match_signature_length():
    assert extract_confirmed_secrets(f"Bearer {SIGNED_JWT}.") == [
        ("signed_token", SIGNED_JWT)
    ]
    for header, signature_length in [
        ({"alg": "HS256"}, 33),
        ({"alg": "x"}, 32),
        ({"alg": []}, 32),
        ({}, 32),
    ]:
        assert extract_confirmed_secrets(make_jwt(header, signature_length)) == []


def test_public_and_malformed_keys_are_not_confirmed():
    corrupt_length_key = RSA[:8] + b"\x7f" + RSA[9:]
    for data in (
        PUBLIC_KEY,
        random_bytes(600),
        RSA[:-1],
        corrupt_length_key,
        b"\x30\x7f" * 400,
    ):
        assert (
            extract_confirmed_secrets(f"{encode_pem('PRIVATE KEY', data)} {data.hex()}")
            == []
        )


@given(st.binary(max_size=60), st.text(alphabet="eyA0=._-+/\\n\n ", max_size=150))
def test_arbitrary_input_does_not_raise(data, text):
    match_private_key(b"\x30" + data)
    find_secrets(
        f"-----BEGIN PRIVATE KEY-----{text}-----END PRIVATE KEY----- {'A' * 40}{text}"
    )


def test_patterns_enforce_minimum_lengths():
    text = (
        "😀 Api_Key' = 'abcdefghijkl token=short AKIA"
        + "A" * 14
        + " AKIA1 "
        + "0f" * 8
        + " 0f0f"
    )
    assert find_secrets(text) == [
        ("assign", 2, 26),
        ("access", 39, 57),
        ("hex", 64, 80),
    ]
    assert find_secrets("to\N{KELVIN SIGN}en=abcdefghijklmnop") == []


def test_scan_redacts_edge_case_rows(spark):
    texts = [
        None,
        "",
        "fine",
        f"password={'0f' * 9}!",
        f"a {SIGNED_JWT} b {b64(RSA)} c",
    ]
    texts += [
        texts[3],
        "-" * 500_000 + " ey" * 50_000 + f" {encode_pem('PRIVATE KEY', RSA)}",
    ]
    result_df = scan(with_conflicting_columns(make_documents(spark, texts)))
    assert "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    assert [[*map(tuple, row.secrets)] for row in rows] == [
        find_secrets(t or "") for t in texts
    ]
    assert [row.redacted[-23:] for row in rows] == [
        *("", "", "fine", "[SECRET]!", "a [SECRET] b [SECRET] c", "[SECRET]!"),
        "ey ey ey ey ey [SECRET]",
    ]
    assert preserves_conflicting_columns(rows)


def test_empty_table(spark):
    assert scan(make_documents(spark, [])).collect() == []
