"""Detect private keys and signed tokens by parsing their structure.

Every encoded length must fit exactly inside its parent, so random bytes almost never match. Public
keys and certificates also parse, but have different structures and are not secrets.
"""

import base64
import json
import re

# Maps DER tags (ITU-T X.690) to the letters used to describe the shape of a sequence.
_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "o", 0x05: "n", 0x06: "d", 0x30: "s"}
_CONSTRUCTED = 0x20
_MAX_DER_DEPTH = 12

# Patterns for the fields of each key format's outer sequence (RFC 8017, 5958, 5915 and 7292).
_KEY_SHAPES = {
    "rsa_private_key": r"i{9}(s\(.*\))?",
    "dsa_private_key": r"i{6}",
    "pkcs8_private_key": r"is\(d.*\)o(x.*)?",
    "ec_private_key": r"io(x\(.*\)){1,2}",
    "encrypted_private_key": r"s\(ds\(.*\)\)o",
    "pkcs12_key_store": r"is\(dx\(.*\)\)(s\(.*\))?",
}
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes by algorithm (RFC 7518 and 8037). RSA signatures match the modulus size.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
} | {
    f"{prefix}{bits}": {128, 256, 384, 512}
    for prefix in ("RS", "PS")
    for bits in (256, 384, 512)
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. A dangling last character is ignored."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(
        unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
    )


def match_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and size of the complete private key at the start of ``data``, or None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_private_key", _find_openssh_key_end(data)
        shape, end = _parse_der_shape(data, 0, len(data), _MAX_DER_DEPTH)
    except ValueError:
        return None
    for key_format, pattern in _KEY_SHAPES.items():
        if end >= 32 and re.fullmatch(rf"s\({pattern}\)", shape):
            return key_format, end
    return None


def _parse_der_shape(
    data: bytes, offset: int, limit: int, remaining_depth: int
) -> tuple[str, int]:
    """Return the shape of the DER value at ``offset``, such as ``s(ii)``, and its end offset."""
    if offset + 2 > limit or not remaining_depth:
        raise ValueError("truncated or too deep")
    tag = data[offset]
    size = data[offset + 1]
    offset = offset + 2
    if size >= 0x80:
        size, offset = (
            int.from_bytes(data[offset : offset + size - 0x80]),
            offset + size - 0x80,
        )
        if size < 0x80:
            raise ValueError("length is not in its shortest form")
    end = offset + size
    letter = _TAG_LETTERS.get(tag, "x")
    if end > limit:
        raise ValueError("value is longer than its parent")
    if not tag & _CONSTRUCTED:
        return letter, end
    child_shapes = []
    while offset < end:
        child_shape, offset = _parse_der_shape(data, offset, end, remaining_depth - 1)
        child_shapes.append(child_shape)
    return f"{letter}({''.join(child_shapes)})", end


def _find_openssh_key_end(data: bytes) -> int:
    """Return the end offset of an OpenSSH private key.

    The layout is three cipher and KDF strings, a key count, that many public keys and the private
    section.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("string is longer than the key")
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(data[offset : offset + 4])
    if not num_keys:
        raise ValueError("no key inside")
    return skip_strings(offset + 4, num_keys + 1)


def is_signed_jwt(header: str, signature: str) -> bool:
    """Return whether the header is a JSON object whose ``alg`` matches the signature length."""
    try:
        algorithm = json.loads(from_base64(header))["alg"]
        return len(from_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
