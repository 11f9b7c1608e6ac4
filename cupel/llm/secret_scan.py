"""Credential detection and redaction.

Three regexes report assignments, access key ids and long hex strings without structural validation.
In addition, any long base64 or hex string is a candidate. It is decoded and reported only if its
bytes parse as a private key or a signed token, or are text that contains one. This avoids flagging
images, digests, public keys and certificates, which have similarly high entropy.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, size, transform, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.llm import spans
from cupel.llm.key_formats import from_base64, is_signed_jwt, match_private_key
from cupel.llm.workers import prepare_session, iter_text_batches, text_or_empty
from cupel.session import unique_suffix

MASK = "[SECRET]"

# Maps each kind to its regex and the minimum length of its last capture group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
# A literal or backslash-escaped line break, with optional indentation.
_LINE_BREAK = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_BASE64_LINE = re.compile(rf"(?<!\\){_BASE64_CHAR}+=*")
_WRAPPED_BASE64 = re.compile(
    rf"(?<!\\){_BASE64_CHAR}{{40,}}+(?:{_LINE_BREAK}(?!-----){_BASE64_CHAR}++)*+=*"
)
_PEM_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([^-]++)-----END [A-Z ]{0,20}PRIVATE KEY-----"
)
_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
_JWT = re.compile(r"(?<![\w-])(?=((e[wy][\w-]++)\.[\w-]*+\.([\w-]++)))", re.ASCII)
# Every finding contains a match of this pattern, which a finite automaton checks in one cheap pass.
_PREFILTER_PATTERN = (
    rf"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{{16}}"""
    rf"|{_BASE64_CHAR}{{40}}|PRIVATE KEY"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(text: str) -> list[Finding]:
    """Return all findings sorted by start. On ties, ``PATTERNS`` matches come first, in order."""
    pattern_findings = [
        Finding(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        pattern_findings + find_confirmed_secrets(text),
        key=lambda finding: finding.start,
    )


def find_confirmed_secrets(text: str) -> list[Finding]:
    """Return the structurally validated findings, dropping any nested inside another."""
    outermost, max_end = [], 0
    for finding in sorted(
        _iter_confirmed_findings(text),
        key=lambda finding: (finding.start, -finding.end),
    ):
        if finding.end > max_end:
            outermost.append(finding)
            max_end = finding.end
    return outermost


def _iter_confirmed_findings(text: str) -> Iterator[Finding]:
    for match in _JWT.finditer(text):
        if is_signed_jwt(match[2], match[3]):
            yield Finding("signed_token", *match.span(1))
    for match in _PEM_PRIVATE_KEY.finditer(text):
        body = "".join(_BASE64_LINE.findall(match[1])).replace("=", "")
        if key := match_private_key(from_base64(body)):
            yield Finding(key[0], *match.span())
    for match in _HEX.finditer(text):
        if secret := _detect_secret(bytes.fromhex(match[0][: len(match[0]) // 2 * 2])):
            yield Finding(secret[0], match.start(), match.start() + 2 * secret[1])
    for match in _WRAPPED_BASE64.finditer(text):
        lines = list(_BASE64_LINE.finditer(text, *match.span()))
        yield from _scan_base64(lines)
        # The lines may be one wrapped value or a list of values, so also scan them individually.
        for line in lines[1:]:
            yield from _scan_base64([line])


def _scan_base64(lines: list[re.Match]) -> Iterator[Finding]:
    if secret := _detect_secret(from_base64("".join(line[0] for line in lines))):
        decoded_ends = np.cumsum([len(line[0]) for line in lines]) * 3 // 4
        last_line = lines[np.searchsorted(decoded_ends, secret[1])]
        yield Finding(secret[0], lines[0].start(), last_line.end())


def _detect_secret(data: bytes) -> tuple[str, int] | None:
    """Return a secret's kind and size, or None. Each decode shrinks the data, so recursion ends."""
    if key := match_private_key(data):
        return key
    if nested_findings := find_confirmed_secrets(data.decode("latin-1")):
        return (
            f"encoded_{nested_findings[0].kind.removeprefix('encoded_')}",
            nested_findings[-1].end,
        )
    return None


def scan(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` (kind, start, end; sorted by start) and ``redacted`` text, without a shuffle.

    Overlapping findings are all listed but share one mask. A null text yields no findings and an
    empty string. Each row is scanned independently, including duplicates.
    """
    prepare_session(docs.sparkSession)
    findings_type = DataType.fromDDL(_FINDINGS_TYPE)
    arrow_type = to_arrow_type(findings_type)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefiltered_batches = (
            pc.if_else(pc.match_substring_regex(batch, _PREFILTER_PATTERN), batch, "")
            for batch in batches
        )
        for texts in iter_text_batches(prefiltered_batches):
            yield pa.array(
                [find_secrets(text) if text else [] for text in texts], arrow_type
            )

    text = text_or_empty(text_col)
    findings_col = f"_{unique_suffix()}"
    mask_spans = transform(
        findings_col, lambda span: span.withField("replacement", lit(MASK))
    )
    masked_text = spans.bind(
        spans.sort_spans(mask_spans),
        lambda sorted_spans: spans.replace(text, sorted_spans),
    )
    redacted = when(size(findings_col) > 0, masked_text).otherwise(text)
    return (
        docs.withColumn(findings_col, arrow_udf(scan_batches, findings_type)(text))
        .withColumns({"secrets": col(findings_col), "redacted": redacted})
        .drop(findings_col)
    )
