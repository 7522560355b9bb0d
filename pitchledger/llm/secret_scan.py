"""Credential detection based on sensitive variable names and three fixed regex patterns.

Texts are parsed into assignments, and literals are traced to the names they are assigned to,
directly or through other variables. Each literal is scored by the sensitivity of the name and by
how unlikely the value is to be a placeholder.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pitchledger.llm.assignments import Assignment, parse_assignments
from pitchledger.llm.tasks import apply_text_udf

# Each entry is (kind, regex, capture group of the secret, minimum secret length).
SECRET_PATTERNS = (
    (
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(rule[0] for rule in SECRET_PATTERNS), "literal")
# Any text that contains a secret pattern or an assignment also matches this regex.
PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{32}"

# Confidence that a name with the given suffix holds a credential.
SENSITIVE_SUFFIXES = (
    (1.0, r"[a-z]*(password|passwd|passphrase|secret)"),
    (1.0, r"(api|access|secret|private|signing|encryption|master|auth|account) ?key"),
    (0.9, r"[a-z]*token|credentials?|pwd|pass"),
    (0.8, r"auth|authorization|bearer|dsn|connection string"),
    (0.55, r"key|salt"),
)
NEUTRAL_SUFFIX = r"( (\d+|value|str|string|hex|b|base|prod|dev|old|new))*$"
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
PLACEHOLDER = re.compile(
    r"(?i:example|placeholder|change.?me|redacted|dummy|your[ _-]|x{4}|\*{3})"
    r"|^(\$\w+|[$%]?[{<\[(].*[}>\])]s?|[.~]*(/[a-z_.-]+)+|https?://[^@]*)$"
)
ONLY_WORDS = re.compile(r"(?:[^\W\d]|[ .,!?:-])*")
HIGH_ENTROPY_BITS = 48
THRESHOLD = 0.5

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, name: string, score: double>>"
)
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)
Finding = tuple[str, int, int, str | None, float]


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix: ``dbPassword`` is sensitive, ``token_url`` is not."""
    words = " ".join(NAME_WORD.findall(name)).lower()
    for weight, suffix in SENSITIVE_SUFFIXES:
        if re.search(rf"\b(?:{suffix}){NEUTRAL_SUFFIX}", words):
            return weight
    return 0.0


def score_secret_value(value: str) -> float:
    """Score a value from 0 (placeholder or too short) to 1 (high entropy)."""
    if len(value) < 6 or PLACEHOLDER.search(value):
        return 0.0
    entropy_bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    entropy_score = min(1.0, 0.25 + entropy_bits / HIGH_ENTROPY_BITS)
    looks_like_prose = ONLY_WORDS.fullmatch(value) and len(
        NAME_WORD.findall(value)
    ) * 3 < len(value)
    return entropy_score * (0.45 if looks_like_prose else 1.0)


def _resolve_literal_spans(
    assignment: Assignment, visited: set[Assignment]
) -> Iterator[tuple[int, int]]:
    """Yield the spans of literals that flow into an assignment, skipping visited assignments."""
    stack = [assignment]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            yield part
        elif part not in visited:
            visited.add(part)
            stack += reversed(part.parts)


def _find_assigned_secrets(text: str, threshold: float) -> Iterator[Finding]:
    weighted = [
        (score_name_sensitivity(assignment.name), assignment)
        for assignment in parse_assignments(text)
        if assignment.parts
    ]
    visited: set[Assignment] = set()
    # Process the most sensitive names first, so each literal only needs to be resolved once.
    for weight, assignment in sorted(weighted, key=lambda pair: -pair[0]):
        if weight < threshold:
            return
        spans = list(_resolve_literal_spans(assignment, visited))
        score = weight * score_secret_value(
            "".join(text[start:end] for start, end in spans)
        )
        if score >= threshold:
            yield from (
                ("literal", start, end, assignment.name, score)
                for start, end in spans
                if start < end
            )


def scan_text(
    text: str, threshold: float = THRESHOLD, values_only: bool = False
) -> list[Finding]:
    """Return the findings in a text, sorted by start offset and then kind.

    Regex findings span the full match, or only the secret value if ``values_only`` is set.
    """
    matches = [
        (kind, match, group)
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    findings = [
        (
            kind,
            *match.span(group if values_only else 0),
            match[1] if group else None,
            1.0,
        )
        for kind, match, group in matches
    ]
    pattern_spans = {match.span(group) for _, match, group in matches}
    findings += (
        finding
        for finding in _find_assigned_secrets(text, threshold)
        if finding[1:3] not in pattern_spans
    )
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Convert texts to Python strings, with None for those that cannot contain a secret."""
    skip_mask = pc.invert(pc.match_substring_regex(texts, PREFILTER_PATTERN)).to_numpy(
        False
    )
    return texts.take(
        pa.array(range(len(texts)), pa.int64(), mask=skip_mask)
    ).to_pylist()


def find_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``secrets`` column with the kind, start, end, name and score of each finding.

    Offsets are in code points and ``end`` is exclusive. An 'assign' span runs from the keyword to
    the end of the value. Spans of different kinds may overlap. Null or empty text has no findings.
    No shuffle is required.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [
            scan_text(text, threshold) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(findings, pa.list_(FINDING_ARROW_TYPE))

    return docs.withColumn("secrets", apply_text_udf(scan_batch, FINDINGS_SCHEMA))


def _redact_text(text: str, threshold: float, replacement: str) -> str:
    segments, last_end = [], 0
    for _, start, end, *_ in scan_text(text, threshold, values_only=True):
        if start >= last_end:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return replacement.join([*segments, text[last_end:]])


def redact_secrets(
    docs: DataFrame, threshold: float = THRESHOLD, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``replacement``, merging overlapping spans.

    Texts without secrets, including nulls, are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _redact_text(text, threshold, replacement)
            for text in _prefilter_texts(texts)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )
