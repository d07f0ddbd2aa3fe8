"""Credential detection and redaction, using a trigram index to skip most regex evaluation.

The index is partitioned by document, as in a search engine: each task indexes a few megabytes at a
time, evaluates each rule's query against the posting lists, and runs the regex only on the
candidates. Neither texts nor postings are shuffled, so a frequent trigram cannot cause skew.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length

from beatbook.functions.text import quoted
from beatbook.llm.batches import slice_batches
from beatbook.llm.frames import doc_id
from beatbook.llm.trigrams import TrigramIndex, build_trigram_query
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

REDACTION = "[REDACTED]"


class Rule(NamedTuple):
    """A secret detection rule. Capture ``group`` must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Regex fragments for PEM and OpenPGP private keys. Line breaks are escaped inside JSON, and a
# truncated key with no END line is matched through its last long run of base64.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"(?:\s++|\\[nr])"
_KEY_HEADERS = rf"(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+)*+"
_COMPLETE_KEY = rf"(?:[A-Za-z0-9+/=]++|{_KEY_GAP})*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = rf"(?:{_KEY_GAP}*+[A-Za-z0-9+/=]{{20,}}+)*+"

# Published formats for private keys, service tokens and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}{_KEY_HEADERS}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
    ),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?a)(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?ai)\bauthorization: ?bearer [\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` structs.

    A span covers the full match, in zero-based code point offsets with an exclusive end. Each rule
    yields its leftmost non-overlapping matches; matches of different rules may overlap. Spans are
    sorted by start, then by rule order.

    A null or empty text has no secrets, and long texts are scanned in full. Rows are processed
    independently, so null ids and duplicate rows are allowed. Empty input yields empty output.
    Other columns are ignored.
    """
    scanner = _Scanner(rules)

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), pa.list_(_SPAN_TYPE))

    return documents.select(
        doc_id(), scan_texts(col("text").cast("string")).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    replacement: str = REDACTION,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the :func:`find_secrets` spans in ``text`` with ``replacement``, merging overlaps.

    All rows and columns are preserved, and a null text stays null. For redacted rows,
    ``length_column`` is set to the new character count.
    """
    scanner = _Scanner(rules)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact(texts[row].as_py(), spans, replacement) if spans else None
            for row, spans in enumerate(scanner.spans(texts))
        )
        return pa.array(redacted, pa.string())

    text = col("text").cast("string")
    redacted = redact_or_null(text)
    updates = {"text": coalesce(redacted, text)}
    if length_column:
        updates[length_column] = coalesce(length(redacted), col(quoted(length_column)))
    return documents.withColumns(updates)


class _Scanner:
    """Scans texts using each rule's compiled regex and trigram query."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._queries = [build_trigram_query(pattern) for pattern in self._patterns]
        self._trigrams = set().union(*(query.trigrams() for query in self._queries))

    def spans(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int]]]:
        """Yield each text's secret spans, sorted by start offset."""
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            yield from self._search(batch["text"].fill_null(""))

    def _search(self, batch: pa.Array) -> list[list[tuple[str, int, int]]]:
        index = TrigramIndex(batch, self._trigrams)
        texts = batch.to_pylist()
        spans_by_row = [[] for _ in texts]
        for rule, pattern, query in zip(self._rules, self._patterns, self._queries):
            for row in index.candidates(query):
                for match in pattern.finditer(texts[row]):
                    if len(match[rule.group] or "") >= rule.min_length:
                        spans_by_row[row].append((rule.kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _redact(text: str, spans: list[tuple[str, int, int]], replacement: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
