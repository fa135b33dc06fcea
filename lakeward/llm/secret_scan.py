"""Secret detection using known patterns and a compression-based novelty score.

Identifiers consist of words found in the surrounding code and in common vocabulary, so Zstandard
compresses them well with a dictionary built from both. A random key gains nothing from that dictionary.
Such incompressible strings are reported when they are assigned to, or closely follow, a sensitive keyword.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, greatest, lit, struct, substr, when

from lakeward.llm.arrays import mix64
from lakeward.llm.texts import TextBatch, with_text_results

# Maps kind to (regex, minimum secret length). The secret is the last capture group, or the full match if there is none.
SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)
SENSITIVE_WORDS = (
    "auth",
    "bearer",
    "cookie",
    "credential",
    "key",
    "passphrase",
    "passwd",
    "password",
    "private",
    "pwd",
    "secret",
    "session",
    "signature",
    "token",
)
# Words commonly found in source code identifiers.
IDENTIFIER_WORDS = tuple(
    """access account adapter address application argument attribute authentication authorization backend
    buffer builder cache callback certificate change check class client column config configuration connection
    context controller create credentials current customer data database default delete description development
    directory document enabled encrypted endpoint environment error event example exception expiration factory
    field file filter format function generate handler header here identifier index initial input instance
    interface internal invalid length listener load local manager message method model module name number object
    option output parameter path placeholder policy primary process production profile project property provider
    public query read record refresh region register replace repository request resource response result server
    service settings source state status storage store string system table target template test timeout type
    update user username validate value variable version with write your""".split()
)

_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"
_DIGIT_OR_MIXED_CASE_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")
_MAX_WORD_LENGTH = 30
_IDENTIFIER_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])|[_-]")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float | None
    match_start: int


@dataclass(frozen=True)
class NoveltyRule:
    """Settings for candidate selection, the compression dictionary and the novelty threshold.

    Novelty is a string's dictionary-compressed size divided by that of the same characters shuffled.
    It is about 1 for a random string and decreases the better the string matches the dictionary.
    """

    min_novelty: float = 0.9
    min_length: int = 16
    reach: int = 40
    surroundings: int = 2048
    sensitive_words: Sequence[str] = SENSITIVE_WORDS
    identifiers: Sequence[str] = IDENTIFIER_WORDS


def _normalize_identifiers(text: str) -> bytes:
    """Split identifiers into lowercase words, e.g. 'userName' and 'USER_NAME' both become 'user name'."""
    return _IDENTIFIER_BOUNDARY_PATTERN.sub(" ", text).lower().encode()


class _SecretScanner:
    def __init__(self, rule: NoveltyRule):
        self.rule = rule
        keyword_pattern = "|".join(map(re.escape, rule.sensitive_words))
        self.shapes = {
            kind: (re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        }
        self.sensitive = re.compile(keyword_pattern, re.ASCII | re.IGNORECASE)
        self.candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{rule.min_length},}}={{0,2}}")
        prefix_pattern = rf"(?:(?:{keyword_pattern})\w{{0,{rule.reach}}}[\"']?[ \t]*[:=]|bearer[ \t])[ \t]*[\"']?"
        self.given = re.compile(
            rf"(?ai){prefix_pattern}([!#-&(-~]{{{rule.min_length},}})(?<![,;])"
        )
        self.hint = "|".join(
            f"(?:{pattern})"
            for pattern in [
                f"(?i){keyword_pattern}",
                *(p for p, _ in SECRET_PATTERNS.values()),
            ]
        )
        self.vocabulary = " ".join([*rule.sensitive_words, *rule.identifiers])

    def novelty(self, text: str, start: int, end: int) -> float:
        """Score ``text[start:end]``, masking nearby copies so that a key used twice cannot compress against itself."""
        context_chars = self.rule.surroundings
        value = text[start:end]
        context = f"{text[max(0, start - context_chars) : start]} {text[end : end + context_chars]}".replace(
            value, " "
        )
        dict_content = _normalize_identifiers(f"{self.vocabulary} {context}")
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        parameters = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=len(value), dict_size=len(dict_content)
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        value_bytes = np.frombuffer(_normalize_identifiers(value), np.uint8)
        shuffled = value_bytes[np.argsort(mix64(np.arange(len(value_bytes))))]
        overhead, value_size, shuffled_size = (
            len(compress(data)) for data in (b"", value_bytes, shuffled)
        )
        # Key formats carry at least four bits per character, so this floor rules out placeholders such as 'xxxx1'.
        return (value_size - overhead) / max(
            shuffled_size - overhead, len(value_bytes) / 2
        )

    def known_shapes(self, text: str) -> Iterator[Finding]:
        for kind, (pattern, min_length) in self.shapes.items():
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    yield Finding(kind, start, end, None, match.start())

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of key-like strings shortly after a sensitive keyword, then of values assigned to one."""
        for match in self.candidate.finditer(text):
            preceding_text = text[
                max(0, match.start() - self.rule.reach) : match.start()
            ]
            if (
                _DIGIT_OR_MIXED_CASE_PATTERN.search(match[0])
                or len(match[0]) > _MAX_WORD_LENGTH
            ) and self.sensitive.search(preceding_text):
                yield match.span()
        yield from (match.span(1) for match in self.given.finditer(text))

    def novel_strings(
        self, text: str, known_findings: list[Finding]
    ) -> Iterator[Finding]:
        is_reported = np.zeros(len(text), bool)
        for finding in known_findings:
            is_reported[finding.start : finding.end] = True
        for start, end in self.candidates(text):
            if (
                not is_reported[start:end].all()
                and (novelty := self.novelty(text, start, end)) >= self.rule.min_novelty
            ):
                is_reported[start:end] = True
                yield Finding(NOVEL_KIND, start, end, novelty, start)

    def findings(self, text: str) -> list[Finding]:
        known_findings = list(self.known_shapes(text))
        all_findings = [*known_findings, *self.novel_strings(text, known_findings)]
        return sorted(
            all_findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def scan(self, texts: TextBatch) -> dict[str, list]:
        prefilter_hits = pc.match_substring_regex(
            texts.to_arrow(), self.hint
        ).to_pylist()
        findings_per_text = [
            self.findings(text.decode(errors="replace")) if hit else []
            for text, hit in zip(texts, prefilter_hits)
        ]
        return {
            "secrets": [
                [finding._asdict() for finding in findings]
                for findings in findings_per_text
            ]
        }


def with_secret_findings(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule()
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start``, ``end``, ``novelty`` and ``match_start``, never its value.

    Positions are zero-based code point offsets with an exclusive end. Findings are sorted by start, then by
    kind: 'assign', 'access', 'hex', 'novel'. Known-pattern matches may overlap and are not scored, so their
    novelty is null. A novel string is skipped if earlier findings fully cover it. Null and empty texts have
    no findings. Rows are scanned independently.

    ``start`` is the offset of the secret itself. For assignments, ``match_start`` is the earlier offset of the
    variable name; for other kinds the two are equal.
    """
    return with_text_results(docs, _SecretScanner(rule).scan, _FINDINGS_SCHEMA)


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each finding, or each group of overlapping findings, with ``placeholder``."""

    def redact_finding(acc: Column, finding: Column) -> Column:
        gap = substr(
            text,
            (acc["end"] + 1).cast("int"),
            (finding["start"] - acc["end"]).cast("int"),
        )
        redacted = when(finding["start"] < acc["end"], acc["kept"]).otherwise(
            concat(acc["kept"], gap, lit(placeholder))
        )
        return struct(
            redacted.alias("kept"), greatest(acc["end"], finding["end"]).alias("end")
        )

    initial_value = struct(lit("").alias("kept"), lit(0).cast("long").alias("end"))
    return aggregate(
        secrets,
        initial_value,
        redact_finding,
        lambda acc: concat(acc["kept"], substr(text, (acc["end"] + 1).cast("int"))),
    )
