"""Detect and redact credentials in text.

Three fixed patterns are always reported: 'assign' (a value assigned to a key such as password), 'access' (an access
key id) and 'hex' (a long hexadecimal string). Values in looser credential contexts, such as URLs, command lines and
prose, are reported as 'password' only if they are hard to guess, which filters out placeholders.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelweir.llm.batches import as_numpy, with_text_fields
from pixelweir.llm.guess_cost import COMMON_WORDS, GuessEstimator

# Maps each kind to (pattern, capture group of the secret, minimum secret length).
_FIXED_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
FIXED_KINDS = tuple(_FIXED_PATTERNS)

_CREDENTIAL_NAME_PATTERN = r"pass(?:word|wort|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key|kennwort"
_CREDENTIAL_NAME_PATTERN += "|contraseña|mot de passe"
_VALUE_PATTERN = r"""(?:"(?P<quoted>[^"\n]+)"|'(?P<ticked>[^'\n]+)'|(?P<bare>[^\s"']*[^\s"'.,;:)]))"""
# Each entry is (context pattern, whether it can also match ordinary prose).
_CONTEXT_PATTERNS = (
    (
        re.compile(
            rf"""(?i)(?:{_CREDENTIAL_NAME_PATTERN})\w{{0,24}}["']?[ \t]*(?::=|=>|=)[ \t]*{_VALUE_PATTERN}"""
        ),
        False,
    ),
    (re.compile(r"://[^\s/:@]*:(?P<bare>[^\s/@]+)@"), False),
    (
        re.compile(
            rf"""(?i)(?:{_CREDENTIAL_NAME_PATTERN})\w{{0,24}}["']?(?:[ \t]*:(?!=)[ \t]*| (?:is|was|ist|est|es):? ){_VALUE_PATTERN}"""
        ),
        True,
    ),
    (
        re.compile(
            rf"(?i)(?:--(?:{_CREDENTIAL_NAME_PATTERN})|\bbearer) {_VALUE_PATTERN}"
        ),
        True,
    ),
)
# Cheap single-pass prefilter to skip texts that cannot contain a secret.
_PREFILTER_PATTERN = (
    rf"(?i:{_CREDENTIAL_NAME_PATTERN}|bearer )|://[^ /@]*:[^ /@]+@|AKIA|[0-9a-f]{{24}}"
)
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|\[.*\]|%\w+%|[A-Za-z_.]+[(\[]\w*"
)
REDACTED = "[SECRET]"
_SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, log10_guesses: double, parts: string, "
    "match_start: long>>"
)


class Secret(NamedTuple):
    """A detected secret. ``start`` and ``end`` (exclusive) are code point offsets.

    ``parts`` lists the kinds of segment in the lowest-cost guess. ``match_start`` is the offset of the full
    fixed-pattern match: the start of the key name for 'assign', and equal to ``start`` otherwise.
    """

    kind: str
    start: int
    end: int
    log10_guesses: float
    parts: str
    match_start: int


class SecretScanner:
    """Detects secrets. A value in a credential context must take at least 10 ** ``min_log10_guesses`` guesses.

    ``ranked_words`` is the attacker's dictionary, most likely word first. Each row is scanned independently and in
    full, without a shuffle. Null or empty text yields no secrets.
    """

    def __init__(
        self, min_log10_guesses: float = 5.0, ranked_words: Sequence[str] = COMMON_WORDS
    ):
        self._least_cost = min_log10_guesses
        self._guesser = GuessEstimator(ranked_words)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``secrets`` array column with the results of ``find`` on ``text``."""

        def scan_batch(texts: pa.Array) -> dict:
            secrets_by_row = {i: self.find(text) for i, text in _prefilter_texts(texts)}
            return {"secrets": [secrets_by_row.get(i, []) for i in range(len(texts))]}

        return with_text_fields(docs, "text", scan_batch, _SECRETS_SCHEMA)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace every secret in ``text`` with a redaction marker.

        If present, ``n_chars`` is recomputed for redacted rows. Other columns and texts without secrets, including
        nulls, are unchanged.
        """

        def redact_batch(texts: pa.Array) -> dict:
            masked = {
                i: _mask_secrets(text, secrets)
                for i, text in _prefilter_texts(texts)
                if (secrets := self.find(text))
            }
            return {"redacted": [masked.get(i) for i in range(len(texts))]}

        packed = with_text_fields(
            docs.select(F.struct("*").alias("row")),
            "row.text",
            redact_batch,
            "redacted string",
        )
        updated_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
        if "n_chars" in docs.columns:
            redacted_length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
            updated_row = updated_row.withField(
                "n_chars", F.coalesce(redacted_length, "row.n_chars")
            )
        return packed.select(updated_row.alias("row")).select("row.*")

    def find(self, text: str) -> list[Secret]:
        """Return the secrets in ``text`` sorted by start offset. Ties follow ``FIXED_KINDS`` order, then 'password'."""
        secrets = [
            self._rated(kind, text, *match.span(group), match.start())
            for kind, (pattern, group, min_length) in _FIXED_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        candidates = set(_find_context_spans(text)) - {
            (secret.start, secret.end) for secret in secrets
        }
        scored = (
            self._rated("password", text, start, end, start)
            for start, end in sorted(candidates)
        )
        secrets += [
            secret for secret in scored if secret.log10_guesses >= self._least_cost
        ]
        return sorted(secrets, key=lambda secret: secret.start)

    def _rated(
        self, kind: str, text: str, start: int, end: int, match_start: int
    ) -> Secret:
        cost, parts = self._guesser.cheapest(text[start:end])
        return Secret(
            kind,
            start,
            end,
            cost,
            "+".join(dict.fromkeys(part.kind for part in parts)),
            match_start,
        )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for i in np.flatnonzero(
        as_numpy(pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False))
    ).tolist():
        yield i, texts[i].as_py()


def _find_context_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of values in credential contexts, skipping variable references and ordinary words in prose."""
    for pattern, may_be_prose in _CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            value = match[match.lastgroup]
            is_word = (
                match.lastgroup == "bare"
                and value.replace("-", "").isalpha()
                and value[1:].islower()
            )
            if not (may_be_prose and is_word) and not _PLACEHOLDER_PATTERN.fullmatch(
                value
            ):
                yield match.span(match.lastgroup)


def _mask_secrets(text: str, secrets: list[Secret]) -> str:
    """Replace secrets with the redaction marker, merging overlapping spans."""
    segments, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            segments += [text[cursor : secret.start], REDACTED]
        cursor = max(cursor, secret.end)
    return "".join([*segments, text[cursor:]])
