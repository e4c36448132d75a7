"""Line-level text cleaning: remove lines that fail a quality rule, then reject documents that lost too much content.

A page of good prose with a navigation menu is cleaned and retained, while a page that is mostly navigation is
rejected. The approach follows C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixelweir.llm.batches import as_numpy, with_text_fields
from pixelweir.llm.words import Words, segment_sums

RULES = ("boilerplate", "navigation", "punctuation")

# Patterns for legal and technical notices and for common navigation menu entries.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright (\(c\)|©|\d{4})|©|(licensed|released|distributed) under|spdx-license"
    r"|creative commons|terms of (use|service)|(privacy|cookie) policy|uses? cookies|accept (all )?cookies"
    r"|enable javascript|javascript is (disabled|required)|lorem ipsum|subscribe to our|powered by"
)
_MENU_ENTRY_PATTERN = (
    r"(?i)^\PL*((home|menu|about( us)?|contact( us)?|search|share|(log|sign) ?(in|out|up)|register|read more"
    r"|(next|previous)( page)?|back to top|skip to( main)? content|click here|page \d+( of \d+)?)\PL*)+$"
)
_SEPARATOR_PATTERN = r"^[|»«›‹>·•/]+$"
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>~^=!?]{2}"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*$|[。！？।؟]"""
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNT_COLUMNS = (
    *_METRIC_COLUMNS,
    *(f"n_{rule}_lines" for rule in RULES),
    "lost_chars",
)
_OUTPUT_FIELDS = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", clean_text string, kept boolean"
)


@dataclass(frozen=True)
class LineRules:
    """Line-level quality filters. A non-blank line is removed by the first rule it fails.

    * boilerplate: it duplicates an earlier line, or is a notice of at most ``notice_words`` words;
    * navigation: it contains only menu entries, or at least ``clutter_share`` of its words (minimum two) are
      separators;
    * punctuation: it has no sentence-ending punctuation, or at least ``clutter_share`` of its words (minimum two)
      contain consecutive symbols.

    A document is rejected if the removed lines account for more than ``max_loss`` of its word characters.
    """

    max_loss: float = 0.4
    clutter_share: float = 0.25
    notice_words: int = 30

    def clean(self, docs: DataFrame) -> DataFrame:
        """Add ``clean_text``, the ``kept`` flag, removal counts and quality metrics for the original ``text``.

        ``n_<rule>_lines`` counts the lines removed by each rule, and ``lost_chars`` counts the word characters
        removed. The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
        (words in repeated 5-grams).

        Each row is processed independently and in full, without a shuffle. Null text is treated as empty, and text
        with no words is rejected. Existing columns are preserved unless an output column has the same name.
        """
        return with_text_fields(docs, "text", self.clean_lines, _OUTPUT_FIELDS)

    def clean_lines(self, texts: pa.Array) -> dict:
        """Compute the output columns of ``clean`` for a batch of texts."""
        lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
        lines = lines_by_doc.flatten()
        offsets = as_numpy(lines_by_doc.offsets)
        words = Words(lines)
        char_counts = words.total(pc.utf8_length(words.vocabulary))
        is_dup = _flag_duplicate_lines(
            lines, as_numpy(pc.list_parent_indices(lines_by_doc))
        ) & (words.counts > 0)
        line_metrics = {
            "n_words": words.counts,
            "word_chars": char_counts,
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
            ),
            "n_dup_lines": is_dup,
        }
        is_removed = np.zeros(len(lines), bool)
        for rule, violations in zip(RULES, self._broken_rules(lines, words, is_dup)):
            line_metrics[f"n_{rule}_lines"] = (
                violations & ~is_removed & (words.counts > 0)
            )
            is_removed = is_removed | line_metrics[f"n_{rule}_lines"]
        line_metrics["lost_chars"] = char_counts * is_removed

        totals = {
            name: segment_sums(values, offsets) for name, values in line_metrics.items()
        }
        clean_offsets = np.concatenate([[0], np.cumsum(~is_removed)])[offsets].astype(
            np.int32
        )
        return totals | {
            "n_repeat_words": words.joined(offsets).in_repeated_windows(
                _REPEAT_NGRAM_SIZE
            ),
            "clean_text": pc.binary_join(
                pa.ListArray.from_arrays(clean_offsets, lines.filter(~is_removed)), "\n"
            ),
            "kept": (totals["n_words"] > 0)
            & (totals["lost_chars"] <= self.max_loss * totals["word_chars"]),
        }

    def _broken_rules(
        self, lines: pa.Array, words: Words, is_dup: np.ndarray
    ) -> list[np.ndarray]:
        is_short = words.counts <= self.notice_words
        short_lines = lines.filter(is_short)

        def match_short_lines(pattern: str) -> np.ndarray:
            matches = np.zeros(len(lines), bool)
            matches[is_short] = as_numpy(pc.match_substring_regex(short_lines, pattern))
            return matches

        def meets_clutter_threshold(pattern: str) -> np.ndarray:
            return words.matching(pattern) >= np.maximum(
                2, self.clutter_share * words.counts
            )

        return [
            is_dup | match_short_lines(_NOTICE_PATTERN),
            meets_clutter_threshold(_SEPARATOR_PATTERN)
            | match_short_lines(_MENU_ENTRY_PATTERN),
            meets_clutter_threshold(_SYMBOL_RUN_PATTERN)
            | (words.matching(_SENTENCE_END_PATTERN) == 0),
        ]


def _flag_duplicate_lines(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    is_dup = np.ones(len(lines), bool)
    is_dup[
        np.unique(
            doc_indices << 32 | as_numpy(lines.dictionary_encode().indices),
            return_index=True,
        )[1]
    ] = False
    return is_dup
