"""Word- and line-level text statistics shared by the quality rules and the classifier.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from flagfall.llm.texts import apply_to_text, flatten, to_byte_buffer, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD = 3
STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "word_variety",
    "top_word_share",
    "repeat_word_share",
    "capital_word_share",
    "dup_line_share",
    "symbol_share",
    "digit_share",
    "punctuation_share",
)


class TextCounts:
    """A batch of texts, split into lines and words once. Each method returns one count per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.lines, self.line_owner = flatten(pc.split_pattern(texts, "\n"))
        words, word_to_line = split_words(self.lines)
        self.line_words = np.bincount(word_to_line, minlength=len(self.lines))
        self._owner = self.line_owner[word_to_line]
        encoded = words.dictionary_encode()
        self._spellings = encoded.dictionary
        self._spelling = encoded.indices.to_numpy()
        self._term = _factorize_pairs(self._owner, self._spelling)

    def n_words(self) -> np.ndarray:
        """Count all words."""
        return self._per_text(self._owner)

    def n_lines(self) -> np.ndarray:
        """Count non-blank lines."""
        return self._per_text(self.line_owner[self.line_words > 0])

    def word_chars(self) -> np.ndarray:
        """Count the Unicode code points in words."""
        return self._sum_by_spelling(pc.utf8_length(self._spellings))

    def n_short_words(self) -> np.ndarray:
        """Count words of up to `SHORT_WORD` characters, typical of function words in most languages."""
        return self._sum_by_spelling(
            pc.less_equal(pc.utf8_length(self._spellings), SHORT_WORD)
        )

    def n_capital_words(self) -> np.ndarray:
        """Count all-uppercase words that contain at least one letter."""
        return self._sum_by_spelling(pc.utf8_is_upper(self._spellings))

    def n_distinct_words(self) -> np.ndarray:
        """Count distinct words."""
        return self._per_text(self._owner[_is_first_occurrence(self._term)])

    def n_top_word(self) -> np.ndarray:
        """Count occurrences of the most frequent word."""
        max_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(
            max_counts,
            self._owner[_is_first_occurrence(self._term)],
            np.bincount(self._term),
        )
        return max_counts

    def n_characters(self, ascii_characters: str) -> np.ndarray:
        """Count occurrences of any of the given ASCII characters."""
        data, offsets = to_byte_buffer(self.texts)
        lookup_table = bytes(chr(byte) in ascii_characters for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, offsets))

    def n_dup_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line in the same text."""
        line_codes = _factorize_pairs(
            self.line_owner, self.lines.dictionary_encode().indices.to_numpy()
        )
        return self._per_text(
            self.line_owner[~_is_first_occurrence(line_codes) & (self.line_words > 0)]
        )

    def n_repeat_words(self) -> np.ndarray:
        """Count words covered by a repeated n-gram of `REPEAT_WINDOW` words."""
        max_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(self._owner[max_offset:] == self._owner[:-max_offset])
        ngram_codes = self._term[starts]
        for offset in range(1, REPEAT_WINDOW):
            ngram_codes = _factorize_pairs(ngram_codes, self._term[starts + offset])
            is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
            starts = starts[is_repeated]
            ngram_codes = ngram_codes[is_repeated]
        is_covered = np.zeros(len(self._owner), bool)
        is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return self._per_text(self._owner[is_covered])

    def _per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self.texts)).astype(np.int64)

    def _sum_by_spelling(self, values: pa.Array) -> np.ndarray:
        return self._per_text(
            self._owner, values.to_numpy(zero_copy_only=False)[self._spelling]
        )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of a text's `STATISTICS`. All fields are 0 if the text has no words."""
    return apply_to_text(
        _compute_statistics, text, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    counts = TextCounts(texts)
    n_words = counts.n_words()
    n_chars = counts.word_chars()
    word_denom, char_denom, line_denom = (
        np.maximum(n, 1) for n in (n_words, n_chars, counts.n_lines())
    )
    return pa.record_batch(
        {
            "n_words": n_words.astype(float),
            "word_length": n_chars / word_denom,
            "words_per_line": n_words / line_denom,
            "short_word_share": counts.n_short_words() / word_denom,
            # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
            "word_variety": np.log1p(counts.n_distinct_words()) / np.log1p(word_denom),
            "top_word_share": counts.n_top_word() / word_denom,
            "repeat_word_share": counts.n_repeat_words() / word_denom,
            "capital_word_share": counts.n_capital_words() / word_denom,
            "dup_line_share": counts.n_dup_lines() / line_denom,
            "symbol_share": counts.n_characters(SYMBOLS) / char_denom,
            "digit_share": counts.n_characters(string.digits) / char_denom,
            "punctuation_share": counts.n_characters(string.punctuation) / char_denom,
        }
    ).to_struct_array()


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair of 32-bit values, in order of first occurrence."""
    return (
        pa.array((first.astype(np.int64) << 32) | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each code from `_factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
