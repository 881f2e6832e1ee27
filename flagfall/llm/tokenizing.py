"""Encode texts with a pretrained tokenizer from the `tokenizers` library.

Many tokenizers never merge a word with the text before its leading space or with its trailing
punctuation. For those, texts are split at these boundaries and only words missing from the worker's
cache are tokenized, which produces the same ids much faster. Other tokenizers receive whole texts.
"""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flagfall.llm.texts import WorkerCache, as_list, to_binary_array, to_byte_buffer

REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_RUN = 128

# Bytes that cannot start a whitespace character in UTF-8.
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_TRAILING_PUNCTUATION = '.,:;!?)"#$%&*'
_IS_TRAILING_PUNCTUATION = bytes(
    chr(byte) in _TRAILING_PUNCTUATION for byte in range(256)
)
# Fragments and separators combined to detect whether a tokenizer merges across word boundaries.
_PROBE_TEXTS = (
    "of",
    "the",
    "New",
    "it's",
    "12",
    "3.5",
    "?!",
    "é",
    "語",
    "",
    "  ",
    "\n",
    "\t",
)
_PROBE_SEPARATORS = (" ", "\n", ", ", *_TRAILING_PUNCTUATION)
# Start-of-word and end-of-word markers used in vocabularies.
_OPENING_MARKS = ("Ġ", "▁")
_CLOSING_MARK = "</w>"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    Strings such as `<|endoftext|>` inside a text are encoded as special tokens unless
    `specials_as_text` is set. The file only needs to exist on the driver.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Create a vocabulary for the file `name` in `folder` (default: `$TOKENIZER_DIR`)."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)


class Encoder:
    """Encodes text chunks as token ids, using the narrowest unsigned `dtype` that fits them all."""

    def __init__(
        self, tokenizer_json: str, end_id: int, specials_as_text: bool = False
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}

        vocab = self._tokenizer.get_vocab()
        all_ids = np.arange(max(end_id, *vocab.values()) + 1)
        self.dtype = "<u2" if len(all_ids) <= 2**16 else "<u4"
        self._opens = np.isin(
            all_ids, [vocab[t] for t in vocab if t.startswith(_OPENING_MARKS)]
        )
        self._closes = np.isin(
            all_ids, [vocab[t] for t in vocab if t.endswith(_CLOSING_MARK)]
        )

        # An added token ends the preceding segment, so whitespace before it does not start a word.
        added_tokens = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._begins_word = _BEGINS_WORD & ~np.isin(
            range(256), [t.encode()[0] for t in added_tokens]
        )
        probes = [*map("".join, product(_PROBE_TEXTS, _PROBE_SEPARATORS, _PROBE_TEXTS))]
        probes = pa.array(probes + [f"a\n\n{token} b" for token in added_tokens])
        self.by_word = self._encode_words(probes).equals(self._encode_whole(probes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and the text offsets."""
        encoded = (
            self._encode_words(texts) if self.by_word else self._encode_whole(texts)
        )
        data, offsets = to_byte_buffer(encoded)
        ids = data.view(self.dtype)
        offsets = offsets // ids.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            as_list(texts), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.int64())
        )
        return to_binary_array(
            ids.values.to_numpy().astype(self.dtype), ids.offsets.to_numpy()
        )

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets, self._begins_word)
        words = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, id_offsets = to_byte_buffer(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        keys = words.view(pa.large_binary())
        ids = pa.array(list(map(self._known.get, as_list(keys))), pa.large_binary())
        is_miss = ids.is_null()
        new_keys = keys.filter(is_miss)
        new_ids = self._encode_new(words.filter(is_miss))
        is_cacheable = pc.less_equal(pc.binary_length(new_keys), MAX_CACHED_WORD_LENGTH)
        self._known.update(
            zip(
                as_list(new_keys.filter(is_cacheable)),
                as_list(new_ids.filter(is_cacheable)),
            )
        )
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, r"^ \pL+$")
        is_other = pc.invert(is_plain)
        ids = pa.nulls(len(words), pa.large_binary())
        ids = pc.replace_with_mask(
            ids, is_plain, self._encode_plain(words.filter(is_plain))
        )
        return pc.replace_with_mask(
            ids, is_other, self._encode_whole(words.filter(is_other))
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed alphabetic words as concatenated text, halving the cost per word.

        The ids are split back into words using the start-of-word and end-of-word markers.
        """
        data, offsets = to_byte_buffer(words)
        runs = to_binary_array(data, np.append(offsets[:-1:WORDS_PER_RUN], offsets[-1]))
        ids = to_byte_buffer(self._encode_whole(runs.view(pa.large_string())))[0].view(
            self.dtype
        )
        is_boundary = np.append(self._opens[ids], True) | np.append(
            True, self._closes[ids]
        )
        if is_boundary.sum() != len(words) + 1:
            return self._encode_whole(words)
        return to_binary_array(ids, np.flatnonzero(is_boundary))


def shared_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return an accessor for the per-worker encoder, whose word cache persists across tasks."""
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    build = partial(
        Encoder, end_id=vocabulary.end_id, specials_as_text=vocabulary.specials_as_text
    )
    return WorkerCache(spark, build, tokenizer_json)


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall before a word's leading space, on both sides of its leading newline, before its
    trailing punctuation, and between texts.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces, newlines = (np.flatnonzero(data[:-1] == ord(char)) for char in " \n")
    is_boundary[spaces] = begins_word[data[spaces + 1]]
    newlines = newlines[begins_word[data[newlines + 1]]]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    before_punctuation = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(_IS_TRAILING_PUNCTUATION), bool)
    )
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
