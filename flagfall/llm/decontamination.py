"""Detect benchmark contamination in training documents using approximate matching.

Texts are compared by word-level edit distance (insertions, deletions and substitutions). An item
that allows k edits is split into k + 1 pieces, so every match contains at least one piece exactly.
Edit distance is therefore computed only in windows around exact piece matches, using the
bit-parallel algorithm of Myers (1999). No match within the edit limit is missed.

Benchmark items are broadcast in blocks based on their measured size. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.decisions import text_digest
from flagfall.llm.texts import (
    WorkerCache,
    apply_to_text,
    filter_by_text,
    flatten,
    sizes_to_offsets,
    split_words,
    text_chunks,
    sanitize_text,
    materialize_in_chunks,
)
from flagfall.operators.frames import union_by_name

ERROR_PERCENT = 20
MIN_WORDS = 4
BLOCK_BYTES = 8 * 1024 * 1024

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_MATCH_COLUMNS = ("item_id", "item_words", "distance", "first_word", "n_words")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching `benchmark` item (`item_id`, `text`).

    The columns are `doc_id`, `digest`, `item_id`, `item_words`, the minimum word-level edit
    `distance`, and the matched span's `first_word` (zero-based) and `n_words`. Ties are broken by
    earliest end position, then by shortest span.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. The maximum edit distance is `error_percent` of an item's word count, rounded down.
    Items with fewer than `min_words` words, including null and empty ones, are skipped as too short
    to indicate contamination. Benchmark rows are deduplicated, but documents are not.
    """
    text = sanitize_text("text").alias("text")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), text_digest(), text)
    schema = ", ".join(f"{name} long" for name in ("doc_id", "digest", *_MATCH_COLUMNS))
    block_results = []
    for index in _build_indexes(benchmark, error_percent, min_words, block_bytes):
        matches = keyed_docs.mapInArrow(partial(_search_batches, index), schema)
        block_results.append(materialize_in_chunks(matches, "contamination"))
        index.release()
    return union_by_name(block_results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that `find_contamination` would flag, preserving all columns.

    Documents are filtered without a shuffle, regardless of how many are dropped. The remaining
    rows are materialized between benchmark blocks.
    """
    previous_index = None
    for index in _build_indexes(benchmark, error_percent, min_words, block_bytes):
        if previous_index is not None:
            docs = materialize_in_chunks(docs, "partly-decontaminated")
            previous_index.release()
        is_clean = apply_to_text(partial(_is_clean, index), "text", "boolean")
        docs = filter_by_text(docs, is_clean, F.col)
        previous_index = index
    return docs


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of the best match of `pattern` in `text`.

    The bit vectors hold one bit per pattern position. `vp`/`vn` and `hp`/`hn` mark positive and
    negative vertical and horizontal deltas in the distance matrix; `d0` marks zero diagonal deltas.
    """
    word_masks: dict[int, int] = defaultdict(int)
    for index, word in enumerate(pattern):
        word_masks[word] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_or_vn = word_masks.get(word, 0) | vn
        d0 = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = ((hn << 1) | ~(d0 | (hp << 1))) & full_mask
        vn = (hp << 1) & d0 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class ItemIndex:
    """A trie over word IDs that indexes the pieces of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        self._vocabulary, word_ids, item_indices = _words(
            items["text"].combine_chunks()
        )
        offsets = sizes_to_offsets(np.bincount(item_indices, minlength=len(items)))
        self._ids = items["item_id"].to_pylist()
        self._items = [
            word_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ]
        self._budgets = [len(item) * error_percent // 100 for item in self._items]

        children: dict[int, int] = {}
        self._pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(item) < min_words:
                continue
            for start, stop in pairwise(
                len(item) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                node = 0
                for word_id in item[start:stop]:
                    node = children.setdefault(node << 32 | word_id, len(children) + 1)
                self._pieces[node].append((item_idx, start))
        self._steps = pa.array(children, pa.int64())
        self._ends_piece = np.isin(np.arange(len(children) + 1), list(self._pieces))

    def matches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index and `_MATCH_COLUMNS` values for each matching (text, item) pair."""
        vocabulary, word_ids, text_indices = _words(texts)
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        ).tolist()
        for (text_idx, item_idx), hits in groupby(
            sorted(self._hits(word_ids, text_indices)), lambda hit: hit[:2]
        ):
            item = self._items[item_idx]
            max_edits = self._budgets[item_idx]
            text_words = word_ids[offsets[text_idx] : offsets[text_idx + 1]]
            starts = [start - offsets[text_idx] for _, _, start in hits]
            candidates = []
            for low, high in _windows(starts, max_edits, len(item) + max_edits):
                distance, end = find_best_match_end(item, text_words[low:high].tolist())
                candidates.append((distance, low + end))
            distance, end = min(candidates)
            if distance <= max_edits:
                match_window = text_words[max(end - len(item) - max_edits, 0) : end]
                _, length = find_best_match_end(item[::-1], match_window[::-1].tolist())
                yield text_idx, self._ids[item_idx], len(
                    item
                ), distance, end - length, length

    def _hits(
        self, word_ids: np.ndarray, text_indices: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied item start) for each exact piece match.

        The trie traversal is vectorized over all start positions.
        """
        hits = set()
        starts = np.flatnonzero(word_ids >= 0)
        nodes, depth = np.zeros(len(starts), np.int64), 0
        while starts.size:
            transitions = pc.index_in(
                nodes << 32 | word_ids[starts + depth], self._steps
            )
            nodes = transitions.fill_null(-1).to_numpy().astype(np.int64) + 1
            depth = depth + 1
            is_terminal = self._ends_piece[nodes]
            for start, node in zip(
                starts[is_terminal].tolist(), nodes[is_terminal].tolist()
            ):
                text_idx = int(text_indices[start])
                hits.update(
                    (text_idx, item_idx, start - offset)
                    for item_idx, offset in self._pieces[node]
                )
            active = np.flatnonzero((nodes > 0) & (starts + depth < len(word_ids)))
            active = active[
                text_indices[starts[active] + depth] == text_indices[starts[active]]
            ]
            starts, nodes = starts[active], nodes[active]
        return hits


def _windows(starts: list[int], before: int, after: int) -> list[list[int]]:
    """Build search windows around sorted start positions, merging any that overlap."""
    windows: list[list[int]] = []
    for start in starts:
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([max(start - before, 0), start + after])
    return windows


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a normalized vocabulary, word IDs and each word's source text index."""
    raw_words, text_indices = split_words(texts)
    raw_words = raw_words.dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_normalize(raw_words.dictionary.cast(pa.string()), "NFKC")
    )
    normalized = pc.replace_substring_regex(normalized, _NON_WORD_PATTERN, " ")
    words, dict_indices = split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    )
    words = words.dictionary_encode()
    offsets = sizes_to_offsets(np.bincount(dict_indices, minlength=len(normalized)))
    word_ids, raw_word_indices = flatten(
        pa.LargeListArray.from_arrays(offsets, words.indices).take(raw_words.indices)
    )
    return words.dictionary, word_ids.to_numpy(), text_indices[raw_word_indices]


def _build_indexes(
    benchmark: DataFrame, error_percent: int, min_words: int, block_bytes: int
) -> Iterator[WorkerCache]:
    """Hash-partition items into blocks sized by `block_bytes` and yield an `ItemIndex` for each."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100")
    build_index = partial(
        ItemIndex, error_percent=error_percent, min_words=max(min_words, 1)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    n_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        )
        yield WorkerCache(benchmark.sparkSession, build_index, block.toArrow())


def _is_clean(index: WorkerCache, texts: pa.Array) -> pa.Array:
    clean_mask = np.ones(len(texts), bool)
    clean_mask[[text_idx for text_idx, *_ in index().matches(texts)]] = False
    return pa.array(clean_mask)


def _search_batches(
    index: WorkerCache, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch["text"]):
            if matches := list(index().matches(texts)):
                row_indices, *columns = (
                    pa.array(column, pa.int64()) for column in zip(*matches)
                )
                keys = batch.select(["doc_id", "digest"]).take(row_indices)
                yield pa.record_batch(
                    [*keys.columns, *columns], [*keys.column_names, *_MATCH_COLUMNS]
                )
            batch = batch[len(texts) :]
