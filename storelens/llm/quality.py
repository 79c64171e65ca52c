"""Quality rules for documents: repetition coverage and symbol load.

Junk web text repeats itself: menus, boilerplate, generated spam.  The rules
measure which share of a document's characters lies inside word n-grams, or
lines, that occur more than once in it.  Word n-grams are found by hashing all
positions of a chunk of documents at once; an n-gram can only repeat where its
first n - 1 words repeat, so each length looks only at the positions left by the
shorter one.

A document is judged from its own text alone, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens.llm.textbytes import chunks, code_points, hash_spans, mix, ngram_hashes, text_bytes, word_spans

#: Largest share of word characters inside repeated n-grams, by n.
MAX_REPEATED_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of characters, and of lines, that repeat an earlier line.
MAX_LINE_SHARE = 0.50
#: Most of the characters # * $ % & | < > per word.
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 10
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, repeated_share double, dup_line_share double, kept boolean"
)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, dtype=bool)
    ranked = keys[order]
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys are equal to one before them."""
    out = np.ones(len(keys), dtype=bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line and the text it belongs to."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    texts = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, texts))
    starts, texts = starts[order], texts[order]
    ends = offsets[texts + 1].copy()
    inner = np.flatnonzero(texts[1:] == texts[:-1])
    ends[inner] = starts[inner + 1] - 1
    return starts, ends, texts


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every text of a chunk."""
    texts = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(texts), n_words)
    points = code_points(data)
    chars = points[ends] - points[starts]
    total = lambda values, of=owner: np.bincount(of, weights=values, minlength=texts).astype(np.int64)
    word_chars = total(chars)

    words = hash_spans(data, starts, ends)
    salt = mix(np.arange(1, texts + 1, dtype=np.uint64))
    at = np.arange(len(words))
    shares, repeat_words = np.zeros(texts), np.zeros(texts, np.int64)
    failed = np.zeros(texts, dtype=bool)
    for n, most in MAX_REPEATED_SHARE.items():
        at = at[at + n <= first[owner[at] + 1]]
        at = at[repeated(ngram_hashes(words, n)[at] ^ salt[owner[at]])] if len(at) else at
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(inside, at, 1)
        np.subtract.at(inside, np.minimum(at + n, len(words)), 1)
        inside = np.cumsum(inside[:-1]) > 0
        if n == 5:
            repeat_words = total(inside)
        share = total(chars * inside) / np.maximum(word_chars, 1)
        shares = np.maximum(shares, share)
        failed |= share > most

    line_starts, line_ends, line_text = _lines(data, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    again = repeats_earlier(hash_spans(data, line_starts, line_ends) ^ salt[line_text])
    line_chars = points[line_ends] - points[line_starts]
    dup_lines = total(again, line_text)
    line_share = np.maximum(
        dup_lines / np.maximum(np.bincount(line_text, minlength=texts), 1),
        total(again * line_chars, line_text) / np.maximum(total(line_chars, line_text), 1),
    )
    symbols = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(SYMBOLS[data], out=symbols[1:])
    n_symbols = symbols[offsets[1:]] - symbols[offsets[:-1]]

    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > 20 * n_words)
    failed |= (line_share > MAX_LINE_SHARE) | (n_symbols > MAX_SYMBOLS_PER_WORD * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "repeated_share": shares,
        "dup_line_share": line_share,
        "kept": ~(base_failed | failed),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found = measure(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v) for v in found.values())], names=["doc_id", *found]
        )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text has no words and is not kept.  Repeated rows are judged one by
    one, each like the first.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_measure_batches, SCHEMA)
