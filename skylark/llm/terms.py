"""Count the terms of texts by packing them into machine words.

A term is a stretch of letters: ASCII letters, of which capitals count as small ones, and every character
beyond ASCII. In UTF-8 these are exactly the bytes of letters and those from 0x80 on, so texts are cut and
packed as bytes. A term of up to 8 bytes becomes one unsigned 64-bit word and one of up to 16 bytes two; both
are ordered by a radix sort and counted as runs. Longer terms go to one bucket per doubled length, ordered by
their bytes. No term holds a zero byte, so filling up with zeros keeps terms apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Byte -> byte of the term, 0 where a term ends.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], dtype=np.uint8)
WORD = 8


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Positions of the rows in ascending order of unsigned ``columns``, the first one deciding first; equal rows keep their order."""
    order = None
    for column in reversed(columns):
        digits = column.view(np.uint16).reshape(len(column), -1)
        # Little-endian: the lowest 16 bits come first. NumPy sorts 16-bit keys by radix.
        for d in range(digits.shape[1]):
            digit = digits[:, d] if order is None else digits[order, d]
            if len(digit) and digit.min() != digit.max():
                step = np.argsort(digit, kind="stable")
                order = step if order is None else order[step]
    return np.arange(len(columns[0])) if order is None else order


def text_of(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Strings from a matrix of bytes, of which row ``i`` uses the first ``sizes[i]``."""
    data = rows[np.arange(rows.shape[1]) < sizes[:, None]]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def _runs(columns: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of different ``docs`` of every run of equal rows; the docs of a run ascend."""
    new = np.ones(len(docs), dtype=bool)
    new[1:] = False
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    new[1:] |= docs[1:] != docs[:-1]
    return first, np.diff(np.append(first, len(docs))), np.add.reduceat(new, first, dtype=np.int64)


def count_terms(texts: pa.LargeStringArray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Parts of the table (group, term, occurrences, texts holding it); no pair of group and term comes twice.

    ``groups`` has a small number for each text, ascending; NULL texts have no terms.
    """
    texts = texts.fill_null("")
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    # Zeros at the end let the last terms be read as whole words.
    letters = np.concatenate((LETTERS[data], np.zeros(2 * WORD, dtype=np.uint8)))
    inside = letters[:len(data)] != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A term never runs on into the next text.
    cuts = edges[(edges > 0) & (edges < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, sizes = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sizes -= starts
    docs = np.searchsorted(edges, starts, side="right") - 1
    # The word that starts at each byte, read without copying.
    words = np.ndarray(len(data) + WORD, dtype=">u8", buffer=letters, strides=(1,))

    def packed(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        spare = (8 * (WORD - np.clip(size, 0, WORD))).astype(np.uint64)
        return np.where(size > 0, words[at].astype(np.uint64) >> np.minimum(spare, 63) << np.minimum(spare, 63), 0).astype(np.uint64)

    for n_words in (1, 2):
        chosen = np.flatnonzero((sizes > WORD * (n_words - 1)) & (sizes <= WORD * n_words))
        if not len(chosen):
            continue
        at, size, doc = starts[chosen], sizes[chosen], docs[chosen]
        columns = [packed(at + WORD * i, size - WORD * i) for i in range(n_words)] + [groups[doc].astype(np.uint32)]
        order = radix_order(columns)
        columns = [c[order] for c in columns]
        first, n, n_docs = _runs(columns, doc[order])
        rows = np.stack([c[first] for c in columns[:-1]], axis=1).byteswap().view(np.uint8)
        yield columns[-1][first], text_of(rows, size[order][first]), n, n_docs
    bits = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
    for bit in np.unique(bits[sizes > 2 * WORD]):
        chosen = np.flatnonzero((bits == bit) & (sizes > 2 * WORD))
        at, size, doc = starts[chosen], sizes[chosen], docs[chosen]
        rows = np.zeros((len(chosen), 1 << bit), dtype=np.uint8)
        for i, (a, s) in enumerate(zip(at.tolist(), size.tolist())):
            rows[i, :s] = letters[a:a + s]
        terms = rows.view(f"S{1 << bit}").ravel()
        order = np.lexsort((groups[doc], terms))
        group, terms = groups[doc][order].astype(np.uint32), terms[order]
        first, n, n_docs = _runs([terms, group], doc[order])
        yield group[first], text_of(rows[order[first]], size[order][first]), n, n_docs
