"""Byte-pair encoding of whole texts: propose, verify, and merge only where the proposal fails.

Words are looked up once each. A new word is first cut greedily into the longest tokens. That cut
is the true encoding exactly if each token encodes to itself and merging would not have joined
anything across any border between two tokens; all borders of a batch are checked at once. Only
words that fail are merged pair by pair.

The vocabulary file is one of the ``tokenizers`` library's JSON files for a lower-casing BPE model
with a word-end suffix; special tokens inside a text are kept as such, as the library does.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

NEVER = np.iinfo(np.int64).max
# Words remembered by a worker before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# How the vocabulary's text is cut into words, and the characters for which LATIN_WORD does the same:
# Latin letters, ASCII and general punctuation. Texts with others are cut by the library.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
OTHER_THAN_LATIN = re.compile("[^\t-\r -~\xa0-\u024f\u2010-\u2027\u2030-\u205e]")


def latin_word() -> re.Pattern:
    """WORDS for Latin text, with the letters and digits spelled out."""
    known = [chr(n) for n in range(0x250)]
    letters, digits = ("".join(re.escape(c) for c in known if unicodedata.category(c)[0] == kind) for kind in "LN")
    return re.compile(rf"[{letters}]+|[{digits}]|'(?:s|t|re|ve|m|ll|d)|[^\s{letters}{digits}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if parsed["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("the vocabulary must have a word-end suffix and no decoder")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.longest = max(map(len, self.vocab))
        self.byte_table = dict(enumerate(byte_symbols()))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        if parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != WORDS:
            raise ValueError("the vocabulary cuts words in another way")
        self.library, self.latin_word = Tokenizer.from_str(spec), latin_word()

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        size = max(self.names) + 1
        left, right = (np.array([self.vocab[p[side]] for p in pairs], dtype=np.int64) for side in (0, 1))
        made = np.array([self.vocab["".join(p)] for p in pairs], dtype=np.int64)
        self.merges = dict(zip(zip(left.tolist(), right.tolist()), range(len(pairs))))
        self.made = made.tolist()
        # rank: when a token comes into being; -1 for single symbols, which have no halves.
        self.rank = np.full(size, -1, dtype=np.int64)
        self.rank[made] = np.arange(len(pairs))
        self.left, self.right = np.arange(size), np.arange(size)
        self.left[made], self.right[made] = left, right
        keys = left * size + right
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order
        # A token encodes to itself if its halves do and nothing else joins them sooner.
        whole = np.ones(size, dtype=bool)
        sound = self.apart(left, right, np.arange(len(pairs)))
        for token, a, b, ok in zip(self.made, left.tolist(), right.tolist(), sound.tolist()):
            whole[token] = ok and whole[a] and whole[b]
        self.whole = whole
        self.known: dict[str, tuple[int, ...]] = {}
        # The same for whole stretches between white space.
        self.known_pieces: dict[str, tuple[int, ...]] = {}

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging keeps token ``a`` followed by token ``b`` as two tokens.

        Undoes the merges at the border from the newest on; at each step the two symbols that
        touched then must not form a pair that merges sooner. ``before`` limits the ranks that count.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), NEVER) if before is None else before.copy()
        good = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            clash = joined < limit[live]
            good[live[clash]] = False
            of_x, of_y = self.rank[x], self.rank[y]
            undo_x = of_x > of_y
            # Equal pairs merge from the left, so a pair that ends in y's own merge comes first.
            limit[live] = np.where(undo_x, of_x, of_y + 1)
            a[live] = np.where(undo_x, self.right[x], x)
            b[live] = np.where(undo_x, y, self.left[y])
            live = live[~clash & (np.maximum(of_x, of_y) >= 0)]
        return good

    def symbols(self, word: str) -> list[str]:
        """The byte symbols of ``word``, the last one carrying the word-end suffix."""
        parts = [self.byte_table[b] for b in word.encode("utf-8", "replace")]
        parts[-1] += self.suffix
        return parts

    def propose(self, word: str) -> list[int]:
        """Cut ``word`` greedily into the longest tokens."""
        text = "".join(map(self.byte_table.__getitem__, word.encode("utf-8", "replace")))
        tokens, at, end = [], 0, len(text)
        while at < end:
            stop = min(end, at + self.longest)
            while (token := self.vocab.get(text[at:stop] + self.suffix if stop == end else text[at:stop])) is None:
                stop -= 1
            tokens.append(token)
            at = stop
        return tokens

    def merge(self, word: str) -> tuple[int, ...]:
        """Encode ``word`` exactly: always merge the pair of the lowest rank, leftmost first."""
        ids: list[int | None] = [self.vocab[s] for s in self.symbols(word)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(r, i) for i, pair in enumerate(zip(ids, ids[1:])) if (r := self.merges.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] is None or j >= len(ids) or self.merges.get((ids[i], ids[j])) != r:
                continue
            ids[i], ids[j] = self.made[r], None
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (n := self.merges.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(queue, (n, k))
        return tuple(t for t in ids if t is not None)

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen before and remember them."""
        words = list(words)
        if not words:
            return
        proposed = [self.propose(w) for w in words]
        lengths = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        failed = np.zeros(len(words), dtype=bool)
        failed[owner[~self.whole[flat]]] = True
        border = np.flatnonzero(owner[1:] == owner[:-1])
        failed[owner[border[~self.apart(flat[border], flat[border + 1])]]] = True
        for word, tokens, bad in zip(words, proposed, failed.tolist()):
            self.known[word] = self.merge(word) if bad else tuple(tokens)

    def _pieces(self, text: str) -> list[str]:
        """What ``text`` is looked up by: stretches between white space, or words where the library cuts them."""
        # Lower-casing goes letter by letter, so a capital sigma never becomes a final one.
        normal = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not OTHER_THAN_LATIN.search(normal):
            return normal.split()
        normal = self.library.normalizer.normalize_str(text)
        words = [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        self.cut.update((w, [w]) for w in words)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. New words of all texts are encoded together."""
        if len(self.known_pieces) > REMEMBERED_WORDS:
            self.known, self.known_pieces = {}, {}
        self.cut: dict[str, list[str]] = {}
        # No piece of a text starts with a line break, so special tokens are told apart by one.
        parts = [[["\n" + p] if p in self.special else self._pieces(p) for p in self.split_special.split(t)]
                 if self.split_special and "<|" in t else [self._pieces(t)] for t in texts]
        new = {piece for part in parts for pieces in part for piece in pieces}.difference(self.known_pieces)
        cut = {p: self.cut.get(p) or self.latin_word.findall(p) for p in new if p[0] != "\n"}
        # Most stretches are one word; both memories then share it and its tokens.
        cut.update([(p, [p]) for p, words in cut.items() if words == [p]])
        self.learn({w for words in cut.values() for w in words}.difference(self.known))
        known = self.known.__getitem__
        self.known_pieces.update((p, known(words[0]) if len(words) == 1 else tuple(chain.from_iterable(map(known, words)))) for p, words in cut.items())
        self.known_pieces.update(("\n" + mark, (token,)) for mark, token in self.special.items())
        look_up = self.known_pieces.__getitem__
        return [np.fromiter(chain.from_iterable(map(look_up, chain.from_iterable(part))), np.int32) for part in parts]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` with one space between them; the file names no other decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordEncoder(file.read())


def _ship(df: DataFrame, tokenizer: str) -> str:
    """Send the vocabulary file to every executor once; returns its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer)
    return os.path.basename(tokenizer)


def encode(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Encode the whole ``text`` of each row; returns ``doc_id, ids`` and, if asked, ``decoded``.

    ``tokenizer`` is the path of the vocabulary file. NULL and empty texts give no ids. Every row
    gives one row, repeated rows too; other columns are ignored.
    """
    name = _ship(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                ids = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                columns = [part.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                names = ["doc_id", "ids"]
                if decoded:
                    columns.append(pa.array([encoder.decode(i.tolist()) for i in ids], pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>" + ", decoded string" * decoded)
