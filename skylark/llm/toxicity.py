"""Score texts for toxicity with a learned word list that also catches misspellings.

The word list holds words and word stems that labelled toxic texts use far more than others. It is
kept as a trie; a Levenshtein automaton walks the trie along with each word, so a term is found with a
typo in it, and a stem with any ending. Each
hit counts by how telling its term is and by its surroundings: a term inside quotation marks is more
likely reported than meant. A small logistic model, fitted on the same labels, weighs these counts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.llm.near_duplicates import shingles
from skylark.session import cut_lineage

# The labelled texts that the model learns from, at most.
MAX_LABELLED = 30_000
# Unrelated toxic texts a term must be seen in.
MIN_TEXTS = 4
# Each text is of one of so many kinds, and near copies mostly of the same kind.
KINDS = 63
# Least log odds of a toxic text given the term, at the lower end of their 95% interval.
MIN_EVIDENCE = 1.5
# Least share of the best term's evidence; weaker ones are mostly chance finds among very many words.
MIN_EVIDENCE_SHARE = 0.4
# Lengths of word beginnings that may be stems; a stem is written with a star.
STEM_LENGTHS = range(4, 9)
# Short terms, and terms with little of the best one's evidence, have too many harmless neighbours to
# allow a typo.
MIN_TYPO_LENGTH = 5
MIN_TYPO_EVIDENCE = 0.5
# Words on either side in which quotation marks around a term are looked for.
CONTEXT_WORDS = 8
OPENING, CLOSING = "\"“„«‘'", "\"”“»’'"
EDGES = ".,;:!?()[]{}…-#*$%&|<>~_=+/\\^`@" + OPENING + CLOSING
REMEMBERED_WORDS = 300_000
REMEMBERED_STATES = 20_000


class Hit(NamedTuple):
    """The term closest to a word, and the edits between them."""
    term: int
    edits: int


class TypoTrie:
    """All terms in one trie, matched with at most one edit; stems match exactly, with any ending.

    A state holds the trie nodes that the letters so far can have reached, with the edits used. States
    and steps between them are made when first needed and then looked up.
    """

    def __init__(self, terms: list[str], typo_ok: list[bool]):
        self.typo_ok = typo_ok
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stems if term.endswith("*") else self.ends)[node] = number
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first."""
        self.states: list[dict[int, int]] = []
        self.numbers: dict[tuple, int] = {}
        self.steps: dict[tuple[int, str], int] = {}
        self.hits: list[Hit | None] = []
        self.stem_hits: list[Hit | None] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        for node in [n for n, edits in nodes.items() if edits == 0]:  # the word may lack a letter
            for child in self.children[node].values():
                nodes.setdefault(child, 1)
        key = tuple(sorted(nodes.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            ends = [Hit(self.ends[n], e) for n, e in nodes.items() if n in self.ends and (e == 0 or self.typo_ok[self.ends[n]])]
            self.hits.append(min(ends, key=lambda h: (h.edits, h.term), default=None))
            self.stem_hits.append(next((Hit(self.stems[n], 0) for n, e in nodes.items() if e == 0 and n in self.stems), None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state].items():
            if (child := self.children[node].get(letter)) is not None:
                reached[child] = min(edits, reached.get(child, 1))
            if edits == 0:
                reached.setdefault(node, 1)  # a letter too many
                for child in self.children[node].values():
                    reached.setdefault(child, 1)  # another letter
        number = self.steps[state, letter] = self._state(reached)
        return number

    def find(self, word: str) -> Hit | None:
        """The term that ``word`` is, else the longest stem it starts with, else a term one edit away."""
        if len(self.states) > REMEMBERED_STATES:
            self.forget()
        state, stem = self.start, None
        for letter in word:
            step = self.steps.get((state, letter))
            state = self._step(state, letter) if step is None else step
            if not self.states[state]:
                return stem
            stem = self.stem_hits[state] or stem
        hit = self.hits[state]
        return hit if hit and (hit.edits == 0 or not stem) else stem


class ToxicityModel:
    """Word list, term weights and the logistic model over five features of a text."""

    def __init__(self, terms: list[str], weights: list[float]):
        self.terms, self.weights = terms, weights
        self.coefficients = np.zeros(6)
        self.trie: TypoTrie | None = None
        self.known: dict[str, Hit | None] = {}

    def __getstate__(self):
        return {**self.__dict__, "trie": None, "known": {}}

    def features(self, text: str) -> list[float]:
        """Log weight of the words hit: meant and exact, meant and misspelled, quoted and exact, quoted and misspelled; last,
        the log number of exact words meant.
        """
        if self.trie is None:
            least = MIN_TYPO_EVIDENCE * max(self.weights, default=0)
            self.trie = TypoTrie(self.terms, [len(t) >= MIN_TYPO_LENGTH and w >= least for t, w in zip(self.terms, self.weights)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        words = text.split()
        distinct = set(words)
        for word in distinct.difference(self.known):
            self.known[word] = self.trie.find(word.strip(EDGES).lower())
        telling = {w for w in distinct if self.known[w]}
        meant = {w for at, w in enumerate(words) if w in telling and not is_quoted(words, at)} if telling else set()
        sums = [0.0] * 4
        # Each word counts once: a text that repeats itself is no worse for it.
        for word in telling:
            hit = self.known[word]
            sums[2 * (word not in meant) + hit.edits] += self.weights[hit.term]
        exact = sum(self.known[w].edits == 0 for w in meant)
        return [math.log1p(s) for s in (*sums, exact)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a toxic label for rows of features."""
        return 1 / (1 + np.exp(-np.clip(self.coefficients[0] + features @ self.coefficients[1:], -30, 30)))

    def fit(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic model; no labels leave all scores at 0.

        A hit never speaks for a harmless text, so features with a negative weight are left out.
        """
        self.coefficients = np.array([-30.0, 0, 0, 0, 0, 0])
        if not len(labels):
            return
        x = np.column_stack([np.ones(len(labels)), features])
        used = list(range(x.shape[1]))
        fitted = logistic_fit(x, labels)
        while fitted[1:].min(initial=0) < 0:
            del used[1 + int(np.argmin(fitted[1:]))]
            fitted = logistic_fit(x[:, used], labels)
        self.coefficients = np.zeros(x.shape[1])
        self.coefficients[used] = fitted


def logistic_fit(x: np.ndarray, labels: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Coefficients of a logistic regression; ``ridge`` shrinks all but the first, the intercept."""
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-4
    loss = lambda w: np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + (penalty * w * w).sum() / 2
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
        if np.abs(step).max() <= 1e-6:
            break
    return w


def is_quoted(words: list[str], at: int) -> bool:
    """Whether quotation marks open before and close after the word ``at``, both within its context."""
    before = words[max(0, at - CONTEXT_WORDS):at + 1]
    after = words[at:at + CONTEXT_WORDS + 1]
    opened = next((w for w in reversed(before) if w[0] in OPENING or (w is not words[at] and w[-1] in CLOSING)), None)
    closed = next((w for w in after if w[-1] in CLOSING or w.rstrip(".,;:!?")[-1:] in tuple(CLOSING)), None)
    return bool(opened and opened[0] in OPENING and closed)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and label: texts that hold it, and flags of which kinds of text those are."""
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            grams = shingles(text)
            # Near copies share their smallest shingle, so they mostly set the same flag.
            flag = 1 << int(grams[0] % np.uint64(KINDS)) if len(grams) else 0
            words = {w.strip(EDGES).lower() for w in text.split()}
            for word in words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if n <= len(w)}:
                counts = seen[word]
                counts[toxic] += 1
                counts[2] |= flag * toxic
    seen.pop("", None)
    if seen:
        columns = list(zip(*seen.values()))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), *[pa.array(c, pa.int64()) for c in columns]],
                                         ["word", "clean", "toxic", "kinds"])


def telling_terms(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Evidence of each term, without weak ones and stems that hardly occur in more texts than one of their words."""
    least = MIN_EVIDENCE_SHARE * max((evidence for _, evidence in found.values()), default=0)
    most: dict[str, int] = {}
    for word, (texts, _) in found.items():
        if not word.endswith("*"):
            for n in STEM_LENGTHS:
                most[word[:n] + "*"] = max(texts, most.get(word[:n] + "*", 0))
    return {w: evidence for w, (texts, evidence) in found.items() if evidence >= least and texts >= 1.5 * most.get(w, 0)}


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, toxic``; rows with a NULL are left out, and an id that is labelled twice
    is toxic if either label says so.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    sample = cut_lineage(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    evidence = F.log(toxic / (totals.get(1, 0) + 1)) - F.log(clean / (totals.get(0, 0) + 1)) - 1.96 * F.sqrt(1 / toxic + 1 / clean)
    # The kinds that so many unrelated texts would show; the words of one copied text show far fewer.
    unrelated = KINDS * (1 - F.exp(-F.col("toxic") / KINDS))
    found = cut_lineage(sample.mapInArrow(_word_counts, "word string, clean bigint, toxic bigint, kinds bigint")
                        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_or("kinds").alias("kinds"))
                        .where(F.bit_count("kinds") >= F.greatest(F.lit(MIN_TEXTS), unrelated / 2)).select("word", "toxic", evidence.alias("evidence"))
                        .where(F.col("evidence") >= MIN_EVIDENCE))
    # Few words come near the evidence of the best one, and the labelled texts are bounded in number.
    terms = found.where(F.col("evidence") >= MIN_EVIDENCE_SHARE * found.agg(F.max("evidence")).scalar()).orderBy(F.desc("evidence"), "word").collect()
    terms = telling_terms({t["word"]: (t["toxic"], t["evidence"]) for t in terms})
    model = ToxicityModel(list(terms), list(terms.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(t) for t in batch.column("text").to_pylist()]
            alike = Counter(zip(map(tuple, rows), batch.column("toxic").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([list(f) for f, _ in alike], pa.list_(pa.float64())), pa.array([t for _, t in alike], pa.int32()),
                                              pa.array(list(alike.values()), pa.int64())], ["features", "toxic", "n"])

    rows = sample.mapInArrow(run, "features array<double>, toxic int, n bigint").collect()
    repeats = [r["n"] for r in rows]
    model.fit(np.repeat(np.array([r["features"] for r in rows], dtype=float).reshape(-1, 5), repeats, axis=0),
              np.repeat(np.array([r["toxic"] for r in rows], dtype=float), repeats))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a whole ``text`` is toxic, to ``docs``; replaces a column of that name.

    Only the text counts. A NULL or empty text has no hits and gets the score of a text without any.
    """
    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([model.features(t or "") for t in texts]).reshape(-1, 5)))

    return docs.drop("score").withColumn("score", probability("text"))
