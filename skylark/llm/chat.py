"""Format conversations for training, with a loss mask over what the assistant said.

A conversation is rendered once and encoded once; the encoder gives each token's place in the text,
and the sorted spans of the assistant's turns are laid over the sorted token spans by binary search.

    <|im_start|>role<|im_sep|>text<|im_end|>

The marks are tokens of their own, so no token crosses a turn's border. Inside roles and texts every
``<|`` gets a backslash (``<\\|``), and one that follows backslashes gets one more, so a text can never
close its own turn and the original comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from skylark.llm.bpe import _ship

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEP) + "(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "conv_id bigint, formatted string, ids array<int>, loss array<boolean>, loss_spans array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Add a backslash inside everything that could read as a control mark."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def render(turns: list[tuple[str, str]], learn_from: str) -> tuple[str, np.ndarray]:
    """The formatted conversation and the spans of the texts whose role is ``learn_from``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEP, escape(text)
        if role == learn_from and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def mask(spans: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which of the sorted ``tokens`` (start, end) lie in one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(tokens), dtype=bool)
    at = np.searchsorted(spans[:, 0], tokens[:, 0], side="right") - 1
    return (at >= 0) & (tokens[:, 1] <= spans[np.maximum(at, 0), 1])


def covered(tokens: np.ndarray, chosen: np.ndarray) -> list[tuple[int, int]]:
    """The stretches of text under the ``chosen`` tokens; neighbours that touch become one.

    Tokens may share a character when its bytes are split among them.
    """
    spans = tokens[chosen]
    if not len(spans):
        return []
    new = np.flatnonzero(spans[1:, 0] > spans[:-1, 1]) + 1
    return list(zip(spans[[0, *new], 0].tolist(), spans[[*(new - 1), len(spans) - 1], 1].tolist()))


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (START, SEP, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer: str, learn_from: str = "assistant") -> DataFrame:
    """Render, encode and mask every conversation.

    ``turns`` has ``conv_id, turn, role, text``. Returns one row per conversation: ``conv_id``, the
    ``formatted`` text, its token ``ids``, the ``loss`` mask of the tokens and ``loss_spans``, the
    stretches of the formatted text under that mask. Turns come by number, NULL first, then by role
    and text, so repeated turns stay and order does not depend on the run. A NULL role or text is
    empty; a NULL ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    name = _ship(turns, tokenizer)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(name)
        for batch in batches:
            rows = []
            for conv, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text, spans = render([(t["role"], t["text"]) for t in said], learn_from)
                encoded = encoder.encode(text, add_special_tokens=False)
                tokens = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
                loss = mask(spans, tokens)
                rows.append({"conv_id": conv, "formatted": text, "ids": encoded.ids, "loss": loss.tolist(),
                             "loss_spans": [{"start": a, "end": b} for a, b in covered(tokens, loss)]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("formatted", pa.string()), ("ids", pa.list_(pa.int32())),
                ("loss", pa.list_(pa.bool_())),
                ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return whole.mapInArrow(run, FORMATTED)


def read_back(conversations: DataFrame) -> DataFrame:
    """Add ``turns``, the roles and texts in ``formatted``, and ``learned``, the text under the loss mask."""
    plain = lambda text: F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")
    turn = F.lit("(?s)" + "".join(re.escape(m) + g for m, g in ((START, "(.*?)"), (SEP, "(.*?)"), (END, ""))))
    roles, texts = (F.regexp_extract_all("formatted", turn, F.lit(group)) for group in (1, 2))
    turns = F.zip_with(roles, texts, lambda role, text: F.struct(plain(role).alias("role"), plain(text).alias("text")))
    learned = F.transform("loss_spans", lambda s: plain(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    return conversations.withColumn("turns", turns).withColumn("learned", F.array_join(learned, ""))
