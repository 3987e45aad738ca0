"""The secret scan reads long texts once and still finds what a plain search finds."""

from __future__ import annotations

import base64
import random
import re
import time

import pytest

from skylark.llm.secrets import KINDS, find_secrets

# Made-up texts that look like the start of many credentials.
NEARLY = {
    "web tokens": "eyJ", "dotted web tokens": "eyJa.", "key headers": "A: -----BEGIN PRIVATE KEY-----\n", "open keys": "-----BEGIN PRIVATE KEY-----AAAA\n",
    "key words": "-----BEGIN A ", "assignments": "token", "spaced assignments": "token   ", "access keys": "AKIA", "hexadecimal": "0123456789abcdef",
    "source tokens": "ghp_", "escaped keys": "-----BEGIN PRIVATE KEY-----\\n\\n"}


@pytest.mark.parametrize("name", NEARLY)
def test_a_megabyte_takes_about_a_second(name):
    text = NEARLY[name] * (1_000_000 // len(NEARLY[name]))
    started = time.process_time()
    find_secrets(text)
    assert time.process_time() - started < 3


def test_web_tokens_equal_a_plain_search():
    kind = next(k for k in KINDS if k.name == "jwt")
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")  # made up
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(["eyJ", "EYJ", ".", "a", "-", " ", header, header + ".b.c"]) for _ in range(draw.randint(1, 12)))
        plain = [(m.start(), m.end()) for m in re.finditer(kind.pattern, text) if kind.check(m)]
        assert [(a, b) for a, _, name, b in find_secrets(text) if name == "jwt"] == plain, text
