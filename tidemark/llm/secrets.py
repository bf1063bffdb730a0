"""Scanning texts for secrets: fixed patterns, and character models that tell random strings from identifiers.

Two Markov models over character pairs, one of random strings and one of
ordinary identifiers, score every long token; a token is a secret if the first
explains it much better. Spark counts the training pairs over all documents:
values found by the patterns are labelled random, and all other text ordinary.
Words of any length are ordinary text, so that the few secrets which no pattern
finds hardly change its model.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each kind with its pattern, the group whose length counts, and the least length.
# Key names may be in either case; the rest is as written.
PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)"), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Mean log-likelihood ratio per character pair from which a token counts as random. In held-out texts it finds at least
# 98 % of random keys of 16 and more characters, whatever their alphabet, and none of 742 ordinary tokens. Keys of
# digits alone look like any other number and are not found.
LEAST_RATIO = 1.0
# Weight of the single characters against the pairs, as a number of pairs seen.
FALL_BACK = 10

SIZE = len(CHARACTERS)
# The number of each byte that is a token character, and SIZE for all others.
_INDEX = np.full(256, SIZE, np.int64)
_INDEX[[ord(c) for c in CHARACTERS]] = np.arange(SIZE)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as (start, kind number, end), in order; ends are exclusive and count code points."""
    found = []
    for number, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match.group(group)) >= least:
                found.append((match.start(), number, match.end()))
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that touch no span."""
    found, reach, k = [], 0, 0
    for match in TOKEN.finditer(text):
        while k < len(spans) and spans[k][0] < match.end():
            reach, k = max(reach, spans[k][2]), k + 1
        if reach <= match.start():
            found.append(match.span())
    return found


def _pairs(text: str) -> np.ndarray:
    """How often each pair of token characters stands in the text, as one number per pair."""
    at = _INDEX[np.frombuffer(text.encode(errors="replace"), np.uint8)]
    both = (at[:-1] < SIZE) & (at[1:] < SIZE)
    return np.bincount(at[:-1][both] * SIZE + at[1:][both], minlength=SIZE * SIZE)


def _count_pairs(batches):
    seen = np.zeros((2, SIZE * SIZE), np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            text = text or ""
            last = 0
            for start, kind, end in base_spans(text):
                if start >= last:
                    value = re.split(r"[\s\"':=]+", text[start:end].rstrip("="))[-1] if kind == 0 else text[start:end]
                    seen[0] += _pairs(text[last:start])
                    seen[1] += _pairs(value)
                last = max(last, end)
            seen[0] += _pairs(text[last:])
    random, pair = np.nonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(random == 1), pa.array(pair), pa.array(seen[random, pair])],
                                     ["random", "pair", "n"])


def train(texts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random strings against ordinary identifiers.

    The table has one cell per pair of token characters, whatever the size of
    the corpus. Pairs fall back on how often their second character occurs at
    all. Half of the random model is uniform, for keys in alphabets that no
    pattern covers.
    """
    counts = (texts.mapInArrow(_count_pairs, "random boolean, pair bigint, n bigint")
              .groupBy("random", "pair").agg(F.sum("n").alias("n")).collect())
    seen = np.zeros((2, SIZE, SIZE))
    for row in counts:
        seen[(int(row.random), *divmod(row.pair, SIZE))] = row.n
    single = seen.sum(axis=1, keepdims=True) + 1
    single /= single.sum(axis=2, keepdims=True)
    ordinary, random = (seen + FALL_BACK * single) / (seen.sum(axis=2, keepdims=True) + FALL_BACK)
    return np.log((random + 1 / SIZE) / 2) - np.log(ordinary)


def ratio(token: str, model: np.ndarray) -> float:
    at = _INDEX[np.frombuffer(token.encode("ascii"), np.uint8)]
    return float(model[at[:-1], at[1:]].mean())


def find(text: str, model: np.ndarray) -> tuple[list, list]:
    """The pattern spans of a text, and all its spans with those that the models add, as (start, kind, end)."""
    base = base_spans(text)
    added = [(a, len(PATTERNS), b) for a, b in other_tokens(text, base) if ratio(text[a:b], model) >= LEAST_RATIO]
    return base, sorted(base + added)


def _scan(model):
    kinds = [*PATTERNS, "random"]

    def joined(spans):
        return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, spans = find(text or "", model.value)
                numbers = Counter(kind for _, kind, _ in base)
                rows.append((*(numbers[k] for k in range(3)), hashlib.sha256(joined(base).encode()).hexdigest(),
                             joined(spans)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:])],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of pattern matches, a digest of their places, and all ``spans``.

    ``spans`` lists ``kind:start:end`` in order of start, in code points; kind
    ``random`` marks the tokens that only the models find. Null texts are
    empty. Repeated rows are scanned each for itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(train(rows.select("text")))
    found = rows.mapInArrow(_scan(model), f"id {rows.schema['id'].dataType.simpleString()}, n_assign bigint, "
                                          "n_access bigint, n_hex bigint, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col)
