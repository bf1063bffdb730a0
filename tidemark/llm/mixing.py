"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Token totals per combination of the three are raked: scaled to each target in
turn, over and over, until all fit. The final weight of a combination divided
by its tokens says how many copies of its documents the sample holds on average.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settle

MARGINS = ("source", "lang", "topic")
RESULTS = ("tokens", "probability", "sampled", "expected_copies", "copies")
# Part of all tokens that the sample holds.
SAMPLE_SHARE = 0.6
# Default targets are shares of tokens raised to this power, which lifts small sources against large ones.
FLATTEN = 0.7
# Sweeps end when all margins fit but for this part of the sample's tokens.
TOLERANCE = 1e-4
MOST_SWEEPS = 50
TOPICS = {"licence": r"(?i)licen[sc]e|all rights reserved", "contact": r"@[A-Za-z0-9-]+\.|\(\d{3}\)",
          "table": r" \| "}


def topic(text: Column) -> Column:
    """The first topic whose pattern occurs in the text, else ``prose``."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def _with_sums(cells: DataFrame, name: str) -> DataFrame:
    """The cells with ``_full``, the weight of all those that share their value of a margin, and ``_cells``, how many these are."""
    sums = cells.groupBy(F.col(name).alias("_value")).agg(F.sum("weight").alias("_full"), F.count("*").alias("_cells"))
    return cells.join(sums, F.col(name).eqNullSafe(F.col("_value")))


def rake(cells: DataFrame, margins: tuple[str, ...] = MARGINS, targets: dict[str, dict] | None = None,
         share: float = SAMPLE_SHARE) -> DataFrame:
    """Add to cells with ``tokens`` the ``weight`` in tokens that fits all margins.

    ``targets`` gives shares by value for some margins; values that it leaves
    out get none. Other margins take flattened shares of their own tokens. A
    weight above the tokens of its cell means that the cell is used more than once.
    Targets that no weights fit, as for a source without any text in a wanted
    language, give a warning; then the last margin fits best.
    """
    cells = settle(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    # The cells carry weights and targets, so one join fits a margin. The driver holds what each join sends to all tasks.
    for k, name in enumerate(margins):
        part = F.pow(F.col("_full") / F.lit(float(total or 1)), F.lit(FLATTEN))
        if targets and name in targets:
            given = F.create_map(*[F.lit(x) for pair in targets[name].items() for x in pair])
            part = F.when(F.col("_full") > 0, F.coalesce(F.try_element_at(given, F.col(name)), F.lit(0.0))).otherwise(0.0)
        part = part.cast("double")
        cells = settle(_with_sums(cells, name).select(*cells.columns, part.alias(f"_part{k}"), (part / F.col("_cells")).alias(f"_off{k}")), "targets")

    def summed_over_values() -> list[float]:
        """For each margin, the sum of what its cells share out among themselves."""
        return [x or 0.0 for x in cells.agg(*[F.sum(f"_off{k}") for k in range(len(margins))]).first()]

    scales = [total * share / (x or 1) for x in summed_over_values()]
    for _ in range(MOST_SWEEPS):
        for k, name in enumerate(margins):
            full, target = F.col("_full"), F.col(f"_part{k}") * scales[k]
            fitted = {"weight": F.when(full > 0, F.col("weight") * target / full).otherwise(0.0),
                      f"_off{k}": F.abs(full - target) / F.col("_cells")}
            cells = settle(_with_sums(cells, name).select(*[fitted.get(c, F.col(c)).alias(c) for c in cells.columns]), "weights")
        off = max(summed_over_values())
        if off <= TOLERANCE * total * share:
            break
    else:
        warnings.warn(f"the sample misses its targets by {off / (total * share):.2%} of its tokens")
    return cells.select(*margins, "tokens", "weight")


def mix(docs: DataFrame, margins: tuple[str, ...] = MARGINS, targets: dict[str, dict] | None = None,
        share: float = SAMPLE_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with ``tokens``, their sampling ``probability``, whether they are ``sampled``, and ``copies``.

    Tokens are words between white space. Where a target asks for more text
    than there is, documents are used more than once: ``expected_copies`` is
    then above 1, and ``copies`` is that number rounded up or down by the
    draw. A document's draw depends on its id alone, or on its text if it has
    none, so a rerun samples the same documents. A null source, language or topic is a value of its own.
    Documents without tokens have probability 0. The added columns replace those
    of the same names, so that a sample can be mixed again.
    """
    docs = docs.drop(*RESULTS)
    tokens = F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")
    cells = docs.select(*margins, tokens.alias("tokens")).groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
    weights = rake(cells, margins, targets, share).select(
        *[F.col(m).alias(f"_{m}") for m in margins],
        F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("expected_copies"))
    same = [docs[m].eqNullSafe(weights[f"_{m}"]) for m in margins]
    key = F.when(docs[id_col].isNull(), F.xxhash64(docs[text_col])).otherwise(F.xxhash64(docs[id_col]))
    draw = F.pmod(key, F.lit(1 << 52)) / float(1 << 52)
    expected = weights["expected_copies"]
    copies = F.floor(expected) + (draw < expected - F.floor(expected)).cast("long")
    return docs.join(weights, same).select(*[docs[c] for c in docs.columns], tokens.alias("tokens"),
                                           F.least(expected, F.lit(1.0)).alias("probability"),
                                           (copies > 0).alias("sampled"), expected, copies.alias("copies"))
