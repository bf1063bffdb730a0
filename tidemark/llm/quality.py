"""Rejecting low-quality documents: plain text rules, then perplexity bands of an n-gram model per language.

The model is a modified Kneser-Ney model over the bytes of the texts. It is fitted
on all documents and grows with them: n-grams, their contexts and their shorter
forms are counted, weighted and joined as tables. Documents are dealt into two
halves by their text, and each half is scored by the model of the other, so that
no text is expected only because it was learned. Texts full of symbols are scored
but not learned, as they would make their like look usual.

Most n-grams of a text are frequent ones. A table of bounded size with their costs
is sent to all tasks; all other n-grams are joined to the model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import settle
from tidemark.llm.words import EXACT, ODD, SPACES, Words, blocks, mix

ORDER = 5
# An n-gram is one number: its bytes, the last one lowest, below the 15 bits of the language.
LANG_BITS = 8 * ORDER
HALVES = ("n0", "n1")
# Costs are negative log probabilities in whole parts of a unit, so that their sums do not depend on the order.
UNIT = 1 << 16
# A text with more symbols than this for each hundred words is not learned.
MAX_SYMBOL_PERCENT = 10
# So many frequent n-grams at most are sent to all tasks, one for each remainder.
SLOTS = 2_097_143
# So many different n-grams are counted in a task before their counts are handed on.
HELD = 1 << 19
# Each byte of a block takes over a hundred bytes of memory while its n-grams are looked up.
BLOCK_BYTES = 1 << 19
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINES = np.where(np.arange(256) == 10, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * ODD) | np.uint64(1))

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# At each end, a language's perplexity band leaves out this part of the documents labelled good. At 0.0025, it
# rejects over half of those labelled low that the plain rules pass. The band of all languages counts as much as
# PRIOR_LABELS good documents of the language; that of BAND robust standard deviations counts as much in turn
# against the labels of all languages. So a band moves gradually as labels are added.
GOOD_OUTSIDE = 0.0025
PRIOR_LABELS = 50
BAND = 4.0
# Texts of few words vary more, so their band is wider: twice as wide at a third of SHORT_WORDS.
SHORT_WORDS = 100


def grams(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, as one number; zeros stand before the start of a text."""
    keys = data.astype(np.int64)
    for back in range(1, ORDER):
        before = np.zeros_like(data)
        before[back:] = data[:-back]
        for k in range(back):
            early = offsets[:-1] + k
            before[early[early < offsets[1:]]] = 0
        keys |= before.astype(np.int64) << (8 * back)
    return keys


def _blocks(batch: pa.RecordBatch):
    """Blocks of texts as (first row, offsets, bytes, n-grams with their language, half of each byte's text)."""
    codes, halves = batch.column("code").to_numpy(), batch.column("half").to_numpy()
    for first, offsets, data in blocks(batch.column("text"), BLOCK_BYTES):
        rows, sizes = slice(first, first + len(offsets) - 1), np.diff(offsets)
        yield first, offsets, data, grams(offsets, data) | np.repeat(codes[rows] << LANG_BITS, sizes), np.repeat(halves[rows], sizes)


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of the flags between each two of the places ``at`` are set."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])


def _learned(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which texts of a block have few enough symbols to be learned."""
    begins = ~SPACES[data]
    begins[1:] &= SPACES[data[:-1]]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[starts] = ~SPACES[data[starts]]
    return 100 * _per_text(SYMBOLS[data], offsets) <= MAX_SYMBOL_PERCENT * _per_text(begins, offsets)


def _count_grams(batches):
    """Counts of n-grams in each half, some of them in several rows; those of texts that are not learned count 0."""
    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["gram", *HALVES])

    def total(parts):
        keys, n = np.concatenate([p[0] for p in parts]), [np.concatenate([p[k] for p in parts]) for k in (1, 2)]
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.diff(keys, prepend=-1))
        return [keys[begin], *(np.add.reduceat(x[order], begin) for x in n)]

    parts, held = [], 0
    for batch in batches:
        for _, offsets, data, keys, halves in _blocks(batch):
            learned = np.repeat(_learned(offsets, data), np.diff(offsets))
            for chosen, *weights in ((learned & (halves == 0), 1, 0), (learned & (halves == 1), 0, 1), (~learned, 0, 0)):
                found, n = np.unique(keys[chosen], return_counts=True)
                parts.append([found, *(n * w for w in weights)])
                held += len(found)
            if held > 2 * HELD:
                parts = [total(parts)]
                held = len(parts[0][0])
                if held > HELD:
                    yield rows(parts[0])
                    parts, held = [], 0
    if held:
        yield rows(total(parts))


def _shorter(size: int) -> Column:
    """The last ``size`` bytes of ``gram``, with its language."""
    return F.col("gram").bitwiseAND(F.lit((0x7FFF << LANG_BITS) | ((1 << 8 * size) - 1)))


def _discounts(counts: DataFrame) -> DataFrame:
    """Per language and half, what is taken off counts of one, two and more; it follows from the counts of counts."""
    def steps(half: str) -> Column:
        n = [F.greatest(F.count_if(F.col(half) == k), F.lit(1)) for k in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1])
        return F.array(*[F.least(F.lit(float(k)), F.greatest(F.lit(0.1), k - (k + 1) * share * n[k] / n[k - 1])) for k in (1, 2, 3)])

    return counts.groupBy(F.shiftright("gram", LANG_BITS).alias("code")).agg(*[steps(h).alias(f"off_{h}") for h in HALVES])


def fit(counts: DataFrame) -> DataFrame:
    """The probability of each n-gram's last byte given those before it, by the counts of each half.

    Shorter n-grams count the distinct bytes seen before them. Where a half
    has not seen the bytes before, the shorter n-gram's probability holds.
    """
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        seen = levels[0].groupBy(_shorter(size).alias("gram")).agg(*[F.count_if(F.col(h) > 0).alias(h) for h in HALVES])
        levels.insert(0, settle(seen, "grams"))
    start = F.shiftright("gram", 8)
    context = Window.partitionBy(start)
    lower = None
    for size, level in enumerate(levels, 1):
        # Dealt by context before the wider columns are added.
        rows = level.repartition(start).withColumn("code", F.shiftright("gram", LANG_BITS)).join(F.broadcast(_discounts(level)), "code")
        shares = []
        for k, h in enumerate(HALVES):
            n = F.col(h)
            off = F.when(n > 0, F.get(f"off_{h}", F.least(n, F.lit(3)).cast("int") - 1)).otherwise(0.0)
            total = F.nullif(F.sum(n).over(context), F.lit(0))
            shares += [F.coalesce((n - off) / total, F.lit(0.0)).cast("float").alias(f"own{k}"),
                       F.coalesce(F.sum(off).over(context) / total, F.lit(1.0)).cast("float").alias(f"rest{k}")]
        rows = rows.select("gram", (F.col("n0") + F.col("n1")).alias("n"), *shares)
        if lower is None:
            rows = rows.select("*", F.lit(1 / 256).alias("lower0"), F.lit(1 / 256).alias("lower1"))
        else:
            rows = rows.withColumn("shorter", _shorter(size - 1)).join(lower, "shorter")
        rows = rows.select("gram", "n", *[F.expr(f"own{k} + rest{k} * lower{k}").alias(f"p{k}") for k in (0, 1)])
        lower = rows.select(F.col("gram").alias("shorter"), F.col("p0").alias("lower0"), F.col("p1").alias("lower1"))
    return rows


def train(docs: DataFrame) -> DataFrame:
    """What each n-gram of ``(code, half, text)`` costs a text of either half, by the model of the other one."""
    counts = docs.mapInArrow(_count_grams, "gram bigint, n0 bigint, n1 bigint").groupBy("gram").agg(*[F.sum(h).alias(h) for h in HALVES])
    costs = [F.round(-F.log(p) * UNIT).cast("int").alias(name) for p, name in (("p1", "cost0"), ("p0", "cost1"))]
    return settle(fit(settle(counts, "grams")).select("gram", "n", *costs), "model")


def frequent(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder by ``SLOTS``, the most frequent n-gram and its two costs."""
    best = model.groupBy((F.col("gram") % SLOTS).alias("slot")).agg(F.max(F.struct("n", "gram", "cost0", "cost1")).alias("m"))
    table = best.select("slot", "m.gram", "m.cost0", "m.cost1").toArrow()
    slots = table["slot"].to_numpy()
    keys, costs = np.full(SLOTS, -1, np.int64), np.zeros((SLOTS, 2), np.int32)
    keys[slots] = table["gram"].to_numpy()
    costs[slots, 0], costs[slots, 1] = table["cost0"].to_numpy(), table["cost1"].to_numpy()
    return keys, costs.ravel()


def measure(offsets: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text of a block."""
    words, lines = Words(offsets, data, EXACT), Words(offsets, data, LINES)
    chars = _per_text(~SPACES[data] & ((data & 0xC0) != 0x80), offsets)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(lines.first))
    again = np.ones(len(text), bool)
    again[np.unique(mix(lines.hashes + text * ODD), return_index=True)[1]] = False
    found, at = words.windows(5, short=False)
    found = mix(found + (np.searchsorted(words.first, at, "right").astype(np.uint64)) * ODD)
    ordered = np.sort(found)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    if len(twice):
        hits = at[np.isin(found, twice)]
        np.add.at(cover, hits, 1)
        np.add.at(cover, hits + 5, -1)
    repeated = np.cumsum(cover)[:-1] > 0
    return [np.diff(words.first), chars, _per_text(SYMBOLS[data], offsets), _per_text(again & filled, lines.first),
            _per_text(repeated, words.first)]


def _score(table):
    def run(batches):
        known_keys, costs = table.value
        for batch in batches:
            rows, others = [], []
            for _, offsets, data, keys, halves in _blocks(batch):
                slots = keys % SLOTS
                known = known_keys[slots] == keys
                cost = np.concatenate([[0], np.cumsum(np.where(known, costs[2 * slots + halves], 0), dtype=np.int64)])
                other = np.concatenate([[0], np.cumsum(~known)])[offsets]
                rows.append([*measure(offsets, data), np.diff(offsets), np.diff(cost[offsets])])
                others.append(pa.ListArray.from_arrays(pa.array(other, pa.int32()), pa.array(keys[~known])))
            if rows:
                columns = [*(pa.array(np.concatenate(x)) for x in zip(*rows)), pa.concat_arrays(others)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "lang", "half")), *columns],
                                                 ["id", "lang", "half", *MEASURES, "size", "cost", "others"])
    return run


def with_loss(docs: DataFrame) -> DataFrame:
    """Measures and ``loss``, the mean cost of a byte, of each row of ``(id, lang, text)``."""
    letters = [f"shiftleft(ascii(substr(lang, {k + 1}, 1)) & 31, {10 - 5 * k})" for k in range(3)]
    rows = docs.select("id", "lang", F.expr(" | ".join(letters)).cast("bigint").alias("code"),
                       F.xxhash64("text").bitwiseAND(F.lit(1)).alias("half"), "text")
    model = train(rows.select("code", "half", "text"))
    table = docs.sparkSession.sparkContext.broadcast(frequent(model))
    kinds = ", ".join(f"{name} bigint" for name in [*MEASURES, "size", "cost"])
    scored = rows.mapInArrow(_score(table), f"id {rows.schema['id'].dataType.simpleString()}, lang string, half bigint, {kinds}, "
                                            "others array<bigint>")
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (scored.select("row", "half", F.explode("others").alias("gram")).join(model, "gram")
              .groupBy("row").agg(F.sum(F.when(F.col("half") == 0, F.col("cost0")).otherwise(F.col("cost1"))).alias("more")))
    loss = F.expr(f"coalesce((cost + coalesce(more, 0)) / nullif(size, 0) / {UNIT}, 0)")
    return scored.drop("others").join(others, "row", "left").select("id", "lang", *MEASURES, loss.alias("loss"))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          labels: DataFrame | None = None) -> DataFrame:
    """One row per document with its measures, ``base_failed``, ``perplexity`` per character and ``kept``.

    A document is kept if it passes the plain rules and its log perplexity
    lies in its language's band, which is wider for short texts. ``labels``
    names documents by ``id_col`` and tells whether each is ``good``; the bands
    are set so that nearly all good ones lie inside. Languages
    other than two- or three-letter codes, null among them, form one group.
    Null texts are empty and fail the plain rules. Repeated rows are judged
    each for itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.withColumn("lang", F.coalesce(F.lower(F.regexp_extract("lang", r"^[A-Za-z]{2,3}\z", 0)), F.lit("")))
    scored = settle(with_loss(rows).withColumn("base_failed", base_failed()), "quality")
    passed = scored.filter("not base_failed")
    middle = passed.groupBy("lang").agg(F.percentile_approx("loss", [0.25, 0.5, 0.75], 10000).alias("q"))
    bands = middle.selectExpr("lang", "q[1] as mid", "(q[2] - q[0]) / 1.349 as deviation")
    off = F.expr("coalesce((loss - mid) / nullif(deviation, 0), if(loss = mid, 0, sign(loss - mid) * double('inf')))"
                 f" / sqrt(1 + {SHORT_WORDS} / nullif(n_words, 0))")
    edges = F.array(F.lit(-BAND), F.lit(BAND))
    if labels is not None:
        good = labels.filter("good").select(F.col(id_col).alias("id")).distinct()
        good = settle(passed.join(good, "id").join(F.broadcast(bands), "lang").select("lang", off.alias("off")), "good")
        ends = [F.count("*").alias("n"), F.percentile_approx("off", [GOOD_OUTSIDE, 1 - GOOD_OUTSIDE], 10000).alias("ends")]

        def moved(edges: Column, seen: Column) -> Column:
            """``edges`` drawn towards those of the labelled documents, the more of them the further."""
            mean = F.zip_with(edges, seen["ends"], lambda a, b: (PRIOR_LABELS * a + seen["n"] * b) / (PRIOR_LABELS + seen["n"]))
            return F.coalesce(mean, edges)

        every = good.agg(*ends).first()
        edges = moved(edges, F.struct(F.lit(every.n).alias("n"), F.lit(every.ends).cast("array<double>").alias("ends")))
        own = good.groupBy("lang").agg(*ends).select("lang", F.struct("n", "ends").alias("own"))
        bands, edges = bands.join(own, "lang", "left"), moved(edges, F.col("own"))
    # One small row for each code of at most three letters: few enough to send to all tasks, however many documents.
    bands = F.broadcast(bands.withColumn("edges", edges))
    return (scored.join(bands, "lang", "left")
            .select(F.col("id").alias(id_col), *MEASURES, "base_failed",
                    (~F.col("base_failed") & off.between(F.col("edges")[0], F.col("edges")[1])).alias("kept"),
                    F.exp("loss").alias("perplexity")))
