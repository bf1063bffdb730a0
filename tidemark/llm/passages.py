"""Removing passages that an earlier document, or an earlier part of the same one, already holds.

A passage may start and end anywhere, also in the middle of a sentence, so it is
made of words and not of lines. Copies are found by winnowing: of each stretch
of words the one with the smallest hash is marked, together with the words after
it. Any two copies of a passage share a mark, and their marks follow each other
without a gap. The marks that occur earlier are joined to their first place, and
those that run in parallel to it form a match. A match is then extended both ways,
word by word, as far as the two texts agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import flag_listed, settle

MIN_WORDS = 25
WHITE_SPACE = " \t\n\x0b\f\r"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as the element of an array, the value is made once and not for each use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0))


def smallest_of_stretches(keys: Column, width: int) -> Column:
    """The smallest key of each ``width`` consecutive ones; the last ``width - 1`` results cover less.

    Minima of two, four, eight... keys are put together from those before.
    """
    def widen(minima: Column, reached: int) -> Column:
        step = min(reached, width - reached)
        if not step:
            return minima
        return _once(F.zip_with(minima, F.slice(minima, step + 1, F.size(minima)), lambda a, b: F.least(a, b)),
                     lambda wider: widen(wider, reached + step))

    return _once(keys, lambda minima: widen(minima, 1))


def marks(text: Column, min_words: int, length: int) -> Column:
    """Marks of ``length`` words as (position, hash), at least one of them in each run of ``min_words`` words."""
    def of_words(words: Column) -> Column:
        # The upper half of a key is the word's hash, the lower half its position.
        keys = F.transform(F.slice(words, 1, F.size(words) - length + 1), lambda word, i: F.shiftleft(word, 32) + i)
        lowest = F.slice(smallest_of_stretches(keys, min_words - length + 1), 1, F.size(words) - min_words + 1)

        def mark(key: Column) -> Column:
            at = key.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
            return F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, length)).alias("hash"))
        return F.transform(F.array_distinct(lowest), mark)

    # Marks overlap, so each word is hashed once and not for each mark that it is in.
    return _once(F.transform(words_of(text), lambda word: F.xxhash64(word)),
                 lambda words: F.when(F.size(words) >= min_words, of_words(words)))


def matches(found: DataFrame, min_words: int, length: int) -> DataFrame:
    """The ``starts`` of word ranges that equal an earlier one, which lies from ``first_start`` to ``first_stop``.

    A text that says the same over and over has many ranges like one first
    copy; they share a row.
    """
    found = found.repartition("hash")
    place = F.struct("id", "copy", "at")
    # The rows of a hash lie together, so they are read and sorted once to find the first of them.
    placed = found.withColumn("first", F.min(place).over(Window.partitionBy("hash")))
    # Words that overlap their own first copy, as in a text that says one word over and over, are no second copy.
    later = (placed.filter(f"id != first.id or copy != first.copy or at >= first.at + {min_words}")
             .select("id", "copy", F.struct("first.id", "first.copy", (F.col("at") - F.col("first.at")).alias("shift"), "at").alias("m")))
    rows = later.groupBy("id", "copy").agg(F.sort_array(F.collect_list("m")).alias("m"))

    def follows(a: Column, b: Column) -> Column:
        return F.coalesce((a["id"] == b["id"]) & (a["copy"] == b["copy"]) & (a["shift"] == b["shift"])
                          & (b["at"] - a["at"] <= length), F.lit(False))

    starts = F.filter("m", lambda m, i: ~follows(F.get("m", i - 1), m))
    stops = F.filter("m", lambda m, i: ~follows(m, F.get("m", i + 1)))
    ranges = F.explode(F.arrays_zip(starts.alias("a"), stops.alias("b"))).alias("r")
    found = rows.select("id", "copy", ranges).select(
        "id", "copy", F.col("r.a.at").alias("start"), F.col("r.a.id").alias("first_id"), F.col("r.a.copy").alias("first_copy"),
        (F.col("r.a.at") - F.col("r.a.shift")).alias("first_start"), (F.col("r.b.at") + length - F.col("r.a.shift")).alias("first_stop"))
    return found.groupBy("id", "copy", "first_id", "first_copy", "first_start", "first_stop").agg(
        F.collect_list("start").alias("starts"))


def _agreeing(pairs: Column) -> Column:
    """How many of the comparisons hold before the first one that does not."""
    return _once(pairs, lambda p: F.coalesce(F.nullif(F.array_position(p, False), F.lit(0)) - 1, F.size(p)).cast("int"))


def repeated_ranges(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document of ``(id, copy, text)`` with repeated passages: its matches, with hashes of the words beside the first copies."""
    length = min_words // 2 + 1
    found = docs.select("id", "copy", F.explode(marks(F.col("text"), min_words, length)).alias("m")).select("id", "copy", "m.*")
    ranges = settle(matches(found, min_words, length), "matches")
    first = ["first_id", "first_copy"]
    asked = ranges.groupBy(*first).agg(F.array_distinct(F.flatten(F.collect_set(F.array("first_start", "first_stop")))).alias("at"))
    edge = min_words - length

    def hashes(words: Column) -> Column:
        return F.transform(words, lambda word: F.hash(word))

    def beside(words: Column) -> Column:
        return F.transform("at", lambda at: F.struct(
            at.alias("at"), hashes(F.slice(words, F.greatest(at - edge, F.lit(0)) + 1, F.least(at, F.lit(edge)))).alias("before"),
            hashes(F.slice(words, at + 1, edge)).alias("after")))

    asked = settle(asked, "asked")
    texts = flag_listed(docs, F.col("id"), asked.select("first_id"), "is_first").filter("is_first")
    sides = settle(texts.withColumnsRenamed({"id": "first_id", "copy": "first_copy"}).join(asked, first).select(*first, F.explode(_once(words_of(F.col("text")), beside)).alias("s"))
                   .select(*first, "s.*"), "sides")
    before = sides.select(*first, F.col("at").alias("first_start"), "before")
    after = sides.select(*first, F.col("at").alias("first_stop"), "after")
    return (ranges.join(before, [*first, "first_start"]).join(after, [*first, "first_stop"])
            .groupBy("id", "copy").agg(F.collect_list(F.struct(
                "starts", (F.col("first_stop") - F.col("first_start")).alias("length"), "before", "after")).alias("ranges")))


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of ``text_col``, and ``words_removed`` added.

    A passage is a run of at least ``min_words`` words that occurs earlier, in
    a document with a smaller id or further up in the same one; the earliest
    copy stays. Words are what stands between white space, and go together
    with the white space after them. Null texts stay null. A document without
    an id stays as it is. Equal rows count as one document; rows that repeat an
    id with another text are documents of their own. Other columns pass through.
    """
    # The columns go by number in between, so that none can clash with those of the matches.
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns)}
    numbered = docs.toDF(*names.values())
    row_id, text = F.col(names[id_col]), F.col(names[text_col])
    rows = numbered.select(row_id.alias("id"), F.hash(text).alias("copy"), text.alias("text")).filter("id is not null")
    found = settle(repeated_ranges(rows, min_words), "repeats")

    def covered(words: Column) -> Column:
        """Positions of all words in passages, each match having been extended by the words that agree."""
        def agrees(at: Column, expected: Column) -> Column:
            return F.coalesce(F.hash(F.rtrim(F.get(words, at), F.lit(WHITE_SPACE))) == expected, F.lit(False))

        def extended(r: Column, start: Column) -> Column:
            stop = start + r["length"]
            left = F.transform(F.reverse(r["before"]), lambda word, k: agrees(start - k - 1, word))
            right = F.transform(r["after"], lambda word, k: agrees(stop + k, word))
            return F.struct((start - _agreeing(left)).alias("start"), (stop + _agreeing(right)).alias("stop"))

        found = F.flatten(F.transform("ranges", lambda r: F.transform(r["starts"], lambda start: extended(r, start))))
        whole = F.filter(found, lambda r: r["stop"] - r["start"] >= min_words)
        return F.array_distinct(F.flatten(F.transform(whole, lambda r: F.sequence(r["start"], r["stop"] - 1))))

    def rest(words: Column) -> Column:
        """The text without its passages, and how many words they had."""
        def without(gone: Column) -> Column:
            stays = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), gone)
            kept = F.array_join(F.transform(stays, lambda i: F.get(words, i)), "")
            return F.struct(F.concat(F.regexp_extract(text, r"^\s*", 0), kept).alias("text"), F.size(gone).cast("long").alias("n"))
        return _once(covered(words), without)

    cut = F.when(F.col("ranges").isNotNull(), _once(F.regexp_extract_all(text, F.lit(r"\S+\s*"), F.lit(0)), rest))
    flagged = flag_listed(numbered, row_id, found.select("id"), "may_repeat")
    joined = flagged.filter("may_repeat").join(
        found.hint("shuffle_hash"), (row_id == F.col("id")) & (F.hash(text) == F.col("copy")), "left")
    # The cut text is made once, in a column of its own, and not for each of its uses.
    made = joined.select(*names.values(), F.explode(F.array(cut)).alias("cut"))
    removed = F.coalesce("cut.n", F.lit(0)).cast("long")
    changed = made.select(*[(F.when(removed > 0, F.col("cut.text")).otherwise(text) if c == text_col else F.col(n)).alias(c)
                            for c, n in names.items()], removed.alias("words_removed"))
    # Most documents have nothing to cut and are not moved.
    whole = flagged.filter("not may_repeat").select(*[F.col(n).alias(c) for c, n in names.items()],
                                                    F.lit(0).cast("long").alias("words_removed"))
    return changed.unionAll(whole)
