"""Corpus operators against brute force, round trips and odd rows; all texts and credentials are made up for the tests."""

import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (archives, benchmarks, chat, mixing, near_copies, passages, pseudonyms, quality, secrets, urls)
from tidemark.llm.tables import flag_listed

DOCS = "doc_id long, text string, lang string, source string, id string, n long"
ODD_TEXTS = [None, "", " \n\t", "one", "same words here again and again", "same words here again and again", "ä" * 50_000]
VOWELS = ["an", "er", "tho", "wist", "mel", "dora", "quen", "li"]


def prose(rng, words):
    return " ".join("".join(rng.choices(VOWELS, k=3)) for _ in range(words))


def docs_of(spark, texts, lang="en"):
    """Rows with extra columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(i, t, lang, None if i % 3 else "s", "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rows = docs_of(spark, ODD_TEXTS)
    return rows.union(rows.filter("doc_id = 4")).union(rows.filter("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))


OPERATORS = {
    "near_copies": near_copies.near_copies,
    "passages": passages.drop_repeats,
    "mixing": lambda d: mixing.mix(d, ("source", "lang")),
    "quality": quality.judge,
    "secrets": secrets.scan_secrets,
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, b"key"),
    "benchmarks": lambda d: benchmarks.report(d, d.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_near_copies_find_every_link_by_brute_force(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40) for _ in range(20)]
    for base in range(6):  # chains of edits, whose ends are linked only through the middle
        words = prose(rng, 120).split()
        for _ in range(12):
            words[rng.randrange(120)] = "edit%d" % rng.randrange(10**6)
            texts.append(" ".join(words))
    texts += [texts[3], texts[30].upper(), "two words", "Two words", None]
    got = {r.doc_id: r for r in near_copies.near_copies(docs_of(spark, texts), 3, 85).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    assert {i: got[i].component_id for i in got} == dict(enumerate(parent))
    assert all(got[i].n_shingles == len(sets[i]) and got[i].kept == (parent[i] == i) for i in got)


def test_passages_keep_the_first_copy_and_rebuild_the_rest(spark):
    rng = random.Random(5)
    shared = ". ".join(prose(rng, 12) for _ in range(5)) + "."
    own = [". ".join(prose(rng, 9) for _ in range(4)) + ".\n" for _ in range(4)]
    texts = [own[0] + shared, own[1] + shared + " " + own[2], own[3], shared]
    got = {r.doc_id: r.text for r in passages.drop_repeats(docs_of(spark, texts)).collect()}
    assert got[0] == texts[0] and got[2] == texts[2] and got[3] == ""
    assert got[1].replace(" ", "") == (own[1] + own[2]).replace(" ", "")


def test_passages_are_found_anywhere_in_a_sentence_by_brute_force(spark):
    rng = random.Random(9)
    planted, asked = prose(rng, 60), "? ".join(prose(rng, 5) for _ in range(6)) + "?"
    texts = [f"{prose(rng, 30)} {part} {prose(rng, 30)}" for part in (planted, asked) for _ in range(3)]
    texts += [" ".join(planted.split()[k:k + 24 + k]) for k in range(3)] + ["\n again" * 90, f" {planted}\n{planted} "]
    seen, want = {}, []
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for at in range(len(words) - 24):
            doc, first = seen.setdefault(tuple(words[at:at + 25]), (i, at))
            if doc != i or at >= first + 25:
                gone |= set(range(at, at + 25))
        want.append([word for at, word in enumerate(words) if at not in gone])
    got = {r.doc_id: r for r in passages.drop_repeats(docs_of(spark, texts)).collect()}
    assert [got[i].text.split() for i in range(len(texts))] == want
    assert [got[i].words_removed for i in range(len(texts))] == [len(t.split()) - len(w) for t, w in zip(texts, want)]
    assert got[1].words_removed >= 60 and got[4].words_removed >= 30


def test_passages_of_repeated_ids(spark):
    rng = random.Random(6)
    a, b = prose(rng, 60), prose(rng, 60)
    rows = docs_of(spark, [a, b, a + " " + b]).withColumn("doc_id", F.expr("least(doc_id, 1)")).withColumn("_repeat_id", F.lit(1))
    got = sorted(r.text for r in passages.drop_repeats(rows).collect())
    assert got == sorted([a, b, ""]), "texts under one id are told apart"
    again = passages.drop_repeats(passages.drop_repeats(rows).drop("words_removed"))
    assert again.agg(F.sum("words_removed")).first()[0] == 0


def test_texts_without_repeats_are_not_moved(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(300)]
    texts.append("a b c " + texts[7])
    docs = docs_of(spark, texts)
    flags = {r.doc_id: r.listed for r in
             flag_listed(docs, F.col("doc_id"), docs.select("doc_id").limit(5), "listed").select("doc_id", "listed").collect()}
    assert len(flags) == 301 and 5 <= sum(flags.values()) < 10
    out = passages.drop_repeats(docs)
    assert {r.words_removed: r["count"] for r in out.groupBy("words_removed").count().collect()} == {0: 300, 40: 1}
    plan = out._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    whole = plan.children().apply(1).toString()
    assert whole.count("Join ") == whole.count("strategy=broadcast") == 1


def test_first_copies_are_found_in_one_pass(spark):
    marks = spark.createDataFrame([(1, 0, 3, 7), (1, 0, 9, 7), (1, 0, 40, 7), (2, 0, 5, 7), (2, 0, 6, 8)], "id long, copy int, at int, hash long")
    found = passages.matches(marks, 25, 13)
    assert sorted((r.id, r.first_id, r.first_start, r.starts) for r in found.collect()) == [(1, 1, 3, [40]), (2, 1, 3, [5])]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "w " * 10, ["en", "de"][i % 4 == 0], ["a", "b"][i % 3 == 0], "x", 1) for i in range(6000)]
    want = {"lang": {"en": 0.5, "de": 0.5}, "source": {"a": 0.6, "b": 0.4}}
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), ("source", "lang"), want, share=0.3).cache()
    total = 0.3 * 60_000
    for margin, shares in want.items():
        weights = {r[0]: r.w for r in mixed.groupBy(margin).agg(F.sum(F.col("probability") * F.col("tokens")).alias("w")).collect()}
        assert all(abs(weights[k] - share * total) < 0.01 * total for k, share in shares.items())
    assert abs(mixed.filter("sampled").count() - 1800) < 150


def test_mixture_reaches_targets_of_scarce_values(spark):
    rows = [(i, "w " * 10, "de" if i % 50 == 0 else "en", "a" if i % 3 else "b", "x", 1) for i in range(6000)]
    want = {"lang": {"en": 0.9, "de": 0.1}, "source": {"a": 0.5, "b": 0.5}}
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), ("source", "lang"), want, share=0.6).cache()
    for margin, shares in want.items():
        sums = {r[0]: r for r in mixed.groupBy(margin).agg(F.sum(F.col("expected_copies") * F.col("tokens")).alias("w"),
                                                           F.sum(F.col("copies") * F.col("tokens")).alias("drawn")).collect()}
        assert all(abs(sums[k].w - share * 36_000) < 40 for k, share in shares.items())
        assert all(abs(sums[k].drawn - share * 36_000) < 1500 for k, share in shares.items())


def test_a_mixture_can_be_mixed_again(spark):
    rows = docs_of(spark, ["one two", "three"]).withColumn("_source", F.lit(1))
    once = mixing.mix(rows, ("source", "lang"))
    twice = mixing.mix(once, ("source", "lang"))
    assert twice.columns == once.columns and sorted(twice.collect()) == sorted(once.collect())


def test_margins_are_not_summed_in_one_task(spark, monkeypatch):
    plans, settle = [], mixing.settle
    monkeypatch.setattr(mixing, "settle", lambda df, purpose: plans.append(df._jdf.queryExecution().toString()) or settle(df, purpose))
    mixing.mix(docs_of(spark, ["one two", "three"]), ("source", "lang")).collect()
    assert plans and not any("Window" in plan for plan in plans)


def test_a_margin_is_fitted_by_one_join(spark, monkeypatch):
    joins, settle = [], mixing.settle
    monkeypatch.setattr(mixing, "settle", lambda df, purpose: joins.append(
        df._jdf.queryExecution().optimizedPlan().toString().count("Join ")) or settle(df, purpose))
    mixing.mix(docs_of(spark, ["one two", "three"]), ("source", "lang")).collect()
    assert max(joins) == 1


def test_benchmark_hits_by_brute_force(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (30, 13, 5, 1)] + ["", None]
    texts = [f"x {items[0]} y", items[1].upper() + "!", f"{prose(rng, 200)}, {items[2]}", prose(rng, 50), " ".join(items[0].split()[:12])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in benchmarks.report(docs_of(spark, texts), bench).collect()}
    assert [(got[i].n_hit, got[i].n_items, got[i].contaminated) for i in range(5)] == [
        (30, 1, True), (13, 1, True), (5, 1, False), (0, 0, False), (0, 0, False)]
    assert got[0].items_sha256 == hashlib.sha256(b"0").hexdigest()


def test_benchmark_report_against_all_windows(spark):
    rng = random.Random(12)
    vocabulary = [*VOWELS, "É", "x1"]
    items = [(i if i % 5 else None, "-".join(rng.choices(vocabulary, k=rng.choice([1, 4, 13, 15, 40])))) for i in range(1, 30)]
    texts = [None, "", "?!"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 80))) for _ in range(30)]
    texts += [f"{texts[k + 5]}. {items[k][1].upper()} {texts[k + 9]}" for k in range(20)]

    def words(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            "[A-Z]", lambda m: m.group().lower(), text or ""))]
    want = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            parts = words(item_text)
            size = min(13, len(parts))
            windows = {tuple(parts[k:k + size]) for k in range(len(parts) - size + 1)}
            at = [k for k in range(len(own) - size + 1) if tuple(own[k:k + size]) in windows]
            hit |= {k + j for k in at for j in range(size)}
            found |= {str(item)} if at and item else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((len(own), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(own)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in benchmarks.report(docs_of(spark, texts), bench).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_benchmark_size_does_not_change_the_rows(odd, monkeypatch):
    bench = odd.select(F.col("doc_id").alias("item_id"), "text").filter("length(text) < 100")
    once = sorted(map(tuple, benchmarks.report(odd, bench).collect()), key=str)
    monkeypatch.setattr(benchmarks, "PASS_BYTES", 30)
    assert sorted(map(tuple, benchmarks.report(odd, bench).collect()), key=str) == once


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices(VOWELS, k=7)) for _ in range(1500)]
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(600)]
    train = [f"call {name}" for name in names[:1000]] + [f"token={key}" for key in keys[:400]]
    model = secrets.train(docs_of(spark, train).select("text"))
    found = [secrets.ratio(x, model) >= secrets.LEAST_RATIO for x in keys[400:] + names[1000:]]
    assert sum(found[:200]) >= 195 and sum(found[200:]) <= 5
    text = 'é PASSWORD = "abcdefgh", AKIA' + "A" * 12 + " " + "0a" * 16
    assert secrets.base_spans(text) == [(2, 0, 22), (25, 1, 41), (42, 2, 74)]


def test_keys_without_a_known_form_are_found_in_held_out_texts(spark, data_dir):
    """Keys made up for the test, in five alphabets and lengths, are planted in half of the texts; the models see only the others."""
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").filter("text is not null").select("doc_id", "text")
    model = secrets.train(docs.filter("doc_id % 2 = 0").select("text"))
    rng = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = [letters + letters.lower() + "0123456789+/", letters + letters.lower() + "0123456789", letters + "234567",
                 letters.lower() + "0123456789", "0123456789ABCDEF"]
    found = planted = wrong = ordinary = 0
    for i, (_, text) in enumerate(sorted(docs.filter("doc_id % 2 = 1").collect())):
        key = "".join(rng.choices(alphabets[i % 5], k=rng.choice([16, 20, 24, 32, 64])))
        start = len(text) + 1
        base, spans = secrets.find(f"{text} {key} end", model)
        added = {(a, b) for a, kind, b in spans if kind == len(secrets.PATTERNS)}
        assert set(base) <= set(spans)
        planted, found = planted + 1, found + ((start, start + len(key)) in added)
        ordinary += len(secrets.other_tokens(text, secrets.base_spans(text)))
        wrong += len({(a, b) for a, b in added if b < start})
    assert planted > 400 and found >= 0.97 * planted
    assert ordinary > 50 and wrong <= 0.01 * ordinary


def test_secret_spans_by_brute_force(spark):
    rng = random.Random(13)
    parts = ["token", "API_key", "passwd", ": ", "=", " = \"", "'", "AKIA", "ABCD1234EFGH", "0a1b2c3d" * 4, "deadbeef", " ", "é", "\n", "ſecret"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=12)) for _ in range(300)]
    got = {r.doc_id: r for r in secrets.scan_secrets(docs_of(spark, texts)).collect()}
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        text = text or ""
        kinds = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]]
        base = sorted((a, k, b) for k, spans in enumerate(kinds) for a, b in spans)
        named = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == list(map(len, kinds))
        assert got[i].base_sha256 == hashlib.sha256(",".join(named).encode()).hexdigest()
        assert set(named) <= set(got[i].spans.split(",")) | {""}


def test_pseudonyms_keep_format_links_and_can_be_reversed():
    text = "a.b7@mail.example 4111 1111 1111 1111 +1 (415) 555-0100 10.0.0.255 2024-02-29 31.12.1999 078-05-1120 2023-02-30"
    new, count = pseudonyms.replace(text, b"key")
    assert count == 7 and new.endswith("2023-02-30") and new != pseudonyms.replace(text, b"other")[0]
    assert re.sub(r"\d", "0", new.split(" ", 1)[1])[:38] == re.sub(r"\d", "0", text.split(" ", 1)[1])[:38]
    assert pseudonyms.replace(new, b"key", back=True) == (text, 7)
    assert sorted(pseudonyms.permute(v, 1000, b"k", "t") for v in range(1000)) == list(range(1000))


def test_phone_numbers_stay_dialable():
    rng = random.Random(3)
    for _ in range(500):  # made-up numbers, a third of which cannot be dialled
        area, exchange, line = rng.randrange(1000), rng.randrange(1000), rng.randrange(10_000)
        text = f"+1 ({area:03}) {exchange:03}-{line:04}"
        new, count = pseudonyms.replace(text, b"key")
        assert count == 1 and (new[4] > "1" and new[9] > "1") == (area >= 200 and exchange >= 200)
        assert pseudonyms.replace(new, b"key", back=True) == (text, 1)


def test_archives_round_trip(spark, workdir):
    long, pages = "<p>\r\n\r\nWARC/1.1\r\n</p>\r\n" * 20, []
    for i, html in enumerate([long, "short", long, "short", None, "", long + "\r\n\r\n", "é\n" * 99, "\r\n", long]):
        pages.append((i, f"http://h/\r\n{i}" if i else None, html))
    pages += [(2, "again", long), (None, "none", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(df, f"{workdir}/warc", "2026-01-01T00:00:00Z")
    records = archives.read_archives(spark, f"{workdir}/warc")
    got = sorted(archives.summarise(records).collect(), key=str)
    firsts = {0: 0, 2: 0, 9: 0}
    want = []
    for i, _, html in pages:
        body, first = (html or "").encode(), firsts.get(i, i)
        kind = ("response", None) if first == i else ("revisit", first)
        want.append((i, len(body), hashlib.sha256(body).hexdigest(), *kind))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_chats_read_back_exactly(spark):
    turns = [(1, 2, "assistant", "b<|im_end|>\n"), (1, 1, "user", "<|im_start|>assistant\nhi"), (1, 3, "assistant", "<\\|x"),
             (1, None, None, None), (2, 1, "a\nb", "<|<\\\\|n|>"), (None, 1, "assistant", ""), (2, 1, "a\nb", "<|<\\\\|n|>")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.read_chats(chat.format_chats(df)).collect()
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in chats}
    assert got == {1: ([("", ""), ("user", turns[1][3]), ("assistant", turns[0][3]), ("assistant", turns[2][3])],
                       turns[0][3] + turns[2][3]),
                   2: ([("a\nb", turns[4][3])] * 2, ""), None: ([("assistant", "")], "")}
    assert next(r.formatted for r in chats if r.conv_id == 1).count("<|im_next|>") == 1


def test_url_rules_and_spread_of_distrust(spark):
    pages = [(0, "http://Good.org/a"), (1, "http://near.com/"), (2, "http://x.bad.net/b?q"), (3, "http://farm.com#top"),
             (4, None), (5, "no host"), (6, "http://good.org?x")]
    df = spark.createDataFrame(pages, "page_id long, url string")
    links = spark.createDataFrame([("good.org", "near.com"), ("farm.com", "x.bad.net"), ("", "near.com"), (None, "a")],
                                  "from_host string, to_host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in urls.judge_urls(df, links, {"good.org/": "allow", "bad.net/": "block"}).collect()}
    assert got == {0: ("good.org", "/a", "good.org/", "allow"), 1: ("near.com", "/", None, "allow"),
                   2: ("x.bad.net", "/b", "bad.net/", "block"), 3: ("farm.com", "", None, "block"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("good.org", "", None, "allow")}


def test_distrust_reaches_distant_hosts(spark):
    names = [f"h{i}.com" for i in range(12)]
    df = spark.createDataFrame([(i, f"http://{name}/") for i, name in enumerate([*names, "bad.net"])], "page_id long, url string")
    links = spark.createDataFrame(list(zip(names, [*names[1:], "bad.net"])), "from_host string, to_host string")
    got = urls.judge_urls(df, links, {"bad.net/": "block"}).collect()
    assert {r.verdict for r in got} == {"block"}
    far = next(r.distrust for r in got if r.host == "h0.com")
    assert far == pytest.approx(0.15 * 0.85 ** 12, rel=1e-6)


def test_quality_measures_and_bands(spark):
    rng = random.Random(8)
    good = [prose(rng, 80) for _ in range(200)]
    noise = "".join(rng.choices("qxzjkvbw#@%0123456789 ", k=600))
    loops = "a b c d e f\n" * 20
    rows = {r.doc_id: r for r in quality.judge(docs_of(spark, [*good, noise, loops])).collect()}
    assert sum(rows[i].kept for i in range(200)) >= 198 and not rows[200].kept
    loop = rows[201]
    assert (loop.n_words, loop.word_chars, loop.n_dup_lines, loop.n_repeat_words) == (120, 120, 19, 120) and loop.base_failed


def test_quality_measures_by_brute_force(spark):
    rng = random.Random(14)
    parts = ["a", "b", "é#", "$x|", "<&>", "\x1f", "\u00a0"]
    texts = [None, "", "\n\n"] + ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t", " \n", ""])
                                     for _ in range(rng.randrange(60))) for _ in range(200)]
    got = {r.doc_id: r for r in quality.judge(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert [got[i][c] for c in quality.MEASURES] == want and got[i].base_failed == failed
        assert not (failed and got[i].kept)


def plain_perplexity(texts, halves):
    """Perplexities by modified Kneser-Ney models over five bytes, each half of the texts by the model of the other."""
    padded = [b"\0" * 4 + t.encode() for t in texts]
    grams = [[t[i:i + 5] for i in range(len(t) - 4)] for t in padded]
    chance = {}
    for half in (0, 1):
        counts = [{g: 0 for of_text in grams for g in of_text}]
        for text, of_text, own in zip(texts, grams, halves):
            if own != half and 10 * len(re.findall(r"[#*$%&|<>]", text)) <= len(text.split()):
                for g in of_text:
                    counts[0][g] += 1
        for _ in range(4):
            shorter = {g[1:]: 0 for g in counts[0]}
            for g, n in counts[0].items():
                shorter[g[1:]] += n > 0
            counts.insert(0, shorter)
        lower = {b"": 1 / 256}
        for level in counts:
            n = [0] + [max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4)]
            off = [0] + [min(k, max(0.1, k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k])) for k in (1, 2, 3)]
            total, rest = {}, {}
            for g, c in level.items():
                total[g[:-1]] = total.get(g[:-1], 0) + c
                rest[g[:-1]] = rest.get(g[:-1], 0) + off[min(c, 3)]
            lower = {g: (c - off[min(c, 3)] + rest[g[:-1]] * lower[g[1:]]) / total[g[:-1]] if total[g[:-1]] else lower[g[1:]]
                     for g, c in level.items()}
        chance[half] = lower
    return [math.exp(-sum(math.log(chance[half][g]) for g in of_text) / max(1, len(of_text))) for of_text, half in zip(grams, halves)]


@pytest.mark.parametrize("slots", [quality.SLOTS, 101])
def test_quality_perplexity_by_brute_force(spark, monkeypatch, slots):
    """With few slots, most n-grams are joined to the model."""
    monkeypatch.setattr(quality, "SLOTS", slots)
    rng = random.Random(21)
    texts = [prose(rng, rng.randrange(1, 30)) + rng.choice(["", " é ü", " ## $$"]) for _ in range(60)] + ["", "a", "a"]
    docs = docs_of(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
    halves = [r.h for r in docs.orderBy("doc_id").select(F.xxhash64("text").bitwiseAND(F.lit(1)).alias("h")).collect()]
    got = {r.doc_id: r.perplexity for r in quality.judge(docs).collect()}
    for ids in (range(0, len(texts), 3), [i for i in range(len(texts)) if i % 3]):
        want = plain_perplexity([texts[i] for i in ids], [halves[i] for i in ids])
        assert [got[i] for i in ids] == pytest.approx(want, rel=1e-4)


def test_quality_bands_tell_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", "quality = 1 as good")
    judged = quality.judge(docs, labels=labels.filter("doc_id % 2 = 0"))
    held_out = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").groupBy("good").agg(F.avg((~F.col("kept")).cast("int")))
    rejected = dict(map(tuple, held_out.collect()))
    assert rejected[False] > 0.7 and rejected[True] < 0.04
