"""Document operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from touchline.llm import (byte_pairs, chunk_dedup, components, context_mixing, hyper_language, mixture, quality,
                           simhash_links, site_lines)
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, leaf string"
SYLLABLES = {"north": ["th", "er", "on", "an", "sh", "wh"], "south": ["ci", "osa", "del", "qua", "mi", "llo"]}


def prose(n: int, seed: int, lang: str = "north") -> str:
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """NULL, empty, blank, repeated, tied and very long texts."""
    return [None, "", " \n\t ", "one", "one", "One two", "a  b \n\n c ", "12 34", "é漢字 🙂", prose(20_000, 1),
            "same " * 500, prose(80, 2), prose(80, 2), prose(80, 3, "south"), prose(80, 4, "south")]


#: Words of a language that no profile knows, spelled with letters of the known ones.
STRANGE = ["hw", "tl", "oo", "rsi", "nq", "aei"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("north", "south")[i > 12], "s1" if i % 2 else None, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_tokens_equal_the_public_library_and_decode_to_the_text(spark, docs, empty):
    vocabulary = byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    parts = ["a", "the", "'s", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "²", "é", "漢字", "🙂", "...", "<|endoftext|>"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)] + ["ab" * 5000, "the" * 40]
    assert [x.tolist() for x in vocabulary.encode(texts)] == [known.encode_ordinary(t) for t in texts]
    found = byte_pairs.decode(spark, byte_pairs.encode(spark, docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: t or "" for i, t in enumerate(odd_texts())}
    assert byte_pairs.encode(spark, empty, vocabulary).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(docs, empty):
    found = {r.doc_id: r for r in simhash_links.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(odd_texts())}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert found[12].component_id == 11 and found[4].component_id == 3 and found[2].component_id == 0
    assert simhash_links.near_duplicates(empty).count() == 0
    assert simhash_links.one_of_each(docs).columns == docs.columns


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d, e = (prose(80, 900 + i) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (None, d), (9, e), (9, e)]
    found = simhash_links.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(None, a), (None, b), (7, c), (7, d), (9, e)])


@pytest.mark.parametrize("crowded", [2, 256])
@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_links_join_the_right_groups(spark, crowded, radius):
    pick = random.Random(radius)
    values = {pick.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(4):
            value ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    group = {v: v for v in signed}
    while True:
        before = dict(group)
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    links = simhash_links.close_links(spark.createDataFrame([(v,) for v in signed], "bits long"), radius, crowded)
    found = {r.node: r.component for r in components.components(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in signed} == group


def test_language_of_held_out_texts(spark, docs, empty):
    rows = [(i, prose(30, i, lang), lang) for i in range(80) for lang in SYLLABLES]
    learned = hyper_language.learn_profiles(spark.createDataFrame(rows[:80], "i int, text string, lang string"), "text", "lang")
    test = spark.createDataFrame(rows[80:], "i int, text string, lang string")
    found = {(r.doc_id, r.lang_pred) for r in hyper_language.predict_language(test, learned, "i").collect()}
    assert found == {(i, lang) for i, _, lang in rows[80:]}
    odd = {r.doc_id: r for r in hyper_language.predict_language(docs, learned).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4 and odd[0].score == 0
    assert hyper_language.keep_known_languages(docs, learned).where("doc_id in (0, 1, 2, 7)").count() == 0
    nothing = hyper_language.learn_profiles(empty, "text", "lang")
    assert {r.lang_pred for r in hyper_language.predict_language(docs, nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_go_and_short_ones_stay(spark):
    rows = [(i, prose(40, i, lang), lang) for i in range(40) for lang in SYLLABLES]
    learned = hyper_language.learn_profiles(spark.createDataFrame(rows, "doc_id int, text string, lang string"), "text", "lang")
    pick = random.Random(8)
    strange = [" ".join("".join(pick.choices(STRANGE, k=3)) for _ in range(n)) for n in (60, 600)]
    texts = [*strange, *[prose(n, 900 + n, lang) for n in (3, 10, 300) for lang in SYLLABLES]]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    kept = {r.doc_id: r.lang for r in hyper_language.keep_known_languages(table, learned).collect()}
    assert kept == dict(enumerate(["north", "south"] * 3, start=2))


def test_quality_statistics_equal_a_plain_count(docs, empty):
    ratios = quality.ngram_log_ratios(docs, docs.where("doc_id = 11").select("doc_id"))
    for row in quality.judge(docs, ratios).collect():
        text = odd_texts()[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often, lines = Counter(windows), [x for x in text.split("\n") if x.split()]
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), len("".join(words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    none = quality.ngram_log_ratios(empty, empty.select("doc_id"))
    assert quality.judge(docs, none).where("score <> 0").count() == 0


def test_quality_rejects_what_trusted_texts_never_hold(spark):
    junk = " ".join(f"{w}%%%" for w in prose(60, 9).split())  # made up for the test
    rows = spark.createDataFrame([(i, prose(60, i)) for i in range(40)] + [(99, junk)], "doc_id int, text string")
    found = quality.judge(rows, quality.ngram_log_ratios(rows, rows.where("doc_id < 40").select("doc_id")))
    assert [r.doc_id for r in found.where("NOT kept").collect()] == [99]


def test_quality_rejects_insults_in_normal_sentences(spark):
    def insulting(seed: int) -> str:  # made up for the test
        return " ".join(w if i % 20 else ("Idiot,", "idiots", "idiotic.")[seed % 3] for i, w in enumerate(prose(300, seed).split()))

    rows = [(i, prose(300, i) if i < 60 else insulting(i)) for i in range(66)]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    found = quality.judge(texts, quality.ngram_log_ratios(texts, texts.where("doc_id < 60").select("doc_id")))
    assert {r.doc_id for r in found.where("NOT kept").collect()} == set(range(60, 66))
    assert found.where("score < -0.25").isEmpty()  # their endings are normal


def test_repeated_passages_stay_only_where_they_come_first(spark, docs, empty):
    passage = prose(70, 100)
    rows = [(i, f"{prose(40 + i, 200 + i)} {passage if i % 5 == 0 else ''} {prose(40, 300 + i)}") for i in range(50)]
    found = chunk_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), removed_col="n").collect()
    assert {r.doc_id for r in found if r.n} == set(range(5, 50, 5))
    for r in found:
        before, after = rows[r.doc_id][1], r.text
        assert before.startswith(after[:200]) and before.endswith(after[-200:]) and len(before) - len(after) == r.n
        assert not r.n or len(passage) - 150 < r.n <= len(passage) + 2
    odd = {r.doc_id: r.text for r in chunk_dedup.drop_repeats(docs).collect()}
    assert odd[0] is None and odd[11] == odd_texts()[11] and odd[12] == "" and odd[9] == odd_texts()[9]
    assert chunk_dedup.drop_repeats(empty).count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    a, b, c, passage = (prose(90, 800 + i) for i in range(4))
    rows = [(1, a), (1, b), (None, c), (2, c), (3, f"{a} {passage}"), (4, passage), (5, prose(90, 820)), (5, prose(90, 820))]
    found = chunk_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((r.doc_id, r.text) for r in found)
    assert kept[1, a] + kept[3, f"{a} {passage}"] == 1 and kept[1, b] == 1 and kept[5, rows[-1][1]] == 2
    assert kept[None, c] + kept[2, c] == 1  # one of the two copies stays


def test_phrases_from_different_places_are_no_repeat(spark):
    rows, phrases = [], []
    for i in range(12):
        text = prose(100, 500 + i)
        ends = chunk_dedup.chunk_ends(text.encode()).tolist()
        phrases.append(max((text[a:b] for a, b in zip(ends, ends[1:-1]) if b - a < 60), key=len))
        rows.append((i, text))
    rows += [(50, prose(30, 600) + " " + "".join(phrases)), (51, "".join(phrases) + " " + prose(30, 700))]
    found = chunk_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert all(texts[i] == text for i, text in rows[:-1])
    assert len(texts[51]) < len(rows[-1][1]) - len("".join(phrases[1:-1]))


def test_chunks_survive_a_shift():
    data = prose(400, 7).encode()
    ends = set((chunk_dedup.chunk_ends(b"inserted " + data) - 9).tolist())
    assert set(chunk_dedup.chunk_ends(data)[2:].tolist()) <= ends


def test_site_lines(spark, docs, empty):
    rows = [(i, "big", f"menu\nown {i}\n menu \nlast") for i in range(20)] + [(50, "small", "menu\nown"), (51, None, None)]
    found = site_lines.drop_boilerplate(spark.createDataFrame(rows, "i int, site string, text string"), "site", "text",
                                        max_ratio=0.5, dropped_col="n")
    assert {(r.i, r.text, r.n) for r in found.collect()} == {(i, f"own {i}", 3) for i in range(20)} | {
        (50, "menu\nown", 0), (51, None, 0)}
    assert site_lines.drop_boilerplate(docs, "source", "text").columns == docs.columns
    assert site_lines.drop_boilerplate(empty, "source", "text").count() == 0


def test_boilerplate_follows_the_share_of_pages_on_sites_of_any_size(spark):
    pick = random.Random(4)
    rows = [(i, f"s{site}", "\n".join(pick.sample(["menu", "about us", "terms", " menu ", "", f"own {i}", f"more {i}"], 4)))
            for site, pages in enumerate((1, 2, 4, 9, 40)) for i in range(100 * site, 100 * site + pages)]
    found = site_lines.drop_boilerplate(spark.createDataFrame(rows, "i int, site string, text string"), "site", "text", max_ratio=0.3)
    pages = Counter(site for _, site, _ in rows)
    on = Counter((site, line) for _, site, text in rows for line in {x.strip() for x in text.split("\n")} if line)
    assert {r.i: r.text for r in found.collect()} == {
        i: "\n".join(x for x in text.split("\n") if on[site, x.strip()] < 2 or on[site, x.strip()] / pages[site] <= 0.3)
        for i, site, text in rows}
    with pytest.raises(ValueError, match="already"):
        site_lines.drop_boilerplate(found, "site", "text", dropped_col="I")


def plain_budgets(tree: dict, weights: dict, path: tuple, given: float) -> dict:
    """The budget of each leaf: equal parts by weight, round after round, among the children that can take more."""
    def usable(path: tuple) -> float:
        if path and weights.get(path, 1) == 0:
            return 0
        return tree[path] if path in tree else sum(usable(p) for p in {q[:len(path) + 1] for q in tree if q[:len(path)] == path})

    if path in tree:
        return {path: given}
    children = {p: usable(p) for p in {q[:len(path) + 1] for q in tree if q[:len(path)] == path}}
    share = dict.fromkeys(children, 0.0)
    while given > 1e-9 and (active := [p for p in children if weights.get(p, 1) > 0 and children[p] - share[p] > 1e-9]):
        total = sum(weights.get(p, 1) for p in active)
        step = min(given / total, *[(children[p] - share[p]) / weights.get(p, 1) for p in active])
        for p in active:
            share[p] += step * weights.get(p, 1)
        given -= step * total
    return {leaf: x for p in children for leaf, x in plain_budgets(tree, weights, p, share[p]).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_sharing_in_rounds(spark, seed):
    pick = random.Random(seed)
    tokens = {(a, b, a + b + c): pick.randint(1, 300) for a in "xy" for b in "pqr" for c in "12" if pick.random() < 0.8}
    weights = {p[:n]: pick.choice([0, 0.5, 1, 3]) for p in tokens for n in (1, 2, 3) if pick.random() < 0.6}
    leaves = spark.createDataFrame([(p, n) for p, n in tokens.items()], "leaf struct<l0: string, l1: string, l2: string>, tokens long")
    total = pick.choice([200, 900, 5000])
    found = {tuple(r.leaf): r.budget for r in mixture.leaf_budgets(leaves, weights, total, 2.0).collect()}
    expected = plain_budgets({p: 2.0 * n for p, n in tokens.items()}, weights, (), total)
    assert {p: round(x, 6) for p, x in found.items()} == {p: round(x, 6) for p, x in expected.items()}


def test_mixture_shares_shortages_among_siblings_first(spark, docs, empty):
    rows = [(f"{d}{i}", d, s, "w " * 10) for d, s, n in (("a", "x", 10), ("a", "y", 200), ("b", "z", 400)) for i in range(n)]
    table = spark.createDataFrame([(f"{r[0]}{r[2]}", *r[1:]) for r in rows], "id string, d string, s string, text string")
    mixed = mixture.mix(table, [F.col("d"), F.col("s")], {}, id_col="id", total=2000, max_epochs=2, epoch_col="epoch")
    words = {r.s: r.n * 10 for r in mixed.groupBy("s").agg(F.count("*").alias("n")).collect()}
    assert words == {"x": 200, "y": 800, "z": 1000}  # x gives all it has, twice; y makes up for it
    assert mixed.groupBy("id", "epoch").count().where("count > 1").isEmpty()
    again = mixture.mix(table.repartition(7), [F.col("d"), F.col("s")], {}, id_col="id", total=2000, max_epochs=2)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in mixed.collect())
    assert mixture.mix(docs, [F.col("source")], {}).columns == docs.columns
    assert mixture.mix(empty, [F.col("source")], {}).count() == 0


def test_scores(spark, docs, empty, monkeypatch):
    rows = [(i, prose(120, i)) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in context_mixing.score_texts(spark, texts, texts.where("doc_id >= 12")).collect()}
    known = Counter(w for i, t in rows if i >= 12 for w in [*t.split(), None])
    total, different = sum(known.values()), len(known)
    for i, text in rows:
        words = [*text.split(), None]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words)
        assert found[i].n_tokens == len(words) and found[i].n_known == sum(w in known for w in words)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].train_tokens == total
    assert np.mean([found[i].bits_per_byte for i in range(12)]) < 2.6  # letters alone take 3.2
    monkeypatch.setattr(context_mixing, "FREQUENT_RUNS", 0.01)  # most runs are joined now
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", 0.01)
    unnumbered = texts.withColumn("doc_id", F.lit(None))
    joined = context_mixing.score_texts(spark, unnumbered, texts.where("doc_id >= 12")).collect()
    for name in ("score", "base_score"):
        assert np.allclose(sorted(r[name] for r in joined), sorted(r[name] for r in found.values()))
    odd = context_mixing.score_texts(spark, docs, texts).collect()
    assert len(odd) == len(odd_texts()) and all(r.score < 0 for r in odd)
    assert context_mixing.score_texts(spark, docs, empty).where("n_known > 0").isEmpty()


def run_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(context_mixing.runs_of(texts)[0], return_counts=True)


def contexts_of(keys: np.ndarray, n: np.ndarray) -> context_mixing.Contexts:
    short = {order: context_mixing.Sums(keys & ((1 << 8 * (order + 1)) - 1), n) for order in (1, 2)}
    return context_mixing.Contexts(short, keys, n)


def test_probabilities_of_all_next_bytes_add_up_to_one():
    keys, n = run_counts([prose(300, i) for i in range(5)])
    model = context_mixing.Model.start()
    for context in (keys[len(keys) // 2] >> 8, 0x7A7A7A7A7A):  # a known one and a new one
        runs = (np.int64(context) << 8) + np.arange(256)
        assert math.isclose((10 ** model.log10(contexts_of(keys, n), runs)).sum(), 1, rel_tol=1e-6)


def test_context_counts_are_exact_and_have_no_upper_bound():
    text = prose(400, 11)
    keys, n = run_counts([text])
    n[:] *= 3_000_000_000
    contexts = contexts_of(keys, n)
    coded = b"\xff" * 5 + text.encode() + b"\xff"
    for order, sums in zip(context_mixing.ORDERS, contexts.sums):
        before, byte = coded[40 - order:40], coded[40]
        after = [coded[i] for i in range(5, len(coded)) if coded[i - order:i] == before]
        key = np.array([int.from_bytes(before + bytes([byte]), "big")])
        same = [x for x in after if x >> 5 == byte >> 5]  # the three highest bits
        ones = sum(x >> 4 & 1 for x in same)
        clear, done = sums.of_bit(key, 4)
        assert (clear[0], done[0]) == ((len(same) - ones) * 3_000_000_000, ones * 3_000_000_000)
    assert np.isfinite(context_mixing.Model.start().log10(contexts, keys)).all()


def test_folds_follow_the_crc_of_the_id(spark):
    from touchline.llm.frames import in_fold
    found = spark.range(100).select("id", in_fold(F.col("id"), 5, 1).alias("x")).collect()
    assert all(r.x == (zlib.crc32(str(r.id).encode()) % 5 == 1) for r in found)
