"""Filter orders, packed sequences and aligned tokenizers against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import filter_audit, packing, token_alignment
from touchline.llm.tokens import ByteTokens, PieceTokens

from .test_documents import odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def mixed_texts() -> list[str | None]:
    """Odd texts, and pieces that tokenizers cut differently."""
    pick = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "▁", "é", "漢字", "🙂", "...", "<s>", "<|endoftext|>", "\x00", "\xa0", "Inter", "nation"]
    return [*odd_texts(), *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(150)), " a", "a ", " ", "  "]


@pytest.fixture(scope="module")
def byte_tokens():
    return ByteTokens.read(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def piece_tokens():
    return PieceTokens.read(os.path.join(FOLDER, "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def public_tokens():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def plain_audit(rows, labels) -> dict:
    """Every order run on every document, one after another."""
    found = Counter()
    for part in {r[2] or "" for r in rows}:
        failed = []
        for key, text, lang in rows:
            if (lang or "") == part:
                text = text or ""
                words = re.findall(r"[^\x20\x09-\x0D]+", text)
                own = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                       "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                       "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in rows)}
                failed.append(({f for f, x in own.items() if x}, *[any(x[i] == 1 for x in labels if x[0] == key is not None) for i in (1, 2)]))
        for order in permutations("ABCDE"):
            left = failed
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                at = (part, "".join(order), step)
                found[(*at, "kept")] = len(left)
                found[(*at, "removed")] = len(gone)
                found[(*at, "redundant")] = sum(f in x[0] for x in failed) - len(gone)
                found[(*at, "unique_fails")] = sum(x[0] == {f} for x in failed)
                found[(*at, "good_lost")], found[(*at, "toxic_lost")] = (sum(x[i] for x in gone) for i in (1, 2))
                found[(part, f)] += len(gone)
    return found


def test_every_filter_order_equals_running_it(spark):
    pick = random.Random(8)
    texts = [None, "", "", "#x", "AB", prose(120, 1), prose(120, 1), prose(120, 2) + " $", "same " * 150, prose(99, 3), prose(120, 1).upper()]
    rows = [(pick.choice([None, *range(60)]), pick.choice(texts), pick.choice([None, "", "x", "y"])) for _ in range(150)]
    labels = [(pick.choice([None, *range(60)]), pick.choice([0, 1, None]), pick.choice([0, 1])) for _ in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("mask", F.lit("a clashing name"))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    failures = filter_audit.text_failures(F.coalesce("text", F.lit("")))
    found = filter_audit.audit(filter_audit.mask_counts(docs, failures, table), "ABCDE").collect()
    expected = plain_audit(rows, labels)
    assert len(found) == 3 * 120 * 5
    for r in found:
        at = (r.part, r.filter_order, r.step)
        assert [r[c] for c in filter_audit.COUNTS[:-1]] == [expected[(*at, c)] for c in filter_audit.COUNTS[:-1]], at
        assert r.shapley == expected[(r.part, r.filter_order[r.step - 1])]
    assert filter_audit.audit(filter_audit.mask_counts(docs.limit(0), failures, table), "ABCDE").count() == 0


def test_packed_pieces_hold_every_token_once(spark, byte_tokens, public_tokens):
    texts = mixed_texts()
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    pieces = packing.pack(spark, docs, byte_tokens, 1, length=64).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, own in sequences.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == 64 or number == len(sequences) - 1
    stream = np.concatenate([np.frombuffer(p.ids, "<u4") for n in sorted(sequences) for p in sequences[n]])
    starts = [i for i, p in enumerate(p for n in sorted(sequences) for p in sequences[n]) if p.start == 0]
    ordered = [p for n in sorted(sequences) for p in sequences[n]]
    packed = Counter()
    for a, b in zip(starts, [*starts[1:], len(ordered)]):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in ordered[a:b]]).tolist()
        assert len(ids) == ordered[a].doc_tokens and len({p.doc_id for p in ordered[a:b]}) == 1
        packed[ordered[a].doc_id, tuple(ids)] += 1
    assert packed == Counter((i, (*public_tokens(t or ""), 1)) for i, t, _ in rows)
    assert len(stream) == sum(len(ids) * n for (_, ids), n in packed.items())
    assert packing.pack(spark, docs.limit(0), byte_tokens, 1).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_groups_end_where_both_arrays_have_an_end(seed):
    pick = random.Random(seed)
    total = pick.randint(1, 400)
    cuts = [pick.random() < 0.4 for _ in range(total)]
    a, b = (np.array([i for i in range(1, total) if cuts[i] ^ (pick.random() < seed / 60)] + [total]) for _ in range(2))
    in_a, in_b = token_alignment.group_ends(a, b)
    assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(text: str | None, public_tokens, pieces, lengths: np.ndarray) -> tuple[list, list, list, list]:
    """Ids of both tokenizers, groups as text, and all pairs of overlapping tokens."""
    if not text:
        return [], [], [], []
    a, b = public_tokens(f" {text}"), pieces.encode(text)
    spelled = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
               pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(spelled) != f" {text}".encode():
        return [], [], [], []
    ends_a, ends_b = np.cumsum(lengths[a]).tolist(), np.cumsum([len(s) for s in spelled]).tolist()
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
        last = end
    links = [(i, j) for i, e, s in zip(a, ends_a, [0, *ends_a]) for j, f, t in zip(b, ends_b, [0, *ends_b]) if s < f and t < e]
    return a, b, groups, links


@pytest.mark.parametrize("share", [1 / (1 << 21), 0.02])
def test_alignment_equals_a_comparison_of_all_tokens(spark, byte_tokens, piece_tokens, public_tokens, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT", share)  # with 0.02 most pairs are joined
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    texts = [t for t in mixed_texts() if len(t or "") < 3000]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    aligned = token_alignment.align(spark, rows, byte_tokens, piece_tokens)
    counts = token_alignment.link_counts(spark, aligned, byte_tokens, piece_tokens)
    tokens = {r.doc_id: (r.a_ids, r.b_ids) for r in aligned.collect()}
    found = {r.doc_id: r for r in token_alignment.score_links(spark, aligned, counts, byte_tokens, piece_tokens).collect()}
    plain = [plain_alignment(t, public_tokens, pieces, byte_tokens.lengths) for t in texts]
    times = Counter(x for p in plain for x in p[3])
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    for i, (a, b, groups, links) in enumerate(plain):
        assert tokens[i] == (a, b), texts[i]
        assert found[i].groups == ";".join(groups)
        assert (found[i].n_links, found[i].count_sum) == (len(links), sum(times[x] for x in links))
        assert found[i].n_best == sum(times[x] == most[x[1]] for x in links)
    nothing = token_alignment.align(spark, rows.limit(0), byte_tokens, piece_tokens)
    assert token_alignment.score_links(spark, nothing, token_alignment.link_counts(spark, nothing, byte_tokens, piece_tokens),
                                       byte_tokens, piece_tokens).count() == 0


def spaced_texts() -> list[str]:
    """Made-up texts with white space of all kinds between words."""
    pick = random.Random(5)
    parts = ["a", "The", "x1", "é", "...", "'s", " ", " ", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\u2028"]
    return ["".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(3000)]


@pytest.mark.parametrize("remembered", [0, 300, 10_000_000])
def test_texts_are_aligned_word_by_word_as_they_are_whole(byte_tokens, piece_tokens, public_tokens, monkeypatch, remembered):
    monkeypatch.setattr(token_alignment, "_REMEMBERED", remembered)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    texts = [*spaced_texts(), *(t for t in mixed_texts() if len(t or "") < 3000)]
    aligner = token_alignment.WordAligner(byte_tokens, piece_tokens)
    for start in range(0, len(texts), 100):
        group = texts[start:start + 100]
        for text, a, b, groups in zip(group, *aligner.align(group)):
            plain = plain_alignment(text, public_tokens, pieces, byte_tokens.lengths)
            found = [(np.frombuffer(ids, np.int32) & (token_alignment._LAST - 1)).tolist() if ids else [] for ids in (a, b)]
            assert (*found, groups) == (*plain[:2], ";".join(plain[2])), repr(text)


def test_known_words_are_not_encoded_again(byte_tokens, piece_tokens, monkeypatch):
    encoded = []
    encode = ByteTokens.encode
    monkeypatch.setattr(ByteTokens, "encode", lambda self, text: encoded.append(text) or encode(self, text))
    aligner = token_alignment.WordAligner(byte_tokens, piece_tokens)
    first = aligner.align(["one two two", "two three"])
    assert sum(map(len, encoded)) == len(" one two three")
    assert [column[0] for column in aligner.align(["one two two"])] == [column[0] for column in first]
    assert sum(map(len, encoded)) == len(" one two three")


def test_packed_ids_are_those_of_the_arrays(spark, byte_tokens, piece_tokens):
    texts = [None, "", *(prose(40, seed) for seed in range(20)), None, "a\u3000b", "end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    empty = rows.where("text IS NULL")
    for docs in (rows, empty):
        arrays, packed = (token_alignment.align(spark, docs, byte_tokens, piece_tokens, packed=p) for p in (False, True))
        found = {r.doc_id: r for r in packed.collect()}
        for r in arrays.collect():
            own = found[r.doc_id]
            assert [np.frombuffer(bytes(ids), np.uint16).tolist() if ids else [] for ids in (own.a_ids, own.b_ids)] == [r.a_ids, r.b_ids]
            assert (own.n_a, own.n_b, own.n_groups, own.groups) == (len(r.a_ids), len(r.b_ids), len(r.a_sizes), r.groups)
        counts = [token_alignment.link_counts(spark, a, byte_tokens, piece_tokens) for a in (arrays, packed)]
        assert sorted(counts[0].collect()) == sorted(counts[1].collect())
        scores = [token_alignment.score_links(spark, a, c, byte_tokens, piece_tokens).select(
            "doc_id", "n_links", "n_best", "count_sum") for a, c in zip((arrays, packed), counts)]
        assert sorted(scores[0].collect()) == sorted(scores[1].collect())
