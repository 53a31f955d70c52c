"""The reports on stored tables and the corpus pipeline, on small tables made up here."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from touchline.llm import queries

from .test_documents import prose

FOOTER = "all rights of this made-up site are reserved"


def texts() -> list[tuple[str | None, str]]:
    """Made-up texts with their languages: clean ones, copies, near-copies, empty, blank and NULL ones."""
    clean = [(prose(120, i, lang), lang) for i in range(30) for lang in ("north", "south")]
    copies = [(clean[0][0], "north"), (clean[0][0], "north"), (clean[2][0] + " end", "north")]
    return clean + copies + [(None, "north"), ("", "north"), (" \n ", "south"), ("12 34", "south")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, t and f"{t}\n{FOOTER}" if i < 40 else t, lang, f"web{i % 2}", len(t or "")) for i, (t, lang) in enumerate(texts())]
    written = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(50)], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "u", f"<html><body><nav><a href='/'>Home</a></nav><article><p>{prose(60, 5)}</p></article></body></html>"),
                   (2, "v", None)], "page_id long, url string, html string"),
        "embeddings": ([(i, [1.0, float(i // 2), 0.5]) for i in range(6)], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in written.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


REPORTS = {
    queries.page_texts: "page_id url text n_chars",
    queries.document_tokens: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.document_quality: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.document_mixture: "doc_id lang source epoch n_words",
    queries.document_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.documents_without_repeats: "doc_id text n_removed_chars",
    queries.near_duplicate_vectors: "vec_id n_links component_id kept",
    queries.near_duplicate_documents: "doc_id fingerprint component_id",
    queries.documents_without_boilerplate: "doc_id source text n_dropped_lines",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.filter_interactions: "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley",
    queries.packed_documents: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.aligned_tokens: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
}
#: The reports with one row for each row of their table.
WHOLE = {queries.page_texts: 2, queries.near_duplicate_vectors: 6} | dict.fromkeys([
    queries.document_tokens, queries.document_quality, queries.document_scores, queries.near_duplicate_documents,
    queries.document_languages, queries.aligned_tokens], len(texts()))


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_have_their_columns_and_rows(spark, tables, report):
    found = report(spark, tables)
    columns = REPORTS[report].split()
    assert found.columns[:len(columns)] == columns
    rows = found.collect()
    assert rows and len(rows) == WHOLE.get(report, len(rows))
    if "held_out" in columns:
        folds, fold = (5, 1) if report is queries.document_scores else (4, 2)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)


@pytest.fixture(scope="module")
def public() -> tiktoken.Encoding:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("test", pat_str=pattern, special_tokens={}, mergeable_ranks=load_tiktoken_bpe(path))


def test_token_digests_are_those_of_ids_and_text(spark, tables, public):
    stored = {r.doc_id: r.text or "" for r in queries.read(spark, tables, "documents").collect()}
    for row in queries.document_tokens(spark, tables).collect():
        ids = public.encode_ordinary(stored[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(stored[row.doc_id].encode()).hexdigest()


def test_packed_pieces_have_the_checksum_of_an_empty_document(spark, tables):
    pieces = queries.packed_documents(spark, tables).where("doc_tokens = 1").collect()
    assert {p.doc_id for p in pieces} >= {63, 64}
    assert {p.ids_crc32 for p in pieces} == {zlib.crc32(struct.pack("<I", queries.END_ID))}


def test_pipeline_drops_copies_and_boilerplate_and_keeps_clean_documents(spark, tables):
    docs = queries.read(spark, tables, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    known, lines, single = kept.values()
    assert set(known) == set(range(63))
    assert set(lines) == set(known) and not any(FOOTER in r.text for r in lines.values())
    assert all(r.n_chars == len(r.text) for r in lines.values())
    assert set(range(60)) <= set(single) and not {60, 61} & set(single)


def test_pipeline_ends_in_the_ids_of_the_texts_it_kept(spark, tables, public):
    found = {(r.doc_id, public.decode(r.token_ids)) for r in corpus_pipeline.run(spark, tables).collect()}
    written = {i: text for i, (text, _) in enumerate(texts())}
    assert len(found) > 20
    assert all(text.strip() == written[i].strip() for i, text in found)
