"""Token, chat, language and vector operators: round trips, brute force, accuracy.

All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.llm import chat_format, embedding_dedup, language_id, packing, token_store, tokens, vector_search
from kerbside.llm.tokens import encoder, tokenizer_path

PIECES = ["a", "Bc", " ", " ", "  ", "\n", "\t", "é", "!", "'s", "'", "9", "\x1c", "\x85", "　", "\xa0", "漢", "😀", "<|endoftext|>", "_", "-", "​", "\r"]


def odd_texts(n, seed=1, longest=40):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, longest))) for _ in range(n)]


def library_ids(texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_cached_encoding_equals_the_library():
    texts = odd_texts(5000, longest=9)
    for text, ids in zip(texts, library_ids(texts, 0)):
        assert encoder(tokenizer_path()).encode(text) == ids[:-1].tobytes(), repr(text)


@pytest.mark.parametrize("most_open", [1024, 3])
def test_packed_pieces_cover_every_id_once(spark, monkeypatch, most_open):
    monkeypatch.setattr(packing, "MOST_OPEN", most_open)
    texts = [*odd_texts(200), None, "", "a b" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, tokenizer_path(), length=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] > 0
    for i, ids in enumerate(library_ids(texts, packing.END_ID)):
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in pieces) == ids.tobytes()
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces) + 1)]
        assert [r["offset"] for r in pieces] == ends[:-1]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1


def test_token_store_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 2000)
    monkeypatch.setattr(token_store, "BLOCK_IDS", 700)
    texts = [*odd_texts(300, 2), None, "", "a b" * 900]
    docs = spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(5)
    path = os.path.join(tmp_path, "store")
    token_store.write_tokens(docs, path, tokenizer_path())
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for i, (row, ids) in enumerate(zip(rows, library_ids(texts, token_store.END_ID), strict=True)):
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (3 * i, start, len(ids), zlib.crc32(ids.tobytes()))
        assert bytes(row["ids"]) == ids.tobytes()
        start += len(ids)


def test_token_store_keeps_documents_without_an_id(spark, tmp_path):
    texts = {2**62 + 1: ["a b"], None: ["é", None, "a a a"], -5: ["Bc"]}
    docs = spark.createDataFrame([(i, t) for i, ts in texts.items() for t in ts], "doc_id long, text string")
    path = os.path.join(tmp_path, "store")
    token_store.write_tokens(docs, path, tokenizer_path())
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [-5, 2**62 + 1, None, None, None]
    for i, ts in texts.items():
        assert sorted(bytes(r["ids"]) for r in rows if r["doc_id"] == i) == sorted(x.tobytes() for x in library_ids(ts, token_store.END_ID))


@pytest.mark.parametrize("symbols, n", [(1, 1), (1, 9000), (3, 20_000), (40_000, 60_000)])
def test_entropy_coder_round_trip(symbols, n):
    rng = np.random.default_rng(symbols)
    places = np.minimum(rng.geometric(0.3, n) - 1 if symbols < 10 else rng.integers(0, symbols, n), symbols - 1)
    _, places, counts = np.unique(places, return_inverse=True, return_counts=True)
    frequencies = token_store.scaled_frequencies(counts)
    assert frequencies.min() > 0 and frequencies.sum() == 1 << token_store.SCALE_BITS
    assert (token_store.decode_block(n, *token_store.encode_block(places, frequencies), frequencies) == places).all()


def test_chat_reads_back_and_masks_answers(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>[\\\\INST]", "", None, "<", "[", "plain é😀", "<part:image:1>", "<</s>", "\\"]
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice(texts)) for c in range(40) for t in range(rng.randint(1, 6))]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("content", chat_format.text_part(F.col("text")))
    done = chat_format.format_conversations(messages.repartition(4)).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    found = {r["conv_id"]: r for r in done.collect()}
    for c in range(40):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert [tuple(t) for t in found[c]["turns"]] == own
        masked = [found[c]["formatted"][s["start"] : s["start"] + s["length"]] for s in found[c]["loss_mask"]]
        assert len(masked) == sum(r == "assistant" for r, _ in own)
    learnt = {r["conv_id"]: r["loss_chars"] for r in chat_format.round_trip_report(messages).collect()}
    assert learnt == {c: sum(len(t or "") for i, _, r, t in rows if i == c and r == "assistant") for c in range(40)}


def test_chat_attachments(spark):
    parts = [("text", "see <s>", None, None), ("image", None, "a.png", 256), (None, "x", None, 1), ("document", None, "b.pdf", 40)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, content array<{chat_format.PART_FIELDS}>")
    row = chat_format.format_conversations(messages).first()
    assert row["formatted"] == "<s>user[INST]see <\\s><part:image:2><part:document:4>[/INST]<s>assistant[INST]</s>"
    assert [(a["turn"], a["part"], a["type"], a["uri"]) for a in row["attachments"]] == [(0, 2, "image", "a.png"), (0, 4, "document", "b.pdf")]
    assert row["attachment_tokens"] == 296


def test_control_strings_spread_over_text_parts(spark):
    parts = [("text", "<", None, None), ("text", "/s><s>", None, None), ("image", None, "a.png", 1), ("text", None, None, None), ("text", "[", None, None), ("text", "INST]", None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, content array<{chat_format.PART_FIELDS}>")
    done = chat_format.format_conversations(messages).withColumn("turns", chat_format.read_turns(F.col("formatted"))).first()
    assert done["formatted"] == "<s>user[INST]<\\/s><\\s><part:image:3>[\\INST][/INST]"
    assert [tuple(t) for t in done["turns"]] == [("user", "</s><s><part:image:3>[INST]")]


def test_large_ids_stay_next_to_missing_ones(spark):
    docs = spark.createDataFrame([(2**62 + 1, "ja und nein"), (None, "yes")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack_documents(docs, tokenizer_path()).collect()} == {2**62 + 1, None}
    assert {r["doc_id"] for r in language_id.predict_language(docs, None).collect()} == {2**62 + 1, None}


def test_other_columns_pass_through_the_pipeline(spark):
    rows = [(1, "some words", "en", 0.25, "mine"), (2, "12", "en", 0.5, "mine"), (3, "more words here", "en", 0.75, "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string").withColumnRenamed("score", "score.of")
    kept = corpus_pipeline.drop_repeated_passages(spark, corpus_pipeline.keep_known_languages(spark, docs, ""), "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_texts_encoded_together_equal_the_library(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 50)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 4000)
    texts = [None, "", *odd_texts(2000, 4, 12), "a\0b", "long word " * 20]
    found = list(tokens.TextEncoder(tokenizer_path()).encode_each(texts))
    assert found == [ids[:-1].tobytes() for ids in library_ids(texts, 0)]


def test_language_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    found = language_id.language_report(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 ²!", 1), (4, "ja", 1)], "doc_id long, text string, score int")
    known = spark.createDataFrame([("ja und nein", "de"), ("yes and no", "en"), (None, "fr"), ("oui", None)], "text string, lang string")
    found = {r["doc_id"]: r for r in language_id.predict_language(docs, language_id.fit_language_model(known)).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und", "und", "und", "de"]
    assert 0.5 <= found[4]["score"] <= 1
    assert language_id.fit_language_model(known.where("lang = 'fr'")) is None
    assert {r["lang_pred"] for r in language_id.predict_language(docs, None).collect()} == {"und"}


def test_documents_stay_if_none_has_a_language_label(spark):
    texts = ["some words", "漢字", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def vector_rows(seed=1, n=300, dim=8):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, dim)) * rng.uniform(0.1, 5, (n, 1))
    x[100:140] = x[5] * rng.uniform(0.5, 2, (40, 1)) + rng.standard_normal((40, dim)) * 0.1
    x[150:160] = x[7]
    rows = [[float(v) for v in r] for r in x]
    odd = [None, [], [0.0] * dim, [float("nan")] * dim, [1.0] * (dim - 1) + [float("inf")], [None] + [1.0] * (dim - 1), [1.0, 2.0]]
    return x, [*enumerate(rows), *enumerate(odd, n)]


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_linked_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 8)
    x, rows = vector_rows()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= embedding_dedup.MIN_COSINE
    np.fill_diagonal(links, False)
    roots = np.arange(len(x))
    for _ in range(len(x)):
        roots = np.minimum(roots, np.where(links, roots, len(x)).min(axis=1))
    found = {r["vec_id"]: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    for i in range(len(rows)):
        wanted = (int(links[i].sum()), int(roots[i])) if i < len(x) else (0, i)
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (*wanted, wanted[1] == i)


def test_different_vectors_may_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [-1.0, 0.0]), (None, [0.0, 1.01]), (0, [0.0, 2.0])]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    last = 2**63 - 1
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [(0, 2, 0), (1, 0, 1), (1, 0, 1), (1, 2, 0), (last, 2, 0)]


def test_nearest_vectors_are_found(spark):
    x, rows = vector_rows(2, 2000, 16)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r["query_id"], []).append(r)
        assert r["score"] == pytest.approx(x[r["query_id"]] @ x[r["vec_id"]], rel=1e-12)
    assert sorted(by_query) == list(range(0, 2000, 20))
    hits = 0
    for q, nearest in by_query.items():
        assert [r["rank"] for r in nearest] == list(range(1, 11)) and q not in {r["vec_id"] for r in nearest}
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in nearest} & set(np.argsort(-scores)[:10].tolist()))
    assert hits / 1000 >= 0.9


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert packing.pack_documents(docs, tokenizer_path()).collect() == []
    assert language_id.fit_language_model(docs) is None
    assert embedding_dedup.near_vectors(vectors).collect() == []
    assert vector_search.nearest_vectors(vectors, F.lit(True)).collect() == []
