"""Document operators against brute force on small rows, odd ones included.

All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.llm import mixing, simhash_dedup, substring_dedup, suffix_dedup
from kerbside.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, source string, first int, row string"


def table(spark, texts, ids=None):
    ids = ids if ids is not None else range(len(texts))
    return spark.createDataFrame([(i, t, "a", 7, "kept") for i, t in zip(ids, texts)], SCHEMA)


def made_up_texts(seed=1, words=12, n=60):
    """Texts over few words that share passages, with odd ones among them."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(words)] + ["É", "X"]
    shared = [rng.choices(vocabulary, k=rng.randint(8, 40)) for _ in range(4)]
    texts = []
    for _ in range(n):
        parts = rng.choices(vocabulary, k=rng.randint(0, 15)) + rng.choice(shared)[: rng.randint(0, 40)] + rng.choices(vocabulary, k=rng.randint(0, 9))
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    return [*texts, texts[3], texts[3], None, "", "  \t", "w1", "w1 " * 200]


@pytest.mark.parametrize("length, anchor", [(6, 3), (9, 4)])
def test_passages_of_earlier_documents_go(spark, length, anchor):
    texts = made_up_texts()
    words = [(t or "").split() for t in texts]
    low = {}
    for i, w in enumerate(words):
        for k in range(len(w) - length + 1):
            low.setdefault(tuple(w[k : k + length]), i)
    found = {r["row"]["doc_id"]: r for r in substring_dedup.remove_passages(table(spark, texts), length, anchor).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - length + 1):
            if low[tuple(w[k : k + length])] < i:
                gone.update(range(k, k + length))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone)), i
        assert found[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert found[i]["text"] == (kept if gone else texts[i] or "")


@pytest.mark.parametrize("length, anchor, crowded", [(12, 5, 1500), (20, 7, 2)])
def test_byte_strings_that_repeat_go(spark, monkeypatch, length, anchor, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 4)
    texts = made_up_texts(2)
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    found = {r["row"]["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(table(spark, texts), length, anchor).collect()}
    assert len(found) == len(texts)
    for i, d in enumerate(data):
        gone = set()
        for k in range(len(d) - length + 1):
            if counts[d[k : k + length]] > 1:
                gone.update(range(k, k + length))
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(d) if k not in gone), i
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_a_common_string_in_different_surroundings_is_spread(spark, monkeypatch):
    plain = suffix_dedup.repeated_windows

    def bounded(strings, length):
        assert len(strings) <= 60, "too many strings for one bucket"
        return plain(strings, length)

    monkeypatch.setattr(suffix_dedup, "repeated_windows", bounded)
    monkeypatch.setattr(suffix_dedup, "CROWDED", 20)
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    common = "".join(rng.choices(letters, k=40))
    texts = [common.join("".join(rng.choices(letters, k=60)) for _ in range(2)) for _ in range(300)]
    counts = Counter(t[k : k + 40] for t in texts for k in range(len(t) - 39))
    found = {r["row"]["doc_id"]: bytes(r["kept"]).decode() for r in suffix_dedup.remove_repeated_strings(table(spark, texts), 40, 20).collect()}
    for i, t in enumerate(texts):
        gone = {j for k in range(len(t) - 39) if counts[t[k : k + 40]] > 1 for j in range(k, k + 40)}
        assert len(gone) >= 40 and found[i] == "".join(x for k, x in enumerate(t) if k not in gone), i


def test_repeated_windows_of_a_bucket():
    rng = random.Random(3)
    for _ in range(40):
        length = rng.choice([3, 5, 8])
        strings = [bytes(rng.choices(b"abc", k=rng.randint(length, 25))) for _ in range(rng.randint(1, 40))]
        counts = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        wanted = {(k, i) for k, s in enumerate(strings) for i in range(len(s) - length + 1) if counts[s[i : i + length]] > 1}
        assert set(zip(*(x.tolist() for x in suffix_dedup.repeated_windows(strings, length)))) == wanted


def plain_fingerprint(text):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(nodes, linked):
    roots = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min([roots[a], *(roots[b] for b in nodes if linked(a, b))])
            changed, roots[a] = changed or low < roots[a], low
    return roots


@pytest.mark.parametrize("large_group", [64, 2])
def test_simhash_groups(spark, monkeypatch, large_group):
    monkeypatch.setattr(simhash_dedup, "LARGE_GROUP", large_group)
    rng = random.Random(5)
    base = [f"word{k}" for k in range(150)]
    texts = made_up_texts(4, n=30)
    for _ in range(40):
        near = list(base)
        near[rng.randrange(150)] = f"other{rng.randrange(5)}"
        texts.append(" ".join(near))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash_dedup.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], roots[i]) for i in prints}
    kept = simhash_dedup.keep_one_of_each_group(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values()))


def test_one_of_repeated_rows_and_null_ids_stays(spark):
    rows = table(spark, ["a b c d", "a b c d", "a b c d", "x y z w v", None], [1, 1, None, None, None])
    kept = simhash_dedup.keep_one_of_each_group(rows).collect()
    assert sorted((r["doc_id"] is None, r["text"] or "") for r in kept) == [(False, "a b c d"), (True, ""), (True, "x y z w v")]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    chain = list(range(200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1000, 1000 + k) for k in range(1, 300)), (5000, 5000)]
    found = dict(smallest_reachable(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert found == {k: 0 for k in range(1, 200)} | {1000 + k: 1000 for k in range(1, 300)}


def test_mix_reaches_targets(spark):
    rng = random.Random(7)
    sizes = {"a": 900, "b": 300, "c": 40, None: 200}
    rows = [(i, "w " * rng.randint(0, 60), s, 1, "x") for s, n in sizes.items() for i in range(n)] + [(1, None, "d", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.copies_to_take(docs)
    report = {
        r["s"]: r
        for r in taken.groupBy(F.col("row.source").alias("s"))
        .agg(F.sum(F.col("size") * F.col("n_copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.max("n_copies").alias("most"))
        .collect()
    }
    assert abs(sum(r["target"] for r in report.values()) - sum(r["size"] for r in report.values())) < 1e-3
    assert report["c"]["target"] == pytest.approx(3 * report["c"]["size"])
    for r in report.values():
        assert r["most"] <= 3
        assert abs(r["taken"] - r["target"]) <= 60 + 0.02 * r["target"]
    # Sources weigh 1, 2, 3, 1, 2 in order; what the full ones leave goes by weight.
    assert report["b"]["target"] == pytest.approx(min(2 * report["a"]["target"], 3 * report["b"]["size"]))
    again = mixing.copies_to_take(docs.repartition(5))
    order = ["row.source", "row.doc_id", "n_copies"]
    assert sorted(map(str, again.select(order).collect())) == sorted(map(str, taken.select(order).collect()))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == taken.agg(F.sum("n_copies")).first()[0]


def test_column_names_with_dots_and_repeated_ids(spark):
    """Rows that tie in their id are taken alike, however they are dealt out."""
    rng = random.Random(9)
    rows = [(None if i % 3 else 1, "w " * rng.randint(0, 40), rng.choice("ab"), i % 5, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("first", "a.first")
    first, second = (sorted(map(str, mixing.mix_sources(d.drop("a.first")).collect())) for d in (docs, docs.repartition(7)))
    assert first == second
    assert mixing.mix_sources(docs).columns == docs.columns
    assert simhash_dedup.keep_one_of_each_group(docs).columns == docs.columns


@pytest.mark.parametrize(
    "operator",
    [substring_dedup.remove_passages, suffix_dedup.remove_repeated_strings, simhash_dedup.near_duplicate_groups, simhash_dedup.keep_one_of_each_group, mixing.mix_sources],
)
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).collect() == []
