"""Line removal, the source audit and conversation repair against brute force.

All texts and conversations are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import conversation_repair, line_dedup, source_audit

DOCUMENTS = "doc_id long, text string, lang string, source string, first int, line string, row string"
ASCII_LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def documents(spark, rows):
    return spark.createDataFrame([(*r, 7, "other", "kept") for r in rows], DOCUMENTS)


def test_common_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(1)
    pool = ["A shared notice, line one", " a Shared notice, line one\t", "Ünlike ÜBER lines stay apart", "ünlike über lines stay apart", "short", "", "x" * 30]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 6)) + [f"only here, number {i}"]) for i in range(30)]
    texts += [None, "", "\n", "x" * 30, "\n".join(["x" * 30] * 200)]
    where = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            where[line.strip(line_dedup.BLANKS).translate(ASCII_LOWER)].add(i)
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    found = {r["row"]["doc_id"]: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.strip(line_dedup.BLANKS).translate(ASCII_LOWER) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 20 or len(where[k]) < 3 or max(where[k]) == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept)), i


def test_lines_of_documents_without_id_and_of_repeated_rows(spark):
    common = "a line that many documents share"
    rows = [(1, common), (1, common), (2, common + "\nmore"), (None, common + "\nx"), (None, common + "\ny")]
    found = line_dedup.drop_common_lines(documents(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    # Both without an id count as last and keep the line; equal rows are one document.
    assert sorted((r["row"]["doc_id"] or 0, r["text"]) for r in found) == [(0, common + "\nx"), (0, common + "\ny"), (1, ""), (1, ""), (2, "more")]


def plain_divergences(rows, min_documents, top):
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents_with, found = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source in rows:
        terms = [t.translate(ASCII_LOWER) for t in pattern.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents_with[lang or ""].update(set(terms))
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in documents_with[lang].items() if n >= min_documents]
        sources = [s for here, s in counts if here == lang]

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                found += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_bytes, shard_terms, held_rows", [(1 << 24, 4096, 500_000), (100, 3, 20)])
def test_source_divergences(spark, monkeypatch, slice_bytes, shard_terms, held_rows):
    monkeypatch.setattr(source_audit, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(source_audit, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(source_audit, "HELD_ROWS", held_rows)
    rng = random.Random(2)
    words = ["Haus", "haus", "été", "ÉTÉ", "a", "b2c", "it's", "日本", "nul\x00l", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["de", "fr", None]), rng.choice("abc")) for i in range(80)]
    rows += [(100, None, "de", "silent"), (101, "12 34", "it", "a"), (102, "", "it", None), (None, "haus " * 500, "de", "a"), rows[3], rows[3]]
    found = source_audit.source_divergences(documents(spark, rows), top=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergences(rows, 3, 5)


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 1, 6, 10**12, 5 * 10**14], np.int64)
    total = 3 * 10**15 + 7
    assert source_audit.shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_term_counts_of_a_batch():
    batch = pa.record_batch({"lang": ["en", None], "source": ["a", "a"], "text": ["B b, b", None]})
    found = {tuple(r.values()) for r in source_audit.count_terms(batch).to_pylist()}
    assert found == {("en", "a", "b", 3, 1), ("en", "a", None, 0, 1), ("", "a", None, 0, 1)}


def plain_repair(rows):
    """Faults, cost, edits and lines of the cheapest repair, by trying all."""
    seen, faults = set(), []
    for row in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", row[1])
        faults.append("blank" if not visible else "duplicate" if row in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add(row)

    @cache
    def best(i, last, inserted):
        turn = "assistant" if last == "u" else "user"
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if i < len(rows):
            (role, text), extra = rows[i], faults[i] == "truncated"
            ways = [(3, "D", last, ())]
            if faults[i] not in ("blank", "duplicate"):
                ways.append((2 + extra, "R", turn[0], (f"{turn}:{text}",)))
                if role and last + role[0] in ("s", "u", "su", "au", "ua"):
                    ways.append((extra, "K", role[0], (f"{role}:{text}",)))
            for cost, edit, now, lines in ways:
                rest = best(i + 1, now, 0)
                found.append((cost + rest[0], edit + rest[1], lines + rest[2]))
        if inserted < 3:
            rest = best(i, turn[0], inserted + 1)
            found.append((2 + rest[0], "I" + rest[1], (turn + ":", *rest[2])))
        return min(found, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch_bits", [10, 1, 0])
def test_cheapest_repair(spark, monkeypatch, stretch_bits):
    monkeypatch.setattr(conversation_repair, "STRETCH_BITS", stretch_bits)
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No", "Why?\n", " ", "", None, "e.g. this", "Go!"]
    conversations = {c: [(rng.choice([None, 0, k, k, k, k + 2]), rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(0, 11))] for c in range(150)}
    # The largest id and a missing one come back as they were.
    conversations |= {2**62 + 1: [(0, "user", "Hi.")], None: [(0, "user", "Hi."), (1, "assistant", "Hello."), (2, "user", "Bye.")]}
    rows = [(c, *r, 1) for c, messages in conversations.items() for r in messages]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_report(messages, ids).collect()}
    assert len(found) == len(conversations)
    for c, here in conversations.items():
        filled = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in here]
        filled.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns = {r[0] for r in filled if r[0] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        assert found[c] == (gaps, *plain_repair([r[1:] for r in filled])), (c, filled)


def test_a_long_conversation_is_worked_through_in_stretches(spark):
    """1,999 alternating messages, and 2,000 copies of one more."""
    rows = [(1, k, "assistant" if k % 2 else "user", f"Line {k}.") for k in range(1999)] + [(1, 5000, "user", "Again.")] * 2000
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    found = conversation_repair.repair_report(messages, messages.select("conv_id")).first()
    assert found["duplicate"] == 1999 and found["illegal"] == 2000 and found["gaps"] == 5001 - 2000
    # Of two users in a row at the end, the second had better be the assistant.
    assert (found["cost"], found["audit"]) == (2 + 3 * 1999, "K" * 1999 + "R" + "D" * 1999)


def test_empty_tables(spark):
    assert line_dedup.drop_common_lines(documents(spark, [])).collect() == []
    assert source_audit.source_divergences(documents(spark, [])).collect() == []
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(none).collect() == []
    assert conversation_repair.repair_report(none, none).collect() == []
