"""Resampling, language-model scores and conversation repair against plain Python versions.

All texts, benchmark items and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobscope.llm import conversations, lm_scoring, resampling

SCHEMA = "doc_id long, text string, score double, n long, features string"


def prose(seed: int, count: int, vocabulary: int = 300) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).zipf(1.4, count) % vocabulary)


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i, 10 + 7 * i) for i in range(60)] + [
        None, "", " \t\n", "one", "Naïve-CASE words here\u0085 É", "a " * 5000, prose(99, 30_000), "Ab.cd,ef"]
    rows = [(i, t, 0.5, i, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0.5, 3, "x"), (None, texts[4], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def word_runs(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words + [" ".join(p) for p in zip(words, words[1:])]


def drawn(docs, target, buckets=10_000):
    rows = [(r.doc_id, [zlib.crc32(g.encode()) % buckets for g in word_runs(r.text)]) for r in docs.collect()]
    corpus = Counter(f for _, own in rows for f in own)
    wanted = Counter(zlib.crc32(g.encode()) % buckets for r in target.collect() for g in word_runs(r.text))
    total, wanted_total = sum(corpus.values()), sum(wanted.values())
    gain = {f: math.floor(1000 * math.log((wanted[f] + 1) * (total + buckets) / ((corpus[f] + 1) * (wanted_total + buckets)))) for f in corpus}
    scored = []
    for key, own in rows:
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in scored if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    rank = {i: i + 1 if i < len(enough) // 4 else None for i in range(len(enough))}
    return Counter([(*r, rank[i]) for i, r in enumerate(enough)] + [(*r, None) for r in scored if r[1] < 39])


def test_resampling_matches_python(spark, documents):
    target = spark.createDataFrame([(i, prose(i, 80, 40)) for i in range(5)] + [(9, None)], "item_id long, text string")
    got = Counter(tuple(r) for r in resampling.resample(documents, target).collect())
    assert got == drawn(documents, target)
    assert got == Counter(tuple(r) for r in resampling.resample(documents.repartition(5), target).collect())


def test_resampling_without_rows_or_target(spark, documents):
    assert resampling.resample(documents.limit(0), documents).collect() == []
    assert len(resampling.resample(documents, documents.limit(0)).collect()) == documents.count()


def test_checksums_of_longer_runs():
    found = sorted(resampling.ngram_checksums(b"One, two  THREE", resampling.scanner(3)))
    runs = [b"one", b"two", b"three", b"one two", b"two three", b"one two three"]
    assert found == sorted(map(zlib.crc32, runs))


def test_unigram_scores_match_python(documents):
    rows = documents.collect()
    tokens = {i: (r.text or "").encode().lower().split() + [None] for i, r in enumerate(rows)}
    learned = [i for i, r in enumerate(rows) if r.doc_id is not None and r.doc_id % 3]
    counts = Counter(t for i in learned for t in tokens[i])
    total = sum(counts.values())
    want = Counter((r.doc_id, len(tokens[i]), sum(t in counts for t in tokens[i]), total,
                    round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]), 6)) for i, r in enumerate(rows))
    scored = lm_scoring.score_documents(documents, F.col("doc_id") % 3 > 0).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == want
    assert all(r.score < 0 for r in scored)


def test_pair_model_prefers_known_sequences(spark):
    text = prose(5, 400, 250)
    shuffled = " ".join(random.Random(1).sample(text.split(), 400))
    docs = spark.createDataFrame([(1, text), (2, text), (3, shuffled), (4, "unseen words only")], "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.col("doc_id") == 1).collect()}
    assert got[2].score > got[3].score + 50 and abs(got[2].base_score - got[3].base_score) < 1e-6
    assert got[4].n_known == 1
    assert lm_scoring.score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert {r.n_known for r in lm_scoring.score_documents(docs, F.lit(False)).collect()} == {0}


@pytest.mark.parametrize("head, room", [(40, 60), (5, 400), (1000, 30), (0, 0)])
def test_scores_do_not_depend_on_the_size_of_the_filter(documents, monkeypatch, head, room):
    def scores():
        found = lm_scoring.score_documents(documents, F.col("doc_id") % 3 > 0).collect()
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), r.score) for r in found)

    whole = scores()
    monkeypatch.setattr(lm_scoring, "HEAD_WORDS", head)
    monkeypatch.setattr(lm_scoring, "MEMBERSHIPS", room)
    cut = scores()
    assert [r[:4] for r in cut] == [r[:4] for r in whole]
    assert [r[4] for r in cut] == pytest.approx([r[4] for r in whole], rel=1e-9)


def test_pair_scores_match_python(documents):
    rows = documents.collect()
    tokens = [[None, *(r.text or "").encode().lower().split(), None] for r in rows]
    learned = [t for r, t in zip(rows, tokens) if r.doc_id is not None and r.doc_id % 3]
    words, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(words.values()) + len(words) + 1

    def middle(n):
        return (3 * 2 ** (n.bit_length() - 1) - 1) / 2 if n else 0

    def score(text):
        return sum(math.log10((middle(pairs[a, b]) + 100 * (middle(words[b]) + 1) / total) / (max(middle(words[a]), middle(pairs[a, b])) + 100))
                   for a, b in zip(text, text[1:]))

    found = lm_scoring.score_documents(documents, F.col("doc_id") % 3 > 0).collect()
    want = sorted((r.doc_id or -1, score(t)) for r, t in zip(rows, tokens))
    assert np.array(sorted((r.doc_id or -1, r.score) for r in found)) == pytest.approx(np.array(want), rel=1e-9)


def test_pairs_that_one_text_holds_once_are_not_stored(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x y x y"), (0, "b c"), (0, "c q")], "learned int, text string")
    found = lm_scoring.ngram_counts(docs, F.col("learned") == 1, "text").collect()
    # "x y" occurs twice; "b c" and the end behind "c" occur in other texts as well.
    assert sorted(r.n for r in found if r.words == 2) == [1, 1, 2]
    assert sorted(r.n for r in found if r.words == 1) == [1, 1, 1, 2, 2, 2]


def test_counts_leave_a_task_in_small_parts(monkeypatch):
    monkeypatch.setattr(lm_scoring, "COUNTS_AT_ONCE", 10)
    texts = pa.RecordBatch.from_arrays([pa.array([b"a b c d e f g h i j k l", b"a b", None])], ["text"])
    parts = list(lm_scoring.block_counts([texts]))
    assert max(len(p) for p in parts) == 10
    assert sum(sum(p.column("n").to_pylist()) for p in parts) == 2 * (13 + 3 + 1)


def test_texts_are_scored_a_few_at_a_time(documents, monkeypatch, capsys):
    written, materialize = {}, lm_scoring.materialize
    monkeypatch.setattr(lm_scoring, "materialize", lambda df, name: materialize(written.setdefault(name, df), name))
    lm_scoring.score_documents(documents, F.col("doc_id") % 3 > 0)
    written["scored"].explain()
    # A function of columns would return the word lists of a whole batch of texts at once.
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_filter_holds_counts_to_a_factor_of_two(spark):
    rng = np.random.default_rng(3)
    grams, n = rng.integers(-2**63, 2**63, 5000), rng.zipf(1.5, 5000).clip(1, 10**6)
    bits = lm_scoring.build_filter(spark.createDataFrame(list(zip(grams.tolist(), n.tolist())), "gram long, n long"))
    found = lm_scoring.approximate_counts(grams.view(np.uint64), bits)
    assert (found > n / 2).all() and (found < n * 2).mean() > 0.95
    strangers = lm_scoring.approximate_counts(rng.integers(0, 2**63, 100_000, np.uint64), bits)
    assert (strangers > 0).mean() < 0.0125
    assert lm_scoring.least_count_that_fits(spark.createDataFrame([(1,), (1,), (9,)], "n long"), 1, F.lit(1)) == 9


def repaired(rows):
    """Faults, and the cheapest edits by a search over all of them."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall("[^\x20\x09-\x0D]", text)
        faults.append("b" if not solid else "d" if (role, text) in seen else "" if solid[-1] in ".!?" else "t")
        seen.add((role, text))
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest
        if (at, last) in done:
            continue
        done.add((at, last))
        due, name = ("a", "assistant") if last == "u" else ("u", "user")
        steps = [(2, "I", at, due, (f"{name}:",))]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((3, "D", at + 1, last, ()))
            if faults[at] not in ("b", "d"):
                extra = int(faults[at] == "t")
                steps.append((2 + extra, "R", at + 1, due, (f"{name}:{text}",)))
                if role[:1] == due or role[:1] == "s" and not last:
                    steps.append((extra, "K", at + 1, role[:1], (f"{role}:{text}",)))
        for more, edit, then, role, line in steps:
            heapq.heappush(heap, (cost + more, audit + edit, then, role, lines + line))


def test_repair_matches_a_search_over_all_edits(spark):
    rng = random.Random(4)
    rows = []
    for conversation in [None, *range(150)]:
        for turn in range(rng.randrange(1, 14)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                rows.append((conversation, rng.choice([turn, turn, turn, None, turn + 3]),
                             rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                             rng.choice(["Fine.", "And?", "cut off", "Yes!  \n", " \t", None, "", "é", "dot.\u0085"]), turn))
    rows += [(999, i, "user", f"Same role {i}.", 0) for i in range(100)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int")
    own = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        own[conversation].append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(messages).collect()}
    assert got == {c: repaired(r) for c, r in own.items()}
    assert conversations.repair_report(messages.limit(0)).collect() == []


def test_repaired_messages_are_returned(spark):
    messages = spark.createDataFrame(
        [("c", 0, "user", "Hello."), ("c", 1, "user", "Anyone?"), ("c", 2, "user", " ")], "chat string, at int, who string, said string")
    edited, summary = conversations.repair_conversations(messages, "chat", "at", "who", "said")
    assert [tuple(r)[2:] for r in edited.orderBy("step").collect()] == [
        ("K", "user", "Hello.", 0), ("R", "assistant", "Anyone?", 2), ("D", "user", " ", 3)]
    assert summary.first().blank == 1
