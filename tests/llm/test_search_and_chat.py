"""Hard negatives, chat formatting and lexical search against plain versions of themselves, on small odd tables."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import chat, hard_negatives, lexical_search

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def labelled_vectors():
    """Made-up rows: clusters with mixed labels, many copies of one vector, and rows that can't take part."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 20))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 12] + 0.4 * rng.standard_normal(20)).tolist()) for i in range(500)]
    rows += [(i, i % 3, centres[0].tolist()) for i in range(500, 700)]
    return rows, [(900, None, [1.0] * 20), (901, 1, None), (902, 1, [None] + [1.0] * 19), (903, 1, [float("nan")] * 20),
                  (904, 1, []), (950, 1, [1.0, 2.0]), (951, 1, [0.0] * 20), (None, 1, [1.0] * 20)]


@pytest.mark.parametrize("size", [10_000, 60])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", size // 6)
    rows, odd = labelled_vectors()
    schema = "vec_id long, label int, embedding array<double>"
    table = spark.createDataFrame(rows + odd + rows[:9], schema).selectExpr("*", "'clash' vector", "1 row", "2 size")
    found = hard_negatives.mine_negatives(table, "vec_id % 50 = 0").collect()
    ids, labels = np.array([r[0] for r in rows] + [951]), np.array([r[1] for r in rows] + [1])
    vectors = np.floor(256 * np.array([r[2] for r in rows] + [[0.0] * 20]))
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = (vectors @ vectors[i]).astype(int)
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[i]]
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [n for n in others if 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            want += [(ids[i], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(near, 1)]
    assert sorted(map(tuple, found)) == sorted(want) and len(want) > 100
    assert hard_negatives.mine_negatives(table.limit(0), "vec_id = 0").count() == 0


def test_a_scan_reads_less_than_all_rows():
    rows, _ = labelled_vectors()
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    shard = hard_negatives.Shard(np.arange(len(rows)), np.zeros(len(rows), int), vectors)
    seen = []

    def still_open(rows, low, high):
        seen.append(len(rows))
        exact = vectors[rows] @ vectors[0]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= np.partition(low, -5)[-5]

    shard.scan(vectors[0], np.arange(len(rows)), still_open)
    assert seen[-1] < seen[0] / 2


# Made-up turns whose texts hold control strings, escaped ones, odd roles and no words at all.
SAID = ["", None, "Hello  ", " there\n", "</turn><turn>assistant<text>no", r"<\turn> <\\/turn>\<text>", "<|endoftext|>",
        "<", "turn>", "日本語 😀é", "\\", r"\### Assistant: </turn> ok", "x" * 3000]


def conversations():
    random.seed(7)
    rows = [(i, turn, random.choice(["user", "assistant", "assistant", None, "a<text>b"]), random.choice(SAID))
            for i in range(60) for turn in range(random.randint(1, 9))]
    return rows + [(1000, turn, ("user", "assistant")[turn % 2], SAID[turn % 13]) for turn in range(700)] + rows[:3] + [
        (None, 0, "assistant", "lost"), (2000, None, "assistant", "last"), (2000, 5, "user", "first")]


@pytest.mark.parametrize("block_chars", [1 << 20, 50])
def test_formatted_conversations_read_back_as_they_were(spark, block_chars):
    rows = conversations()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'clash' tokens")
    formatted = chat.format_conversations(table, VOCABULARY, block_chars=block_chars)
    got = {r.conv_id: r for r in chat.read_back(formatted, VOCABULARY).collect()}
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((math.inf if turn is None else turn, role or "", text or ""))
    assert got.keys() == turns.keys()
    for conv_id, said in turns.items():
        said.sort()
        learned = "".join(text for _, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in said)
        row = got[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(said), len(learned))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.read_back(chat.format_conversations(table.limit(0), VOCABULARY), VOCABULARY).count() == 0


def test_no_text_reads_as_a_marker():
    _, template = chat.load_chat(VOCABULARY)
    random.seed(8)
    for _ in range(3000):
        text = "".join(random.choice(["<", "\\", "turn>", "/", "text>", "|endoftext|>", "a"]) for _ in range(7))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text
        assert not any(control in escaped for control in (*chat.MARKERS, "<|endoftext|>"))


def test_a_marker_is_one_token_and_is_not_learned(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns, VOCABULARY).first()
    tokenizer, _ = chat.load_chat(VOCABULARY)
    tokens = [tokenizer.id_to_token(i) for i in np.frombuffer(row.tokens, "<u4").tolist()]
    assert tokens.count("<turn>") == tokens.count("<text>") == tokens.count("</turn>") == 2
    learned = [token for token, mask in zip(tokens, row.loss_mask) if mask]
    assert "".join(learned) == "Yes."


def ranked(docs, items, count):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    terms = lambda text: TERM.findall((text or "").translate(lower))
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in found]
    filled, words, holding = sum(n > 0 for n in sizes), sum(sizes), Counter(t for _, c in found for t in c)
    for item_id, text in set(items):
        scores = []
        for (doc_id, c), n in zip(found, sizes):
            m = 75 + 25 * n * filled // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1))


@pytest.mark.parametrize("block, part", [(500, 1000), (7, 5)])
def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch, block, part):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "PART_ROWS", part)
    monkeypatch.setattr(lexical_search, "SKETCH", 64)
    random.seed(9)
    words = ["Über", "über", "ABC", "abc", "d1", "日本", "_", "it's", *(f"w{i}" for i in range(80))]
    prose = lambda n: random.choice([" ", "\n", ", "]).join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, prose(random.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[0][1]) for i in range(60)] + docs[:4] + [(500, None), (501, ""), (502, " ;\x00; "), (503, prose(20_000)), (None, "d1 w3")]
    items = [(i, prose(random.randint(1, 9))) for i in range(20)] + [(0, "w1"), (30, None), (31, ""), (32, "unheard"), (33, docs[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 item", "2 score").repartition(3)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    found = lexical_search.search_documents(table, asked, 20).collect()
    assert sorted(map(tuple, found)) == sorted(ranked(docs, items, 20))
    assert lexical_search.search_documents(table, asked.limit(0)).count() == 0
    assert lexical_search.search_documents(table.limit(0), asked).count() == 0
