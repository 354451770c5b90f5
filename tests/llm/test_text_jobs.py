"""The text jobs against plain versions of themselves, on small tables that hold odd rows."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import bpe, language_model, licences, packing, quality, repeats, simhash
from shelfwise.llm.codec import load_codec

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, digest string"


def invented_texts():
    """Made-up texts: copies, near copies, shared passages, periodic, empty, blank and very long ones."""
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    base, passage = prose(300), prose(90)
    return [base, base, base.replace(" ", "  ", 1), base + " more", None, "", " \n\t", "one", "One", "one two",
            prose(150) + passage + prose(40), passage + prose(200), "ab " * 400, "x" * 3000, "日本語" * 300,
            prose(9000), "a<|endoftext|>b", "\x00 nul", *(prose(random.randint(1, 400)) for _ in range(12))]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, "s", len(text or ""), "clash", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_encoding_in_parts_equals_encoding_at_once(docs, texts, empty):
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, VOCABULARY, part_chars=500).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].tokens, "<u4").tolist() == ids_of(text)
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert bpe.encode_documents(empty, VOCABULARY).count() == 0


def test_joining_any_two_parts_gives_the_whole_encoding():
    random.seed(1)
    codec = load_codec(VOCABULARY)
    for letters in ("ab", "abc!'s", " ", "' s", "é日本語", "12,.", "!'s t", " \n\t x", "😀é "):
        for _ in range(40):
            text = "".join(random.choice(letters) for _ in range(random.randint(0, 200)))
            size = random.choice([3, 7, 50])
            parts = [codec.encode(text[at:at + size]) for at in range(0, len(text), size)]
            assert bpe.concatenate(parts, codec.encode, codec.decode) == codec.encode(text)


def test_packing_places_every_token_once_without_padding(docs, texts, empty):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, VOCABULARY, capacity=256, pool=8).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        want, at = [*ids_of(text), 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(want))
            assert np.frombuffer(r.tokens, "<u4").tolist() == want[at:at + r.length]
            at += r.length
        assert at == len(want)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_fullest_subset_is_the_best_there_is():
    random.seed(2)
    for _ in range(100):
        lengths = [random.randint(1, 40) for _ in range(8)]
        room = random.randint(1, 90)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        taken = packing.fullest_subset(dict(Counter(lengths)), room)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= room)
        assert all(c <= lengths.count(n) for n, c in taken.items())


def test_repeats_are_removed_exactly(docs, texts, empty):
    count, length = Counter(), 100
    data = [(text or "").encode() for text in texts]
    for text in data:
        count.update(text[i:i + length] for i in range(len(text) - length + 1))
    for r in repeats.remove_repeats(docs, length, carry=("source",)).collect():
        text = data[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, r.source) == (len(text), gone.sum(), spans, "s")
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("hot", [10_000, 2])
def test_repeated_passages_are_removed_word_by_word(spark, docs, texts, empty, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_ROWS", hot)
    count, length = Counter(), 20
    parts = [[m.span() for m in re.finditer(r"[^ \t\n\r\v\f]+", text or "")] for text in texts]
    words = [[text[a:b] for a, b in spans] for text, spans in zip(texts, parts)]
    for found in words:
        count.update(tuple(found[i:i + length]) for i in range(len(found) - length + 1))
    changed = 0
    for r in repeats.remove_repeated_passages(docs, length, carry=("source",)).collect():
        text, found, spans = texts[r.doc_id] or "", words[r.doc_id], parts[r.doc_id]
        gone = {j for i in range(len(found) - length + 1) if count[tuple(found[i:i + length])] > 1 for j in range(i, i + length)}
        ends = [a for a, _ in spans[1:]] + [len(text)]
        kept = text[:spans[0][0]] if spans else text
        kept += "".join(text[a:end] for j, ((a, _), end) in enumerate(zip(spans, ends)) if j not in gone)
        assert bytes(r.kept).decode() == kept
        changed += kept != text
    assert 5 < changed < len(texts)
    assert repeats.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("bucket", [64, 1])
def test_simhash_groups_are_those_of_all_pairs(docs, texts, empty, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", bucket)
    rows = simhash.link_documents(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns
    assert simhash.link_documents(empty).count() == 0


def test_covering_masks_avoid_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not (mask >> a & 1 or mask >> b & 1) for mask in masks) for a in range(64) for b in range(a))


def test_language_model_scores_equal_counting_by_hand(docs, texts, empty):
    words = [(text or "").lower().split() for text in texts]
    grams = [Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in words]
    total, size = sum(grams, Counter()), sum(map(len, words))
    for r in language_model.score_documents(docs, order=3, block_bytes=5000).collect():
        own, w, want = grams[r.doc_id], words[r.doc_id], 0.0
        for i in range(len(w)):
            longest = min(3, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(w[i - n + 1:i + 1])
                if total[gram] > own[gram]:
                    history = total[gram[:-1]] - own[gram[:-1]] if n > 1 else size - len(w)
                    want += math.log((total[gram] - own[gram]) / history) + (longest - n) * math.log(0.4)
                    break
            else:
                want += longest * math.log(0.4) - math.log(size - len(w))
        assert r.n_words == len(w) and r.log_score == pytest.approx(want)
    assert language_model.score_documents(empty).count() == 0


def test_words_with_similar_fingerprints_are_told_apart(spark):
    """The fingerprints of the made-up words w57212 and w67677 begin with the same 32 bits."""
    docs = spark.createDataFrame([(1, "w57212"), (2, "w67677")], "doc_id long, text string")
    for r in language_model.score_documents(docs).collect():
        assert r.log_score == pytest.approx(math.log(0.4))


def test_an_ngram_without_a_history_elsewhere_is_unseen():
    grams = language_model.Grams(["a b c"], 3)
    totals = grams.counts + (grams.distinct == grams.keys[2][2])
    unseen = language_model.stupid_backoff(grams, grams.counts, 10)
    assert language_model.stupid_backoff(grams, totals, 10) == pytest.approx(unseen)


def test_counting_ngrams_needs_few_copies_of_them():
    rnd = random.Random(5)
    texts = [" ".join(f"w{rnd.randrange(9000)}" for _ in range(500)) for _ in range(400)]  # made up for this test
    tracemalloc.start()
    grams = language_model.Grams(texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    keys, counts = np.unique(np.concatenate(grams.keys), return_counts=True)
    assert (grams.distinct == keys[1:]).all() and (grams.counts == counts[1:]).all()
    assert peak < 125 * 200_000  # bytes a word


def test_licences_are_found_where_they_stand(spark, empty):
    notice = "Licensed under the Apache License, Version 2.0."
    rows = [(1, f"Some prose here.\n{notice}\nMore prose."), (2, "licensed UNDER cc by-nc 4.0"), (3, None), (4, ""),
            (5, "The apache has a licence to fly under version two."), (6, notice), (6, notice)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.start, r.length) for r in found) == [
        (1, "Apache-2.0", 17, 47), (2, "CC-BY-NC-4.0", 0, 27), (6, "Apache-2.0", 0, 47), (6, "Apache-2.0", 0, 47)]
    assert licences.find_licences(empty).count() == 0


def test_licences_are_found_within_lines_and_across_paragraphs(spark):
    """The documents are made up around a notice and the usual three paragraphs of the MIT licence."""
    full = next(text for name, text in licences.LICENCE_TEMPLATES if len(text) > 900)
    full = full.replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    assert full.count("\n\n") == 2
    prose = "".join(f"Shelf {i} holds {i + 7} books.\n\n" for i in range(200))
    rows = [(1, prose + full + "\n\n" + prose),
            (2, "This text is free. Released under the MIT License. Copyright 2020 Foo."),
            (3, "Licensed under the MIT License, as is its twin. " * 2)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.dice, r.start) for r in found) == [
        (1, "MIT", 1.0, len(prose)), (2, "MIT", 1.0, 19), (3, "MIT", 1.0, 0), (3, "MIT", 1.0, 48)]


def test_quality_classifier_on_held_out_documents(spark, empty):
    """Good rows are made-up sentences, bad ones made-up lists of cells."""
    random.seed(4)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(random.randint(2, 9)))
    rows = []
    for i in range(600):
        good, n = i % 3 > 0, random.randint(20, 80)
        text = ". ".join(" ".join(word() for _ in range(6)).capitalize() for _ in range(n // 6)) + "." if good \
            else " | ".join(word() for _ in range(n))
        rows.append((i, text, "en" if i % 7 else None, "a" if good else "b", len(text), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good int")
    labels = table.filter("doc_id < 400").selectExpr("doc_id", "good quality")
    scored = quality.with_quality(table, labels).filter("doc_id >= 400").collect()
    assert np.mean([(r.quality_score > 0.5) == bool(r.good) for r in scored]) > 0.95
    assert quality.with_quality(empty, labels).count() == 0
    assert quality.with_quality(table, labels.limit(0)).filter("quality_score is null").count() == 600
