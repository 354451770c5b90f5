"""Scores documents by how well word n-grams of all other documents predict them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
#: Documents are counted and scored in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
REQUESTS = "bucket long, block long, keys binary, counts binary"
REPLIES = "block long, bucket long, totals binary"
SCORES = "doc_id long, n_words long, log_score double"


def _packed(values: np.ndarray) -> bytes:
    """Integers, compressed byte by byte: first every highest byte, then every next."""
    from zstandard import ZstdCompressor

    return ZstdCompressor(level=1).compress(values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    from zstandard import ZstdDecompressor

    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, which are smaller numbers."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


class Grams:
    """The n-grams of a block of texts: for every word, a 64-bit key of each n-gram that ends with it.

    document and position say where each word stands. An n-gram that would
    begin before its document has key 0 and no entry among the distinct keys.
    """

    def __init__(self, texts: list[str | None], order: int) -> None:
        from xxhash import xxh3_64_intdigest

        lengths, hashes = [], []
        for text in texts:
            words = (text or "").lower().split()
            lengths.append(len(words))
            hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        self.lengths = np.array(lengths, np.int64)
        words = np.concatenate([*hashes, np.empty(0, np.uint64)])
        del hashes
        self.document = np.repeat(np.arange(len(texts), dtype=np.int32), self.lengths)
        starts = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)
        self.position = np.arange(len(words), dtype=np.int32) - np.repeat(starts, self.lengths)
        self.keys = [words]
        for n in range(1, order):
            before = np.concatenate([np.zeros(1, np.uint64), self.keys[-1][:-1]])[:len(words)]
            key = (before * np.uint64(0x9E3779B97F4A7C15)) ^ words
            key ^= key >> np.uint64(32)
            key *= np.uint64(0xD6E8FEB86659FD93)
            key[self.position < n] = 0
            self.keys.append(key)
        self.distinct, self.counts = self._counted()

    def _counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct keys and their counts; sorts in place, as numpy's `unique` needs several more copies."""
        ranked = np.concatenate(self.keys)
        ranked.sort()
        ranked = ranked[np.searchsorted(ranked, np.uint64(1)):]
        first = np.ones(len(ranked), bool)
        np.not_equal(ranked[1:], ranked[:-1], out=first[1:])
        starts = np.flatnonzero(first).astype(np.uint32)
        return ranked[starts], np.diff(starts, append=np.uint32(len(ranked)))

    def elsewhere(self, totals: np.ndarray) -> list[np.ndarray]:
        """For every word and n, how often its n-gram occurs in other documents; totals: by distinct key."""
        found = []
        for keys in self.keys:
            order = np.argsort(keys, kind="stable")  # by key and then by document
            ranked, document = keys[order], self.document[order]
            run = np.cumsum((np.diff(ranked, prepend=ranked[:1]) != 0) | (np.diff(document, prepend=document[:1]) != 0))
            counts = totals[np.searchsorted(self.distinct, ranked)] - np.bincount(run)[run]
            found.append(np.empty(len(keys), np.int64))
            found[-1][order] = np.where(ranked == 0, 0, counts)
        return found


def stupid_backoff(grams: Grams, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """The sum of log scores of each document's words.

    A word's score is the share of its history's occurrences that it follows,
    for the longest history with which it occurs in other documents, times
    BACKOFF for every word by which the history was shortened. A word that no
    other document has counts as a last step below single words. An n-gram
    whose history no other document has is unseen too: its count can only come
    from another n-gram with the same key.
    """
    others = np.maximum(corpus_words - grams.lengths, 1)[grams.document]
    counts = grams.elsewhere(totals)
    longest = np.minimum(grams.position + 1, len(counts))
    score = longest * math.log(BACKOFF) - np.log(others)
    for n, count in enumerate(counts, start=1):
        history = others if n == 1 else np.concatenate([[1], counts[n - 2][:-1]])[:len(count)]
        seen = (count > 0) & (history > 0)
        score[seen] = (np.log(count[seen] / history[seen]) + (longest[seen] - n) * math.log(BACKOFF))
    return np.bincount(grams.document, score, len(grams.lengths))


def score_documents(docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Stupid-backoff score of every document under the n-grams of all other documents.

    Needs the columns doc_id and text; others are ignored. Words are lower-cased
    and end at white space. A document's own n-grams don't count for it, but an
    exact copy in another row does. A null, empty or blank text has no words,
    log_score 0 and no mean. Repeated rows are returned as often as they occur.
    An empty table gives an empty result.

    Documents are dealt to blocks. Each block counts its n-grams and sends the
    counts to the bucket of their hash; a bucket adds up what all blocks sent,
    and answers each with the totals of its own n-grams. So a frequent n-gram
    travels once per block, not once per occurrence. N-grams travel as 64-bit
    fingerprints.

    Returns doc_id, n_words, log_score and mean_log_score (per word).
    """
    def measure(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [text or "" for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"words": [sum(len(text.lower().split()) for text in texts)],
                                              "chars": [sum(map(len, texts))]})

    size = docs.select("text").mapInArrow(measure, "words long, chars long").agg(F.sum("words"), F.sum("chars")).first()
    corpus_words, blocks = size[0] or 0, max(1, math.ceil((size[1] or 0) / block_bytes))
    width = (1 << 64) // blocks + 1

    def count(rows):
        grams = Grams(rows["text"].tolist(), order)
        bounds = np.searchsorted(grams.distinct, np.array([i * width for i in range(1, blocks)], np.uint64))
        parts = zip(np.split(grams.distinct, bounds), np.split(grams.counts, bounds))
        found = [(i, _packed_keys(keys), _packed(counts)) for i, (keys, counts) in enumerate(parts) if len(keys)]
        frame = pd.DataFrame(found, columns=["bucket", "keys", "counts"])
        return frame.assign(block=rows["block"].iloc[0])[["bucket", "block", "keys", "counts"]]

    def total(rows):
        keys = [_unpacked_keys(data) for data in rows["keys"]]
        gram, _ = pd.factorize(np.concatenate(keys))
        totals = np.bincount(gram, np.concatenate([_unpacked(data) for data in rows["counts"]]))
        totals = totals.astype(np.uint64)[gram]
        parts = np.split(totals, np.cumsum([len(key) for key in keys])[:-1])
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "totals": map(_packed, parts)})

    def score(rows, replies):
        grams = Grams(rows["text"].tolist(), order)
        parts = [_unpacked(data) for data in replies.sort_values("bucket")["totals"]]
        totals = np.concatenate([np.empty(0, np.uint64), *parts]).astype(np.int64)
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "n_words": grams.lengths,
                             "log_score": stupid_backoff(grams, totals, corpus_words)})

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    replies = dealt.groupBy("block").applyInPandas(count, REQUESTS).groupBy("bucket").applyInPandas(total, REPLIES)
    scored = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(score, SCORES)
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
