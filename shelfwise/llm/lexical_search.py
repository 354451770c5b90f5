"""Ranks documents by the words they share with short texts, such as questions or benchmark items."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Coordinates of a document's sketch.
SKETCH = 1024
#: Items are searched in blocks of about so many, and of about so many characters; each block reads all documents.
BLOCK_ITEMS, BLOCK_CHARS = 500, 1 << 20
#: Documents are scored in parts of at most so many rows and, but for a longer text, bytes.
PART_ROWS, PART_BYTES = 1000, 4 << 20

#: Letters, digits and every byte beyond ASCII belong to a term, in lower case; the rest separates terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How much a term's occurrences in a document count, in whole numbers, less in longer documents."""
    norm = 75 + 25 * lengths * documents // max(1, words)
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


def weight(documents: int, holding: int) -> int:
    """The rarer a term, the higher its weight."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _parts(batch) -> Iterator[tuple]:
    """First row, terms per document, every term's code, and the text of each code, for parts of a batch."""
    import pyarrow as pa
    import pyarrow.compute as pc

    texts = batch.column("text")
    valid, offsets, data = texts.buffers()
    plain = (data.to_pybytes() if data else b"").translate(_TERM_BYTES)
    texts = pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, pa.py_buffer(plain)], offset=texts.offset)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, "right"))
        stop = min(max(full, at + 1), at + PART_ROWS)
        found = pc.fill_null(pc.ascii_split_whitespace(texts.slice(at, stop - at)), [])
        terms, of = found.flatten(), np.repeat(np.arange(stop - at), pc.list_value_length(found).to_numpy())
        filled = pc.greater(pc.binary_length(terms), 0)  # white space at an end leaves an empty one
        coded = terms.filter(filled).dictionary_encode()
        of = of[filled.to_numpy(zero_copy_only=False)]
        yield at, np.bincount(of, minlength=stop - at), of, coded.indices.to_numpy(), coded.dictionary
        at = stop


class Items:
    """A block of items: their terms, and how often each occurs in each item."""

    def __init__(self, texts: list[str | None]) -> None:
        terms = [Counter((text or "").encode().translate(_TERM_BYTES).split()) for text in texts]
        self.terms = sorted(set().union(*terms))
        place = {term: i for i, term in enumerate(self.terms)}
        self.of_item = [np.array([place[term] for term in found], np.int64) for found in terms]
        self.times = [np.array(list(found.values()), np.int64) for found in terms]

    def places(self, terms) -> np.ndarray:
        """Where each of these texts stands among the items' terms, -1 for others."""
        import pyarrow as pa
        import pyarrow.compute as pc

        known = pa.array([term.decode() for term in self.terms], terms.type)
        return pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()


def _statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and in how many documents each of the items' terms occurs."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        holding, documents, words = np.zeros(len(items.terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, of, codes, terms in _parts(batch):
                documents, words = documents + np.count_nonzero(lengths), words + lengths.sum()
                term = items.places(terms)[codes]
                pairs = np.unique(of[term >= 0] * len(items.terms) + term[term >= 0])
                holding += np.bincount(pairs % max(1, len(items.terms)), minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *seen], "n": [documents, words, *holding[seen]]})

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {row.term: row.n for row in found.collect()}
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(items.terms))], np.int64)


class _Best:
    """The best documents found so far for one item."""

    def __init__(self, count: int) -> None:
        self.count, self.scores, self.ids = count, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """A document below this score can't be among the best."""
        return self.scores[-1] if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.count]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def _search_block(docs: DataFrame, rows: list[Row], count: int) -> DataFrame:
    """The best documents for a block of items, from one pass for statistics and one for scores."""
    items = Items([row.text for row in rows])
    documents, words, holding = _statistics(docs, items)
    weights = np.array([weight(documents, n) for n in holding.tolist()], np.int64)

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        def cells(terms: list) -> np.ndarray:
            return np.fromiter((xxh64_intdigest(term) % SKETCH for term in terms), np.int64, len(terms))

        lookup, own = np.zeros((SKETCH, len(rows))), cells(items.terms)
        for i, (terms, times) in enumerate(zip(items.of_item, items.times)):
            np.add.at(lookup[:, i], own[terms], weights[terms] * times)
        best = [_Best(count) for _ in rows]
        for batch in batches:
            for at, lengths, of, codes, terms in _parts(batch):
                ids = batch.column("doc_id").slice(at, len(lengths)).to_numpy()
                pairs, counts = np.unique(of * max(1, len(terms)) + codes, return_counts=True)
                of, codes = np.divmod(pairs, max(1, len(terms)))
                impact = impacts(counts, lengths[of], documents, words)
                sketches = np.zeros((len(ids), SKETCH))
                np.maximum.at(sketches, (of, cells(terms.to_pylist())[codes]), impact)
                bounds = np.ascontiguousarray((sketches @ lookup).T)
                # The exact impacts of the items' terms, of which rescoring reads single rows.
                term = items.places(terms)[codes]
                exact = np.zeros((len(ids), len(items.terms)), np.int32)
                exact[of[term >= 0], term[term >= 0]] = impact[term >= 0]
                for i in np.flatnonzero(bounds.max(axis=1) >= [found.least() for found in best]):
                    open_rows = np.flatnonzero(bounds[i] >= best[i].least())
                    open_rows = open_rows[np.argsort(-bounds[i, open_rows])]
                    done, step = 0, count
                    while done < len(open_rows) and bounds[i, open_rows[done]] >= best[i].least():
                        some = open_rows[done:done + step]
                        scores = exact[np.ix_(some, items.of_item[i])] @ (weights[items.of_item[i]] * items.times[i])
                        best[i].add(scores, ids[some])
                        done, step = done + step, 2 * step
        found = [(i, doc_id, score) for i, b in enumerate(best) for doc_id, score in zip(b.ids, b.scores)]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)],
                                         names=["item", "doc_id", "score"])

    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
             .mapInArrow(search, "item long, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = F.array(*[F.lit(row.item_id).cast("long") for row in rows])
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select(names[F.col("item").cast("int")].alias("item_id"), "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The `count` documents that best match the words of each item, best first.

    docs needs doc_id and text, items needs item_id and text; other columns are
    ignored. Terms are runs of ASCII letters and digits and of all characters
    beyond ASCII; only A-Z are lower-cased. Rare terms weigh more, further
    occurrences of a term in a document add less and less, and long documents
    need more of them. A null or empty text has no terms: as an item it finds
    nothing. Equal scores go by ascending doc_id. Repeated rows of docs are
    documents of their own; repeated items are answered once, and items that
    share an id but not their text are ranked separately. Documents without an
    id count in the statistics only. Empty tables give an empty result.

    Each document's term impacts are folded into a short sketch that keeps the
    greatest impact per coordinate. Looking an item's terms up in a sketch gives
    a score that the document can't exceed. Documents are scored exactly in
    descending order of that bound, until it falls below the scores of the best
    documents found so far. Every task hands on its own best documents only, so
    no text is shuffled.

    Returns item_id, rank (from 1), doc_id and score (above 0).
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(size[0] / BLOCK_ITEMS), math.ceil(size[1] / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, (_search_block(docs, items.filter(block == i).collect(), count) for i in range(blocks)))
