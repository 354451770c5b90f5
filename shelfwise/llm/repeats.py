"""Finds and removes long byte strings or runs of words that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import drop_stage, stage

#: What identifies a piece of text: its document, that document's digest, and where the piece begins.
PIECE = ["id", "digest", "at"]
#: A key with more rows than this, and more than one in HOT_SHARE of all, is joined without a shuffle.
HOT_ROWS, HOT_SHARE = 10_000, 1000
#: Bytes that part words.
SPACES = b" \t\n\r\v\f"
RUNS = "id long, digest long, at long, weight int, low long, high long, rank long, whole long"


def word_spans(data: bytes):
    """Where each word of a UTF-8 text starts and ends."""
    import numpy as np

    inside = np.ones(256, np.int8)
    inside[list(SPACES)] = 0
    edges = np.flatnonzero(np.diff(inside[np.frombuffer(data, np.uint8)], prepend=0, append=0))
    return edges[::2], edges[1::2]


def packed_words(data: bytes) -> bytes:
    """The words of a text as a row of 32-bit fingerprints."""
    from shelfwise.llm.rolling import WindowHashes

    return WindowHashes(data).of(*word_spans(data)).astype("<u4").tobytes()


def runs_of_starts(data: bytes, prefix: int, length: int, unit: int = 1):
    """Group the starts of all strings of `length` symbols in `data` by the rank of what they have in common.

    Symbols are bytes or, with `unit` 4, packed words. A string's rank is the
    smallest fingerprint of the strings of `prefix` symbols in it, so equal strings have equal ranks, and neighbouring starts mostly take
    theirs from the same place. Returns four arrays with one entry per run of
    starts that do: first start, last start, rank, and the fingerprint of all
    that the run's strings cover.
    """
    import numpy as np

    from shelfwise.llm.rolling import WindowHashes, sliding_minimum

    if len(data) < length * unit:
        return [np.empty(0, np.int64)] * 4
    hashes = WindowHashes(data, unit)
    prefixes = hashes.every(prefix)
    ranks = sliding_minimum(prefixes, length - prefix + 1)
    left_behind = prefixes[:len(ranks) - 1] == ranks[:-1]
    changes = np.flatnonzero((ranks[1:] != ranks[:-1]) | left_behind) + 1
    low = np.concatenate([[0], changes])
    high = np.concatenate([changes, [len(ranks)]]) - 1
    return low, high, ranks[low].view(np.int64), hashes.of(low, high + length).view(np.int64)


def prefix_lengths(length: int) -> list[int]:
    """Growing prefixes, each leaving a quarter of the gap to `length`, which comes last."""
    gap, out = 3 * length // 4, []
    while gap:
        out.append(length - gap)
        gap //= 4
    return [*out, length]


def _rank_runs(pieces: DataFrame, prefix: int, length: int, unit: int) -> DataFrame:
    """The runs of starts in every piece, as positions in its document. pieces: PIECE, weight and text."""
    def rank(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                runs = [runs_of_starts(text.as_py(), prefix, length, unit) for text in part.column("text")]
                of = np.repeat(np.arange(len(runs)), [len(run[0]) for run in runs])
                low, high, ranks, whole = (np.concatenate(column) for column in zip(*runs))
                key = [part.column(name).to_numpy()[of] for name in (*PIECE, "weight")]
                columns = [*key, low + key[2], high + key[2], ranks, whole]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in columns],
                    names=[*PIECE, "weight", "low", "high", "rank", "whole"])

    return pieces.select(*PIECE, "weight", "text").mapInArrow(rank, RUNS)


def _matching(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose key is among `keys`, which say in column n how many rows have it.

    Very common keys are broadcast, so that no task gets all rows of one; there
    are fewer than HOT_SHARE of them.
    """
    rows_in_all, most = keys.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    limit = max(HOT_ROWS, rows_in_all / HOT_SHARE)
    others = keys.filter(F.col("n") <= limit).select(*on)
    if most <= limit:
        return rows.join(others, on, "left_semi")
    hot = keys.filter(F.col("n") > limit).select(*on, F.lit(True).alias("hot"))
    marked = rows.join(F.broadcast(hot), on, "left")
    return marked.filter("hot").drop("hot").unionByName(
        marked.filter("hot is null").drop("hot").join(others, on, "left_semi"))


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into those that repeat as a whole and those that may still repeat in part.

    Runs that have a rank for themselves are unique and go first, which is most
    of them. Of those whose rank goes with several contents, one of each content
    stays to be compared further; its weight is 2 if it occurs more than once.
    """
    common = runs.groupBy("rank").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).filter("weight > 1")
    common = stage(common.select("rank", "n"), "repeat-keys")
    runs = stage(_matching(runs, common, ["rank"]), "repeat-ranks")
    contents = stage(runs.groupBy("rank", "whole").agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"), F.count("*").alias("n"),
        *[F.first(name).alias(name) for name in (*PIECE, "low", "high")]), "repeat-contents")
    repeated = _matching(runs.filter("weight = 1"), contents.filter("weight = 2"), ["rank", "whole"])
    shared = contents.groupBy("rank").agg(F.count("*").alias("n")).filter("n > 1")
    open_runs = _matching(contents, shared, ["rank"]).select(*PIECE, "weight", "low", "high")
    return repeated.select("id", "digest", "low", "high"), open_runs


def _cut(pieces: DataFrame, runs: DataFrame, length: int, unit: int) -> DataFrame:
    """A new piece for each run: what its strings cover."""
    by_piece = runs.groupBy(*PIECE).agg(F.collect_list(F.struct("low", "high", "weight")).alias("runs"))
    cut = F.transform("runs", lambda run: F.struct(
        run.low.alias("at"), run.weight.alias("weight"),
        F.substring(F.col("text"), ((run.low - F.col("at")) * unit + 1).cast("int"),
                    ((run.high - run.low + length) * unit).cast("int")).alias("text")))
    return (pieces.join(by_piece.hint("shuffle_hash"), PIECE)
            .select("id", "digest", F.explode(cut).alias("cut")).select("id", "digest", "cut.*"))


def repeated_starts(texts: DataFrame, length: int, unit: int = 1) -> DataFrame:
    """Where strings of `length` symbols start that also start elsewhere: id, digest, and ranges low to high.

    texts: id, digest and text as a row of bytes or packed words. Prefix doubling with sampled ranks:
    strings are ranked by a short prefix, those that share their rank with no
    other are dropped, and the rest are ranked again by ever longer prefixes up
    to their whole length. A run of neighbouring strings with one rank is one
    row, and of equal runs only one goes on, so each round sees little of what
    the round before it saw.
    """
    pieces = texts.select("id", "digest", F.lit(0).cast("long").alias("at"), F.lit(1).alias("weight"), "text")
    found = None
    for prefix in prefix_lengths(length):
        runs = stage(_rank_runs(pieces, prefix, length, unit), "repeat-runs")
        repeated, open_runs = _settle(runs)
        drop_stage(runs)  # what goes on is written anew, and it is the largest table
        found = repeated if found is None else found.union(repeated)
        if prefix < length:
            pieces = stage(_cut(pieces, open_runs, length, unit), "repeat-pieces")
    return found


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row of `texts` as it was, its text, and the ranges of its repeated starts (null if there are none)."""
    runs = runs.groupBy("id", "digest").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    return texts.join(runs.hint("shuffle_hash"), ["id", "digest"], "left").select("row.*", "text", "runs")


def _without(docs: DataFrame, carry: tuple[str, ...], length: int, word: bool) -> DataFrame:
    """Every text without its repeated strings of `length` bytes or words."""
    def covered(size: int, runs):
        """Which symbols lie in a repeated string."""
        import numpy as np

        steps = np.zeros(size + 1, np.int32)
        np.add.at(steps, runs[0].to_numpy(), 1)
        np.add.at(steps, runs[1].to_numpy() + length, -1)
        return np.cumsum(steps[:-1]) > 0

    def keep(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        names = ["doc_id", *carry, "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, rows = batch.slice(begin, 500), []
                for text, runs in zip(part.column("text"), part.column("runs")):
                    data = text.as_py()
                    if not runs.is_valid:
                        rows.append((len(data), 0, 0, data))
                        continue
                    runs = runs.values.flatten()
                    if word:  # a word goes with the white space behind it
                        starts, _ = word_spans(data)
                        gone = np.repeat(np.concatenate([[False], covered(len(starts), runs)]),
                                         np.diff(starts, prepend=0, append=len(data)))
                    else:
                        gone = covered(len(data), runs)
                    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    rows.append((len(data), len(data) - len(kept), spans, kept))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-2], *(pa.array(column, pa.binary() if i == 3 else pa.int64())
                                           for i, column in enumerate(zip(*rows)))], names=names)

    text, doc_id = F.coalesce("text", F.lit("")), F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(doc_id, F.xxhash64(text)).alias("id"), F.xxhash64(text).alias("digest"),
                        F.struct(doc_id.alias("doc_id"), *carry).alias("row"), text.cast("binary").alias("text"))
    plain = texts.select("id", "digest", "text")
    runs = repeated_starts(_in_words(plain), length, unit=4) if word else repeated_starts(plain, length)
    joined = _with_runs(texts, runs)
    schema = joined.drop("text", "runs").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return joined.mapInArrow(keep, schema.add("kept", "binary"))


def _in_words(texts: DataFrame) -> DataFrame:
    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            words = pa.array((packed_words(text.as_py()) for text in batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), words], names=["id", "digest", "text"])

    return texts.mapInArrow(pack, "id long, digest long, text binary")


def remove_repeats(docs: DataFrame, length: int = 400, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove from every text the bytes that lie in a string of `length` bytes which also starts anywhere else.

    Needs the columns doc_id and text; of others only those in `carry` are
    returned. Texts are compared as UTF-8 bytes; strings do not cross documents,
    but may repeat and overlap within one. All copies are removed. A null text
    counts as empty. Repeated rows are repeats of each other. An empty table
    gives an empty result.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept
    (the remaining bytes, joined).
    """
    return _without(docs, carry, length, word=False)


def remove_repeated_passages(docs: DataFrame, words: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove from every text the words that lie in a run of so many words which also starts anywhere else.

    As `remove_repeats`, but passages are compared word by word, so how long
    the words are and what white space parts them makes no difference. Words end
    at ASCII white space. A removed word takes the white space behind it along,
    and a text without repeated passages stays exactly as it is.
    """
    return _without(docs, carry, words, word=True)
