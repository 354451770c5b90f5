"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.components import connected_components
from shelfwise.session import stage

BITS = 64
HASH_SEED = 42
#: A bucket with more fingerprints than this is compared through flipped bits instead of pair by pair.
PAIRWISE_BUCKET = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half of their 64-bit hashes.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:])], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one avoids any `distance` differing bits.

    Every bit position gets a vector of distance + 1 binary digits. A mask
    keeps the positions whose vector has an even product with the mask's own
    non-zero vector. Any `distance` positions leave at least one such vector
    that is even with all of them; the mask below keeps the others out, so two
    fingerprints within the distance agree on all of its bits.
    """
    width = distance + 1
    labels = [1 + (i * 0x9E3779B1 >> 7) % ((1 << width) - 1) for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & vector).bit_count() % 2)
            for vector in range(1, 1 << width)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs a, b of different fingerprints that join all fingerprints within `distance` bits of each other.

    Small buckets give every pair within the distance. The fingerprints of large
    buckets are written once as they are and once with each bit flipped. Two of
    them differ in one bit if a flip of one is the other, and in at most two if
    they share such a neighbour; all that share one are linked to the smallest,
    which connects them as the pairs would, without forming the pairs.
    """
    tables = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(distance)])
    keyed = prints.select("print", F.posexplode(tables).alias("table", "mask")).select(
        "print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("bucket"))
    keyed = stage(keyed, "simhash-buckets")
    sizes = keyed.groupBy("table", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
    small = keyed.join(sizes.filter(F.col("size") <= PAIRWISE_BUCKET), ["table", "bucket"])
    pairs = (small.select("table", "bucket", F.col("print").alias("a"))
             .join(small.select("table", "bucket", F.col("print").alias("b")), ["table", "bucket"])
             .filter((F.col("a") < F.col("b"))
                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    crowded = (keyed.join(sizes.filter(F.col("size") > PAIRWISE_BUCKET), ["table", "bucket"], "left_semi")
               .select("print").distinct())
    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = crowded.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    if distance == 2:
        lowest = near.groupBy("near").agg(F.min("print").alias("a"), F.count("*").alias("size")).filter("size > 1")
        more = near.join(lowest, "near").filter(F.col("print") != F.col("a")).select("a", F.col("print").alias("b"))
    else:
        more = (near.join(crowded.select(F.col("print").alias("near")), "near")
                .filter((F.col("print") < F.col("near")) & (F.lit(distance) > 0))
                .select(F.col("print").alias("a"), F.col("near").alias("b")))
    return pairs.union(more).distinct()


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, digest of the text, and fingerprint of every row."""
    def fingerprints(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(prints.view(np.int64))],
                names=["doc_id", "digest", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")
    return stage(rows.mapInArrow(fingerprints, "doc_id long, digest long, print long"), "simhash-prints")


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """The group of every fingerprint, named by one of its fingerprints: print, component."""
    if not 0 <= distance <= 2:
        raise ValueError("the distance must be 0, 1 or 2 bits")
    distinct = marked.select("print").distinct()
    linked = connected_components(_links(distinct, distance), "a", "b")
    return distinct.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", F.coalesce("component", "print").alias("component"))


def link_documents(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to.

    Needs the columns doc_id and text; others are ignored. Documents link if
    their fingerprints differ in at most `distance` bits (at most 2), and
    groups are what links connect. Null, empty and blank texts have fingerprint
    0 and link like any other. Repeated rows are returned as often as they
    occur. component_id is the smallest non-null doc_id of the group. An empty
    table gives an empty result.

    Covering locality-sensitive hashing finds the pairs: equal fingerprints are
    merged first, and then every pair within the distance agrees on all bits of
    at least one mask.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    marked = _fingerprints(docs, shingle)
    groups = _groups(marked, distance)
    first = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(groups, "print")
    lowest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(lowest, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest doc_id.

    Groups and odd values are as in `link_documents`. A row with a doc_id goes
    before one without; of repeated rows one stays.
    """
    marked = _fingerprints(docs, shingle)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    best = (marked.groupBy("print").agg(F.min(rank).alias("best"))
            .join(_groups(marked, distance), "print").groupBy("component").agg(F.min("best").alias("best")))
    repeated = marked.groupBy("doc_id", "digest").count().filter("count > 1").select("doc_id", "digest", "count")
    chosen = stage(best.select("best.doc_id", "best.digest").alias("b").join(
        repeated.alias("r"), F.expr("b.doc_id <=> r.doc_id and b.digest = r.digest"), "left")
        .select("b.*", F.coalesce("count", F.lit(1)).alias("copies")), "simhash-chosen")
    chosen = chosen.select(F.coalesce("doc_id", "digest").alias("_id"), F.col("digest").alias("_digest"),
                           F.col("copies").alias("_copies"))
    rows = (docs.withColumn("_digest", F.xxhash64("text"))
            .withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), "_digest"))
            .join(chosen.hint("shuffle_hash"), ["_id", "_digest"]))
    once = rows.filter("_copies = 1").union(rows.filter("_copies > 1").dropDuplicates(["_id", "_digest"]))
    return once.select(*docs.columns)
