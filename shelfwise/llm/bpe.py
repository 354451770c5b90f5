"""Encodes whole texts, however long, by joining the encodings of their parts, and decodes them again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.codec import load_codec, pack_ids

ENCODED = "doc_id long, tokens binary, decoded binary"
#: Texts are cut into parts of this many characters before encoding.
PART_CHARS = 32768


def join_encodings(left: list[int], right: list[int], encode: Callable, decode: Callable) -> list[int]:
    """The encoding of two adjoining texts, from the encoding of each.

    The tokens around the join are decoded and encoded again as one text. If
    the new tokens begin and end with the tokens that each side already had,
    everything further out stands as it is. If not, the window doubles; at its
    widest it covers both sides entirely.
    """
    width, agreed = 8, 3
    while left and right:
        a, b = left[-width:], right[:width]
        all_left, all_right = len(a) == len(left), len(b) == len(right)
        try:
            middle = encode(decode(a + b).decode("utf-8"))
        except UnicodeDecodeError:  # the window cuts a character
            middle = []
        if (all_left or middle[:agreed] == a[:agreed]) and (all_right or middle[-agreed:] == b[-agreed:]) and middle:
            return left[:len(left) - len(a)] + middle + right[len(b):]
        width *= 2
    return left or right


def concatenate(parts: list[list[int]], encode: Callable, decode: Callable) -> list[int]:
    """Join neighbouring parts pair by pair until one encoding is left."""
    while len(parts) > 1:
        parts = [join_encodings(parts[i], parts[i + 1], encode, decode) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0] if parts else []


def encode_documents(docs: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    Needs the columns doc_id and text; others are ignored. A null text counts
    as empty and has no tokens. Repeated rows are returned as often as they
    occur. An empty table gives an empty result.

    Texts of up to `part_chars` characters are encoded where they are read.
    Longer ones are cut into parts that separate tasks encode; the encodings of
    neighbouring parts are then joined, halves of halves first.

    Returns doc_id, tokens (little-endian unsigned 32-bit ids), decoded (UTF-8).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars

    def encode_whole(batches: Iterator) -> Iterator:
        import pyarrow as pa

        codec = load_codec(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [codec.encode(text) for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(map(pack_ids, ids), pa.binary()),
                     pa.array(map(codec.decode, ids), pa.binary())], names=["doc_id", "tokens", "decoded"])

    def encode_parts(batches: Iterator) -> Iterator:
        import pyarrow as pa

        codec = load_codec(tokenizer_file)
        for batch in batches:
            ids = [codec.encode(text) for text in batch.column("part").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "digest", "copies", "position")),
                 pa.array(map(pack_ids, ids), pa.binary())],
                names=["doc_id", "digest", "copies", "position", "tokens"])

    def join_parts(rows):
        import numpy as np
        import pandas as pd

        codec = load_codec(tokenizer_file)
        parts = [np.frombuffer(tokens, "<u4").tolist() for tokens in rows.sort_values("position")["tokens"]]
        ids = concatenate(parts, codec.encode, codec.decode)
        return pd.DataFrame({"doc_id": rows["doc_id"][:1], "copies": rows["copies"][:1],
                             "tokens": [pack_ids(ids)], "decoded": [codec.decode(ids)]})

    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(part_chars))
    parts = (texts.filter(is_long)
             .groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
             .select("doc_id", F.sha2("text", 256).alias("digest"), "copies", "text",
                     F.posexplode(starts).alias("position", "start"))
             .select("doc_id", "digest", "copies", "position",
                     F.substring("text", F.col("start") + 1, F.lit(part_chars)).alias("part"))
             .repartition("doc_id", "digest", "position")
             .mapInArrow(encode_parts, "doc_id long, digest string, copies long, position int, tokens binary"))
    joined = (parts.groupBy("doc_id", "digest")
              .applyInPandas(join_parts, "doc_id long, copies long, tokens binary, decoded binary")
              .select("doc_id", "tokens", "decoded", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .drop("copy"))
    return texts.filter(~is_long).mapInArrow(encode_whole, ENCODED).unionByName(joined)
