"""Packs tokenized documents into fixed-length training sequences with next to no padding."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame

from shelfwise.llm.codec import load_codec, pack_ids

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, "
          "sequence_id long, offset long")
ID_BYTES = 4
#: Rows per Arrow batch sent back to Spark.
BATCH_ROWS = 2000


def fullest_subset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to `capacity`, never above it.

    Subset sums are the set bits of one integer: adding a piece of length n is
    a shift by n. The integer before each step is kept, so the counts are read
    back from the best sum. It stops early once `capacity` itself is reached.
    """
    within, reached, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reached))
            reached |= (reached << length) & within
            if reached >> capacity:
                break
        if reached >> capacity:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


class _Packer:
    """Fills sequences from a bounded pool of document remainders."""

    def __init__(self, capacity: int, pool: int, first_id: int) -> None:
        self.capacity, self.pool, self.next_id = capacity, pool, first_id
        self.waiting: dict[int, list[tuple]] = {}  # by length: (doc_id, start, tokens, doc_tokens)
        self.size = self.tokens = 0  # pieces waiting, and their length together
        self.rows: list[tuple] = []

    def _put(self, piece: tuple, sequence: int, offset: int) -> int:
        doc_id, start, tokens, doc_tokens = piece
        length = len(tokens) // ID_BYTES
        self.rows.append((doc_id, start, length, tokens, doc_tokens, sequence, offset))
        return offset + length

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.waiting.setdefault(length, []).append(piece)
        self.size += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.size -= 1
        self.tokens -= length
        return piece

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            offset = self._put(piece, self.next_id, offset)
        self.next_id += 1

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """Full windows of a document become sequences at once; its remainder waits."""
        n, step = len(tokens) // ID_BYTES, self.capacity * ID_BYTES
        whole = len(tokens) - len(tokens) % step
        for at in range(0, whole, step):
            self._emit([(doc_id, at // ID_BYTES, tokens[at:at + step], n)])
        if whole < len(tokens):
            self._wait((doc_id, whole // ID_BYTES, tokens[whole:], n))
        if self.size >= self.pool:
            while self.size > self.pool // 2 and self.tokens >= self.capacity:
                self._fill()

    def _fill(self) -> None:
        """One sequence: the longest remainder, the subset that fits it best, and a cut piece for any slack."""
        chosen = [self._take(max(self.waiting))]
        room = self.capacity - len(chosen[0][2]) // ID_BYTES
        counts = {length: len(pieces) for length, pieces in self.waiting.items()}
        for length, n in fullest_subset(counts, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= length * n
        if room and self.waiting:  # everything left is longer than the slack
            doc_id, start, tokens, n = self._take(min(self.waiting))
            cut = room * ID_BYTES
            chosen.append((doc_id, start, tokens[:cut], n))
            self._wait((doc_id, start + room, tokens[cut:], n))
        self._emit(chosen)

    def finish(self) -> None:
        """Pack the rest; the last, partly filled sequence is cut at powers of two, which need no padding."""
        while self.tokens >= self.capacity:
            self._fill()
        left = self.tokens
        rest = [self._take(length) for length in sorted(self.waiting, reverse=True)
                for _ in range(len(self.waiting[length]))]
        while left:
            room, chosen = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, tokens, n = rest.pop(0)
                cut = min(room, len(tokens) // ID_BYTES)
                chosen.append((doc_id, start, tokens[:cut * ID_BYTES], n))
                room -= cut
                if cut * ID_BYTES < len(tokens):
                    rest.insert(0, (doc_id, start + cut, tokens[cut * ID_BYTES:], n))
            self._emit(chosen)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   pool: int = 4096) -> DataFrame:
    """Cut and combine documents into sequences of `capacity` tokens by minimum bin slack.

    Needs the columns doc_id and text; others are ignored. Each document is its
    token ids and then `end_id`; a null or empty text is `end_id` alone. Every
    token lies in exactly one piece. Repeated rows are packed as often as they
    occur. An empty table gives an empty result.

    Each task packs its own documents as they stream by, so nothing is shuffled
    and memory holds one Arrow batch and `pool` remainders. All sequences are
    full, except that a task's last few tokens form sequences whose lengths are
    powers of two.

    Returns one row per piece: doc_id, start (tokens of the document before
    it), length, tokens (little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, offset (tokens before it in the sequence).
    """
    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("tokens", pa.binary()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64())])
        encode = load_codec(tokenizer_file).encode
        packer = _Packer(capacity, pool, TaskContext.get().partitionId() << 40)

        def flushed(least: int) -> Iterator:
            while len(packer.rows) >= least and packer.rows:
                rows, packer.rows = packer.rows[:BATCH_ROWS], packer.rows[BATCH_ROWS:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, pack_ids([*encode(text.as_py() or ""), end_id]))
                yield from flushed(BATCH_ROWS)
        packer.finish()
        yield from flushed(1)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
