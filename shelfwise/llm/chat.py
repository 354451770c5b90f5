"""Turns conversations into training text with a loss mask on what the assistant says."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn reads <turn>role<text>what was said</turn>. Each marker is one token.
OPEN, SAY, CLOSE = MARKERS = ("<turn>", "<text>", "</turn>")
#: A longer conversation goes on in a new block of whole turns.
BLOCK_CHARS = 1 << 20
BLOCKS = "conv_id long, block long, n_turns long, text string, tokens binary, loss_mask binary"
READ = "conv_id long, block long, n_turns long, turns string, learned string, formatted_chars long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


class Template:
    """Writes turns with markers around them, and reads them back.

    A control string inside a role or text gets a backslash after its first
    character, and one more where it has some already, so none is left that a
    reader or tokenizer could take for real, and nothing is lost.
    """

    def __init__(self, controls: Iterable[str]) -> None:
        parts = [(re.escape(control[0]), re.escape(control[1:])) for control in sorted(controls)]
        self._plain = re.compile("|".join(rf"{head}(?=\\*{rest})" for head, rest in parts))
        self._escaped = re.compile("(" + "|".join(rf"{head}(?=\\+{rest})" for head, rest in parts) + r")\\")
        self._turn = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
        """The text of a conversation, and where each turn's words start and end in it: start, end, start, ..."""
        parts, bounds, at = [], [], 0
        for role, said in turns:
            head, said = f"{OPEN}{self.escape(role)}{SAY}", self.escape(said)
            bounds += [at + len(head), at + len(head) + len(said)]
            parts += [head, said, CLOSE]
            at = bounds[-1] + len(CLOSE)
        return "".join(parts), bounds

    def parse(self, text: str) -> list[tuple[str, str]]:
        return [(self.unescape(role), self.unescape(said)) for role, said in self._turn.findall(text)]


@lru_cache(maxsize=2)
def load_chat(path: str):
    """The tokenizer of a vocabulary file with the markers added after its last id, and the template that fits it."""
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False) for marker in MARKERS])
    return tokenizer, Template(token.content for token in tokenizer.get_added_tokens_decoder().values())


def loss_mask(offsets: list[tuple[int, int]], bounds: list[int], learned: list[bool]):
    """Which tokens lie in the words of a learned turn, as an array of 0 and 1.

    offsets: where each token starts and ends in the text. Both these and the
    turns' spans are sorted, so a binary search finds each span's first token
    and the first one behind it. The markers keep tokens from reaching over an
    edge of a span.
    """
    import numpy as np

    starts, spans = np.array(offsets, np.int64).reshape(-1, 2)[:, 0], np.array(bounds, np.int64).reshape(-1, 2)
    edges = np.searchsorted(starts, spans[np.array(learned, bool)])
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, edges[:, 0], 1)
    np.add.at(steps, edges[:, 1], -1)
    return np.cumsum(steps[:-1]).astype(np.uint8)


def format_conversations(turns: DataFrame, tokenizer_file: str, learn: str = "assistant",
                         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Render every conversation, encode it once, and mark the tokens that a model should learn to write.

    Needs conv_id, turn, role and text; other columns are ignored. Turns are
    taken by turn, those without one last, ties by role and text. A null role or text
    counts as empty, and rows without a conv_id form one conversation. Repeated
    rows are turns of their own. An empty table gives an empty result.

    Learned are the words of turns whose role is `learn`, without the markers
    around them. Control strings inside roles and texts are escaped, so no text
    can pose as another turn.

    Returns one row per block of turns: conv_id, block (grows with the turns),
    n_turns, text, tokens (little-endian unsigned 32-bit ids) and loss_mask (a
    byte per token, 0 or 1). Most conversations are one block. One that is very
    long, or lies on the border between two tasks, is cut between turns, where
    the markers keep its tokens the same; so no task holds a huge conversation.
    """
    def form(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        tokenizer, template = load_chat(tokenizer_file)

        def block(conv_id: int, first: int, turns: list[tuple[str, str]]):
            text, bounds = template.render(turns)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            mask = loss_mask(encoded.offsets, bounds, [role == learn for role, _ in turns])
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id], pa.int64()), "block": [first], "n_turns": [len(turns)], "text": [text],
                "tokens": [np.array(encoded.ids, "<u4").tobytes()], "loss_mask": [mask.tobytes()]})

        now, waiting, size = None, [], 0
        for batch in batches:
            for conv_id, row, role, said in zip(*(column.to_pylist() for column in batch.columns)):
                if waiting and (conv_id != now[0] or size + len(said) > block_chars):
                    yield block(*now, waiting)
                    waiting, size = [], 0
                if not waiting:
                    now = (conv_id, row)
                waiting.append((role, said))
                size += len(said)
        if waiting:
            yield block(*now, waiting)

    order = [F.asc("conv_id"), F.asc_nulls_last("turn")]
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order, "role", "text"))
    return ordered.select("conv_id", F.monotonically_increasing_id().alias("row"), "role", "text").mapInArrow(form, BLOCKS)


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What formatted conversations hold, read from their text, tokens and loss masks alone.

    Returns per conversation: n_turns; turns_sha256, over role, line feed, text
    and line feed of each turn; loss_chars and loss_sha256, of all text under the
    loss mask; and formatted_chars. Blocks of one conversation are digested one
    after another, so a long one needs no more memory.
    """
    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        tokenizer, template = load_chat(tokenizer_file)

        def learned(tokens: bytes, mask: bytes) -> str:
            ids, edges = np.frombuffer(tokens, "<u4"), np.flatnonzero(np.diff(np.frombuffer(mask, np.int8), prepend=0, append=0))
            return "".join(template.unescape(tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False))
                           for start, end in edges.reshape(-1, 2))

        for batch in batches:
            texts = batch.column("text").to_pylist()
            turns = [template.parse(text) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "block": batch.column("block"), "n_turns": [len(t) for t in turns],
                "turns": ["".join(f"{role}\n{said}\n" for role, said in t) for t in turns],
                "learned": list(map(learned, batch.column("tokens").to_pylist(), batch.column("loss_mask").to_pylist())),
                "formatted_chars": [len(text) for text in texts]})

    def digest(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conv_id, blocks in groupby(rows, key=lambda row: row[0]):
            said, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, count, turns, learned, length in blocks:
                said.update(turns.encode())
                loss.update(learned.encode())
                n_turns, loss_chars, chars = n_turns + count, loss_chars + len(learned), chars + length
            out.append((conv_id, n_turns, said.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (formatted.mapInArrow(read, READ).repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInArrow(digest, DIGESTS))
