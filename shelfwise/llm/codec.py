"""Byte-level BPE encoding and decoding from a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes one vocabulary; token ids are exactly those of the `tokenizers` library.

    A plain byte-level BPE file runs on tiktoken, which gives the same ids
    several times faster; any other kind of file runs on `tokenizers` itself.
    Truncation and padding stay off, and no special tokens are added.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and not spec.get("normalizer") and not model.get("dropout")
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])))
        if plain:
            import tiktoken

            letters = _byte_alphabet()
            ranks = {bytes(letters[c] for c in token): i
                     for token, i in model["vocab"].items() if token not in added}
            fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens=added)
            self.encode = lambda text: fast.encode(text, allowed_special="all")
            self.decode = fast.decode_bytes
        else:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(path)
            slow.no_truncation()
            slow.no_padding()
            self.encode = lambda text: slow.encode(text, add_special_tokens=False).ids
            self.decode = lambda ids: slow.decode(ids, skip_special_tokens=False).encode()


@lru_cache(maxsize=2)
def load_codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once per Python worker."""
    return Codec(path)


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    import sys

    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()
