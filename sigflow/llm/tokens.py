"""Byte-level BPE ids of whole texts, as bytes, with a bounded memory of the words met before."""

from __future__ import annotations

import base64
import functools
import os
from array import array

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's publisher splits text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = bytes(4)
# Stands in a text for an id of its own, which the ranks don't hold.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", (50256).to_bytes(4, "little")
_REMEMBERED = 300_000


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file, read on the driver so that tasks need no copy of it (under 1 MB)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class Encoder:
    """Texts to token ids, each id four bytes, least byte first.

    A space between two other characters always begins a new piece of the split
    pattern, so the text between such spaces is encoded on its own and looked up
    when it comes again.  The words met first, among them the frequent ones, are
    remembered; the rest are encoded each time.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.seen: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        return SPECIAL_ID.join(map(self._encode_plain, (text or "").split(SPECIAL_TOKEN)))

    def _encode_plain(self, text: str) -> bytes:
        seen, out, before = self.seen, [], ""
        for word in text.split(" "):
            ids = seen.get(word) if before else None
            if ids is None:
                if not word or word[0].isspace() or word[-1].isspace():
                    # White space meets white space: how it splits depends on the neighbours.
                    return self._ids(text) if text else b""
                ids = self._ids(before + word)
                if before and len(seen) < _REMEMBERED and len(word) < 64:
                    seen[word] = ids
            out.append(ids)
            before = " "
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for each Python process."""
    return Encoder(ranks)
