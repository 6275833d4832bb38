"""Byte-level BPE tokens of whole texts, from a public tokenizer's rank file.

No merge crosses a space that is followed by a word, so texts are cut there and each distinct
piece is encoded once per process; the ids of a text are its pieces' ids in a row.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_PIECES = 250_000


class PieceTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANK_FILE), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        known = self._pieces
        try:
            return self._plain(first) + b"".join(map(known.__getitem__, rest))
        except KeyError:
            pass
        if len(known) > _CACHED_PIECES:
            known.clear()
        out = [self._plain(first)]
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                if not piece or piece[0].isspace():  # white space after a space belongs together
                    return self._plain(text)
                ids = known[piece] = self._plain(" " + piece)
            out.append(ids)
        return b"".join(out)


_open: dict[str, PieceTokenizer] = {}


def tokenizer(folder: str) -> PieceTokenizer:
    """The process's tokenizer for ``folder``."""
    if folder not in _open:
        _open[folder] = PieceTokenizer(folder)
    return _open[folder]
