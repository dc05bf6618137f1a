"""Encoders for the public tokenizer files, loaded once per process."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def byte_ranks(folder: str) -> dict[bytes, int]:
    """The bytes and the id of every ordinary token of ``byte_bpe_50k``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def byte_encoder(folder: str, specials: bool) -> Callable[[str], np.ndarray]:
    """Text to ids of ``byte_bpe_50k``; ``specials`` tells whether special strings get their own id.

    The fast encoder gives up on very long runs of white space. Such texts go
    through the slower one, which gives the same ids.
    """
    fast = tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT, mergeable_ranks=byte_ranks(folder), special_tokens=END_OF_TEXT
    )
    slow = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    slow.encode_special_tokens = not specials
    allowed = {"allowed_special": "all"} if specials else {"disallowed_special": ()}

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, **allowed)
        except ValueError:
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@lru_cache(maxsize=2)
def piece_encoder(folder: str) -> sentencepiece.SentencePieceProcessor:
    """The encoder of ``piece_bpe_32k``."""
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@lru_cache(maxsize=2)
def piece_bytes(folder: str) -> list[bytes]:
    """The text that each id of ``piece_bpe_32k`` stands for, as UTF-8."""
    pieces = piece_encoder(folder)
    return [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        for i in range(pieces.vocab_size())
        for piece in [pieces.id_to_piece(i)]
    ]
