"""A common interface for pretrained tokenizers: encode texts as token ids and map each id to its bytes.

Both implementations prepend a space to the text and add no special tokens. They are built from file contents
rather than paths, so only the driver needs access to the files.
"""

import json
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES), 0x100)
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(Protocol):
    """Tokenizer interface. ``spellings`` holds the bytes of each token, indexed by token id."""

    spellings: pa.Array

    def encode(self, text: str) -> np.ndarray: ...


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    If it uses standard pre-tokenization and its ids follow merge order, encoding uses tiktoken, which produces
    the same ids about five times as fast.
    """

    def __init__(self, content: bytes) -> None:
        self._content = content
        config = json.loads(content)
        vocab = config["model"]["vocab"]
        ranks = {
            token.translate(_NON_PRINTABLE_BYTES).encode("latin-1", "replace"): rank
            for token, rank in vocab.items()
        }
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes |= {rank: token_bytes for token_bytes, rank in ranks.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._by_rank = None
        if _is_tiktoken_compatible(config):
            self._by_rank = tiktoken.Encoding(
                "own", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self._by_rank is not None:
            try:
                return self._by_rank.encode_to_numpy(f" {text}", disallowed_special=())
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
                pass
        return np.array(
            self._by_merges.encode(f" {text}", add_special_tokens=False).ids, np.uint32
        )


def _is_tiktoken_compatible(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and all(token["special"] for token in config["added_tokens"])
        and merge_ids == list(range(256, 256 + len(merge_ids)))
    )


class SentencePieceModel:
    """A SentencePiece model, which adds the leading space itself."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, text: str) -> np.ndarray:
        return self._model.encode_as_numpy(text)


def load_vocabulary(content: bytes) -> Vocabulary:
    return (
        ByteLevelBpe(content)
        if content.lstrip().startswith(b"{")
        else SentencePieceModel(content)
    )
