"""Loaders for public tokenizer files, which are read on the driver and serialized with tasks."""

import base64
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenization pattern for byte-level BPE. The non-capturing group does not affect matches; it
# lets tiktoken evaluate those alternatives in one step, separately from the lookahead.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Very long runs overflow tiktoken's stack, and regex engines disagree on new Unicode characters.
_UNUSUAL_TEXT_PATTERN = r"[^ ]{500}|[\s\v\x85\p{Z}]{500}|[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"

CONTINUATION_PREFIX = "##"


def get_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to `filename` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / filename


class Encoder:
    """Encodes text as token IDs using a `tokenizers` file, without adding special tokens.

    `ranks_file` optionally provides the same byte-level vocabulary as tiktoken ranks, enabling a
    fast path that produces identical IDs about seven times as fast. Texts that contain added tokens
    or match `_UNUSUAL_TEXT_PATTERN` always fall back to `tokenizers`.
    """

    def __init__(
        self, tokenizer_file: str | Path, ranks_file: str | Path | None = None
    ):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._ranks = Path(ranks_file).read_bytes() if ranks_file else None
        self._added = [
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        ]

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_definition", "_ranks", "_added")}

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _is_ordinary(self, texts: pa.Array) -> list[bool]:
        if self._ranks is None:
            return [False] * len(texts)
        needs_fallback = pc.match_substring_regex(texts, _UNUSUAL_TEXT_PATTERN)
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(texts, token))
        return pc.invert(needs_fallback).to_pylist()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a uint32 array of token IDs for each text."""
        return [
            (
                self._fast.encode_to_numpy(text, disallowed_special=())
                if use_fast_path
                else np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )
            )
            for text, use_fast_path in zip(
                texts.to_pylist(), self._is_ordinary(texts), strict=True
            )
        ]


def load_word_pieces(model_file: str | Path) -> list[str]:
    """Load a SentencePiece model as a WordPiece vocabulary.

    Pieces with a leading space marker are word-initial; the rest are continuations and are
    prefixed with `CONTINUATION_PREFIX`. A single character may be both.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    pieces = set()
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix("▁")
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if is_special or not subword or "▁" in subword:
            continue
        if subword == piece:
            pieces.add(CONTINUATION_PREFIX + subword)
        if (subword != piece or len(subword) == 1) and not subword.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(subword)
    return sorted(pieces)
