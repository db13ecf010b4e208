"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_LENGTH = 1024


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes a full text to the same ids as ``tokenizers``, without adding special tokens.

    The encoder embeds its vocabulary, so executors do not need a copy of the file. Plain byte-level
    BPE vocabularies use ``tiktoken``, which produces the same ids several times faster. Texts that
    contain a special token or a very long run fall back to ``tokenizers``.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _extract_merge_ranks(config)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids as unsigned 32-bit integers."""
        if (
            self._ranks
            and not any(token in text for token in self._added)
            and not _has_long_run(text)
        ):
            return self._by_ranks.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        # Without special tokens, tiktoken matches an empty one at every byte, which is slow.
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )


def _has_long_run(text: str) -> bool:
    """Check for a long run with no spaces or only whitespace; ``tiktoken`` is slow on those."""
    chunks = (
        text[end - _LONG_RUN_LENGTH : end]
        for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
    )
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive characters from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
