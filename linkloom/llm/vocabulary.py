"""Loaders for byte-level BPE tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np

# Default file names, resolved against $TOKENIZER_DIR when no path is given.
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
DEFAULT_JSON_FILE = "byte_bpe_50k.json"
# Byte values that map to themselves in a JSON tokenizer's byte-to-Unicode encoding.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Their size is bounded by the file, so every task gets a copy."""

    # Token bytes, indexed by token id.
    tokens: list[bytes]
    # Token id of each single byte.
    byte_ids: np.ndarray
    # Rows of (left id, right id, rank, merged id). Lower ranks merge first.
    merges: np.ndarray
    # Whether a word found in the vocabulary is encoded directly, skipping merges.
    takes_whole_words: bool
    # Special tokens, which are encoded as a single token wherever they occur.
    special: tuple[str, ...] = ()


def read_rank_file(path: str | None = None) -> Vocabulary:
    """Read one base64 token and rank per line. Any pair that concatenates to a token may merge."""
    lines = map(
        bytes.split, _resolve_path(path, DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ids = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return _vocabulary(ids, merges, takes_whole_words=True)


def read_json_file(path: str | None = None) -> Vocabulary:
    """Read a JSON tokenizer file, in which only the listed pairs merge, in the order listed."""
    path = _resolve_path(path, DEFAULT_JSON_FILE)
    config = json.loads(path.read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model = config["model"]
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable, start=256))
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    ]
    ids = {
        token.translate(byte_decoder).encode("latin-1"): idx
        for token, idx in vocab.items()
    }
    special = tuple(token["content"] for token in config["added_tokens"])
    return _vocabulary(ids, merges, bool(model.get("ignore_merges")))._replace(
        special=special
    )


def _resolve_path(path: str | None, default_name: str) -> Path:
    if path:
        return Path(path)
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"give a path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _vocabulary(
    ids: dict[bytes, int], merges: list[tuple], takes_whole_words: bool
) -> Vocabulary:
    tokens = [b""] * (max(ids.values()) + 1)
    for token, idx in ids.items():
        tokens[idx] = token
    byte_ids = np.array([ids[bytes([value])] for value in range(256)], np.int32)
    merge_rows = np.array(merges, np.int32).reshape(-1, 4)
    return Vocabulary(tokens, byte_ids, merge_rows, takes_whole_words)
