"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from linkloom.llm.pretokens import SPLIT_PATTERN
from linkloom.llm.vocabulary import DEFAULT_JSON_FILE, DEFAULT_RANK_FILE


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_spans(
    texts: list[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    docs = list(map(as_bytes, texts))
    ngram_counts = Counter(
        doc[i : i + width] for doc in docs for i in range(len(doc) - width + 1)
    )
    results = []
    for content in docs:
        mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            if ngram_counts[content[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        remaining = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = as_bytes(text).lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def near_duplicates(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Cluster rows by Jaccard similarity and return each row's ID, shingle count and cluster ID."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and not a.isdisjoint(b):
            if 100 * len(a & b) >= threshold_pct * len(a | b):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    doc_labels = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(doc_labels, reverse=True)}
    return [
        (row[0], len(s), min_ids.get(label))
        for row, s, label in zip(rows, shingle_sets, labels)
    ]


def benchmark_hits(text: str | None, items: list[tuple], width: int = 13) -> tuple:
    """Return the text's word count, matched word positions and matched benchmark item IDs."""

    def tokenize(content: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", as_bytes(content).lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(width, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def rank_encoder(name: str = DEFAULT_RANK_FILE) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def json_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_JSON_FILE))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return list(map(len, encoded))
