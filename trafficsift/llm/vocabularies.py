"""Readers for the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import sentencepiece


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_bpe_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE rank file into a token-to-id mapping."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def read_sentencepiece_vocab(path: str) -> dict[bytes, float]:
    """Read a SentencePiece model's pieces and probabilities; a space marks the start of a word.

    Unigram model scores are log probabilities. BPE model scores only rank the pieces by
    frequency, so they are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        weights = np.exp(scores)
    pieces = defaultdict(float)
    for i, probability in zip(ids, weights / weights.sum()):
        pieces[model.id_to_piece(i).replace("▁", " ").encode()] += probability
    return dict(pieces)
