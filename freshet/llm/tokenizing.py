"""Versioned token counters. A tokenizer's version changes whenever its counts could change."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from freshet.llm.expressions import count_words

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{1000,}}+(?=.)"
)
_LONG_TEXT_THRESHOLD = 100_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer ``version`` and a ``counts`` function that builds the token count expression for non-null text."""

    version: str
    counts: Callable[[Column], Column]


def whitespace_tokenizer() -> Tokenizer:
    """Return a tokenizer that splits on ASCII whitespace."""
    return Tokenizer("words@1", count_words)


def load_tokenizer(filename: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a ``.tiktoken`` rank file or SentencePiece ``.model`` from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file is read on the driver and shipped with the job, so executors need no local copy. The version combines the
    file's stem and a content hash. Strings that look like special tokens are treated as ordinary text.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
    vocabulary = path.read_bytes()
    make_counter = {
        ".tiktoken": _make_bpe_counter,
        ".model": _make_sentencepiece_counter,
    }[path.suffix]

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = make_counter(vocabulary)
        for texts in batches:
            yield pa.array([count_tokens(text.as_py()) for text in texts], pa.int64())

    return Tokenizer(
        f"{path.stem}@{hashlib.sha256(vocabulary).hexdigest()[:8]}", count_tokens_udf
    )


def _make_bpe_counter(vocabulary: bytes) -> Callable[[str], int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "counting", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        # The split pattern overflows the stack on very long whitespace runs. It would emit such a run, minus its last
        # character, as a single pre-token, so apply the BPE merges to those pre-tokens directly.
        runs = (
            _LONG_WHITESPACE_PATTERN.finditer(text + ".")
            if len(text) > _LONG_TEXT_THRESHOLD
            else ()
        )
        boundaries = [
            offset
            for run in runs
            for offset in (run.start(), run.end() - (run.end() < len(text)))
        ]
        parts = [
            text[start:end] for start, end in pairwise([0, *boundaries, len(text)])
        ]
        return sum(
            len((whitespace_encoding if i % 2 else encoding).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    whitespace_ranks = {
        token: rank
        for token, rank in ranks.items()
        if len(token) == 1 or not re.search(rb"[!-~]", token)
    }
    whitespace_encoding = tiktoken.Encoding(
        "blanks", pat_str=r"\s+", mergeable_ranks=whitespace_ranks, special_tokens={}
    )
    return count_tokens


def _make_sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))
