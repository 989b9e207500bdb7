"""Token counts of whole texts by a map-side lookup in two tiers, without moving pre-tokens.

A table of the most frequent pre-tokens and their token counts, gathered from a bounded sample,
travels to every worker. Pre-tokens that it lacks are encoded by the tokenizer library once per
worker and kept in a bounded cache. The table only saves time: counts are the library's own.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm.texts import fit, keep_share, map_texts, worker_state

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK = re.compile(r"\s*\S+|\s+")
#: Characters that Python and the tokenizer don't both take for white space.
UNCLEAR = "\x00\x1c\x1d\x1e\x1f\x85\u180e\u200b\ufeff"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def chunks(text: str) -> list[str]:
    """`text` cut before each run of white space; no token crosses such a cut."""
    if len(text.split()) <= text.count(" ") + text.count("\n"):  # white space in a row or at an end
        return CHUNK.findall(text)
    return text.replace(" ", "\x00 ").split("\x00")


def unclear(text: str) -> bool:
    return any(c in text for c in UNCLEAR)


class TokenCounter:
    """Counts tokens of whole texts; keeps what it has encoded, up to `cache_entries` pre-tokens."""

    def __init__(self, vocabulary: bytes, frequent: dict[str, int], cache_entries: int = 400_000):
        self.library = Tokenizer.from_str(vocabulary.decode())
        self.letters = byte_letters()
        special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.frequent = frequent
        self.cache: dict[str, int] = {}
        self.cache_entries = cache_entries

    def encode(self, chunk: str) -> int:
        """Tokens of a chunk that no table has."""
        if len(self.cache) >= self.cache_entries:
            self.cache.clear()
        total = 0
        for piece in SPLIT.findall(chunk):
            if (n := self.frequent.get(piece) or self.cache.get(piece)) is None:
                n = len(self.library.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
                self.cache[piece] = n
            total += n
        self.cache[chunk] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of `text`, special strings inside it read as the library reads them by default."""
        if self.special.search(text) or unclear(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        if not text:
            return 0
        parts = chunks(text)
        found = [*map(self.frequent.get, parts)]
        if None not in found:
            return sum(found)
        return sum(self.cache.get(p) or self.encode(p) if n is None else n for p, n in zip(parts, found, strict=True))


def pack(frequent: dict[str, int]) -> bytes:
    return zlib.compress(json.dumps(frequent, ensure_ascii=False, separators=(",", ":")).encode())


def frequent_lengths(docs: DataFrame, vocabulary: bytes, text_col: str, sample_docs: int, entries: int) -> bytes:
    """Token counts of the `entries` most frequent pre-tokens in about `sample_docs` texts, packed."""

    def train(table: pa.Table) -> bytes:
        seen: Counter[str] = Counter()
        for text in table.column(0).to_pylist():
            seen.update(chunks(text))
        counter = TokenCounter(vocabulary, {})
        return pack({c: counter.encode(c) for c, _ in seen.most_common(entries) if c and not unclear(c)})

    texts = docs.select(F.col(text_col).cast("string").alias("t")).where("t is not null")
    share = sample_docs / max(1, docs.count())
    return fit(texts.where(keep_share(F.xxhash64("t"), share)), train)


def token_counts(
    docs: DataFrame,
    vocabulary: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
    sample_docs: int = 2000,
    entries: int = 100_000,
) -> DataFrame:
    """One row per row of `docs`: its UTF-8 bytes, its tokens and whether they exceed `limit`.

    `vocabulary` is the content of a byte-level BPE file of the tokenizers library. No begin, end or
    added special tokens are counted, nothing is cut or padded. Null texts count as empty: 0 tokens.
    """
    table = frequent_lengths(docs, vocabulary, text_col, sample_docs, entries)
    key = "token counter", zlib.crc32(table + vocabulary)

    def measure(texts: list[str | None]) -> list[pa.Array]:
        count = worker_state(key, lambda: TokenCounter(vocabulary, json.loads(zlib.decompress(table)))).count
        tokens = [count(t) if t else 0 for t in texts]
        return [
            pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
            pa.array(tokens, pa.int64()),
            pa.array([n > limit for n in tokens], pa.bool_()),
        ]

    return map_texts(docs, [id_col], text_col, "n_bytes long, n_tokens long, over_limit boolean", measure)
