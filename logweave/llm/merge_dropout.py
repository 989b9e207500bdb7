"""SentencePiece segmentation by merges with seeded dropout, and its exact decoding.

Each word has an agenda of neighbouring pieces whose union is in the vocabulary. The best-scored
union is merged first, the leftmost among equals. A hash of the span and a key decides which unions are
skipped. The key comes from the seed, the document, its copy and the word's place in it, so each
occurrence of a word is cut on its own, and the same seed gives the same pieces on every run. All of
them decode to the original text.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.texts import map_texts, small_side, worker_state
from logweave.session import materialize

SPACE = "▁"
WORDS = re.compile(r" *[^ \n]+| +|\n")
LONGEST_IN_BLOCK = 32
WORDS_IN_BLOCK = 3072  # so that a block's arrays stay in the processor's cache
WORDS_AT_ONCE = 1 << 17
SLOTS = 1 << 19
MARKS = 1 << 23
SPANS = 1 << 18  # more than any span of a word in a block


def words_of(text: str) -> list[str]:
    """`text` behind one space, cut before each run of spaces and around line breaks: no piece spans a cut."""
    text = " " + text
    if "  " in text or "\x00" in text:
        return WORDS.findall(text)
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """A 32-bit hash of integers, the same for arrays and single numbers."""
    h = np.full(1, 0x9E3779B97F4A7C15, np.uint64)
    for p in parts:
        h = (h ^ np.asarray(p).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        h = h ^ (h >> np.uint64(29))
    return h >> np.uint64(32)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class MergeSegmenter:
    """Segments words into piece ids of a SentencePiece merge vocabulary, skipping a share of the merges."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        library = SentencePieceProcessor(model_proto=model)
        n = self.size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(n)]
        special = [library.is_unknown(i) or library.is_control(i) or library.is_byte(i) for i in range(n)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = np.full(0x110000, -1, np.int32)  # by code point
        for p, i in self.ids.items():
            if len(p) == 1:
                self.letters[ord(" " if p == SPACE else p)] = i
        self.bytes_of = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        unions = {
            self.ids[p[:k]] * n + self.ids[p[k:]]: i
            for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids
        }
        # The last place stands for no union.
        self.keys = np.array([*sorted(unions), -1], np.int64)
        self.merged = np.array([unions.get(k, -1) for k in self.keys.tolist()], np.int64)
        self.union_scores = np.array([library.get_score(i) for i in self.merged[:-1].tolist()] + [-np.inf])
        # Places in these arrays by hash of the key; a taken slot sends a key on to the next free one.
        self.slots = np.full(SLOTS + len(self.keys), len(unions), np.int32)
        waiting, slot = np.arange(len(unions)), slot_of(self.keys[:-1])
        while waiting.size:
            free = self.slots[slot] == len(unions)
            self.slots[slot[free]] = waiting[free]
            lost = self.slots[slot] != waiting
            waiting, slot = waiting[lost], slot[lost] + 1
        self.skip_below = int(dropout * 2**32)
        self.salt = zlib.crc32(str(seed).encode())

    def skipped(self, keys: np.ndarray | int, spans: np.ndarray | int) -> np.ndarray:
        """Whether an occurrence with such a key skips the union of a span."""
        return mixed(self.salt, keys, spans) < self.skip_below

    def unions(self, left, right) -> tuple[np.ndarray, np.ndarray]:
        """(merged id, score) of neighbouring pieces; the score is -inf if there is no union."""
        key = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        slot = slot_of(key)
        at = self.slots[slot]
        while (other := (self.keys[at] != key) & (at < len(self.keys) - 1)).any():
            slot = slot + other
            at = self.slots[slot]
        return self.merged[at], self.union_scores[at]

    def one(self, word: str, key: int) -> list[int]:
        """Pieces of one word by a heap of candidate merges; -1 stands for a character without a piece."""
        n = len(word)
        piece = [*self.letters[code_points(word)].tolist(), -1]
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        agenda: list[tuple[float, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (k := after[i]) < n:
                m, s = self.unions(np.int64(piece[i]), np.int64(piece[k]))
                if s > -np.inf and not self.skipped(key, span(i, k, after[k]))[0]:
                    heapq.heappush(agenda, (-float(s), i, k, after[k], int(m)))

        for i in range(n - 1):
            offer(i)
        while agenda:
            _, i, k, end, m = heapq.heappop(agenda)
            if piece[i] == -2 or after[i] != k or after[k] != end:
                continue  # one of its pieces has been merged meanwhile
            piece[i], piece[k], after[i] = m, -2, end
            before[end] = i
            offer(before[i])
            offer(i)
        return self.with_bytes(word, piece[:n])

    def with_bytes(self, word: str, piece: list[int]) -> list[int]:
        """Piece ids with each character that has none spelled by its UTF-8 bytes."""
        ids: list[int] = []
        for c, p in zip(word, piece, strict=True):
            ids += [self.byte_ids[b] for b in c.encode()] if p == -1 else [p] if p >= 0 else []
        return ids

    def block(self, words: list[str], skip: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[list[bytes], list[np.ndarray]]:
        """Pieces of many short words at once, 32-bit ids as bytes, and the spans of each word's merges.

        Each round does a merge in each word. `skip` tells from rows and spans which unions are skipped.
        """
        sizes = np.array([len(w) for w in words])
        most, rows = int(sizes.max()), np.arange(len(words))
        piece = np.full((len(words), most + 2), -3, np.int64)  # two columns stand for the ends of a word
        inside = np.arange(most + 2) < sizes[:, None]
        piece[inside] = self.letters[code_points("".join(words))]
        after = np.where(np.arange(most + 2) + 1 < sizes[:, None], np.arange(most + 2) + 1, most)
        before = np.tile(np.r_[most + 1, np.arange(most), most + 1], (len(words), 1))
        merged, score = np.full(piece.shape, -1, np.int64), np.full(piece.shape, -np.inf)
        done, rounds = np.zeros((len(words), most), np.int32), 0

        def offer(r: np.ndarray, i: np.ndarray) -> None:
            k = after[r, i]
            end = np.minimum(after[r, k], sizes[r])
            merged[r, i], found = self.unions(piece[r, i], piece[r, k])
            score[r, i] = np.where(skip(r, span(i, k, end)), -np.inf, found)

        r, i = np.nonzero(inside)
        offer(r, i)
        while rows.size:
            i = score[rows].argmax(1)
            live = score[rows, i] > -np.inf
            rows, i = rows[live], i[live]
            k = after[rows, i]
            end = after[rows, k]
            done[rows, rounds] = span(i, k, np.minimum(end, sizes[rows]))
            rounds += 1
            piece[rows, i], piece[rows, k], score[rows, k] = merged[rows, i], -2, -np.inf
            after[rows, i], before[rows, end] = end, i
            offer(rows, before[rows, i])
            offer(rows, i)
        kept = piece >= 0
        flat = piece[kept].astype("<i4").tobytes()
        ends = np.r_[0, kept.sum(1).cumsum() * 4].tolist()
        found = [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        for row in np.nonzero((piece == -1).any(1))[0].tolist():
            found[row] = packed(self.with_bytes(words[row], piece[row, : sizes[row]].tolist()))
        return found, [d[:n] for d, n in zip(done, (done > 0).sum(1).tolist(), strict=True)]

    def blocks(self, words: list[str], skip: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[list[bytes], list[np.ndarray]]:
        """`block` for any number of short, non-empty words, those of like length together."""
        order = np.argsort([len(w) for w in words], kind="stable")
        pieces, spans = [b""] * len(words), [np.zeros(0, np.int32)] * len(words)
        for start in range(0, len(words), WORDS_IN_BLOCK):
            part = order[start : start + WORDS_IN_BLOCK]
            made = self.block([words[i] for i in part], lambda r, s, part=part: skip(part[r], s))
            for i, p, s in zip(part.tolist(), *made, strict=True):
                pieces[i], spans[i] = p, s
        return pieces, spans

    def segment(self, words: list[str], keys: np.ndarray | int) -> list[bytes]:
        """Packed piece ids of each of the non-empty `words`, which have a key each or one for all."""
        keys = np.broadcast_to(np.asarray(keys), len(words))
        short = np.array([i for i, w in enumerate(words) if len(w) <= LONGEST_IN_BLOCK], np.int64)
        made, _ = self.blocks([words[i] for i in short], lambda r, s: self.skipped(keys[short[r]], s))
        found = dict(zip(short.tolist(), made, strict=True))
        return [found[i] if i in found else packed(self.one(w, int(keys[i]))) for i, w in enumerate(words)]

    def decode(self, ids: list[int]) -> str:
        """The text that `ids` were made from."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


def slot_of(keys: np.ndarray) -> np.ndarray:
    """The slot, below SLOTS, where the search for a union of two pieces starts."""
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)


def span(start, middle, end):
    """One number for the union of two neighbouring pieces."""
    return start * 4096 + middle * 64 + end


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<i4").tobytes()


class DocumentEncoder:
    """Encodes whole texts, each occurrence of a word by its own key.

    What is kept, up to `cache_entries`, depends on no key: the pieces and merges of a word if none is
    skipped, and if a certain one is. An occurrence that skips none of these merges has these pieces;
    one that skips more is segmented by itself, and so is a word that is met for the first time, since
    most words of a large corpus never return.
    """

    def __init__(self, segmenter: MergeSegmenter, cache_entries: int = 800_000):
        self.segmenter = segmenter
        self.cache_entries = cache_entries
        self.met = np.zeros(MARKS, bool)  # by hash: words that have been met
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {"": 0}  # entries of words without a skip
        self.skipping: dict[int, int] = {}  # by entry and skipped span
        self.words, self.pieces = [""], [b""]
        self.spans, self.ends = np.zeros(0, np.int32), np.zeros(2, np.int64)

    def add(self, words: list[str], skip: np.ndarray) -> range:
        """New entries for words that skip one span each, or none if it is 0."""
        pieces, spans = self.segmenter.blocks(words, lambda r, s: skip[r] == s)
        first = len(self.words)
        self.words += words
        self.pieces += pieces
        self.spans = np.concatenate([self.spans, *spans])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(s) for s in spans])])
        return range(first, len(self.words))

    def first_skips(self, entries: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which occurrences skip a merge of their entry, the span of the first one)."""
        sizes = self.ends[entries + 1] - self.ends[entries]
        owner = np.repeat(np.arange(len(entries)), sizes)
        spans = self.spans[np.arange(len(owner)) + (self.ends[entries] - np.cumsum(sizes) + sizes)[owner]]
        at = np.nonzero(self.segmenter.skipped(keys[owner], spans))[0]
        at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]] if len(at) else at
        return owner[at], spans[at]

    def pieces_of(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """Packed piece ids of each occurrence of a word."""
        if len(self.words) > self.cache_entries:
            self.clear()
        often = Counter(words)
        new = [w for w in often.keys() - self.known.keys() if len(w) <= LONGEST_IN_BLOCK]
        marks = np.fromiter(map(hash, new), np.int64, len(new)) % MARKS
        if again := [w for w, met in zip(new, self.met[marks].tolist(), strict=True) if met or often[w] > 1]:
            self.known.update(zip(again, self.add(again, np.zeros(len(again), np.int64)), strict=True))
        self.met[marks] = True
        entries = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        alone = np.nonzero(entries < 0)[0]
        entries[alone] = 0
        rows, spans = self.first_skips(entries, keys)
        codes = (entries[rows] * SPANS + spans).tolist()
        if missing := [*set(codes).difference(self.skipping)]:
            added = self.add([self.words[c // SPANS] for c in missing], np.array(missing) % SPANS)
            self.skipping.update(zip(missing, added, strict=True))
        entries[rows] = np.fromiter(map(self.skipping.__getitem__, codes), np.int64, len(codes))
        more, _ = self.first_skips(entries[rows], keys[rows])
        found = [*map(self.pieces.__getitem__, entries.tolist())]
        alone = np.concatenate([alone, rows[more]])
        for i, p in zip(alone.tolist(), self.segmenter.segment([words[i] for i in alone], keys[alone]), strict=True):
            found[i] = p
        return found

    def encode(self, texts: list[str | None], keys: list[int]) -> list[bytes]:
        """Packed piece ids of each text; `keys` tell documents and their copies apart."""
        split = [words_of(t) if t else [] for t in texts]
        sizes = np.array([len(w) for w in split], np.int64)
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes)
        by_word = mixed(np.repeat(np.array(keys, np.int64), sizes), places)
        words, found = [*chain.from_iterable(split)], []
        for start in range(0, len(words), WORDS_AT_ONCE):
            found += self.pieces_of(words[start : start + WORDS_AT_ONCE], by_word[start : start + WORDS_AT_ONCE])
        return [b"".join(found[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def numbered_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, key): the key is a hash of id, text and the number of the copy among equal rows.

    Only rows whose id occurs more than once are moved to be numbered.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    often = rows.groupBy("id").count().where("count > 1").select(F.col("id").alias("often"), F.lit(True).alias("copied"))
    often = materialize(often, "copied-ids")
    rows = rows.withColumn("hash", F.xxhash64("id", "text"))
    if often.isEmpty():
        return rows.select("id", "text", F.col("hash").alias("key"))
    marked = rows.join(small_side(often, 24), F.col("id").eqNullSafe(F.col("often")), "left")
    number = F.row_number().over(Window.partitionBy("id", "hash").orderBy("hash"))
    single = marked.where("copied is null").select("id", "text", F.col("hash").alias("key"))
    return single.unionAll(marked.where("copied").select("id", "text", F.xxhash64("hash", number).alias("key")))


def encode_documents(
    docs: DataFrame,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
    cache_entries: int = 800_000,
    keep_cache: bool = True,
) -> DataFrame:
    """One row per row of `docs`: `piece_ids`, their number, and `lossless`: they decode to the text.

    `model` is the content of a SentencePiece merge model with byte fallback. A `dropout` of 0 gives
    the library's own segmentation of text that its normalizer leaves as it is. Every occurrence of a
    word is cut on its own, also in copies of a row; raise the seed for each pass over the data. Null
    and empty texts have no pieces. `cache_entries` words are kept per worker, about 300 bytes each: fewer
    take less memory and more time, and so does dropping them after each task, without `keep_cache`.
    """
    key = "encoder", zlib.crc32(model), dropout, seed

    def measure(texts: list[str | None], keys: list[int]) -> list[pa.Array]:
        encoder = worker_state(key, lambda: DocumentEncoder(MergeSegmenter(model, dropout, seed), cache_entries))
        made = encoder.encode(texts, keys)
        ids = np.frombuffer(b"".join(made), "<i4")
        ends = np.r_[0, np.cumsum([len(m) // 4 for m in made])].astype(np.int32)
        same = [encoder.segmenter.decode(ids[a:b].tolist()) == (t or "")
                for a, b, t in zip(ends, ends[1:], texts, strict=False)]
        return [pa.ListArray.from_arrays(ends, ids), pa.array(np.diff(ends).astype(np.int64)), pa.array(same)]

    encoded = map_texts(
        numbered_copies(docs, id_col, text_col), ["key", "id"], "text",
        "piece_ids array<int>, n_pieces long, lossless boolean", measure, pass_keys=True, keep_state=keep_cache)
    return encoded.select(F.col("id").alias(id_col), "piece_ids", "n_pieces", "lossless")


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """The texts that `encode_documents` was given; null ids give a null text."""

    def run(batches):
        segmenter = MergeSegmenter(model, 0.0, 0)
        for batch in batches:
            texts = [None if ids is None else segmenter.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, text string")
