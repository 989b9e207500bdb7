"""Language identification by unigram piece models that sum over every segmentation of a word.

All languages share one fixed public vocabulary of pieces. A language is a probability for each
piece, learned by expectation maximization: the forward-backward algorithm weighs each piece by the
share of a word's segmentations that use it. A text's score in a language is the product of its
words' probabilities, each the sum over all ways to cut the word into pieces.
"""

from __future__ import annotations

import io
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.texts import fit, keep_share, map_texts, worker_state

WORDS = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 24
UNKNOWN = 1e-9
MULTIPLIER = np.uint64(0x100000001B3)
START = "▁"


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters; runs over `LONGEST_WORD` letters are cut, none is left out."""
    words = WORDS.findall(text.lower())
    if len(max(words, key=len, default="")) > LONGEST_WORD:
        words = [w[k : k + LONGEST_WORD] for w in words for k in range(0, len(w), LONGEST_WORD)]
    return words


class Lattice:
    """Finds the vocabulary's pieces in many words at once. The last two piece numbers mean: none, unknown letter."""

    def __init__(self, pieces: list[str]):
        keyed = {self._hash(p): i for i, p in enumerate(pieces)}
        self.keys = np.array(sorted(keyed), np.uint64)
        self.numbers = np.array([keyed[k] for k in self.keys.tolist()])
        self.none, self.unknown = len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces))

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(MULTIPLIER) + ord(c)) % 2**64
        return h

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """For words of each length: their places in `words`, and the pieces found by length and start."""
        places: dict[int, list[int]] = defaultdict(list)
        for k, w in enumerate(words):
            places[len(w)].append(k)
        for n, all_rows in places.items():
            for start in range(0, len(all_rows), 4096):
                rows = np.array(all_rows[start : start + 4096])
                joined = "".join(START + words[k] for k in rows.tolist()).encode("utf-32-le")
                letters = np.frombuffer(joined, np.uint32).astype(np.uint64).reshape(-1, n + 1)
                found, h = [], np.zeros_like(letters)
                for size in range(1, min(n + 1, self.longest) + 1):
                    h = h[:, : n + 2 - size] * MULTIPLIER + letters[:, size - 1 :]
                    at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
                    other = self.none if size > 1 else self.unknown
                    found.append(np.where(self.keys[at] == h, self.numbers[at], other))
                yield rows, found


def forward(found: list[np.ndarray], prob: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of the first 0..n letters: (letters, words, languages)."""
    n = found[0].shape[1]
    sums = np.zeros((n + 1, len(found[0]), prob.shape[1]))
    sums[0] = 1
    for end in range(1, n + 1):
        for size in range(1, min(end, len(found)) + 1):
            sums[end] += sums[end - size] * prob[found[size - 1][:, end - size]]
    return sums


def expected_counts(lattice: Lattice, words: list[str], counts: np.ndarray, prob: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of all words weighed by their probability."""
    total = np.zeros(len(prob))
    for rows, found in lattice.by_length(words):
        ahead = forward(found, prob)[:, :, 0]
        n = len(ahead) - 1
        behind = np.zeros_like(ahead)
        behind[n] = counts[rows] / ahead[n]
        for start in range(n - 1, -1, -1):
            for size in range(1, min(n - start, len(found)) + 1):
                piece = found[size - 1][:, start]
                behind[start] += (share := prob[piece, 0] * behind[start + size])
                total += np.bincount(piece, ahead[start] * share, len(total))
    return total


def train_models(texts: list[str], languages: list[str], pieces: list[str], rounds: int) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the probability of each piece (rows) in each of them."""
    lattice = Lattice(pieces)
    words: dict[str, Counter[str]] = defaultdict(Counter)
    for text, language in zip(texts, languages, strict=True):
        words[language].update(words_of(text))
    names = sorted(k for k, w in words.items() if w)
    prob = np.zeros((len(pieces) + 2, len(names)))
    for k, name in enumerate(names):
        own, counts = [*words[name]], np.array([*words[name].values()], float)
        p = np.full((len(pieces) + 2, 1), 1 / len(pieces))
        for _ in range(rounds):
            p[-2:, 0] = 0, UNKNOWN
            used = expected_counts(lattice, own, counts, p)[:-2] + 0.01
            p[:-2, 0] = used / used.sum()
        prob[:, k] = p[:, 0]
    prob[-2:] = [[0], [UNKNOWN]]
    return names, prob


class LanguageScorer:
    """Scores whole texts; keeps the log-probabilities of words it has met, up to `cache_cells` numbers."""

    def __init__(self, pieces: list[str], names: list[str], prob: np.ndarray, cache_cells: int = 4_000_000):
        self.lattice, self.names, self.prob = Lattice(pieces), names, prob
        self.most = max(50_000, cache_cells // max(1, len(names)))
        self.places: dict[str, int] = {}
        self.logs = np.zeros((0, len(names)))

    def learn(self, words: list[str]) -> None:
        new = np.zeros((len(words), len(self.names)))
        for rows, found in self.lattice.by_length(words):
            new[rows] = np.log(forward(found, self.prob)[-1])
        self.places.update(zip(words, range(len(self.logs), len(self.logs) + len(words)), strict=True))
        self.logs = np.concatenate([self.logs, new])

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the probability; `und` and 0 without letters."""
        if len(self.logs) > self.most:
            self.places, self.logs = {}, self.logs[:0]
        split = [words_of(t) if t else [] for t in texts]
        if missing := set().union(*split).difference(self.places):
            self.learn([*missing])
        best, shares = [], []
        for words in split:
            if not self.names or not any(any(map(str.isalpha, w)) for w in words):
                best.append("und")
                shares.append(0.0)
                continue
            total = self.logs[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(0)
            k = int(total.argmax())
            best.append(self.names[k])
            shares.append(float(1 / np.exp(total - total[k]).sum()))
        return best, shares


def vocabulary(model: bytes) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    library = SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    return [library.id_to_piece(i) for i in ids
            if not (library.is_unknown(i) or library.is_control(i) or library.is_byte(i))]


def language_models(
    docs: DataFrame, model: bytes, text_col: str, language_col: str, texts_per_language: int, rounds: int = 3
) -> bytes:
    """Piece probabilities learned from about `texts_per_language` texts of each language, packed."""
    pieces = vocabulary(model)

    def train(table: pa.Table) -> bytes:
        names, prob = train_models(table.column(0).to_pylist(), table.column(1).to_pylist(), pieces, rounds)
        np.savez(packed := io.BytesIO(), names=np.array(names, str), prob=prob)
        return packed.getvalue()

    known = docs.select(F.col(text_col).cast("string").alias("t"), F.col(language_col).cast("string").alias("l"))
    known = known.where("t is not null and l is not null")
    sizes = {r["l"]: r["count"] for r in known.groupBy("l").count().collect()}
    if not sizes:
        return fit(known, train)
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    return fit(known.where(keep_share(F.xxhash64("t"), shares[F.col("l")])), train)


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    texts_per_language: int = 1000,
) -> DataFrame:
    """One row per row of `docs`: the likeliest language of its whole text and that language's share.

    Models are learned from about `texts_per_language` rows of each language in `labelled`; rows with
    a null text or language teach nothing. `model` is the content of a SentencePiece file, whose
    pieces are the vocabulary. Texts that are null or have no letter are `und` with a score of 0, as
    are all texts if nothing could be learned. Equal texts get equal results.
    """
    packed = language_models(labelled, model, text_col, language_col, texts_per_language)
    key = "languages", zlib.crc32(packed)

    def scorer() -> LanguageScorer:
        learned = np.load(io.BytesIO(packed))
        return LanguageScorer(vocabulary(model), learned["names"].tolist(), learned["prob"])

    def measure(texts: list[str | None]) -> list[pa.Array]:
        best, shares = worker_state(key, scorer).score(texts)
        return [pa.array(best, pa.string()), pa.array(shares, pa.float64())]

    return map_texts(docs, [id_col], text_col, "lang_pred string, score double", measure)
