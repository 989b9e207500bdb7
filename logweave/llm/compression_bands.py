"""Quality rules from compressibility: whole documents and fixed chunks must compress like prose.

Repeated phrases compress far below prose and encoded data or noise far above it. How well prose
compresses depends on its length, so each band of lengths has its own limits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from logweave.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"


class Band(NamedTuple):
    """Ratios (compressed / raw bytes) allowed for texts of at least `from_bytes`."""

    from_bytes: int
    least: float
    most: float


#: Level-3 zstandard without frame extras. Prose of any European language lies well inside.
BANDS = (
    Band(0, 0.35, 1.10),
    Band(512, 0.30, 0.90),
    Band(1024, 0.26, 0.80),
    Band(4096, 0.22, 0.75),
    Band(16384, 0.18, 0.70),
)


def limits(n_bytes: int, bands: tuple[Band, ...] = BANDS) -> Band:
    """The last band that starts at or below `n_bytes`."""
    return next(b for b in reversed(bands) if n_bytes >= b.from_bytes)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of `width` words that occurs twice or more in the list."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    keys = codes[:n]
    for k in range(1, width):  # renumbered after each word, so keys stay exact and small
        keys = np.unique(keys * len(ids) + codes[k : n + k], return_inverse=True)[1]
    repeated = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : n + k] |= repeated
    return int(covered.sum())


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, lines equal to an earlier one, words in repeated windows)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(ASCII_SPACE):
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        repeated_window_words(words),
    )


def band_measures(data: bytes, press: zstandard.ZstdCompressor, chunk_bytes: int) -> tuple[float, float]:
    """(ratio of the whole text, share of its bytes in chunks that are out of their band)."""
    if not data:
        return 0.0, 0.0
    ratio = len(press.compress(data)) / len(data)
    if len(data) <= chunk_bytes:
        band = limits(len(data))
        return ratio, float(not band.least <= ratio <= band.most)
    outside = 0
    for start in range(0, len(data), chunk_bytes):
        chunk = data[start : start + chunk_bytes]
        band = limits(len(chunk))
        outside += len(chunk) * (not band.least <= len(press.compress(chunk)) / len(chunk) <= band.most)
    return ratio, outside / len(data)


def compression_bands(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    most_repeated: int = 50,
    chunk_bytes: int = 4096,
    most_outside: float = 0.25,
) -> DataFrame:
    """One row per row of `docs` with its base measures, its ratios and whether it is kept.

    A row fails the base rules with fewer than `min_words` words or more than `most_repeated` percent
    of them in repeated three-word windows. Others are kept if the ratio of the whole text lies in
    the band of its length and at most `most_outside` of its bytes lie in chunks outside theirs. A
    null or empty text has no words and fails the base rules. Repeated rows are judged alike.
    """

    def measure(texts: list[str | None]) -> list[pa.Array]:
        press = zstandard.ZstdCompressor(level=3, write_content_size=False)
        rows = []
        for text in texts:
            base = base_measures(text)
            data = (text or "").encode("utf-8", "surrogatepass")
            ratio, outside = band_measures(data, press, chunk_bytes)
            failed = base[0] < min_words or 100 * base[4] > most_repeated * base[0]
            band = limits(len(data))
            kept = not failed and band.least <= ratio <= band.most and outside <= most_outside
            rows.append((*base, failed, kept, ratio, outside))
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        return [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]

    return map_texts(
        docs, [id_col], text_col,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, outside_share double", measure)
