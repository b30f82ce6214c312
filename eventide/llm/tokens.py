"""Counting subword tokens by merging symbols in whole arrays of words at once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import restore_row, table, with_row

#: How the tokenizer writes a space.
SPACE = "▁"
#: Words with more characters are merged one by one, in time that hardly grows faster than their length.
LONG_WORD = 400
#: Words merged together in one set of arrays; this bounds memory, not input.
CHARS_PER_BATCH = 1 << 20


class MergeTable:
    """The merges of a sentencepiece BPE model, as sorted arrays."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = [sp.id_to_piece(i) for i in plain]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this model has pieces that reach over the end of a word")
        # Symbols are the pieces and every single character inside them.
        self.symbols = {s: i for i, s in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]))}
        self.width = len(self.symbols)
        merges = {}
        # The best score merges first; scores are unique ranks in such models.
        for rank, i in enumerate(sorted(range(len(pieces)), key=lambda i: -sp.get_score(plain[i]))):
            piece = pieces[i]
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = (rank, self.symbols[piece])
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks = np.array([merges[p][0] for p in self.pairs.tolist()], dtype=np.int64)
        self.merged = np.array([merges[p][1] for p in self.pairs.tolist()], dtype=np.int64)
        self.by_pair: dict[int, tuple[int, int]] | None = None
        self.pieces = set(pieces)
        # Characters without a piece of their own fall back to one token for each byte.
        self.bytes_of = np.array(
            [1 if s in self.pieces else len(s.encode()) for s in self.symbols], dtype=np.int64
        )

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; pairs that don't merge get a rank above all others."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = self.pairs[at] == keys
        return np.where(known, self.ranks[at], np.iinfo(np.int64).max), self.merged[at]

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word.

        The words' symbols lie end to end in one array.  In every step each
        word merges its own lowest-ranked pair, the leftmost if it has several,
        and words without a pair leave the arrays.  A word takes as many steps as it
        has merges, so very long ones go to ``count_long``.
        """
        if any(len(w) > LONG_WORD for w in words):
            counts = np.zeros(len(words), dtype=np.int64)
            long = np.array([len(w) > LONG_WORD for w in words])
            counts[long] = [self.count_long(w) for w in words if len(w) > LONG_WORD]
            counts[~long] = self.count([w for w in words if len(w) <= LONG_WORD])
            return counts
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        text = "".join(words)
        # A character outside the model is -(its bytes): it never merges.
        symbol = np.fromiter((self.symbols[c] if c in self.symbols else -len(c.encode()) for c in text), np.int64, len(text))
        word = np.repeat(np.arange(len(words)), sizes)
        counts = np.zeros(len(words), dtype=np.int64)
        highest = np.iinfo(np.int64).max
        while len(symbol):
            rank, merged = self.lookup(symbol[:-1], symbol[1:])
            rank[word[:-1] != word[1:]] = highest
            rank, merged = np.append(rank, highest), np.append(merged, 0)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            live = np.repeat(best < highest, lengths)
            if not live.all():
                done = ~live
                tokens = np.where(symbol[done] < 0, -symbol[done], self.bytes_of[np.maximum(symbol[done], 0)])
                np.add.at(counts, word[done], tokens)
            hits = np.flatnonzero((rank == np.repeat(best, lengths)) & live)
            if not len(hits):
                break
            first = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]
            symbol[first] = merged[first]
            live[first + 1] = False
            symbol, word = symbol[live], word[live]
        return counts

    def count_long(self, word: str) -> int:
        """The number of tokens of one word, its possible merges held in a heap by rank and place."""
        if self.by_pair is None:
            self.by_pair = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))
        symbol = [self.symbols[c] if c in self.symbols else -len(c.encode()) for c in word]
        n, width, by_pair = len(symbol), self.width, self.by_pair
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            a, b = symbol[left], symbol[right]
            found = by_pair.get(a * width + b) if a >= 0 and b >= 0 else None
            if found:
                heappush(heap, (found[0], left, a, b, found[1]))

        for left in range(n - 1):
            offer(left, left + 1)
        gone = bytearray(n)
        while heap:
            _, left, a, b, merged = heappop(heap)
            right = after[left]
            # A pair whose symbols have merged otherwise since is no longer there.
            if gone[left] or right >= n or symbol[left] != a or symbol[right] != b:
                continue
            symbol[left], gone[right] = merged, 1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        left = np.array([s for s, g in zip(symbol, gone, strict=True) if not g], np.int64)
        return int(np.where(left < 0, -left, self.bytes_of[np.maximum(left, 0)]).sum())

    def split(self, text: str) -> list[str]:
        """The model's own normal form of ``text``, cut before each run of spaces."""
        normal = self.processor.normalize(text)
        cuts = normal.split(SPACE)
        words, spaces = [cuts[0]] if cuts[0] else [], 1
        for part in cuts[1:]:
            if part:
                words.append(SPACE * spaces + part)
                spaces = 1
            else:
                spaces += 1
        if spaces > 1:
            words.append(SPACE * (spaces - 1))
        return words


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``model`` is the content of a sentencepiece BPE model file, which travels
    with the job.  Counts equal the library's, without begin and end tokens;
    special strings in a text are ordinary text.

    Each task splits its texts into words and merges each distinct word once,
    as long as they fit into a table of bounded size.  Nothing is shuffled.  Null and empty texts have 0 of both.  Repeated
    rows are counted each; an empty table gives an empty result.  Input columns
    named like a new one are replaced.
    """

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = MergeTable(model)
        known: dict[str, int] = {}
        for texts in batches:
            totals = []
            waiting: list[list[str]] = []
            held = 0

            def settle() -> None:
                new = list({w for words in waiting for w in words if w not in known})
                size, start = 0, 0
                for end, word in enumerate(new, 1):
                    size += len(word)
                    if size >= CHARS_PER_BATCH or end == len(new):
                        known.update(zip(new[start:end], merges.count(new[start:end]).tolist(), strict=True))
                        size, start = 0, end
                totals.extend(sum(map(known.__getitem__, words)) for words in waiting)
                waiting.clear()

            for text in texts:
                words = merges.split(text.as_py() or "")
                waiting.append(words)
                held += len(words)
                if held >= CHARS_PER_BATCH:
                    settle()
                    held = 0
                    if len(known) > CHARS_PER_BATCH:
                        known.clear()
            settle()
            yield pa.array(totals, pa.int64())

    tokens = F.arrow_udf(counted, "long")
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = with_row(docs, n_bytes=F.octet_length(text).cast("long"), n_tokens=tokens(text))
    return restore_row(packed, n_bytes=F.col("n_bytes"), n_tokens=F.col("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's tokens under a 32,000-piece model, and whether they exceed a context of ``limit``.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, model).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
