"""Removing long repeated strings from a corpus, byte for byte.

Only strings that may repeat are ever sorted.  Each string of ``length`` bytes has
an anchor, the 32 bytes inside it with the smallest hash.  Equal strings have equal
anchors, so a string whose anchor occurs once is unique.  The rest travel to
where their anchor is handled, in runs that share one, and are told apart by
bucket refinement as in the building of a suffix array.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import row_key, table

#: Text that one task searches at once.
CHUNK_BYTES = 4 << 20
#: Groups of anchors for each chunk of text.
PARTS_PER_CHUNK = 6
ANCHOR = 32
#: An anchor in more chunks than this is common; its strings are dealt out by more of their text.
COMMON_CHUNKS = 8
#: Strings of a common anchor are handled in bands of so many starts.
BAND = 23
BLOCK = 1 << 18
BYTE_HASHES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position, for a power of two or a sum of few."""
    level, size, result, done = BYTE_HASHES[data], 1, None, 0
    while True:
        if width & size:
            if result is None:
                result = level
            else:
                n = len(data) - done - size + 1
                result = result[:n] * np.uint64(pow(BASE, size, 1 << 64)) + level[done : done + n]
            done += size
        if done == width:
            return (result ^ (result >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        level = level[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + level[size:]
        size *= 2


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: (first start, last start, anchor's place, its hash).

    ``data`` has texts end to end and ``ends`` where each one ends; strings don't
    reach over an end.
    """
    firsts, lasts, places, hashes = [], [], [], []
    span = length - ANCHOR + 1
    for at in range(0, len(data) - length + 1, BLOCK):
        grams = gram_hashes(data[at : at + BLOCK + length - 1], ANCHOR)
        # High bits compare the hashes, low bits name the place; of equal hashes the first wins.
        least = (grams & np.uint64(MASK << 24 & MASK)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - span + width], least[span - width :])
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(at, at + len(place))
        text = np.searchsorted(ends, start, side="right")
        inside = start + length <= ends[text]
        place, start, text = place[inside], start[inside], text[inside]
        if len(start):
            new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
            firsts.append(start[new])
            lasts.append(start[np.append(new[1:], len(start)) - 1])
            places.append(at + place[new])
            # Least hashes are all small; mixed again, they fall evenly into ranges.
            hashes.append(grams[place[new]] * np.uint64(BASE))
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(lasts), np.concatenate(places), np.concatenate(hashes)


def repeated_strings(data: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``data``, whether a string starts there that also starts earlier.

    ``data`` has pieces of ``sizes`` bytes end to end, and strings stay inside
    their piece.  Positions first fall into buckets by a quarter of the length.
    Sorting on the bucket of the position a quarter further on refines them to
    half the length, and once more, with the refined buckets half the length
    further on, to all of it.  Halves and quarters are rounded up and overlap, so
    that they cover every byte of any length.
    """
    half = -(-length // 2)
    quarter = -(-half // 2)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes up to the piece's end
    repeated = np.zeros(len(data), bool)
    grams = gram_hashes(data, quarter)
    at = np.flatnonzero(left >= half)
    later = half - quarter
    _, refined = np.unique(grams[at] * np.uint64(BASE) + grams[at + later], return_inverse=True)
    bucket = np.zeros(len(data), np.int64)
    bucket[at] = refined
    at = np.flatnonzero(left >= length)
    _, first = np.unique(bucket[at] << 32 | bucket[at + length - half], return_index=True)
    repeated[at] = True
    repeated[at[first]] = False
    return repeated


class Chunk:
    """The texts of one chunk end to end, by document id; null ids come last."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("key", "ascending")])
        texts = [(t or "").encode() for t in self.docs["text"].to_pylist()]
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes)
        self.bytes = b"".join(texts)
        self.data = np.frombuffer(self.bytes, np.uint8)


def _part_edges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted hashes; each takes an equal range of them."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def _list_anchors(parts: int, length: int):
    """Each chunk's distinct anchors by part, and which of them it has more than once."""
    def listed(docs: pa.Table) -> pa.Table:
        chunk = Chunk(docs)
        hashes, counts = np.unique(anchor_runs(chunk.data, chunk.ends, length)[3], return_counts=True)
        edges = _part_edges(hashes, parts)
        rows = [(p, a, b) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        return pa.table({
            "part": pa.array([p for p, _, _ in rows], pa.int32()),
            "chunk": pa.array([docs["chunk"][0].as_py()] * len(rows), pa.int32()),
            "hashes": pa.array([hashes[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for _, a, b in rows], pa.binary()),
            "often": pa.array([np.packbits(counts[a:b] > 1).tobytes() for _, a, b in rows], pa.binary()),
        })

    return listed


def _find_shared(rows: pa.Table) -> pa.Table:
    """Tells each chunk which of its anchors occur once (0), more often (1) or in many chunks (2)."""
    hashes = [np.ascontiguousarray(np.frombuffer(h, np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for h in rows["hashes"].to_pylist()]
    often = [np.unpackbits(np.frombuffer(o, np.uint8), count=len(h)) for o, h in zip(rows["often"].to_pylist(), hashes, strict=True)]
    _, place, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    shared = ((counts[place] > 1) | (np.concatenate(often) > 0)).astype(np.uint8) + (counts[place] > COMMON_CHUNKS)
    answers = np.split(shared, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({
        "chunk": rows["chunk"], "part": rows["part"],
        "shared": pa.array([a.astype(np.uint8).tobytes() for a in answers], pa.binary()),
    })


PIECES = "part long, chunk int, doc_id long, key long, doc int, start long, size int, data binary"


def _cut_pieces(parts: int, length: int):
    """The text under each run of strings that may repeat, sent to its anchor's part.

    Within a chunk only the first of several equal runs goes out.  The others
    repeat it wholly; they are noted with a null ``data`` under a number of the chunk's own.
    """
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(docs)
        first, last, place, hashes = anchor_runs(chunk.data, chunk.ends, length)
        answers = answers.sort_by("part")
        shared = np.frombuffer(b"".join(answers["shared"].to_pylist()), np.uint8)[np.unique(hashes, return_inverse=True)[1]]
        owner = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        # A common anchor would gather too much in one part.  All strings that start in one band before it
        # share the bytes from the band's end on, and those decide where they go.
        common = shared == 2
        low, high, to = [first[shared == 1]], [last[shared == 1]], [owner[shared == 1]]
        for end in range(0, length - ANCHOR + 1, BAND):
            core = place[common] - end
            a, b = np.maximum(first[common], core - BAND + 1), np.minimum(last[common], core)
            some = a <= b
            size = length - BAND + 1
            to.append(np.array([zlib.crc32(chunk.bytes[c : c + size]) * parts >> 32 for c in core[some].tolist()], np.int64))
            low.append(a[some])
            high.append(b[some])
        first, last, owner = np.concatenate(low), np.concatenate(high), np.concatenate(to)
        order = np.argsort(first, kind="stable")
        first, last, owner = first[order], last[order], owner[order]
        doc = np.searchsorted(chunk.ends, first, side="right")
        begins = first - (chunk.ends - chunk.sizes)[doc]
        number = chunk.docs["chunk"][0].as_py()
        seen: set[bytes] = set()
        data, part = [], []
        for low, high, to in zip(first.tolist(), (last + length).tolist(), owner.tolist(), strict=True):
            piece = chunk.bytes[low:high]
            new = piece not in seen
            seen.add(piece)
            data.append(piece if new else None)
            part.append(to if new else -1 - number)
        return pa.table({
            "part": pa.array(part, pa.int64()), "chunk": pa.array([number] * len(part), pa.int32()),
            "doc_id": chunk.docs["doc_id"].take(pa.array(doc)).combine_chunks() if len(doc) else pa.array([], pa.int64()),
            "key": chunk.docs["key"].take(pa.array(doc)).combine_chunks() if len(doc) else pa.array([], pa.int64()),
            "doc": pa.array(doc, pa.int32()), "start": pa.array(begins, pa.int64()),
            "size": pa.array(last - first + length, pa.int32()), "data": pa.array(data, pa.binary()),
        })

    return cut


def _judge_pieces(length: int):
    """The byte ranges (chunk, doc, start, stop) that repeated strings of one part cover."""
    def judged(rows: pa.Table) -> pa.Table:
        known = rows.filter(pc.is_null(rows["data"]))
        rows = rows.filter(pc.is_valid(rows["data"])).sort_by([("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")])
        chunk, doc, start, size = (known[c].to_numpy().astype(np.int64) for c in ("chunk", "doc", "start", "size"))
        stop = start + size
        if len(rows):
            pieces = rows["data"].to_pylist()
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            repeated = repeated_strings(np.frombuffer(b"".join(pieces), np.uint8), sizes, length)
            # Neighbouring starts make one range; the last string of a piece never starts at its end.
            edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
            low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + length
            piece = np.searchsorted(np.cumsum(sizes), low, side="right")
            shift = rows["start"].to_numpy()[piece] - (np.cumsum(sizes) - sizes)[piece]
            chunk = np.concatenate([chunk, rows["chunk"].to_numpy()[piece]])
            doc = np.concatenate([doc, rows["doc"].to_numpy()[piece]])
            start, stop = np.concatenate([start, low + shift]), np.concatenate([stop, high + shift])
        return pa.table({
            "chunk": pa.array(chunk, pa.int32()), "doc": pa.array(doc, pa.int32()),
            "start": pa.array(start, pa.int64()), "stop": pa.array(stop, pa.int64()),
        })

    return judged


def _remove_ranges(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    chunk = Chunk(docs)
    begins = chunk.ends - chunk.sizes
    ranges = ranges.sort_by([("doc", "ascending"), ("start", "ascending")])
    by_doc = np.searchsorted(ranges["doc"].to_numpy(), np.arange(len(chunk.sizes) + 1))
    start, stop = ranges["start"].to_pylist(), ranges["stop"].to_pylist()
    kept, removed = [], []
    for i, (begin, size) in enumerate(zip(begins.tolist(), chunk.sizes.tolist(), strict=True)):
        spans: list[dict[str, int]] = []
        for a, b in zip(start[by_doc[i] : by_doc[i + 1]], stop[by_doc[i] : by_doc[i + 1]], strict=True):
            if spans and a <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(b, spans[-1]["stop"])
            else:
                spans.append({"start": a, "stop": b})
        edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), size]
        kept.append(b"".join(chunk.bytes[begin + a : begin + b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append(spans)
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.table({
        "doc_id": chunk.docs["doc_id"], "n_bytes": chunk.sizes,
        "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row a document: (doc_id, n_bytes, removed, kept).

    A byte goes when a string of ``length`` bytes over it also starts earlier: in
    a document with a smaller id, or further to the left in the same one.
    Strings are judged on the texts as given and never reach over the end of
    one.  ``removed`` lists the maximal ranges taken out, in bytes of the UTF-8
    text; ``kept`` has the other bytes, which may cut through a character.

    Null texts are empty.  Null ids come after all others, and repeated ids are
    ordered by a hash of the text, so of equal rows one keeps its text.  An empty
    table gives an empty result; further columns are not read.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    parts = chunks * PARTS_PER_CHUNK
    # The three steps below group the same texts in the same way, so that Spark moves them once.
    texts = docs.select("doc_id", "text", key.alias("key"), F.pmod(key, F.lit(chunks)).cast("int").alias("chunk"))
    shared = (
        texts.groupBy("chunk").applyInArrow(_list_anchors(parts, length), "part int, chunk int, hashes binary, often binary")
        .groupBy("part").applyInArrow(_find_shared, "chunk int, part int, shared binary")
    )
    ranges = (
        texts.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(_cut_pieces(parts, length), PIECES)
        .groupBy("part").applyInArrow(_judge_pieces(length), "chunk int, doc int, start long, stop long")
    )
    return texts.groupBy("chunk").cogroup(ranges.groupBy("chunk")).applyInArrow(
        _remove_ranges, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 100 bytes takes from each document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
