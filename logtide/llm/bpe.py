"""Byte-level BPE encoding and decoding of whole tables.

A text is split into words, and each distinct word is merged once.  Short words
of equal length are merged together: one row per word holds its part
boundaries as part ids and, beside them, the ranks of adjacent parts.  Each
step finds every row's lowest rank, deletes that boundary and looks up the two
ranks next to it.  Words, ids and decoded bytes stay in numpy arrays; no Python
object is made per word.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import cache, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .text_batches import map_texts
from .word_hashes import byte_hashes

SHORT_BYTES = 48
CACHED_WORDS = 300_000
_NO_RANK = np.int32(1 << 30)
_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)


@cache
def character_kinds() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, every):
            first, last = ord(m[0][0]), ord(m[0][-1])
            kinds[first:last + 1] = kind
    return kinds


def word_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words begin in joined texts; each text is followed by one filler at ``ends``.

    A word is a run of letters, of numbers or of other characters, with the
    space before it; or one of 's 't 're 've 'm 'll 'd after a letter, a number
    or other white space than a space.  White space left over is a word of its
    own, but its last character stands alone before more text.
    """
    kinds = character_kinds()[codes]
    kinds[ends] = _END
    before = np.concatenate([[_END], kinds[:-1]]).astype(np.uint8)
    after = np.concatenate([kinds[1:], [_END]]).astype(np.uint8)
    space = kinds == _SPACE
    starts = kinds != before
    starts[ends] = True
    plain = codes == 32
    # The last white space before more text begins a word; a space also takes the text in.
    starts |= space & (after != _SPACE) & (after != _END)
    joined = np.flatnonzero(plain & space & (after != _SPACE) & (after != _END)) + 1
    starts[joined] = False
    quotes = np.flatnonzero(codes == 39)
    quotes = quotes[quotes + 1 < len(codes)]
    free = (before[quotes] != _OTHER) & ~((before[quotes] == _SPACE) & (codes[quotes - 1] == 32))
    quotes = quotes[free]
    one, two = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for tails, size in ((quotes[short], 2), (quotes[long], 3)):
        starts[tails + 1] = False
        starts[tails + size] = True
    return np.flatnonzero(starts)


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``pool`` given by their starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level BPE files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.bytes_at = self._pool(self.token_bytes)
        self.text_at = self._pool([b"%d," % i for i in range(size)])
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], dtype=np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 20) | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int32)
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._forget()

    @staticmethod
    def _pool(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(v) for v in values])
        return np.frombuffer(b"".join(values), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _forget(self) -> None:
        """Empties the cache: word fingerprint to its place, and the ids at each place."""
        self.known: dict[int, int] = {}
        self.ids, self.at, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 20) | right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.ranks[at], _NO_RANK)

    def _merge_short(self, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merges words of one length, a row of bytes each, side by side.

        Returns row numbers and the ids of those rows, by number of ids.
        """
        parts, rows, done = self.byte_ids[words], np.arange(len(words)), []
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(at)), at]
            ended = low == _NO_RANK
            if ended.any():
                done.append((rows[ended], parts[ended]))
                rows, parts, ranks, at, low = (x[~ended] for x in (rows, parts, ranks, at, low))
                if not len(rows):
                    return done
            every, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[every, at] = self.merged[low]
            # Deleting a boundary moves what follows it one place to the left.
            place = np.arange(width)
            parts = np.take_along_axis(parts, place + (place > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= at[:, None]), axis=1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 1)
            ranks[left, at[left] - 1] = self._rank(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = self._rank(parts[right, at[right]], parts[right, at[right] + 1])
        return [*done, (rows, parts)]

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Ids of one long word: a queue of ranks over linked parts."""
        parts = self.byte_ids[word]
        n = len(parts)
        first = self._rank(parts[:-1], parts[1:])
        ids, after, before = parts.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r != _NO_RANK]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self._rank(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if r != _NO_RANK:
                        heapq.heappush(queue, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], dtype=np.int64)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merges new distinct words, given as ranges of ``data``, and returns their cache places."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            if size > SHORT_BYTES:
                found += [(rows[i:i + 1], self._merge_long(data[starts[r]:starts[r] + size])[None])
                          for i, r in enumerate(rows.tolist())]
            else:
                words = data[starts[rows][:, None] + np.arange(size)]
                found += [(rows[part], ids) for part, ids in self._merge_short(words) if len(part)]
        counts = np.concatenate([np.full(len(rows), ids.shape[1]) for rows, ids in found])
        places = np.empty(len(hashes), dtype=np.int64)
        places[np.concatenate([rows for rows, _ in found])] = len(self.at) + np.arange(len(counts))
        self.known.update(zip(hashes.tolist(), places.tolist()))
        self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(counts) - counts])
        self.sizes = np.concatenate([self.sizes, counts])
        self.ids = np.concatenate([self.ids, *(ids.ravel() for _, ids in found)])
        return places

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts in which special tokens count as ordinary text."""
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = word_starts(codes, ends)
        widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        places = np.concatenate([[0], np.cumsum(widths)])
        begins, stops = places[starts], places[np.append(starts[1:], len(codes))]
        hashes, at, word = np.unique(byte_hashes(data, begins, stops), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > CACHED_WORDS:
            self._forget()
        cached = np.fromiter(map(self.known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(cached < 0)
        if len(new):
            cached[new] = self._learn(hashes[new], data, begins[at[new]], (stops - begins)[at[new]])
        cached = cached[word]
        fillers = np.searchsorted(starts, ends)
        sizes = self.sizes[cached]
        sizes[fillers] = 0
        ids = gather(self.ids, self.at[cached], sizes)
        return np.split(ids, np.cumsum(sizes)[fillers][:-1])

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens become their ids."""
        if not texts:
            return []
        marked = [i for i, t in enumerate(texts) if self.special and self.split.search(t)]
        out = self._encode_plain(texts)
        for i in marked:
            pieces = self._encode_plain(self.split.split(texts[i]))
            special = [np.array([self.special[s]]) for s in self.split.findall(texts[i])]
            out[i] = np.concatenate([pieces[0], *(x for pair in zip(special, pieces[1:]) for x in pair)])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids, special tokens included; bytes that form no character become U+FFFD."""
        pool, starts, sizes = self.bytes_at
        return gather(pool, starts[ids], sizes[ids]).tobytes().decode("utf-8", "replace")

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        pool, starts, sizes = self.text_at
        return gather(pool, starts[ids], sizes[ids])[:-1].tobytes()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, whole texts; a null text has no ids.

    ``tokenizer`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, readable by every executor.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ids = load_encoder(tokenizer).encode_batch(texts)
        return pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes every text, decodes the ids, and returns the digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the
    decimal ids joined by commas, and ``decoded_sha256`` of the decoded text.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = load_encoder(tokenizer)
        counts, digests, decoded = [], [], []
        for ids in encoder.encode_batch([t or "" for t in batch.column(1).to_pylist()]):
            counts.append(len(ids))
            digests.append(hashlib.sha256(encoder.decimal(ids)).hexdigest())
            decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                                pa.array(decoded, pa.string())],
                               names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select("doc_id", "text")
    return map_texts(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                "ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token digests of every document; the tokenizer file defaults to the one in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(spark.read.parquet(f"{base_dir}/documents.parquet"), path)
