"""Byte-level BPE encoding and decoding with a rank queue.

A pre-token starts as single bytes in a linked list. Every neighbouring pair whose joined
bytes are a known token waits in the bucket of that token's rank. Which buckets hold
anything is kept in a two-level bitmap, so the lowest waiting rank is two find-first-set
steps away however many pairs wait. Merging changes the two pairs beside it; their old
entries stay in their buckets and are skipped when they come up. A pre-token of n bytes thus
takes time in proportion to n log n, also when it is a megabyte without a space.
"""

from __future__ import annotations

import base64
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructField

from quarry.llm.remembered import Remembered
from quarry.llm.texts import PIECE_BYTES, map_texts

# how a text is split into pre-tokens; merges never cross them
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
BLOCK_BITS = 8
BLOCK_MASK = (1 << BLOCK_BITS) - 1
LONGEST_TOGETHER = 64


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the lowest-ranked pair merges first, ties from the left."""
    n = len(piece)
    following = list(range(1, n + 2))
    before = list(range(-1, n))
    waiting = [-1] * (n + 1)
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}
    summary = 0
    find = ranks.get

    def wait(at: int, rank: int) -> None:
        nonlocal summary
        waiting[at] = rank
        if rank < 0:
            return
        bucket = buckets.get(rank)
        if bucket:
            heappush(bucket, at)
            return
        buckets[rank] = [at]
        block = rank >> BLOCK_BITS
        blocks[block] = blocks.get(block, 0) | 1 << (rank & BLOCK_MASK)
        summary |= 1 << block

    for i in range(n - 1):
        wait(i, find(piece[i:i + 2], -1))
    while summary:
        block = (summary & -summary).bit_length() - 1
        bits = blocks[block]
        rank = (block << BLOCK_BITS) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            blocks[block] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
        if waiting[at] != rank:
            continue
        gone = following[at]
        end = following[gone]
        following[at] = end
        waiting[gone] = -1
        if end < n:
            before[end] = at
            wait(at, find(piece[at:following[end]], -1))
        else:
            waiting[at] = -1
        if before[at] >= 0:
            wait(before[at], find(piece[before[at]:end], -1))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:following[at]]])
        at = following[at]
    return ids


class Pairs:
    """Which two neighbouring tokens join to a known token, as one sorted array."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = max(ranks.values()) + 1
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * (self.none + 1) + right] = rank
        self.keys = np.array(sorted(found), dtype=np.int64)
        self.ranks = np.array([found[k] for k in self.keys.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, -1 where the two don't join."""
        keys = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def merge_together(words: list[bytes], single: np.ndarray, pairs: Pairs) -> list[bytes]:
    """Packed ids of many short pre-tokens, merged through one shared rank queue.

    All stand in one linked list with a stop after each. The lowest rank waiting anywhere is
    taken next, and each pre-token that has it merges its leftmost such pair; pre-tokens
    don't touch, so each sees the same order of merges as on its own.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])
    size = int(starts[-1])
    token = np.full(size, pairs.none, np.int64)
    word = np.repeat(np.arange(len(words) + 1), np.concatenate([[1], lengths + 1]))
    inside = np.ones(size, bool)
    inside[0] = False
    inside[starts[1:] - 1] = False
    token[inside] = single[np.frombuffer(b"".join(words), np.uint8)]
    following, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    waiting = np.full(size, -1, np.int64)
    waiting[:-1] = pairs.rank(token[:-1], token[1:])

    order = np.argsort(waiting, kind="stable")
    order = order[np.searchsorted(waiting[order], 0):]
    first = np.flatnonzero(np.diff(waiting[order], prepend=-1))
    buckets = {int(waiting[p[0]]): p.tolist() for p in np.split(order, first[1:]) if len(p)}
    blocks: dict[int, int] = {}
    for rank in buckets:
        blocks[rank >> BLOCK_BITS] = blocks.get(rank >> BLOCK_BITS, 0) | 1 << (rank & BLOCK_MASK)
    summary = sum(1 << block for block in blocks)
    while summary:
        block = (summary & -summary).bit_length() - 1
        bits = blocks[block]
        rank = (block << BLOCK_BITS) + (bits & -bits).bit_length() - 1
        at = np.array(buckets.pop(rank))
        at = at[waiting[at] == rank]
        later = ()
        if len(at) > 1:
            at = np.unique(at)
            repeated = np.flatnonzero(word[at[1:]] == word[at[:-1]]) + 1
            if len(repeated):
                later, at = at[repeated], np.delete(at, repeated)
        if len(later):
            buckets[rank] = later.tolist()
        else:
            blocks[block] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
        if not len(at):
            continue
        gone = following[at]
        end = following[gone]
        following[at], before[end] = end, at
        token[at], waiting[gone], inside[gone] = rank, -1, False
        changed = np.concatenate([at, before[at]])
        ranks = pairs.rank(token[changed], token[following[changed]])
        waiting[changed] = ranks
        joins = ranks >= 0
        for r, i in zip(ranks[joins].tolist(), changed[joins].tolist()):
            if r in buckets:
                buckets[r].append(i)
            else:
                buckets[r] = [i]
                block = r >> BLOCK_BITS
                blocks[block] = blocks.get(block, 0) | 1 << (r & BLOCK_MASK)
                summary |= 1 << block
    ends = 4 * np.cumsum(np.bincount(word[inside], minlength=len(words) + 1))
    packed = token[inside].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


class Codec:
    """Encodes texts to packed ids (unsigned 32-bit, little-endian) and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.pairs = Pairs(ranks)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(pattern).findall
        self.chunks, self.words = Remembered(), Remembered()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of pre-tokens, short ones merged together and long ones alone."""
        found, short = {}, []
        for word in words:
            piece = word.encode()
            rank = self.ranks.get(piece)
            if rank is not None:
                found[word] = rank.to_bytes(4, "little")
            elif len(piece) <= LONGEST_TOGETHER:
                short.append((word, piece))
            else:
                found[word] = np.array(merge(piece, self.ranks), "<u4").tobytes()
        if short:
            found.update(zip([s for s, _ in short], merge_together(
                [piece for _, piece in short], self.single, self.pairs)))
        return [found[word] for word in words]

    def _split_chunk(self, chunk: str) -> list[str]:
        if chunk.isalpha():
            return [" " + chunk]
        if chunk[-1:] in (".", ",") and chunk[:-1].isalpha():
            return [" " + chunk[:-1], chunk[-1]]
        return self.split(" " + chunk)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each whole text.

        A single space between two other characters always starts a pre-token, so texts are
        cut there and repeated chunks are looked up. The first chunk, and every text where
        a space stands beside other white space, is split by the pattern as it is.
        """
        cut = [text.split(" ") for text in texts]
        firsts = [[chunks[0]] for chunks in cut]
        distinct = set().union(*[chunks[1:] for chunks in cut])
        odd = {chunk for chunk in distinct.union(*firsts) if not chunk or chunk[0].isspace() or chunk[-1].isspace()}
        for i, chunks in enumerate(cut):
            if odd and len(chunks) > 1 and not odd.isdisjoint(chunks):
                firsts[i], cut[i] = [texts[i]], []
        split_firsts, own = [self.split(first) for first, in firsts], []

        def encode_new(chunks: list[str]) -> list[bytes]:
            """Packed ids of new chunks, and of the firsts, whose words are merged with theirs."""
            split = [self._split_chunk(chunk) for chunk in chunks]
            word = self.words.holding(set().union(*split, *split_firsts), self._encode_words).__getitem__
            own.extend(b"".join(map(word, words)) for words in split_firsts)
            return [b"".join(map(word, words)) for words in split]

        known = self.chunks.holding(distinct - odd, encode_new).__getitem__
        return [first + b"".join(map(known, chunks[1:])) for first, chunks in zip(own, cut)]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for; an id outside the vocabulary raises KeyError."""
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I").tolist()))


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``: a line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


_codecs: dict[int, Codec] = {}


def codec(rank_lines: bytes) -> Codec:
    """The codec for a rank file's content, built once per Python process."""
    key = hash(rank_lines)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec({base64.b64decode(token): int(rank) for token, rank in
                              map(bytes.split, rank_lines.splitlines())})
    return _codecs[key]


def encode_texts(docs: DataFrame, rank_file: str, keep: list[str], text: str = "text",
                 decoded: bool = False, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Columns ``keep`` and ``token_ids``, the packed ids of each whole text.

    With ``decoded``, ``decoded`` holds the bytes that decoding those ids gives back. Null
    and empty texts have no ids; repeated rows stay; an empty table gives an empty table. With less
    text at a time (``piece_bytes``) tasks need less memory and more time.
    The rank file is read by the driver and broadcast: a vocabulary, about a megabyte.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    fields = [StructField("token_ids", BinaryType())]
    fields += [StructField("decoded", BinaryType())] * decoded

    def prepare():
        own = codec(lines.value)

        def compute(texts):
            packed = own.encode(texts)
            return [packed, [own.decode(p) for p in packed]] if decoded else [packed]
        return compute

    return map_texts(docs, keep, text, fields, prepare, piece_bytes)


def decode_ids(encoded: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``text`` that its packed ids decode to.

    Ids cut from the middle of a text can start or end inside a character; such bytes
    become replacement characters. Null ids give an empty text.
    """
    lines = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    @pandas_udf("string")
    def decode(packed):
        own = codec(lines.value)
        return packed.map(lambda p: own.decode(p or b"").decode(errors="replace"))

    return encoded.withColumn("text", decode(F.col(ids)))
