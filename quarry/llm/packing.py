"""Packing tokenized documents into as few sequences of a fixed size as possible.

How documents fit together depends on their lengths alone, and there are no more lengths than a
sequence has tokens. So the plan is made over the number of documents of each length, whatever
the size of the corpus: bin completion fills a sequence around the longest document left, and
uses each filling as often as the lengths allow. Fillings that another one beats are left out,
branches that waste more than the best known plan allows are cut off, and best-fit decreasing
gives the first such plan. Spark counts the lengths, numbers the documents of each length and
looks up every document's place.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructField

from quarry.llm.remembered import Remembered
from quarry.llm.texts import map_texts
from quarry.session import checkpoint_root

SEQUENCE_TOKENS = 4096
END_ID = 1
# how the tokenizer splits text into words, for ASCII and the letters of Latin-1 in UTF-8; what
# touches other characters stays whole
LATIN = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"
WORDS = re.compile(rb"(?>[a-z]+(?:LATIN[a-z]*)*|'s|'t|'re|'ve|'m|'ll|'d|[!-/:-@\[-`{-~]+|[0-9]|(?:LATIN[a-z]*)+)"
                   rb"(?![\x00-\x08\x0e-\x1f\x7f-\xc2\xc4-\xff]|\xc3[\x97\xb7])|[^\t-\r ]+"
                   .replace(b"LATIN", LATIN)).findall
IS_PLAIN = re.compile(rb"(?:[!-~]|%s)+" % LATIN).fullmatch
# the tokenizer's model writes bytes as characters: those that can't be printed get others
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(UNPRINTED)}
# stands between pieces that are encoded together; a word of its own with one id
MARK, MARKED_TOGETHER = b"\x01", 10_000
# documents of one length are numbered in so many groups
NUMBERED_IN = 1024
# steps that the search may take before the best plan so far counts, and fillings tried at each
SEARCH_STEPS, FILLINGS_EACH = 400_000, 5

# (length, how many of it) by falling length, and the number of sequences filled so
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]


def fewest_sequences(counts: dict[int, int], size: int) -> int:
    """A number of sequences below which no plan can go.

    Documents over half a sequence never share one. For each limit, those that leave less room
    than the limit take a sequence each, and documents between the limit and half a sequence must fit
    beside the others or in sequences of their own.
    """
    number, tokens = np.zeros(size + 2, np.int64), np.zeros(size + 2, np.int64)
    for length, count in counts.items():
        number[length], tokens[length] = count, count * length
    n, t = np.cumsum(number), np.cumsum(tokens)
    best, half = -(-int(t[-1]) // size), size // 2
    for limit in range(1, half + 1):
        fit_beside = int(n[size - limit] - n[half])
        room = fit_beside * size - int(t[size - limit] - t[half])
        over = int(t[half] - t[limit - 1]) - room
        best = max(best, int(n[-1] - n[half]) + max(0, -(-over // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Best-fit decreasing: each document goes where it leaves the least room."""
    waiting: dict[int, list[tuple[Filling, int]]] = {size: [((), sum(counts.values()))]}
    rooms = [size]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = rooms[bisect_left(rooms, length)]
            filling, sequences = waiting[room].pop()
            each = min(left, room // length)
            filled = min(sequences, left // each)
            left -= filled * each
            if sequences > filled:
                waiting[room].append((filling, sequences - filled))
            if not waiting[room]:
                del waiting[room]
                rooms.remove(room)
            now = room - each * length
            if now not in waiting:
                waiting[now] = []
                insort(rooms, now)
            waiting[now].append((filling + ((length, each),), filled))
    return [(filling, sequences) for some in waiting.values() for filling, sequences in some if filling]


def fillings(counts: dict[int, int], lengths: list[int], room: int, waste: int, steps: list[int]) -> list[Filling]:
    """Undominated ways to fill ``room``, longest documents first, that waste no more than ``waste``.

    A filling is dominated if documents in it can make way for one longer or as long together
    that is still free: what it frees is easier to place. ``steps`` counts down.
    """
    found: list[tuple[int, Filling]] = []
    stack: list[tuple[int, int, Filling]] = [(0, room, ())]
    most = 300
    while stack and len(found) < FILLINGS_EACH and most and steps[0] > 0:
        at, left, filling = stack.pop()
        most -= 1
        steps[0] -= 1
        # lengths fall, so the first that fits is found by bisection
        at = max(at, bisect_left(lengths, -left, key=lambda length: -length))
        if at == len(lengths):
            if left <= waste and not dominated(filling, left, counts):
                found.append((left, filling))
            continue
        length = lengths[at]
        each = min(counts[length], left // length)
        stack += [(at + 1, left - n * length, filling + ((length, n),) * (n > 0))
                  for n in ((0, each) if each > 3 else range(each + 1))]
    return [filling for _, filling in sorted(found, key=lambda f: f[0])]


def dominated(filling: Filling, left: int, counts: dict[int, int]) -> bool:
    """Whether a free document can take the place of some in ``filling`` that are no longer together."""
    sums = 1
    for length, n in filling:
        for _ in range(min(n, 8)):
            sums |= sums << length
    sums &= ~1
    reach, spread = sums, 0
    while spread < left:  # sums up to ``left`` higher also fit
        step = min(spread + 1, left - spread)
        reach |= reach << step
        spread += step
    used = {length for length, _ in filling}
    return any(reach >> length & 1 for length in counts if length not in used and counts[length])


def complete_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """Fillings, with the number of sequences for each, that together place ``counts`` documents
    of each length in as few sequences as the search finds."""
    plan = best_fit(counts, size)
    fewest, best = fewest_sequences(counts, size), sum(n for _, n in plan)
    tokens = sum(length * count for length, count in counts.items())
    free = dict(counts)
    lengths = sorted(free, reverse=True)
    steps = [SEARCH_STEPS]

    def options() -> Iterator[tuple[Filling, int]]:
        """Fillings around the longest free document, and how often each can be used."""
        longest = lengths[0]
        free[longest] -= 1
        able = [length for length in lengths if free[length]]
        spare = (best - 1) * size - tokens - wasted
        ways = fillings(free, able, size - longest, spare, steps)
        free[longest] += 1
        for way in ways:
            uses = dict(way)
            uses[longest] = uses.get(longest, 0) + 1
            waste = size - sum(length * n for length, n in uses.items())
            times = min(free[length] // n for length, n in uses.items())
            yield tuple(uses.items()), min(times, spare // waste) if waste else times

    def use(filling: Filling, times: int) -> None:
        nonlocal lengths, wasted
        for length, n in filling:
            free[length] -= n * times
        wasted += times * (size - sum(length * n for length, n in filling))
        lengths = [length for length in free if free[length]]
        lengths.sort(reverse=True)

    wasted = 0
    chosen: Plan = []
    branches = [options()] if best > fewest else []
    while branches and steps[0] > 0 and best > fewest:
        way = next(branches[-1], None)
        if way is None:
            branches.pop()
            if chosen:
                filling, times = chosen.pop()
                use(filling, -times)
        elif way[1] > 0 and (best - 1) * size - tokens - wasted >= way[1] * (
                size - sum(length * n for length, n in way[0])):
            use(*way)
            chosen.append(way)
            if lengths:
                branches.append(options())
            else:
                plan, best = list(chosen), sum(n for _, n in chosen)
                filling, times = chosen.pop()
                use(filling, -times)
    return plan


class Places:
    """Where the n-th document of each length goes by a plan."""

    def __init__(self, plan: Plan):
        rows, taken, base = [], {}, 0
        for filling, sequences in plan:
            offset = 0
            for length, each in sorted(filling, reverse=True):
                first = taken.get(length, 0)
                rows.append((length, first, base, each, offset))
                taken[length] = first + each * sequences
                offset += each * length
            base += sequences
        self.length, self.first, self.base, self.each, self.offset = np.array(
            sorted(rows), np.int64).reshape(-1, 5).T
        self.starts = np.searchsorted(self.length, np.arange(SEQUENCE_TOKENS + 2))

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these numbers among those of their length."""
        order = np.lexsort((numbers, lengths))
        at = np.empty(len(order), np.int64)
        ends = np.searchsorted(lengths[order], np.arange(self.length.max(initial=0) + 2))
        for length in np.unique(lengths).tolist():
            own = order[ends[length]:ends[length + 1]]
            low, high = np.searchsorted(self.length, [length, length + 1])
            at[own] = low + np.searchsorted(self.first[low:high], numbers[own], side="right") - 1
        within = numbers - self.first[at]
        return self.base[at] + within // self.each[at], self.offset[at] + within % self.each[at] * lengths


class WordTokenizer:
    """Packed ids of texts as the tokenizer gives them, which gets every different word once.

    Plain words and signs go to the tokenizer's model. Where other characters join them, everything up to the next white space goes to the whole tokenizer, many such pieces
    together with marks between them.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.known = self.tokenizer.model, Remembered()

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of words that were not met before."""
        names = {word: word.decode() if word.isascii() else
                 word.decode().lower().encode().decode("latin-1").translate(BYTE_NAMES)
                 for word in words if IS_PLAIN(word)}
        found = {word: array("I", [token.id for token in self.model.tokenize(name)]).tobytes()
                 for word, name in names.items()}
        other = [word for word in words if word not in found]
        marked = [word for word in other if MARK not in word]
        mark = self.whole(MARK.decode())[0]
        for start in range(0, len(marked), MARKED_TOGETHER):
            some = marked[start:start + MARKED_TOGETHER]
            ids = self.whole((b" " + MARK + b" ").join(some).decode())
            ends = np.flatnonzero(ids == mark).tolist()
            found.update((word, ids[a:b].tobytes()) for word, a, b in
                         zip(some, [0, *(end + 1 for end in ends)], [*ends, len(ids)], strict=True))
        return [found[word] if word in found else self.whole(word.decode()).tobytes() for word in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [WORDS(text.encode().lower()) for text in texts]
        packed = self.known.holding(set().union(*split), self.learn).__getitem__
        return [b"".join(map(packed, words)) for words in split]


def cut_documents(docs: DataFrame, tokenizer_file: str, keep: list[str], text: str = "text",
                  size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Columns ``keep``, ``piece``, ``start``, ``length`` and ``token_ids`` of every document's pieces.

    A document is its text's ids (packed, unsigned 32-bit, little-endian) and ``end_id``; only
    one longer than ``size`` is cut. Null and empty texts are the end id alone. The tokenizer
    file is read by the driver and broadcast: a vocabulary, a few megabytes. It has to split texts as
    ``WORDS`` does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def prepare():
        encode = WordTokenizer(content.value).encode
        return lambda texts: [[ids + end for ids in encode(texts)]]

    whole = map_texts(docs, keep, text, [StructField("token_ids", BinaryType())], prepare)
    last = F.floor((F.octet_length("token_ids") - 1) / (4 * size)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
        F.col("token_ids"), i * (4 * size) + 1, F.lit(4 * size)))
    return (whole.select(*[F.col(f"`{name}`") for name in keep], F.posexplode(parts).alias("piece", "token_ids"))
            .select(*[F.col(f"`{name}`") for name in keep], "piece",
                    (F.col("piece").cast("long") * size).alias("start"),
                    (F.octet_length("token_ids") / 4).cast("long").alias("length"), "token_ids"))


def pack_pieces(pieces: DataFrame, key: list[str], length: str = "length",
                size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, without gaps from 0.

    ``key`` names columns that tell pieces apart; pieces alike in all of them may change places.
    ``length`` is 1 to ``size``. Every piece, repeated ones too, gets its own place.
    """
    checkpoint_root(pieces.sparkSession)
    saved = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")).select(
        "row", F.col(f"row.`{length}`").cast("long").alias("length"),
        F.pmod(F.xxhash64(*[F.col(f"row.`{k}`") for k in key]), F.lit(NUMBERED_IN)).alias("part")).checkpoint()
    counted = saved.groupBy("length", "part").count()
    counts = {r["length"]: r["count"] for r in counted.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = saved.sparkSession.sparkContext.broadcast(Places(complete_sequences(counts, size)))

    @pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy(*[F.col(f"row.`{k}`") for k in key])
    return (saved.withColumn("number", F.row_number().over(own) - 1).join(before, ["length", "part"])
            .select("row", place("length", F.col("number") + F.col("before")).alias("place"))
            .select("row.*", "place.*"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, token_ids)``: the ids of each sequence's pieces, one after the other."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))  # one sequence's worth
    return packed.groupBy("sequence_id").agg(inside.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["token_ids"]))
        .alias("token_ids"))
