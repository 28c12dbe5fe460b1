"""Packing tokenised documents into training windows of several context sizes with little padding.

Each document is tokenised once and cut into full windows of the longest size plus one remainder, which
is routed to the shortest tier that holds it. Packing needs only how many pieces have each length, so
the driver plans over at most 2,048 counts whatever the size of the corpus: from long to short, a window
starts with the longest piece left, its gap is filled with the longest shorter pieces, and it is closed
as soon as it is exactly full at a tier's size; otherwise it grows to the next tier. Pieces then find
their place from their rank among those of the same length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textbayes.llm.tables import saved

TIERS = (256, 512, 1024, 2048)
LONGEST = TIERS[-1]
DOCUMENT_END = 1
STEP_TOKENS = 1 << 20
CACHED_WORDS = 500_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"


# A run of ASCII punctuation that touches no apostrophe and no character beyond ASCII stands apart from its word.
_APART = re.compile(rb"(?<![!-/:-@\[-`{-~\x80-\xff])[!-&(-/:-@\[-`{-~]++(?!['\x80-\xff])")


class WordIds:
    """Token ids of texts as 32-bit numbers in bytes, remembering words already tokenised.

    Made for tokenizers that lower-case, drop white space and keep runs of punctuation apart from words, so
    that a text's ids are those of its words one by one. Plain lower-case words go straight to the byte-pair
    model, which lower-cases nothing itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        plain = {word for word in words if word.isalpha() and word.islower()}
        for word in plain:
            self.known[word] = array("I", [token.id for token in self.model.tokenize(word.decode())]).tobytes()
        others = list(words - plain)
        for word, found in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [_APART.sub(rb" \g<0> ", text.encode().lower()).split() if "<|" not in text else text.encode().split() for text in texts]
        needed = set().union(*split)
        if len(self.known) + len(needed) > CACHED_WORDS:  # the words met first are the frequent ones
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
        self._learn(needed - self.known.keys())
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def _cut(tokenizer_path: str):
    end = array("I", [DOCUMENT_END]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = WordIds(tokenizer_path), TaskContext.get().partitionId(), np.zeros(LONGEST + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, LONGEST):
                        piece = ids[4 * start : 4 * (start + LONGEST)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, zlib.crc32(piece), total, task, int(seen[length])))
                        seen[length] += 1
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _PIECES.split(", ")])

    return cut


def plan_windows(counts: dict[int, int]) -> pd.DataFrame:
    """Where pieces go, from how many there are of each length.

    One row for each run of pieces: those of ``length`` with ranks from ``rank`` on, ``n`` of them, go to
    the windows from ``window`` on, one each, at ``offset``. ``tier`` is the window's size and ``in_tier``
    the place of the first window among those of its size.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths, used, rows, window, in_tier = sorted(left), dict.fromkeys(left, 0), [], 0, dict.fromkeys(TIERS, 0)
    while lengths:
        pieces, filled, taken = [], 0, {}
        for tier in TIERS:
            if tier < lengths[-1]:
                continue
            at = len(lengths)
            while filled < tier and (at := bisect_right(lengths, tier - filled, 0, at)):
                length = lengths[at - 1]
                if taken.get(length, 0) == left[length]:
                    at -= 1
                    continue
                pieces.append((length, filled))
                taken[length] = taken.get(length, 0) + 1
                filled += length
            if filled == tier:
                break
        n = min(left[length] // times for length, times in taken.items())
        for length, offset in pieces:
            rows.append((length, used[length], n, window, offset, tier, in_tier[tier]))
            used[length] += n
            left[length] -= n
        lengths = [length for length in lengths if left[length]]
        window += n
        in_tier[tier] += n
    return pd.DataFrame(rows, columns=["length", "rank", "n", "window", "offset", "tier", "in_tier"], dtype="int64")


def pack(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of ``documents`` (doc_id, text): its place in the document and in a window.

    ``start`` and ``length`` count token ids, ``ids_crc32`` is their checksum as little-endian 32-bit
    numbers, and ``doc_tokens`` the document's ids with the end id. ``sequence_id`` names the window,
    ``offset`` the place in it, ``window_tokens`` its size. ``step_group`` spreads the windows of every
    size evenly over groups of about a million tokens. A null or empty text is just the end id. Every row
    is packed, also rows that repeat a doc_id or have none. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(docs.mapInArrow(_cut(tokenizer_path), _PIECES), "pieces")
    each = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    each = saved(each.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    plan = plan_windows({row.length: row.n for row in each.groupBy("length").agg(F.sum("n").alias("n")).collect()})
    plan = plan.sort_values(["length", "rank"]).reset_index(drop=True)
    total = int((plan["n"] * plan["tier"]).where(plan["offset"] == 0, 0).sum())
    steps = max(1, -(-total // STEP_TOKENS))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    added = ["sequence_id", "offset", "window_tokens", "step_group"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = plan["length"].to_numpy() << 48 | plan["rank"].to_numpy()
        for batch in batches:
            length, earlier, nth = (batch.column(name).to_numpy() for name in ("length", "earlier", "nth"))
            rank = earlier + nth
            run = plan.iloc[np.searchsorted(first, length << 48 | rank, "right") - 1]
            nth = rank - run["rank"].to_numpy()
            places = [run["window"].to_numpy() + nth, run["offset"].to_numpy(), run["tier"].to_numpy(), (run["in_tier"].to_numpy() + nth) % steps]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *map(pa.array, places)], [*names, *added])

    ranked = pieces.join(each.select("length", "task", "earlier"), ["length", "task"])
    return ranked.mapInArrow(place, ", ".join(f"{name} long" for name in [*names, *added]))
