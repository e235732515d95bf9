"""Documents that contain benchmark items, also with small changes.

Texts and items are compared by their letters and digits only, lower-cased, so spacing
and punctuation don't matter.  An item of m characters that occurs with at most k edits
shares at least m - q + 1 - k*q runs of q characters (q-grams) with the place where it
occurs, and all of them lie on a few neighbouring diagonals (position in the text minus
position in the item).  Shared q-grams are counted in overlapping bands of diagonals;
bands with enough of them are confirmed by an alignment inside the band.  Short items would
be found anywhere with edits, so they must occur word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import textblocks
from rivulet.llm.storage import Scratch

Q = 8
#: Characters of items that one pass over the documents looks for; more items take more passes.
ITEM_BYTES = 2 << 20
_SLOT_BITS = 22


def find_items(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", edits: float = 0.1, min_chars: int = 32,
) -> DataFrame:
    """`id, item, edits, start, end` for every item found in a document.

    `start` and `end` are byte offsets in the text's UTF-8 form; of several places, the one
    with the fewest edits is given, then the first.  An item counts as found with at most
    `edits` edits per character.  Items with fewer than `min_chars` letters and digits count
    without any edit only, from the start of a word to the end of one.  Items without letters
    and digits are in no text, and null texts hold nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item long, edits int, start long, end long"
    source = items.select(F.col(item_col).cast("long"), F.col(item_text_col)).dropna().distinct()
    scratch, block, size, found = Scratch(docs.sparkSession, "decontamination"), [], 0, []
    for item, text in source.toLocalIterator():
        plain, _, _ = _plain(*textblocks.text_bytes(pa.array([text])))
        if len(plain):
            block.append((item, plain.tobytes()))
            size += len(plain)
        if size >= ITEM_BYTES:
            found.append(scratch.keep(rows.mapInArrow(_finder(block, edits, max(min_chars, 2 * Q)), schema)))
            block, size = [], 0
    if block or not found:
        found.append(rows.mapInArrow(_finder(sorted(block), edits, max(min_chars, 2 * Q)), schema))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.withColumnsRenamed({"id": id_col, "item": item_col})


def without_items(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents in which no item is found, in their own columns.

    Each row is judged by itself, whether or not its id is null or repeated.
    """
    rows = Scratch(docs.sparkSession, "decontamination").numbered(docs, id_col)
    texts = rows.select("number", F.col("row")[text_col].alias("text"))
    found = find_items(texts, items, id_col="number", **options).select("number").distinct()
    return rows.join(found, "number", "left_anti").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters and digits, the texts' offsets among them, and their old places."""
    code = np.arange(256, dtype=np.uint8)
    code[65:91] += 32
    keep = np.zeros(256, bool)
    keep[48:58] = keep[97:123] = keep[65:91] = keep[128:] = True
    places = np.flatnonzero(keep[data])
    return code[data[places]], np.searchsorted(places, offsets), places


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    wide = data.astype(np.uint64)
    for size in (1, 2, 4):
        wide = (wide[:-size] << np.uint64(8 * size)) | wide[size:]
    return wide


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)


class Index:
    """The q-grams of a block of items, with the items and places where each occurs."""

    def __init__(self, items: list[tuple[int, bytes]], edits: float):
        self.ids = np.array([item for item, _ in items], np.int64)
        self.texts = [text for _, text in items]
        sizes = np.array([len(text) for text in self.texts], np.int64)
        self.budget = np.minimum((sizes * edits).astype(np.int64), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - self.budget * Q
        self.width = int(self.budget.max(initial=0)) + 1
        grams = [_grams(np.frombuffer(text, np.uint8)) for text in self.texts]
        joined = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.grams, self.first, self.times = np.unique(joined[order], return_index=True, return_counts=True)

    def hits(self, data: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in the data, and the item and place in it, of every shared q-gram."""
        grams = _grams(data)
        at = np.flatnonzero(seen[_slot(grams)])
        row = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[row] == grams[at]
        at, row = at[same], row[same]
        times = self.times[row]
        entry = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[entry], self.place[entry]


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits between the item and a part of the text, and that part's start and end.

    Only cells whose diagonal (place in the text minus place in the item) is from `low`
    to `high` are computed.  Places outside the text match nothing.
    """
    width = high - low + 1
    padded = np.full(len(item) + width, -1, np.int16)
    first, last = max(low, 0), min(low + len(padded), len(text))
    if first < last:
        padded[first - low : last - low] = text[first:last]
    steps = np.arange(width)
    # A cell holds its edits and, below them, the diagonal it started on.
    unit = np.int64(1) << np.int64(32)
    cells = steps.astype(np.int64)
    for k, char in enumerate(item):
        cells = cells + (padded[k : k + width] != char) * unit
        cells[:-1] = np.minimum(cells[:-1], before[1:] + unit) if k else cells[:-1]
        cells = np.minimum.accumulate(cells - steps * unit) + steps * unit
        before = cells
    end = int(np.argmin(cells >> np.int64(32)))
    return int(cells[end] >> 32), max(low + int(cells[end] & 0xFFFFFFFF), 0), min(low + end + len(item), len(text))


class ShortItems:
    """Items that must occur exactly, grouped by their length."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.lengths = []
        for size in sorted({len(text) for _, text in items}):
            same = [(item, text) for item, text in items if len(text) == size]
            codes = _codes(np.frombuffer(b"".join(text for _, text in same), np.uint8), size)[::size]
            order = np.argsort(codes, kind="stable")
            self.lengths.append((size, codes[order], [same[k] for k in order]))

    def matches(self, data: np.ndarray, offsets: np.ndarray, places: np.ndarray):
        """Text, item, edits, start and end of each item's first place in each text."""
        # Where a letter or digit starts a word: other characters or another text come before.
        begins = np.append(np.diff(places, prepend=-2) > 1, True)
        begins[offsets] = True
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for size, codes, items in self.lengths:
            if len(data) < size:
                continue
            at = np.flatnonzero(begins[: len(data) - size + 1] & begins[size:])
            windows = _codes(data, size)[at]
            low, high = np.searchsorted(codes, windows, "left"), np.searchsorted(codes, windows, "right")
            for hit in np.flatnonzero(low < high):
                begin = int(at[hit])
                row = int(np.searchsorted(offsets, begin, side="right")) - 1
                for item, text in items[low[hit] : high[hit]]:
                    if begin + size <= offsets[row + 1] and data[begin : begin + size].tobytes() == text:
                        found.setdefault((row, item), (begin, begin + size))
        for (row, item), (begin, end) in found.items():
            yield row, item, 0, begin, end


def _codes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` bytes, built from runs of half its length."""
    if size == 1:
        return data.astype(np.uint64) + np.uint64(1)
    half = _codes(data, size // 2)
    codes = textblocks.mix(half[: len(half) - size // 2]) + half[size // 2 :]
    return codes if size % 2 == 0 else textblocks.mix(codes[:-1]) + data[size - 1 :]


def _finder(items: list[tuple[int, bytes]], edits: float, min_chars: int):
    index = Index([(item, text) for item, text in items if len(text) >= min_chars], edits)
    short = ShortItems([(item, text) for item, text in items if len(text) < min_chars])

    def find(batches):
        seen = np.zeros(1 << _SLOT_BITS, bool)
        seen[_slot(index.grams)] = True
        for batch in batches:
            found = []
            for first, last in textblocks.row_blocks(batch.column(1), 1 << 20):
                raw, starts = textblocks.text_bytes(batch.column(1)[first:last])
                data, offsets, places = _plain(raw, starts)
                matches = [(row, int(index.ids[item]), *match) for row, item, *match in _matches(index, seen, data, offsets)] if len(data) >= Q and index.texts else []
                for row, item, edits, begin, end in (*matches, *short.matches(data, offsets, places)):
                    found.append((batch.column(0)[first + row].as_py(), item, edits, int(places[begin] - starts[row]), int(places[end - 1] + 1 - starts[row])))
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "item", "edits", "start", "end"])

    return find


def _matches(index: Index, seen: np.ndarray, data: np.ndarray, offsets: np.ndarray):
    """Text, item, edits, start and end of each item's best place in each text."""
    at, item, place = index.hits(data, seen)
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[row + 1]
    at, item, place, row = at[inside], item[inside], place[inside], row[inside]
    band = (at - place - offsets[row] + len(data)) // index.width
    bands = 2 * len(data) // index.width + 4
    key = (row * len(index.texts) + item) * bands + band + 1
    key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
    pair, band = np.divmod(key, bands)
    enough = shared >= index.least[pair % len(index.texts)]
    best: dict[int, tuple[int, int, int]] = {}
    for pair, band in zip(pair[enough].tolist(), band[enough].tolist(), strict=True):
        row, item = divmod(pair, len(index.texts))
        if best.get(pair, (1,))[0] == 0:
            continue
        text, wanted = data[offsets[row] : offsets[row + 1]], index.texts[item]
        low = band * index.width - len(data)
        high = low + 2 * index.width - 1
        exact = text[max(low, 0) : max(high + len(wanted), 0)].tobytes().find(wanted)
        if exact >= 0:
            match = (0, max(low, 0) + exact, max(low, 0) + exact + len(wanted))
        else:
            match = align(np.frombuffer(wanted, np.uint8), text, low, high)
        if match[0] <= index.budget[item] and match[1] < match[2]:
            best[pair] = min(match, best.get(pair, match))
    for pair, (edits, begin, end) in best.items():
        row, item = divmod(pair, len(index.texts))
        yield row, item, edits, int(offsets[row]) + begin, int(offsets[row]) + end
