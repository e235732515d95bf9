"""Byte-level BPE encoding and streaming decoding of whole texts.

**Encoding.**  A sequence of tokens is what the merges make of a text exactly if every two
neighbours are: merging their joined bytes gives these two tokens again.  So a transducer
can read a pre-token byte by byte and keep, as its state, the ways to cut the last bytes
into tokens that fit their left neighbour.  Tokens that all ways share are written at once;
a way ends when no token continues it, so the transducer never looks ahead further than
the longest token.  Moves are worked out when texts need them, and remembered when a second
text does: most words are rare, and their ends would fill the memory with states.

**Decoding.**  Tokens may end inside a character.  A state machine over the bytes still
missing their end turns every token into the characters it completes.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import pretokens, textblocks

#: States, and encoded pre-tokens, that a task keeps before it starts afresh.
STATES, MEMORY = 150_000, 200_000
#: Bytes before the end of a text from which on it may be finished without new states.
SHORT = 32
#: Moves needed once that are held in mind.
MET = 300_000
NEVER = float("inf")
#: Where no token goes on: no node, no token, and no longer ones.
NOWHERE = (0, None, False)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a line each, with the token's bytes in base 64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, ids` for every row: token ids as packed little-endian unsigned 32-bit integers.

    The rank file, which the driver reads, must have all 256 single bytes.  Strings of
    special tokens are ordinary text.  Null and empty texts have no ids; null and repeated
    row ids are kept as they are.  A text's ids must fit in a task's memory.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(_encoder(read_ranks(ranks_path), pretokens.classes(_matching)), schema).withColumnRenamed("id", id_col)


def decode(rows: DataFrame, ranks_path: str, *, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """All columns, with the text of the packed ids as `text_col`, which replaces one of that name.

    Bytes that are no UTF-8 become U+FFFD, as does a character cut off at the end.  Null ids
    give a null text; an id that the rank file lacks stops the job.
    """
    given = [c for c in rows.columns if c != text_col]
    packed = rows.select(F.col(ids_col).alias("_ids"), F.struct(*given).alias("_row"))
    schema = f"_text string, _row {packed.schema['_row'].dataType.simpleString()}"
    found = packed.mapInArrow(_decoder({rank: token for token, rank in read_ranks(ranks_path).items()}), schema)
    return found.select(*(F.col("_row")[c].alias(c) for c in given), F.col("_text").alias(text_col))


def _matching(kind: str, text: str) -> str:
    """The characters of a class: the tokenizer skips text that its split pattern doesn't match."""
    import tiktoken

    single = {bytes([byte]): byte for byte in range(256)}
    return bytes(tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)).decode()


class Transducer:
    """Reads bytes and writes packed token ids; see the module's notes on encoding.

    A way to cut the text is the tokens held back, the last token, and the bytes begun after
    it, as a node of the tree of all tokens.  Ways are listed by how much they have begun.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        prefixes = {token[:size] for token in ranks for size in range(len(token) + 1)}
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        inner = {prefix[:-1] for prefix in prefixes}
        #: By node and next byte: the node there, its token, and whether longer tokens follow.
        self.tree = {nodes[p[:-1]] << 8 | p[-1]: (nodes[p], ranks.get(p), p in inner) for p in prefixes if p}
        self.edge = cache(self._edge)
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first."""
        self.fits = cache(self._fits)
        self.ways: list[tuple] = [(((), None, 0),)]
        self.states = {self.ways[0]: 0}
        #: By state and next byte: the next state, and what is written on the way there.
        self.moves: dict[int, int] = {}
        self.written: dict[int, bytes] = {}
        #: Moves that one text has needed so far.
        self.met: set[int] = set()

    def merged(self, data: bytes, least: int = 1) -> list[bytes]:
        """The definition: join the neighbours of the lowest rank, the first of them, down to `least` parts."""
        rank = lambda pair: self.ranks.get(pair[0] + pair[1], NEVER)
        parts = [data[k : k + 1] for k in range(len(data))]
        pairs = [rank(pair) for pair in zip(parts, parts[1:])]
        while len(parts) > least and (lowest := min(pairs)) < NEVER:
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            pairs[max(at - 1, 0) : at + 2] = [rank(parts[k : k + 2]) for k in (at - 1, at) if 0 <= k < len(parts) - 1]
        return parts

    def _edge(self, token: bytes, side: int) -> tuple[tuple[bytes, float], ...]:
        """The parts that stand at the token's first (0) or last (-1) byte while it grows, each
        with the rank of the merge that ends it; nothing for tokens that merges never make."""
        if len(token) == 1:
            return ((token, NEVER),)
        halves = self.merged(token, 2)
        if len(halves) > 2 or not (inner := self.edge(halves[side], side)):
            return ()
        return (*inner[:-1], (halves[side], self.ranks[token]), (token, NEVER))

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether no merge joins parts of two neighbours before each has become its token."""
        before, after = ((b"", NEVER),) if left is None else self.edge(self.tokens[left], -1), self.edge(self.tokens[right], 0)
        i = j = 0
        while i < len(before) and j < len(after):
            (a, a_ends), (b, b_ends) = before[i], after[j]
            joined = self.ranks.get(a + b, NEVER) if a else NEVER
            if joined < a_ends and joined <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            # Of equal merges, the one further left comes first.
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
        return False

    def encode(self, data: bytes) -> bytes:
        state, found, known, left = 0, b"", self.moves.get, len(data)
        for byte in data[:-1]:
            move, left = state << 8 | byte, left - 1
            state = known(move)
            if state is None:
                if left < SHORT and move not in self.met:
                    if len(self.met) > MET:
                        self.met.clear()
                    self.met.add(move)
                    return found + self._finish(self.ways[move >> 8], data[-left - 1 :])
                state = self._move(move)
            if state < 0:
                state = ~state
                found += self.written[move]
        return found + self._finish(self.ways[state], data[-1:])

    def _finish(self, ways: Sequence[tuple], data: bytes) -> bytes:
        """What is still to be written from here to the end of the text, which no state is kept for."""
        for byte in data[:-1]:
            ways = self._step(ways, byte)
        for byte in data[-1:]:
            for held, left, node in ways:
                token = self.tree.get(node << 8 | byte, NOWHERE)[1]
                if token is not None and self.fits(left, token):
                    return _pack((*held, token))
        return b""

    def _step(self, ways: Sequence[tuple], byte: int) -> list[tuple]:
        """The ways after one more byte."""
        following, whole = [], None
        for held, left, node in ways:
            node, token, inner = self.tree.get(node << 8 | byte, NOWHERE)
            if inner:
                following.append((held, left, node))
            # The merges cut a text in one way only, so no other ends here.
            if whole is None and token is not None and self.fits(left, token):
                whole = ((*held, token), token, 0)
        following.append(whole)
        return following

    def _move(self, move: int) -> int:
        """Work out a move and remember it: the next state, or its complement if something is written."""
        following = self._step(self.ways[move >> 8], move & 255)
        sure = 0
        if following[0][0]:
            # Tokens that all ways hold back first are certain.
            heads = [held for held, _, _ in following]
            first, last = min(heads), max(heads)
            sure = next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
        if sure:
            following = [(held[sure:], left, node) for held, left, node in following]
            self.written[move] = _pack(first[:sure])
        ways = tuple(following)
        state = self.states.setdefault(ways, len(self.ways))
        if state == len(self.ways):
            self.ways.append(ways)
        self.moves[move] = ~state if sure else state
        return self.moves[move]


def _pack(ids: Iterable[int]) -> bytes:
    return b"".join(token.to_bytes(4, "little") for token in ids)


class _Pieces(dict):
    """Packed ids of pre-tokens, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer, self.older = Transducer(ranks), {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self.transducer.encode(piece.encode())
            if len(self.transducer.ways) > STATES:
                self.transducer.restart()
        self[piece] = packed
        return packed

    def trim(self) -> None:
        """Forget what hasn't been asked for since the last time this was full."""
        if len(self) > MEMORY:
            self.older = dict(self)
            self.clear()


def _encoder(ranks: dict[bytes, int], characters: dict[str, str]):
    def write(batches):
        split, pieces = pretokens.splitter(characters), _Pieces(ranks)
        for batch in batches:
            for first, last in textblocks.row_blocks(batch.column(1)):
                ids = []
                for text in batch.column(1)[first:last].to_pylist():
                    ids.append(b"".join(map(pieces.__getitem__, split(text or ""))))
                    pieces.trim()
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(ids, pa.binary())], ["id", "ids"])

    return write


class TextStream:
    """Turns token ids into text as they arrive."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        #: By the bytes still open and the next token: the characters completed, and the bytes open then.
        self.moves: dict[tuple[bytes, int], tuple[str, bytes]] = {}
        self.open = b""
        first = ((token, self._move(b"", token)) for token in tokens)
        #: The text of every token that leaves nothing open where nothing was.
        self.whole = {token: text for token, (text, after) in first if not after}

    def feed(self, ids: Iterable[int]) -> str:
        """The characters that these tokens complete."""
        ids = list(ids)
        written, at = list(map(self.whole.get, ids)), 0
        while at < len(ids):
            if not self.open:
                # Only tokens that end inside a character need the state machine.
                try:
                    at = written.index(None, at)
                except ValueError:
                    break
            move = self.open, ids[at]
            if move not in self.moves:
                self.moves[move] = self._move(*move)
            written[at], self.open = self.moves[move]
            at += 1
        return "".join(written)

    def end(self) -> str:
        """What is left of a character that was cut off."""
        left, self.open = self.open, b""
        return left.decode(errors="replace")

    def _move(self, begun: bytes, token: int) -> tuple[str, bytes]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = machine.decode(begun + self.tokens[token])
        return text, machine.getstate()[0]


def _decoder(tokens: dict[int, bytes]):
    def write(batches):
        stream = TextStream(tokens)
        for batch in batches:
            for first, last in textblocks.row_blocks(batch.column(0)):
                packed = batch.column(0)[first:last].to_pylist()
                texts = [None if ids is None else stream.feed(np.frombuffer(ids, "<u4").tolist()) + stream.end() for ids in packed]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(1)[first:last]], ["_text", "_row"])

    return write
