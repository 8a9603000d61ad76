"""SentencePiece encoding and decoding: the most probable pieces of each text, found in a double-array trie.

A space is written as the marker U+2581 at the front of the word it precedes,
and every text begins with one. A character that no piece holds, the marker
itself included, is written as its UTF-8 bytes, so decoding gives back any text
exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from roadlens.llm.units import WordMemo

MARKER = "▁"


@dataclass
class Trie:
    """A double-array trie: the child of state ``s`` by symbol ``c`` is ``base[s] + c`` where ``check`` of that is ``s``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    depth: int


def build_trie(words: dict[tuple[int, ...], int]) -> Trie:
    """The trie of symbol strings (symbols from 1 up) with their values."""
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for word, value in words.items():
        node = 0
        for symbol in word:
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][symbol]
        values[node] = value
    free = np.ones(4 * len(children) + 4 * max(max(c, default=0) for c in children) + 8192, bool)
    free[0] = False
    slot, base = np.zeros(len(children), np.int64), np.zeros(len(free), np.int32)
    check, value = np.full(len(free), -1, np.int32), np.full(len(free), -1, np.int32)
    below = [np.array(sorted(c)) for c in children]
    # The widest nodes are placed first, while there is room for them; the many with one child fill the gaps.
    bases, lowest = np.zeros(len(children), np.int64), 1
    for node in sorted(range(len(children)), key=lambda n: -len(below[n])):
        if not len(below[node]):
            break
        while not free[lowest]:
            lowest += 1
        at = max(lowest, below[node][0])
        while True:
            spots = at + np.flatnonzero(free[at:at + 2048])
            fits = free[spots[:, None] + (below[node] - below[node][0])].all(axis=1)
            if fits.any():
                break
            at += 2048
        bases[node] = spots[np.argmax(fits)] - below[node][0]
        free[bases[node] + below[node]] = False
        slot[[children[node][c] for c in below[node]]] = bases[node] + below[node]
    depth, level = 0, [0]
    for node in range(len(children)):
        base[slot[node]], value[slot[node]] = bases[node], values[node]
        check[slot[list(children[node].values())]] = slot[node]
    while level := [child for node in level for child in children[node].values()]:
        depth += 1
    return Trie(base, check, value, depth)


@dataclass(eq=False)
class Pieces:
    """A vocabulary: its trie, the trie's symbol of each code point, each piece's log score, and what each id stands for in a text.

    The last entry of ``symbols`` is 0 and stands for all code points from there on, which no piece holds.
    """

    trie: Trie
    symbols: np.ndarray
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: list[int]


def load_pieces(model: str) -> Pieces:
    """Read a SentencePiece ``.model`` file.

    A unigram model's scores are log probabilities. A merge model's are minus
    the ranks of its merges, from which Zipf's law gives log probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model)
    ids = range(model.get_piece_size())
    pieces, scores = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if (scores[plain] == np.round(scores[plain])).all():
        scores = -np.log(2 - np.maximum(scores, -len(pieces)))
    texts = [b""] * len(pieces)
    for i in plain:
        texts[i] = pieces[i].replace(MARKER, " ").encode()
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    return make_pieces({pieces[i]: i for i in plain}, scores, texts, byte_ids)


def make_pieces(ids: dict[str, int], scores: np.ndarray, texts: list[bytes], byte_ids: list[int]) -> Pieces:
    symbols = {c: k for k, c in enumerate(sorted({c for piece in ids for c in piece}), 1)}
    # Spaces become markers; a marker that a text holds itself is like a character without a piece.
    trie = build_trie({tuple(symbols[c] for c in piece): i for piece, i in ids.items()})
    table = np.zeros(max(map(ord, symbols), default=0) + 2, np.int32)
    for c, k in symbols.items():
        if c != " ":
            table[ord(" " if c == MARKER else c)] = k
    return Pieces(trie, table, scores, texts, byte_ids)


def best_pieces(words: list[str], pieces: Pieces) -> list[bytes]:
    """The piece ids (little-endian 32-bit) with the greatest sum of scores for each word.

    All words advance together: first every place walks the trie, then the best
    way to each place is settled from the words' starts to their ends.
    """
    if not words:
        return []
    trie, unknown = pieces.trie, float(pieces.scores.min()) - 10
    lengths = np.array([len(w) for w in words], np.int32)
    first = np.cumsum(lengths + 1, dtype=np.int32) - lengths - 1  # a place more than characters, for the word's end
    text = "\0".join(words) + "\0"
    inside = np.ones(len(text), bool)
    inside[first + lengths] = False
    symbol = np.zeros(len(text) + trie.depth + 1, np.int32)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    symbol[:len(text)] = pieces.symbols[np.minimum(codes, len(pieces.symbols) - 1)] * inside
    places = np.flatnonzero(inside).astype(np.int32)
    starts, state = places, np.zeros(len(places), np.int32)
    found = []
    for depth in range(trie.depth):
        step = symbol[starts + depth]
        child = trie.base[state] + step
        on = np.flatnonzero((step > 0) & (trie.check[child] == state))
        starts, state = starts[on], child[on]
        value = trie.value[state]
        ends = np.flatnonzero(value >= 0)
        found.append((starts[ends], np.full(len(ends), depth + 1, np.int32), value[ends]))
    alone = inside.copy()
    alone[found[0][0]] = False
    bare = np.flatnonzero(alone).astype(np.int32)
    found.append((bare, np.ones(len(bare), np.int32), np.full(len(bare), -1, np.int32)))
    start, length, piece = (np.concatenate(x) for x in zip(*found))
    offset = (np.arange(len(text), dtype=np.int32) - np.repeat(first, lengths + 1))[start]
    longest = int(lengths.max())
    order = np.argsort(offset.astype(np.uint16) if longest < 1 << 16 else offset, kind="stable")  # short numbers sort much faster
    start, piece = start[order], piece[order]
    end, score = start + length[order], np.where(piece >= 0, pieces.scores[piece], unknown)
    best = np.full(len(text), -np.inf)
    best[first] = 0
    chosen = np.zeros(len(text), np.int32)  # which of the found pieces ends here on the best way
    bounds = np.cumsum(np.bincount(offset, minlength=longest))
    for a, b in zip([0, *bounds.tolist()], bounds.tolist()):
        # One place of each word at a time, so no two of these pieces end at the same place.
        total, to = best[start[a:b]] + score[a:b], end[a:b]
        better = np.flatnonzero(total > best[to])
        to = to[better]
        best[to], chosen[to] = total[better], a + better
    used, here = np.zeros(len(text), bool), (first + lengths)[lengths > 0]
    begins = np.zeros(len(text), bool)
    begins[first] = True
    while len(here):
        used[here] = True
        here = start[chosen[here]]
        here = here[~begins[here]]
    ends = np.flatnonzero(used)
    ids = piece[chosen[ends]].astype("<i4")
    sizes = np.ones(len(ids), np.int64)
    if len(spelled := np.flatnonzero(ids < 0)):
        letters = [[pieces.byte_ids[y] for y in text[e - 1].encode()] for e in ends[spelled]]
        sizes[spelled] = [len(x) for x in letters]
        whole = np.repeat(ids, sizes)
        whole[whole < 0] = [i for x in letters for i in x]
        ids = whole
    cuts = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(ends, first + lengths, side="right")] * 4
    ids, cuts = ids.tobytes(), cuts.tolist()
    return [ids[a:b] for a, b in zip([0, *cuts], cuts)]


@lru_cache(maxsize=1)
def piece_memo(pieces: Pieces) -> WordMemo:
    """Piece ids (little-endian 32-bit) of whole texts, each given with a space before it.

    A piece holds markers at its front only and no line break beside other
    characters, so a text's best pieces are those of its words. Vocabularies
    with other pieces are encoded as whole texts. A Python worker keeps the
    words it knows from task to task.
    """
    across = any(re.search(rb"(?s)[^ ] |.\n|\n.", text) for text in pieces.texts)
    words, cut = (r"(?s).+", r"(?!)") if across else (r" *[^ \n]+| +|\n", r"(?<=[^ ])(?= )")

    def learn(new: set[str], size: int = 1 << 16) -> dict[str, bytes]:
        known, some, length = {}, [], 0
        for word in new:
            some.append(word)
            length += len(word)
            if length >= size:
                known.update(zip(some, best_pieces(some, pieces)))
                some, length = [], 0
        known.update(zip(some, best_pieces(some, pieces)))
        return known

    return WordMemo(re.compile(words), re.compile(cut), learn, b"".join, limit=20_000_000, block=1 << 19)


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of a sequence of ids; bytes that do not form characters become U+FFFD."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def encode_texts(texts: pd.Series, pieces: Pieces) -> pd.Series:
    """Each text's ids; null for null."""
    encoded = piece_memo(pieces).encode(" " + t for t in texts if t is not None)
    return pd.Series([None if t is None else np.frombuffer(next(encoded), "<i4") for t in texts], dtype=object)


def decode_ids(lists: pd.Series, pieces: Pieces) -> pd.Series:
    """The text of each list of ids; null for null."""
    return pd.Series([None if ids is None else decode(np.asarray(ids), pieces) for ids in lists], dtype=object)


def encode_documents(docs: DataFrame, pieces: Pieces, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int): the ids of the text's pieces.

    Null texts have null ids; an empty text is the marker alone. An existing
    column ``token_ids`` is replaced. The vocabulary, whose size does not depend
    on the documents, travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return encode_texts(texts, shared.value)

    return docs.withColumn("token_ids", ids(F.col(text_col)))


def decode_documents(docs: DataFrame, pieces: Pieces, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Add (or replace) ``text_col``: the text that the ids stand for; null where they are null."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        return decode_ids(lists, shared.value)

    return docs.withColumn(text_col, text(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, pieces: Pieces, text_col: str = "text", decoded_col: str = "decoded", rows: int = 512) -> DataFrame:
    """Add ``token_ids`` and, in ``decoded_col``, the text that they give back, as the two functions above do one after the other.

    Both are made in one step, so a task runs one Python process with one
    vocabulary, and for ``rows`` texts at a time, so it holds the ids of few.
    Existing columns of these names are replaced; the new ones come last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kept = [c for c in docs.columns if c not in ("token_ids", decoded_col)]
    given = docs.select(*kept, *([] if text_col in kept else [text_col]))
    place = given.columns.index(text_col)
    schema = StructType(given.schema.fields[:len(kept)]).add("token_ids", ArrayType(IntegerType())).add(decoded_col, StringType())
    names = schema.fieldNames()

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = encode_texts(pd.Series(part.columns[place].to_pylist(), dtype=object), shared.value)
                flat = [np.zeros(0, "<i4") if i is None else i for i in ids]
                ends = np.cumsum([0, *map(len, flat)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(flat)), mask=pa.array(ids.isna()))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], lists, pa.array(decode_ids(ids, shared.value), pa.string())], names)

    return given.mapInArrow(both, schema)
