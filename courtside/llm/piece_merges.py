"""Byte-pair merges of a SentencePiece model over ragged numpy arrays.

A text is cut into *marked words*: a run of spaces with the word behind it, as
no piece of such a model holds a space after another character.  Each distinct
marked word of a batch is segmented once; positions then look their result up.

A long word, such as a line of encoded data, is cut at every place that no piece of
the model could cover, given the characters around it.  No merge ever crosses such a
place, so the parts are merged like words of their own.  The rare part that is still
long is merged pair by pair from a heap, as one pass over it makes few merges.

All distinct words are merged together.  They lie one after another in one flat
array; every pass finds the best-ranked neighbouring pair of each word and
merges it in all words at once.  Words without a pair left drop out.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

MARKER = "▁"
SPACE = 32
NONE = np.int32(2**31 - 1)
WORDS_AT_ONCE = 20_000
LONG = 100  # characters from which a word is cut where no piece can lie across
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@dataclass
class MarkedWords:
    """The marked words of a batch: distinct ones, where they stand, and how many each text has."""

    distinct: pa.StringArray
    positions: np.ndarray
    ends: np.ndarray  # for each text, the number of marked words up to its end


def marked_words(texts: pa.Array) -> MarkedWords:
    """Cut texts (null: empty) before every run of spaces; each text gets the model's leading space."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    filled = pc.not_equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(nothing, pc.replace_substring(texts, MARKER, " "), space)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:bounds[-1]]
    spaces = data == SPACE
    start = spaces.copy()
    start[1:] &= ~spaces[:-1]
    start[bounds[:-1]] = True
    starts = np.flatnonzero(start)
    cut = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    words = cut.dictionary_encode()
    ends = np.searchsorted(starts, bounds[1:])
    positions = words.indices.to_numpy()
    if not filled.all():  # an empty text has no piece at all, not even the leading space
        keep = np.ones(len(starts), bool)
        keep[ends[~filled] - 1] = False
        positions, ends = positions[keep], np.cumsum(keep)[ends - 1]
    return MarkedWords(words.dictionary, positions, ends)


def _runs(chars: np.ndarray, length: int) -> np.ndarray:
    """A hash of the characters from each place on; equal runs of characters have equal ones."""
    found = chars[:max(len(chars) - length + 1, 0)].astype(np.uint64)
    for k in range(1, length):
        found = (found ^ found >> np.uint64(29)) * MIX + chars[k:k + len(found)]
    return found


class PieceMerges:
    """The merge table of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        sp = processor(model)
        size = sp.get_piece_size()
        plain = [i for i in range(size)
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = {sp.id_to_piece(i): i for i in plain}
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("a piece of this model crosses a word boundary")
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(map(sp.is_byte, self.byte_ids.tolist())):
            raise ValueError("this model has no byte pieces for unknown characters")
        symbols = dict(pieces)
        for char in sorted({c for piece in pieces for c in piece} - symbols.keys()):
            symbols[char] = size + len(symbols)
        self.width = max(symbols.values()) + 1
        self.size = size

        # Rank: 0 for the best score; pieces of equal score share a rank.
        scores = {i: sp.get_score(i) for i in plain}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = np.full(self.width + 1, NONE)
        self.rank[plain] = [order[scores[i]] for i in plain]

        pairs = {symbols[piece[:k]] * self.width + symbols[piece[k:]]: i for piece, i in pieces.items()
                 for k in range(1, len(piece)) if piece[:k] in symbols and piece[k:] in symbols}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.merged_of = pairs

        # A piece is settled if no pair it can enter outranks or equals it: then all its
        # occurrences in a word may be merged in one pass without changing the outcome.
        best = np.full(self.width + 1, NONE)
        for part in (self.pairs // self.width, self.pairs % self.width):
            np.minimum.at(best, part, self.rank[self.merged])
        shared = np.bincount(self.rank[plain], minlength=len(order))
        self.settled = np.zeros(self.width + 1, bool)
        self.settled[plain] = (best[plain] > self.rank[plain]) & (shared[self.rank[plain]] == 1)

        by_length: dict[int, list[str]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece), []).append(piece.replace(MARKER, " "))
        self.hashes = {n: np.unique(_runs(np.frombuffer("".join(same).encode("utf-32-le"), np.uint32), n)[::n])
                       for n, same in sorted(by_length.items()) if n > 1}

        self.symbol = np.full(0x110000, -1, np.int32)
        for char, i in symbols.items():
            if len(char) == 1:
                self.symbol[ord(char)] = i
        self.symbol[SPACE] = self.symbol[ord(MARKER)]

    def _into(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into; ``width``, which has no rank, if there is none."""
        pair = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.width + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.width)

    def _merge_long(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one part, best pair first and leftmost of equals, with time in proportion to its length."""
        size, rank = len(symbols), self.rank.tolist()
        now, after, before = symbols.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))

        def into(at: int) -> int:
            """The piece that the pair at this place merges into, or ``width``."""
            left, right = now[at], now[after[at]] if after[at] < size else -1
            return self.merged_of.get(left * self.width + right, self.width) if left >= 0 and right >= 0 else self.width

        waiting = [rank[piece] << 32 | at for at in range(size) if (piece := into(at)) < self.width]
        heapify(waiting)
        while waiting:
            best, at = divmod(heappop(waiting), 1 << 32)
            piece = into(at)
            if piece == self.width or rank[piece] != best:
                continue  # one of the two was merged with another neighbour meanwhile
            gone = after[at]
            now[at], now[gone], after[at] = piece, -2, after[gone]
            if after[at] < size:
                before[after[at]] = at
            for changed in (before[at], at):
                if changed >= 0 and (piece := into(changed)) < self.width:
                    heappush(waiting, rank[piece] << 32 | changed)
        found = np.array(now, np.int32)
        return found, found != -2

    def _merge(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words in ``chars`` to the end: the symbol at each surviving place, -1 elsewhere, and survivors."""
        result = np.full(len(chars), -1, np.int32)
        survives = np.zeros(len(chars), bool)
        now, place = self.symbol[chars], np.arange(len(chars))
        last = np.zeros(len(chars), bool)
        ends = np.cumsum(lengths)
        last[ends - 1] = True
        for end, length in zip(ends[lengths >= LONG].tolist(), lengths[lengths >= LONG].tolist()):
            part = slice(end - length, end)
            result[part], survives[part] = self._merge_long(now[part])
        if (lengths >= LONG).any():
            short = np.repeat(lengths < LONG, lengths)
            now, place, last = now[short], place[short], last[short]
        into = self._into(now, np.append(now[1:], -1)[:len(now)])
        into[last] = self.width
        while len(now):
            rank = self.rank[into]
            ends = np.flatnonzero(last)
            starts = np.append(0, ends[:-1] + 1)
            lengths = ends - starts + 1
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = lowest == NONE
            hit = np.flatnonzero((rank == lowest) & ~over)
            result[place[over]] = now[over]
            survives[place[over]] = True
            if not len(hit):
                break
            # Of pairs that overlap, every second one goes; an unsettled piece is merged leftmost only.
            fresh = np.append(True, np.diff(hit) != 1)
            nth = np.arange(len(hit))
            even = (nth - np.maximum.accumulate(np.where(fresh, nth, 0))) % 2 == 0
            word = np.searchsorted(ends, hit)
            first = np.append(True, np.diff(word) != 0)
            hit = hit[even & (first | self.settled[into[hit]])]
            now[hit] = into[hit]
            last[hit] = last[hit + 1]
            stays = ~over
            stays[hit + 1] = False
            changed = np.zeros(len(now), bool)
            changed[hit] = True
            stays = np.flatnonzero(stays)
            now, place, last, into, changed = (x[stays] for x in (now, place, last, into, changed))
            changed[:-1] |= changed[1:]
            todo = np.flatnonzero(changed)
            right = np.where(last[todo], -1, now[np.minimum(todo + 1, len(now) - 1)])
            into[todo] = self._into(now[todo], right)
        return result, survives

    def _parts(self, chars: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The lengths of what merges on its own: short words, and the parts of long ones."""
        if not len(lengths) or lengths.max() < LONG:
            return lengths
        ends = np.cumsum(lengths)
        cut = np.zeros(len(chars) + 1, bool)
        cut[ends] = True
        for end, length in zip(ends[lengths >= LONG].tolist(), lengths[lengths >= LONG].tolist()):
            word = chars[end - length:end]
            covered = np.zeros(length + 1, np.int64)
            for n, hashes in self.hashes.items():
                runs = _runs(word, n)
                at = np.flatnonzero(np.append(hashes, 0)[np.searchsorted(hashes, runs)] == runs)
                covered[:len(runs) + 1] += np.bincount(at + 1, minlength=len(runs) + 1)[:len(runs) + 1]
                covered[n:] -= np.bincount(at, minlength=length + 1 - n)[:length + 1 - n]
            cut[end - length + 1:end] |= np.cumsum(covered)[1:length] == 0
        return np.diff(np.flatnonzero(cut), prepend=0)

    def _slices(self, words: pa.LargeStringArray):
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words.slice(k, WORDS_AT_ONCE)
            bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            text = part.buffers()[2][int(bounds[0]):int(bounds[-1])].to_pybytes().decode()
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            lengths = pc.utf8_length(part).to_numpy().astype(np.int64)
            symbols, survives = self._merge(chars, self._parts(chars, lengths))
            # A surviving character that is no piece stands for its UTF-8 bytes.
            unknown = survives & ((symbols < 0) | (symbols >= self.size))
            width = np.where(unknown, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF), survives)
            yield chars, lengths, symbols, unknown, width.astype(np.int64)

    def counts(self, words: pa.LargeStringArray) -> np.ndarray:
        """The number of pieces of each word."""
        found = [np.add.reduceat(width, np.cumsum(lengths) - lengths)
                 for _, lengths, _, _, width in self._slices(words)]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def ids(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """The piece ids of each word."""
        values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for chars, lengths, symbols, unknown, width in self._slices(words):
            sizes.append(np.add.reduceat(width, np.cumsum(lengths) - lengths))
            out = np.repeat(symbols, width)
            starts = np.cumsum(width) - width
            for at in np.flatnonzero(unknown):
                out[starts[at]:starts[at] + width[at]] = self.byte_ids[list(chr(chars[at]).encode())]
            values.append(out)
        return pa.LargeListArray.from_arrays(np.cumsum(np.concatenate(sizes)), np.concatenate(values))


@lru_cache(maxsize=2)
def merges(model: bytes) -> PieceMerges:
    return PieceMerges(model)
