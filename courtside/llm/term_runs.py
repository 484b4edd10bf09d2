"""Term counts by sorting pointers to the starts of words.

The texts of a shard lie one after another in one buffer.  Every term is a pointer
into it.  A multikey quicksort orders the pointers by the words behind them, a few
bytes at a time: after each pass only pointers that are still tied go on.  Equal
pointers then lie in runs, and a run gives a term's occurrences and documents.

A term is a run of letters: A-Z, a-z and everything beyond ASCII.  Only A-Z are lowered.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHARD_BYTES = 4_000_000
WORD = 8
WHOLE = 64  # words that agree in so many bytes are compared as a whole

# What each byte of a text counts as in a term; 0 lies between terms.
LETTER = np.arange(256, dtype=np.uint8)
LETTER[ord("A"):ord("Z") + 1] += 32
LETTER[[b for b in range(128) if not chr(b).isalpha()]] = 0


@dataclass
class Terms:
    letters: np.ndarray  # the bytes of all texts, lowered, 0 between terms
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray    # the text of each term


def shards(texts: pa.Array, size: int = SHARD_BYTES) -> list[tuple[int, int]]:
    """Ranges of texts of so many bytes at most, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    found, at = [], 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(int(np.searchsorted(ends, before + size, "right")), at + 1)
        found.append((at, to))
        at = to
    return found


def find_terms(texts: pa.Array) -> Terms:
    """The terms of texts (null: empty), as pointers."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    letters = np.zeros(bounds[-1] + WORD, np.uint8)
    letters[:bounds[-1]] = LETTER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:bounds[-1]]]
    edges = np.flatnonzero(np.diff(letters != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return Terms(letters, starts, ends, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))))


def next_bytes(terms: Terms, pointers: np.ndarray, depth: int, width: int) -> np.ndarray:
    """``width`` bytes of each term from ``depth`` on as a number, filled up with zeros."""
    view = np.ndarray(len(terms.letters) - WORD + 1, ">u8", terms.letters, strides=(1,))
    at = terms.starts[pointers] + depth
    drop = WORD - np.clip(terms.ends[pointers] - at, 0, width)
    half = drop.astype(np.uint64) * np.uint64(4)  # a shift by all 64 bits at once would do nothing
    found = view[np.minimum(at, len(view) - 1)].astype(np.uint64) >> half >> half
    return found << ((width - WORD + drop) * 8).astype(np.uint64)


def sort_pointers(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their terms, and whether each starts a run of equal terms.

    A pass sorts one number for each tied pointer: its run, its next bytes, and its place.
    """
    order = np.arange(len(terms.starts))
    first = np.zeros(len(order), bool)
    tied, run, depth = order.copy(), np.zeros(len(order), np.uint64), 0
    while len(tied):
        pointers = order[tied]
        place_bits, run_bits = (int(n).bit_length() for n in (len(tied), run[-1]))
        if depth < WHOLE:
            width = (64 - place_bits - run_bits) // 8
            keys = next_bytes(terms, pointers, depth, width)
        else:
            width = 4
            whole = [terms.letters[a:b].tobytes() for a, b in zip(terms.starts[pointers].tolist(), terms.ends[pointers].tolist())]
            keys = np.unique(np.array(whole, object), return_inverse=True)[1].astype(np.uint64)
        packed = np.sort((run << np.uint64(8 * width) | keys) << np.uint64(place_bits) | np.arange(len(tied), dtype=np.uint64))
        pointers = pointers[(packed & np.uint64(2 ** place_bits - 1)).astype(np.int64)]
        order[tied] = pointers
        packed >>= np.uint64(place_bits)
        fresh = np.append(True, packed[1:] != packed[:-1])
        first[tied] |= fresh
        if depth >= WHOLE:
            break
        depth += width
        found = np.cumsum(fresh) - 1
        longer = np.bincount(found, terms.ends[pointers] - terms.starts[pointers] > depth) > 0
        stays = longer & (np.bincount(found) > 1)
        goes_on = stays[found]
        tied, run = tied[goes_on], (np.cumsum(stays) - 1)[found[goes_on]].astype(np.uint64)
    return order, first


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.LargeStringArray, np.ndarray, np.ndarray]:
    """For each group of texts and term: the group, the term, its occurrences and its texts."""
    terms = find_terms(texts)
    order, first = sort_pointers(terms)
    spans = np.append(np.stack([terms.starts, terms.ends], axis=1).ravel(), len(terms.letters))
    words = pa.LargeStringArray.from_buffers(len(spans) - 1, pa.py_buffer(spans), pa.py_buffer(terms.letters))
    words = words.take(pa.array(2 * order[first]))

    # Runs are split by text, then added up by group.
    split = np.sort((np.cumsum(first) - 1) * len(texts) + terms.texts[order])
    starts = np.flatnonzero(np.append(True, split[1:] != split[:-1])[:len(split)])
    times = np.diff(np.append(starts, len(split)))
    run, text = np.divmod(split[starts], max(len(texts), 1))
    width = int(groups.max(initial=0)) + 1
    keys, place, n_texts = np.unique(run * width + groups[text], return_inverse=True, return_counts=True)
    return keys % width, words.take(pa.array(keys // width)), np.bincount(place, times, len(keys)).astype(np.int64), n_texts
