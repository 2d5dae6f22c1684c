"""A run-length compressed Burrows-Wheeler index of many texts, and matching statistics against it.

The texts belong to groups, and a text is only ever matched within its group.  Suffixes are sorted by
group first, so that one pair of arrays holds the indexes of thousands of small groups.
"""

from __future__ import annotations

import numpy as np

END = 255  # follows each text; no byte of UTF-8
_BYTE_SIZES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)  # the smallest numbers of 1 to 8 bytes


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by END, and the places of those."""
    ends = np.cumsum(np.array([len(t) + 1 for t in texts], np.int64)) - 1
    return np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8), ends


def _classes(rows: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For sorted keys at the given rows, the row where the equal ones begin."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.maximum.accumulate(np.where(new, rows, 0))


class RunIndex:
    """Runs of the transform with the text places at their two ends; no full suffix array is kept."""

    def __init__(self, texts: list[bytes], groups: np.ndarray):
        """``groups`` has a number for each text and must not fall."""
        text, ends = joined(texts)
        n, sizes = len(text), np.diff(ends, prepend=-1)
        self.end, group = np.repeat(ends, sizes), np.repeat(groups, sizes)
        at = np.arange(n)
        # Sort by the first 8 bytes, then those still equal by twice as many each time; equal suffixes stay in text order.
        word = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(7, np.uint8)), 8).copy().view(">u8")[:, 0]
        beyond = np.maximum(at + 7 - self.end, 0).astype(np.uint64) * np.uint64(8)
        self.word = word.astype(np.uint64) >> beyond << beyond
        order, rows, size = np.lexsort((self.word, group)), at, 8
        own = _classes(rows, group[order], self.word[order])
        ranks = np.empty(n, np.int64)
        ranks[order] = own
        self.ranks = [(size, ranks)]
        while size < sizes.max():
            same = own[1:] == own[:-1]
            rows = rows[np.append(same, False) | np.append(False, same)]
            if not len(rows):
                break
            places = order[rows]
            key = ranks[places] * n + ranks[np.minimum(places + size, self.end[places])]
            by_key = np.argsort(key, kind="stable")
            order[rows] = places = places[by_key]
            own = _classes(rows, key[by_key])
            ranks, size = ranks.copy(), size * 2
            ranks[places] = own
            self.ranks.append((size, ranks))
        symbol = group[order] * 256 + text[order - 1]
        start = np.flatnonzero(np.diff(symbol, prepend=-1))
        size_of = np.diff(start, append=n)
        by_symbol = np.argsort(symbol[start], kind="stable")
        self.start, self.size, self.symbol = start[by_symbol], size_of[by_symbol], symbol[start][by_symbol]
        self.key = self.symbol << 32 | self.start
        self.before = np.cumsum(self.size) - self.size  # where the run's rows stand one byte further left
        self.first, self.last = order[self.start], order[self.start + self.size - 1]
        self.groups, self.group_row = np.unique(group, return_index=True)
        self.group_place = order[self.group_row]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at two places share, for those that differ before their end."""
        differ = self.word[a] ^ self.word[b]
        shared = 8 - np.searchsorted(_BYTE_SIZES, differ, "right")
        more = np.flatnonzero(differ == 0)
        if len(more):
            a, b, total = a[more], b[more], np.zeros(len(more), np.int64)
            for size, ranks in reversed(self.ranks):
                total += size * (ranks[np.minimum(a + total, self.end[a])] == ranks[np.minimum(b + total, self.end[b])])
            differ = self.word[np.minimum(a + total, self.end[a])] ^ self.word[np.minimum(b + total, self.end[b])]
            shared[more] = total + 8 - np.searchsorted(_BYTE_SIZES, differ, "right")
        return shared

    def matching_statistics(self, texts: list[bytes], groups: np.ndarray, shortest: int = 1) -> list[np.ndarray]:
        """For each place of each text, how long a string from there on occurs in an indexed text of its group.

        All texts are read from their ends at once, a byte per step.  Each keeps the row of a suffix that
        matches longest.  If no such row follows the next byte, the nearest run of that byte above or below
        has the longest match that does, and its sampled end says where.  Matches below ``shortest`` may be
        given as 0: a text that can't reach it any more is left.
        """
        text, ends = joined(texts)
        sizes = np.diff(ends, prepend=-1) - 1
        lanes = np.argsort(-sizes, kind="stable")
        own = np.searchsorted(self.groups, groups[lanes])
        row, place, length = self.group_row[own], self.group_place[own], np.zeros(len(lanes), np.int64)
        base, at, left = groups[lanes] * 256, ends[lanes], sizes[lanes]
        found = np.zeros(len(text), np.int64)
        for step in range(1, int(sizes.max()) + 1):
            if step % 8 == 0:
                open_lanes = np.flatnonzero((left >= step) & (length + left - step + 1 >= shortest))
                row, place, length, base, at, left = (a[open_lanes] for a in (row, place, length, base, at, left))
                if not len(row):
                    break
            n = int(np.searchsorted(-left, -step, "right"))
            symbol, now = base[:n] + text[at[:n] - step], row[:n]
            run = np.searchsorted(self.key, symbol << 32 | now, "right") - 1
            above = (run >= 0) & (self.symbol[run] == symbol)
            inside = above & (now < self.start[run] + self.size[run])
            to_row = self.before[run] + now - self.start[run]
            to_place, long = place[:n] - 1, length[:n] + 1
            if len(out := np.flatnonzero(~inside)):
                up, down = run[out], np.minimum(run[out] + 1, len(self.key) - 1)
                has_up, has_down = above[out], (run[out] + 1 < len(self.key)) & (self.symbol[down] == symbol[out])
                both = self._common(np.tile(place[out], 2), np.append(self.last[up], self.first[down]))
                shared_up, shared_down = np.where(has_up, both[: len(out)], -1), np.where(has_down, both[len(out):], -1)
                lower = shared_down > shared_up
                to_row[out] = np.where(lower, self.before[down], self.before[up] + self.size[up] - 1)
                to_place[out] = np.where(lower, self.first[down], self.last[up]) - 1
                long[out] = np.minimum(length[out], np.maximum(shared_up, shared_down)) + 1
                none = out[~has_up & ~has_down]  # the byte does not occur: start anew from the same row
                to_row[none], to_place[none], long[none] = now[none], place[none], 0
            row[:n], place[:n], length[:n] = to_row, to_place, long
            found[at[:n] - step] = long
        return np.split(found, ends + 1)[:-1]
