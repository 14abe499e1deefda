"""Adaptive range coder for token ids, with predictions of order 0 to 2.

Ids are cut into blocks that are coded independently: each starts with fresh statistics and has a
checksum. All blocks of a page are coded in step, one id of each at a time, so NumPy does the
arithmetic for thousands of blocks at once.

For the next id, the two ids before it (order 2) and the one before it (order 1) each predict the id
that last followed them. How often predictions of that age came true in this block gives their
shares of the range. The rest belongs to all ids by the counts of their groups of 256 so far
(order 0), which are brought up to date every few ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 4096
ID_LIMIT = 1 << 16
SLOTS = 1 << 11  # remembered contexts of a block and order
REFRESH = 128  # ids between two updates of the group shares
GROUP_BITS = 8  # neighbouring ids that share one count: 2^8
GROUP = 1 << GROUP_BITS
GROUPS = ID_LIMIT // GROUP
TOTAL_BITS = 28
SHARE_BITS = 12  # the shares of all groups add up to 2^12
MAGIC = b"TIDS"

_U = np.uint64


class _Model:
    """Statistics of ``lanes`` blocks; encoder and decoder keep one each and stay in step."""

    def __init__(self, lanes: int):
        self.row = np.arange(lanes, dtype=np.int64)
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)  # last id and the one before
        # per context: the id that followed, and how often in a row it did (0 to 3), as id * 4 + age
        self.after_one, self.after_two = np.zeros(lanes * SLOTS, np.int32), np.zeros(lanes * SLOTS, np.int32)
        # chance, in 1 / 2^16, that a prediction of some age holds
        self.trust_one, self.trust_two = (np.tile(np.array([2000, 20000, 35000, 45000], np.int64), lanes) for _ in range(2))
        self.counts = np.ones((lanes, GROUPS), np.int64)
        self.seen = 0
        self._share()

    def _share(self) -> None:
        total = self.counts.sum(axis=1, keepdims=True)
        share = 1 + self.counts * ((1 << SHARE_BITS) - GROUPS) // total
        top = self.counts.argmax(axis=1)
        share[self.row, top] += (1 << SHARE_BITS) - share.sum(axis=1)
        self.share = share.ravel()
        self.below = (np.cumsum(share, axis=1) - share).ravel()
        self.group_at = None

    def groups(self) -> np.ndarray:
        """For each block and unit of the shares the group that owns it."""
        if self.group_at is None:
            self.group_at = np.repeat(np.tile(np.arange(GROUPS, dtype=np.uint16), len(self.row)), self.share)
        return self.group_at

    def predict(self) -> None:
        self.slot_one = self.row * SLOTS + ((self.one * 40503) >> 4 & (SLOTS - 1))
        self.slot_two = self.row * SLOTS + ((self.one * 40503 + self.two * 30011) >> 3 & (SLOTS - 1))
        first, second = self.after_one[self.slot_one], self.after_two[self.slot_two]
        self.id_one, self.id_two = first >> 2, second >> 2
        self.age_one, self.age_two = self.row * 4 + (first & 3), self.row * 4 + (second & 3)
        a, b = self.trust_two[self.age_two], self.trust_one[self.age_one]
        # of 2^28: order 2, then order 1 from what is left, then at least 2^24 for order 0
        self.part_two = a * 3840
        self.part_one = np.maximum((65536 - a) * b >> 16, 1) * 3840
        self.unit = ((1 << TOTAL_BITS) - self.part_two - self.part_one) >> (SHARE_BITS + GROUP_BITS)
        self.both = self.part_two + self.part_one

    def learn(self, ids: np.ndarray) -> None:
        for slots, after, trust, guess, age in (
            (self.slot_one, self.after_one, self.trust_one, self.id_one, self.age_one),
            (self.slot_two, self.after_two, self.trust_two, self.id_two, self.age_two),
        ):
            hit = guess == ids
            chance = trust[age]
            trust[age] = np.maximum(chance + ((hit * 65000 - chance) >> 5), 64)
            after[slots] = ids * 4 + np.where(hit, np.minimum((age & 3) + 1, 3), 0)
        self.counts.ravel()[self.row * GROUPS + (ids >> GROUP_BITS)] += 8
        self.one, self.two = ids, self.one
        self.seen += 1
        if self.seen % REFRESH == 0 or self.seen in (8, 32):
            self._share()


def _settle(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose range has become small; a range over a border of 2^32 is cut there, so no carry can follow."""
    small = np.flatnonzero(size < _U(1 << 32))
    if len(small):
        at, width = low[small], size[small]
        over = (at ^ (at + width - _U(1))) >> _U(32) != 0
        size[small] = np.where(over, _U(1 << 32) - (at & _U(0xFFFFFFFF)), width)
    return small


def _code(ids: np.ndarray) -> list[bytes]:
    """Code of each row of ``ids``."""
    lanes, steps = ids.shape
    model, low, size = _Model(lanes), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out, used = np.zeros((lanes, steps + 2), "<u4"), np.zeros(lanes, np.int64)
    for now in np.ascontiguousarray(ids.T).astype(np.int64):
        model.predict()
        group = model.row * GROUPS + (now >> GROUP_BITS)
        share = model.share[group]
        start = model.both + model.unit * (GROUP * model.below[group] + share * (now & (GROUP - 1)))
        width = model.unit * share
        by_one, by_two = now == model.id_one, now == model.id_two
        start, width = np.where(by_one, model.part_two, start), np.where(by_one, model.part_one, width)
        start, width = np.where(by_two, 0, start), np.where(by_two, model.part_two, width)
        step = size >> _U(TOTAL_BITS)
        low += step * start.astype(np.uint64)
        size = step * width.astype(np.uint64)
        small = _settle(low, size)
        out[small, used[small]] = low[small] >> _U(32)
        used[small] += 1
        low[small] <<= _U(32)
        size[small] <<= _U(32)
        model.learn(now)
    out[np.arange(lanes), used] = low >> _U(32)
    out[np.arange(lanes), used + 1] = low & _U(0xFFFFFFFF)
    return [row[: n + 2].tobytes() for row, n in zip(out, used)]


def _decode(codes: list[bytes], steps: int) -> np.ndarray:
    lanes = len(codes)
    words = np.zeros((lanes, steps + 3), np.uint64)
    for row, code in zip(words, codes):
        found = np.frombuffer(code, "<u4")[: steps + 3]
        row[: len(found)] = found
    model, low, size = _Model(lanes), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    value, used = words[:, 0] << _U(32) | words[:, 1], np.full(lanes, 2)
    out = np.zeros((steps, lanes), np.int64)
    for t in range(steps):
        model.predict()
        step = size >> _U(TOTAL_BITS)
        at = np.minimum((value - low) // step, _U((1 << TOTAL_BITS) - 1)).astype(np.int64)
        cell = np.clip((at - model.both) // model.unit, 0, (1 << (SHARE_BITS + GROUP_BITS)) - 1)
        number = model.groups()[model.row * (1 << SHARE_BITS) + (cell >> GROUP_BITS)].astype(np.int64)
        group = model.row * GROUPS + number
        share, below = model.share[group], GROUP * model.below[group]
        inside = (cell - below) // share
        now = number * GROUP + inside
        start, width = model.both + model.unit * (below + share * inside), model.unit * share
        by_two, by_one = at < model.part_two, (at >= model.part_two) & (at < model.both)
        now = np.where(by_two, model.id_two, np.where(by_one, model.id_one, now))
        start = np.where(by_two, 0, np.where(by_one, model.part_two, start))
        width = np.where(by_two, model.part_two, np.where(by_one, model.part_one, width))
        low += step * start.astype(np.uint64)
        size = step * width.astype(np.uint64)
        small = _settle(low, size)
        low[small] <<= _U(32)
        size[small] <<= _U(32)
        value[small] = value[small] << _U(32) | words[small, np.minimum(used[small], steps + 2)]
        used[small] += 1
        model.learn(now)
        out[t] = now
    return out.T


def encode_page(ids: np.ndarray) -> bytes:
    """A page: magic, number of ids, then length and checksum of each block, then the codes.

    ``ids`` are below 65536. Each block has BLOCK_IDS ids, the last one the rest.
    """
    if len(ids) and int(ids.max()) >= ID_LIMIT:
        raise ValueError(f"ids must be below {ID_LIMIT}")
    steps = min(BLOCK_IDS, len(ids))
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * steps, "<u2")
    padded[: len(ids)] = ids
    codes = _code(padded.reshape(blocks, steps)) if blocks else []
    sums = [zlib.crc32(padded[i * steps : (i + 1) * steps].tobytes()) for i in range(blocks)]
    heads = np.array([(len(c), s) for c, s in zip(codes, sums)], "<u4")
    return MAGIC + struct.pack("<Q", len(ids)) + heads.tobytes() + b"".join(codes)


def decode_page(page: bytes) -> np.ndarray:
    """The ids of a page; an error names the first block whose checksum fails."""
    if page[:4] != MAGIC:
        raise ValueError("not a page of token ids")
    (total,) = struct.unpack_from("<Q", page, 4)
    steps, blocks = min(BLOCK_IDS, total), -(-total // BLOCK_IDS)
    heads = np.frombuffer(page, "<u4", 2 * blocks, 12).reshape(blocks, 2)
    ends = 12 + 8 * blocks + np.cumsum(heads[:, 0], dtype=np.int64)
    codes = [page[e - n : e] for e, n in zip(ends, heads[:, 0].astype(np.int64))]
    ids = _decode(codes, steps).astype("<u2") if blocks else np.zeros((0, 0), "<u2")
    for i, (row, (_, known)) in enumerate(zip(ids, heads)):
        if zlib.crc32(row.tobytes()) != known:
            raise ValueError(f"block {i} is damaged")
    return ids.reshape(-1)[:total]
