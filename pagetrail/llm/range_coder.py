"""Compress a block of token ids with an adaptive context-mixing range coder.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes share one model that
is updated after each step, so a step encodes the next id of every lane with a few vectorised operations. The model is
reset for every block and uses only integer arithmetic, so each block can be decoded independently on any machine.
"""

import struct
import zlib

import numpy as np

from pagetrail.llm.arrays import lengths_to_offsets

MAX_ID = 2**20 - 1
# Avoid a power of two: that stride would cause CPU cache conflicts between the ids read in one step.
IDS_PER_LANE = 400
_WEIGHT_BITS = 10
_ORDER_2_BITS = 18
_REFRESH_STEPS = 64
_WORD_BASE = np.uint64(2**32)
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Confidence deltas, indexed by the current confidence (0 to 3): four entries for a miss, then four for a hit.
_CONFIDENCE_CHANGE = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)


class ContextMixer:
    """Probability model for each lane's next symbol, computed as a weighted sum of three predictors.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict, with a confidence level, one symbol
    that recently followed the same one- or two-symbol context. Mixing weights are learned from the hit rates for each
    pair of confidence levels. Probabilities are represented as intervals whose widths sum to ``2 ** bits``.
    """

    def __init__(self, alphabet_size: int, lanes: int):
        self._frequency_bits = min(max(alphabet_size.bit_length() + 4, 12), 21)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._outcomes = np.ones((16, 4), np.int64)
        # Each entry is 4 * predicted symbol + confidence. Hashed order-2 contexts come first, then order-1 contexts.
        self._table = np.zeros(2**_ORDER_2_BITS + alphabet_size, np.int32)
        self._slots = np.zeros((2, lanes), np.int64)
        self._last = np.zeros(lanes, np.int32)
        self._steps, self._unlearned = 0, []
        self._refresh()
        self._predict()

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's probability interval."""
        bonus_below = (self._guesses < symbols) * self._bonuses
        own_bonus = (self._guesses == symbols) * self._bonuses
        start = (
            self._scale * self._starts.take(symbols) + bonus_below[0] + bonus_below[1]
        )
        width = self._scale * self._widths.take(symbols) + own_bonus[0] + own_bonus[1]
        return start.astype(np.uint64), width.astype(np.uint64)

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each point.

        Subtracting the probability mass of the order-1 and order-2 predictions reduces this to an order-0 lookup.
        """
        if self._symbols is None:
            self._symbols = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        starts = self._scale * self._starts.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += ~in_order * self._bonuses[1]
        starts[1] += in_order * self._bonuses[0]
        bonus_below = np.minimum(np.maximum(points - starts, 0), self._bonuses)
        return self._symbols.take(
            (points - bonus_below[0] - bonus_below[1]) // self._scale, mode="clip"
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Update the model with the observed symbols and predict the next ones."""
        hits = (self._guesses == symbols).astype(np.int32)
        transitions = 4 * hits + self._confidences
        entries = self._entries + _CONFIDENCE_CHANGE.take(transitions)
        entries += (transitions == 0) * (4 * symbols - entries)
        self._table[self._slots.ravel()] = entries.ravel()
        self._unlearned.append((symbols, 4 * self._states + 2 * hits[1] + hits[0]))
        hashes = (self._last * 0x3C6EF372 + symbols) * 0x61C88647
        self._slots[0], self._slots[1] = symbols + 2**_ORDER_2_BITS, hashes.view(
            np.uint32
        ) >> (32 - _ORDER_2_BITS)
        self._last, self._steps = symbols, self._steps + 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_STEPS == 0:
            self._refresh()
        self._predict()

    def _predict(self) -> None:
        self._entries = self._table.take(self._slots)
        self._guesses, self._confidences = self._entries >> 2, self._entries & 3
        self._states = 4 * self._confidences[1] + self._confidences[0]
        weights = self._weights.take(self._states, axis=1)
        self._scale = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._bonuses = weights << self._frequency_bits

    def _refresh(self) -> None:
        """Recompute the symbol frequencies and mixing weights. This is too expensive to run on every step."""
        if self._unlearned:
            symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += 4 * np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += (
                np.bincount(outcomes, minlength=64).reshape(16, 4) - self._outcomes // 4
            )
            self._unlearned = []
        budget = 2**self._frequency_bits - len(self._counts)
        cdf = lengths_to_offsets(
            self._counts
        ) * budget // self._counts.sum() + np.arange(len(self._counts) + 1)
        self._starts, self._widths, self._symbols = (
            cdf[:-1].astype(np.int32),
            np.diff(cdf).astype(np.int32),
            None,
        )
        _, order1_only, order2_only, both = self._outcomes.T
        weights = (
            np.stack([order1_only, order2_only + both])
            * (2**_WEIGHT_BITS - 1)
            // self._outcomes.sum(axis=1)
        )
        self._weights = weights.astype(np.int32)


def encode(ids: np.ndarray) -> bytes:
    """Compress a block of token ids between 0 and ``MAX_ID``.

    The output is a header, a compressed table of the alphabet and lane lengths, and each lane's encoded words.
    """
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_ID}")
    lanes, steps = _lane_shape(len(ids))
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[ids] = is_present[0] = True
    alphabet = np.flatnonzero(is_present)
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    ids_by_lane = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    words, lengths = _encode_lanes(
        ids_by_lane, id_to_symbol, ContextMixer(len(alphabet), lanes)
    )
    tables = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), lengths]).astype("<u4").tobytes()
    )
    return (
        struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), len(tables))
        + tables
        + words.astype("<u4").tobytes()
    )


def decode(block: bytes) -> np.ndarray:
    """Decompress a block produced by :func:`encode` into token ids."""
    count, alphabet_size, table_bytes = struct.unpack_from(_HEADER_FORMAT, block)
    tables = np.frombuffer(
        zlib.decompress(block[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<u4"
    )
    words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + table_bytes).astype(
        np.uint64
    )
    lanes, steps = _lane_shape(count)
    model = ContextMixer(alphabet_size, lanes)
    ids = np.empty((steps, lanes), np.uint32)
    alphabet = np.cumsum(tables[:alphabet_size], dtype=np.uint32)
    read_pos = lengths_to_offsets(tables[alphabet_size:])[:-1] + 2
    value = words[read_pos - 2] << 32 | words[read_pos - 1]
    range_size = np.full(lanes, 2**64 - 1, np.uint64)
    for step in range(steps):
        unit = range_size >> model.bits
        symbols = model.symbols_at((value // unit).astype(np.int32))
        start, width = model.interval(symbols)
        value = value - unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < _WORD_BASE)
        value[renorm_lanes] = value[renorm_lanes] << 32 | words[read_pos[renorm_lanes]]
        range_size[renorm_lanes] <<= 32
        read_pos[renorm_lanes] += 1
        model.learn(symbols)
        ids[step] = alphabet.take(symbols)
    return ids.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps for ``count`` ids. The last lane is padded with id 0."""
    lanes = max(1, -(-count // IDS_PER_LANE))
    return lanes, -(-count // lanes)


def _encode_lanes(
    ids: np.ndarray, id_to_symbol: np.ndarray, model: ContextMixer
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their 32-bit words, concatenated in lane order, and the word count per lane."""
    lanes, steps = ids.shape
    low = np.zeros(lanes, np.uint64)
    range_size = np.full(lanes, 2**64 - 1, np.uint64)
    # One column per lane. Words are buffered as 64-bit values so the last one written can hold a pending carry.
    words = np.zeros((steps + 2) * lanes, np.uint64)
    write_pos = np.arange(lanes)
    for symbols in map(id_to_symbol.take, ids.T):
        start, width = model.interval(symbols)
        unit = range_size >> model.bits
        new_low = low + unit * start
        words[write_pos[new_low < low] - lanes] += 1
        low, range_size = new_low, unit * width
        renorm_lanes = np.flatnonzero(range_size < _WORD_BASE)
        words[write_pos[renorm_lanes]] = low[renorm_lanes] >> 32
        write_pos[renorm_lanes] += lanes
        low[renorm_lanes] <<= 32
        range_size[renorm_lanes] <<= 32
        model.learn(symbols)
    words[write_pos], words[write_pos + lanes] = low >> 32, low % _WORD_BASE
    lengths = write_pos // lanes + 2
    columns = words.reshape(-1, lanes)[: lengths.max()]
    for i in range(len(columns) - 1, 0, -1):
        columns[i - 1] += columns[i] >> 32
    return (
        columns.astype(np.uint32).T[np.arange(len(columns)) < lengths[:, None]],
        lengths,
    )
