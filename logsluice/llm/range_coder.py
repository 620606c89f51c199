"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts with an empty model, so it can be decoded independently. Coding is sequential
within a block, so the coder vectorizes across blocks: each step processes one id per block, and
every array below has one entry, or one table column, per block. Storing blocks as columns keeps
the entries for frequent symbols close together in memory.
"""

import numpy as np

MAX_BLOCK_IDS = 1 << 14
MAX_VOCABULARY = 1 << 22
WORD_DTYPE = np.dtype("<u4")

# Per-step constants are arrays because NumPy would convert a Python scalar on every use.
_PRECISION_BITS, _WORD_BITS, _WORD_RANGE = (
    np.array(n, np.uint64) for n in (28, 32, 1 << 32)
)
_SYMBOL_BITS, _SYMBOL_RANGE, _CHECK_MASK = (
    np.array(n, np.int32) for n in (15, 1 << 15, 0x3F8000)
)
_SHARE_BITS, _COUNT_BITS, _COUNT_MASK = (
    np.array(n, np.int32) for n in (12, 16, 0xFFFF)
)
_CONTEXT_MULTIPLIER = np.array(0x9E3779B1, np.uint32)

_CODE_SPACE = 1 << int(_PRECISION_BITS)
_WEIGHT_SCALE = 1 << int(_SHARE_BITS)
_MAX_BATCH_IDS = 8 << 20
_STEPS_PER_REWEIGHTING = 64
_STEPS_PER_UPDATE = 4
_BLOCKS_PER_TILE = 32


class _MixtureModel:
    """Predicts the next id of each block as a weighted sum of four distributions.

    The order-2 and order-1 models predict the id that last followed the previous two ids and the
    previous id, respectively. The order-0 model uses frequencies within the block. Unseen ids are
    uniformly distributed. Each weight tracks its component's recent share of the probability
    assigned to the observed ids.

    Each block maps its ids to *symbols*, numbered from 1 in order of first appearance; symbol 0
    means no prediction. The code space has one interval per symbol, followed by one per unseen id.
    Only integers and exactly rounded operations are used, so results are identical on all machines.
    """

    def __init__(self, n_blocks: int, length: int, vocabulary_size: int) -> None:
        self.vocabulary_size = vocabulary_size
        self.step = 0
        self.blocks = np.arange(n_blocks)
        self.n_blocks = np.array(n_blocks)
        context_bits = min(max(length.bit_length() - 3, 4), 10)
        self.context_shift = np.array(32 - context_bits, np.uint32)

        self.history = np.zeros((length, n_blocks), np.int16)
        self.after_one = np.zeros((length + 2) * n_blocks, np.int16)
        # Each entry packs the context hash's check bits and the predicted symbol.
        self.after_two = np.zeros(n_blocks << context_bits, np.int32)
        # Each entry packs a symbol's first order-0 slot and its slot count.
        self.spans = np.zeros((length + 2) * n_blocks, np.int32)

        self.n_slots = np.zeros(n_blocks, np.int32)
        self.new_symbol = np.ones(n_blocks, np.int32)
        self.previous = np.zeros(n_blocks, np.int32)
        self.context = np.zeros(n_blocks, np.uint32)
        self.cell_one = self.blocks

        # Rows: unseen ids, order 1, order 2.
        self.earned = np.tile(np.float32([[3.5], [0.5], [1]]), n_blocks)
        self.tried = np.full((3, n_blocks), 4, np.float32)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat table index of each block's entry in the given row."""
        return rows.astype(np.intp) * self.n_blocks + self.blocks

    def predict(self) -> None:
        """Allocate the code space among the components for the next step."""
        if self.step % _STEPS_PER_REWEIGHTING == 0:
            self._reweigh()
        if self.step >= 16 and self.step.bit_count() == 1:
            self._recount()
        self.bet_one = self.after_one.take(self.cell_one).astype(np.int32)
        self.cell_two = self.cells(self.context >> self.context_shift)
        self.check = self.context.view(np.int32) & _CHECK_MASK
        entry = self.after_two.take(self.cell_two) ^ self.check
        self.bet_two = entry * (entry < _SYMBOL_RANGE)

        self.has_one, self.has_two = self.bet_one.astype(bool), self.bet_two.astype(
            bool
        )
        self.stake_two = self.weight_two * self.has_two
        remaining = self.known_space - self.stake_two
        self.stake_one = (remaining >> _SHARE_BITS) * self.weight_one * self.has_one
        self.slot_size = (
            _fast_floor_div(remaining - self.stake_one, self.n_slots)
            if self.step
            else remaining
        )

    def accept(
        self, symbol: np.ndarray, token_id: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbol and return its interval's start and size."""
        self.history[self.step] = symbol
        self.after_two[self.cell_two] = self.check | symbol
        self.after_one[self.cell_one] = self.history[self.step]
        bigram = (self.previous << _SYMBOL_BITS) | symbol
        self.context = bigram.view(np.uint32) * _CONTEXT_MULTIPLIER
        self.previous, self.cell_one = symbol, self.cells(symbol)

        is_new = symbol == self.new_symbol
        self.newcomers = is_new.nonzero()[0]
        new_slot_starts = self.n_slots[self.newcomers] << _COUNT_BITS
        self.spans[self.cell_one[self.newcomers]] = new_slot_starts + 1
        span = self.spans.take(self.cell_one)
        is_new = is_new.astype(np.int32)
        order1_mass = self.stake_one * (self.bet_one == symbol)
        order2_mass = self.stake_two * (self.bet_two == symbol)
        unseen_mass = self.new_id_size * is_new
        size = (
            self.slot_size * ((span & _COUNT_MASK) - is_new)
            + order1_mass
            + order2_mass
            + unseen_mass
        )
        start = self.slot_size * (span >> _COUNT_BITS) + unseen_mass * token_id
        start += self.stake_one * (self.bet_one < symbol)
        start += self.stake_two * (self.bet_two < symbol)

        if self.step % _STEPS_PER_UPDATE == 0:
            self.earned += np.float32(
                [unseen_mass, order1_mass, order2_mass]
            ) / size.astype(np.float32)
            self.tried[1:] += np.float32([self.has_one, self.has_two])
        self.n_slots += is_new
        self.new_symbol += is_new
        self.step += 1
        return start.astype(np.uint64), size.astype(np.uint64)

    def _reweigh(self) -> None:
        shares = np.clip(self.earned / self.tried, 1 / 256, 255 / 256)
        unseen_weight, self.weight_one, order2_weight = (shares * _WEIGHT_SCALE).astype(
            np.int32
        )
        unseen_space = unseen_weight * (_CODE_SPACE // _WEIGHT_SCALE)
        self.new_id_size = np.maximum(unseen_space // self.vocabulary_size, 1)
        self.known_space = _CODE_SPACE - self.new_id_size * self.vocabulary_size
        # Orders 1 and 2 must leave enough space for every order-0 slot to have a size of at least 1.
        reserve = 256 * (self.step + _STEPS_PER_REWEIGHTING)
        self.weight_two = (
            np.maximum(self.known_space - reserve, 0) >> _SHARE_BITS
        ) * order2_weight
        self.weight_one *= self.known_space >= reserve
        for counter in (self.earned, self.tried):
            counter *= np.float32(7 / 8)
        self.earned += np.float32(1 / 32)
        self.tried += np.float32(
            [[_STEPS_PER_REWEIGHTING / _STEPS_PER_UPDATE], [1 / 8], [1 / 8]]
        )

    def _recount(self) -> None:
        """Rebuild the order-0 counts. Between rebuilds, only one slot per new symbol is added."""
        n_symbols = int(self.new_symbol.max())
        spans = self.spans.reshape(-1, len(self.blocks))
        for tile in _tile_slices(len(self.blocks)):
            seen = self.history[: self.step, tile].astype(np.intp)
            width = seen.shape[1]
            counts = np.bincount(
                (seen * width + np.arange(width)).ravel(), None, n_symbols * width
            )
            counts = counts.reshape(n_symbols, width).astype(np.int32)
            first_slots = counts.cumsum(0, np.int32) - counts
            spans[:n_symbols, tile] = (first_slots << _COUNT_BITS) | counts
        self.n_slots[:] = self.step


class _DecodingMixtureModel(_MixtureModel):
    """A mixture model with the order-0 slot-to-symbol lookup table needed for decoding."""

    def __init__(self, n_blocks: int, length: int, vocabulary_size: int) -> None:
        super().__init__(n_blocks, length, vocabulary_size)
        self.slot_symbols = np.zeros((length + 1) * n_blocks, np.int16)

    def locate(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol whose interval contains ``point``, and its token id if it is new."""
        order1_start = self.slot_size * (
            self.spans.take(self.cells(self.bet_one)) >> _COUNT_BITS
        )
        order2_start = self.slot_size * (
            self.spans.take(self.cells(self.bet_two)) >> _COUNT_BITS
        )
        order2_is_first = self.bet_two < self.bet_one
        order1_start += self.stake_two * order2_is_first
        order2_start += self.stake_one * ~order2_is_first
        order1_offset = np.minimum(
            np.maximum(point, order1_start) - order1_start, self.stake_one
        )
        order2_offset = np.minimum(
            np.maximum(point, order2_start) - order2_start, self.stake_two
        )
        point = point - order1_offset - order2_offset

        self.slot_symbols[self.cells(self.n_slots)] = self.new_symbol.astype(np.int16)
        slot = np.minimum(_fast_floor_div(point, self.slot_size), self.n_slots)
        new_id = _fast_floor_div(
            point - self.slot_size * self.n_slots, self.new_id_size
        )
        return self.slot_symbols.take(self.cells(slot)).astype(np.int32), new_id

    def _recount(self) -> None:
        super()._recount()
        slot_symbols = self.slot_symbols.reshape(-1, len(self.blocks))
        for tile in _tile_slices(len(self.blocks)):
            slot_symbols[: self.step, tile] = np.sort(
                self.history[: self.step, tile], axis=0
            )


def encode_blocks(blocks: np.ndarray, vocabulary_size: int) -> list[bytes]:
    """Encode each row of a token id matrix as a separate byte string."""
    batches = _tile_slices(len(blocks), _MAX_BATCH_IDS // blocks.shape[1])
    return [
        encoded
        for batch in batches
        for encoded in _encode(blocks[batch], vocabulary_size)
    ]


def decode_blocks(
    encoded_blocks: list[bytes], length: int, vocabulary_size: int
) -> np.ndarray:
    """Decode the output of ``encode_blocks`` back into a token id matrix."""
    blocks = np.empty((len(encoded_blocks), length), np.int32)
    for batch in _tile_slices(len(encoded_blocks), _MAX_BATCH_IDS // length):
        _decode(encoded_blocks[batch], vocabulary_size, blocks[batch])
    return blocks


def _encode(blocks: np.ndarray, vocabulary_size: int) -> list[bytes]:
    n_blocks, length = blocks.shape
    model = _MixtureModel(n_blocks, length, vocabulary_size)
    words = np.zeros((length + 2) * n_blocks, WORD_DTYPE)
    cursor = np.arange(n_blocks)
    low = np.zeros(n_blocks, np.uint64)
    width = ~np.zeros(n_blocks, np.uint64)
    for symbol, token_id in zip(*_to_step_major(blocks, vocabulary_size)):
        model.predict()
        start, size = model.accept(symbol.astype(np.int32), token_id)
        scale = width >> _PRECISION_BITS
        offset, width = scale * start, scale * size
        low += offset

        carries = cursor[low < offset]
        while len(carries := carries - n_blocks):
            words[carries] += 1
            carries = carries[words[carries] == 0]

        to_renormalize = (width < _WORD_RANGE).nonzero()[0]
        positions = cursor[to_renormalize]
        lows = low[to_renormalize]
        words[positions] = (lows >> _WORD_BITS).astype(WORD_DTYPE)
        cursor[to_renormalize], low[to_renormalize] = (
            positions + model.n_blocks,
            lows << _WORD_BITS,
        )
        width[to_renormalize] <<= _WORD_BITS
    words[cursor], words[cursor + n_blocks] = low >> _WORD_BITS, low
    ends = cursor + n_blocks + 1
    return [words[block:end:n_blocks].tobytes() for block, end in enumerate(ends)]


def _decode(encoded_blocks: list[bytes], vocabulary_size: int, out: np.ndarray) -> None:
    n_blocks, length = out.shape
    model = _DecodingMixtureModel(n_blocks, length, vocabulary_size)
    words = np.frombuffer(b"".join(encoded_blocks), WORD_DTYPE)
    cursor = np.cumsum([0, *map(len, encoded_blocks[:-1])]) // WORD_DTYPE.itemsize + 2
    code_offset = (words[cursor - 2].astype(np.uint64) << _WORD_BITS) | words[
        cursor - 1
    ]
    width = ~np.zeros(n_blocks, np.uint64)
    symbol_ids = np.zeros((length + 1, n_blocks), np.int32)
    for _ in range(length):
        model.predict()
        scale = width >> _PRECISION_BITS
        symbol, new_id = model.locate((code_offset // scale).astype(np.int32))
        start, size = model.accept(symbol, new_id)
        symbol_ids.ravel()[model.cell_one[model.newcomers]] = new_id[model.newcomers]
        code_offset -= scale * start
        width = scale * size

        to_renormalize = (width < _WORD_RANGE).nonzero()[0]
        code_offset[to_renormalize] = (
            code_offset[to_renormalize] << _WORD_BITS
        ) | words[cursor[to_renormalize]]
        cursor[to_renormalize] += 1
        width[to_renormalize] <<= _WORD_BITS

    for tile in _tile_slices(n_blocks):
        ids = symbol_ids[: model.new_symbol.max(), tile].copy()
        for block, symbol_to_id, symbols in zip(
            out[tile], ids.T, model.history[:, tile].copy().T
        ):
            block[:] = symbol_to_id.take(symbols)


def _to_step_major(
    blocks: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocks' symbols and token ids, transposed to one row per step."""
    symbols = np.empty(blocks.T.shape, np.int16)
    ids = np.empty(blocks.T.shape, np.int32)
    positions = np.arange(blocks.shape[1])
    reversed_positions = positions[::-1].copy()
    first_position = np.empty(vocabulary_size, np.intp)

    def to_symbols(block: np.ndarray) -> np.ndarray:
        first_position[block[::-1].astype(np.intp)] = reversed_positions
        first_occurrences = first_position.take(block)
        return np.cumsum(first_occurrences == positions, dtype=np.int16).take(
            first_occurrences
        )

    for tile in _tile_slices(len(blocks)):
        symbols[:, tile] = np.column_stack(
            [to_symbols(block) for block in blocks[tile]]
        )
        ids[:, tile] = np.column_stack(list(blocks[tile]))
    return symbols, ids


def _tile_slices(n_blocks: int, size: int = _BLOCKS_PER_TILE) -> list[slice]:
    """Split the blocks into slices; the default size keeps work across their steps in CPU cache."""
    return [slice(start, start + size) for start in range(0, n_blocks, size)]


def _fast_floor_div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``a // b`` in float64, which is exact for 31-bit integers and much faster."""
    return (a.astype(np.float64) / b.astype(np.float64)).astype(np.int32)
