"""Simple-8b word-aligned encoding of unsigned 32-bit ids (Anh and Moffat, 2010), vectorised over blocks.

The top 4 bits of a 64-bit word select how the other 60 are split into equal-width slots. A slot stores its id plus 1.
The value 0 is an escape: the id is the next entry in a separate list, so a rare large id does not force wide slots
on adjacent ids. No word spans two blocks, and each block's word and escape offsets are recorded, so any
range of blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from quotemill.llm.text import lengths_to_offsets

# Slots per word and bits per slot for selectors 0 to 15. Zero-width slots implicitly hold the value 1.
SLOTS_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_SLOT = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode the ids in a range of blocks (all by default). Words that share a selector are unpacked together."""
        end_block = len(self.word_offsets) - 1 if end_block is None else end_block
        words = self.words[
            self.word_offsets[first_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> 60).astype(np.uint8)
        starts = lengths_to_offsets(SLOTS_PER_WORD[selectors])
        values = np.ones(starts[-1], np.uint64)
        for word_indices, slots, bits in _group_words_by_selector(selectors):
            payloads = words[word_indices]
            word_starts = starts[word_indices]
            for slot in range(slots):
                values[word_starts + slot] = payloads >> (slot * bits) & (
                    (1 << bits) - 1
                )
        ids = (values - 1).astype("<u4")
        ids[values == 0] = self.escapes[
            self.escape_offsets[first_block] : self.escape_offsets[end_block]
        ]
        return ids


def encode(
    ids: np.ndarray, block_size: int = 1024, max_slot_bits: int = 15
) -> PackedIds:
    """Pack ids greedily in blocks of ``block_size``. Ids that need more than ``max_slot_bits`` are escaped."""
    values = ids.astype(np.uint64) + 1
    escaped = np.flatnonzero(values >> max_slot_bits)
    values[escaped] = 0
    block_starts = np.append(np.arange(0, len(ids), block_size), len(ids))

    best_selectors = _densest_selectors(values, block_size)
    is_word_start = np.zeros(len(ids), bool)
    positions = block_starts[:-1]
    ends = block_starts[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SLOTS_PER_WORD[best_selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << 60
    for word_indices, slots, bits in _group_words_by_selector(selectors):
        word_starts = starts[word_indices]
        words[word_indices] |= sum(
            values[word_starts + slot] << (slot * bits) for slot in range(slots)
        )
    escapes = ids[escaped].astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
    return PackedIds(
        words,
        escapes,
        np.searchsorted(starts, block_starts),
        np.searchsorted(escaped, block_starts),
    )


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    sentinel = np.iinfo(np.uint8).max
    bit_widths = np.where(values <= 1, values == 0, np.frexp(values)[1]).astype(
        np.uint8
    )
    bit_widths = np.pad(
        bit_widths, (0, -len(values) % block_size), constant_values=sentinel
    ).reshape(-1, block_size)
    max_widths = np.pad(
        bit_widths, ((0, 0), (0, SLOTS_PER_WORD[0])), constant_values=sentinel
    )
    selectors = np.full(bit_widths.shape, len(SLOTS_PER_WORD) - 1, np.uint8)
    for selector in reversed(range(len(SLOTS_PER_WORD) - 1)):
        # Compute this window's rolling maximum from two overlapping windows of the previous size.
        step = SLOTS_PER_WORD[selector] - SLOTS_PER_WORD[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        selectors -= max_widths[:, :block_size] <= int(BITS_PER_SLOT[selector])
    return selectors.ravel()


def _group_words_by_selector(selectors: np.ndarray):
    """Yield (word indices, slots per word, bits per slot) for each selector in use with a non-zero slot width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SLOTS_PER_WORD)) * BITS_PER_SLOT
    ):
        yield np.flatnonzero(selectors == int(selector)), int(
            SLOTS_PER_WORD[selector]
        ), int(BITS_PER_SLOT[selector])
