"""Static range asymmetric numeral system (rANS) for token ids.

All blocks share one frequency table. Inside a block, symbol ``t`` belongs to
lane ``t % LANES``; the lanes are separate coders whose words are interleaved
in one stream, so each step handles ``LANES`` symbols as one vector. At every
``STEPS`` steps a checkpoint notes the lanes' states and the place in the
stream: decoding may start there, and parts of a block may be decoded apart.
Each part carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
STEPS = 64
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<II")  # number of ids, number of parts


class FrequencyTable:
    """Frequencies of ids 0..n-1 scaled to sum to ``2**SCALE_BITS``, each at least 1."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        total = 1 << SCALE_BITS
        if not 0 < len(counts) <= total // 2:
            raise ValueError(f"1 to {total // 2} symbols can be coded, not {len(counts)}")
        share = counts / max(counts.sum(), 1.0) * (total - len(counts))
        frequency = 1 + np.floor(share).astype(np.int64)
        frequency[np.argmax(counts)] += total - frequency.sum()
        self.frequency = frequency.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(frequency)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """A block: header, checkpoints (checksum, stream place, states), stream of words."""
    n_steps = -(-len(ids) // LANES)
    n_parts = -(-n_steps // STEPS)
    states = np.full(LANES, _LOW, np.uint64)
    scale, chunks, written = np.uint64(SCALE_BITS), [], 0
    parts: list[tuple[int, int, bytes]] = []
    for step in range(n_steps - 1, -1, -1):
        symbols = ids[step * LANES:(step + 1) * LANES]
        state = states[:len(symbols)]
        frequency = table.frequency[symbols]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        if full.any():
            chunks.append(state[full].astype(np.uint32))
            written += len(chunks[-1])
            state[full] >>= _WORD
        quotient, rest = np.divmod(state, frequency)
        states[:len(symbols)] = (quotient << scale) + rest + table.start[symbols]
        if step % STEPS == 0:
            part = ids[step * LANES:(step + STEPS) * LANES].astype("<u4")
            parts.append((zlib.crc32(part.tobytes()), written, states.astype("<u8").tobytes()))
    stream = np.concatenate(chunks[::-1]) if chunks else np.empty(0, np.uint32)
    heads = b"".join(struct.pack("<II", crc, written - place) + state
                     for crc, place, state in reversed(parts))
    return _HEAD.pack(len(ids), n_parts) + heads + stream.astype("<u4").tobytes()


def decode_block(block: bytes, table: FrequencyTable, first: int = 0,
                 stop: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``stop`` of a block, decoding only the parts that hold them."""
    n, n_parts = _HEAD.unpack_from(block)
    stop = n if stop is None else min(stop, n)
    if first >= stop:
        return np.empty(0, np.uint32)
    head, size = 8 + 8 * LANES, LANES * STEPS
    stream = np.frombuffer(block, "<u4", offset=_HEAD.size + n_parts * head)
    found = []
    for part in range(first // size, -(-stop // size)):
        at = _HEAD.size + part * head
        crc, place = struct.unpack_from("<II", block, at)
        states = np.frombuffer(block, "<u8", LANES, at + 8).copy()
        ids = _decode_part(states, stream, place, min(size, n - part * size), table)
        if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
            raise ValueError(f"part {part} of a block is damaged: its checksum differs")
        found.append(ids)
    start = first // size * size
    return np.concatenate(found)[first - start:stop - start]


def _decode_part(states: np.ndarray, stream: np.ndarray, place: int, n: int,
                 table: FrequencyTable) -> np.ndarray:
    ids = np.empty(n, np.uint32)
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for at in range(0, n, LANES):
        state = states[:min(LANES, n - at)]
        slot = state & mask
        symbols = table.symbol[slot]
        ids[at:at + len(state)] = symbols
        state[:] = table.frequency[symbols] * (state >> scale) + slot - table.start[symbols]
        low = state < _LOW
        count = int(np.count_nonzero(low))
        if count:
            state[low] = (state[low] << _WORD) | stream[place:place + count]
            place += count
    return ids
