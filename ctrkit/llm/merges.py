"""Byte-level BPE as a finite-state transducer, built while it runs.

BPE gives every prefix of a piece exactly one token sequence, and a sequence
is right if each token may stand next to the one before it. So after some
bytes it is enough to know, for each place where an unfinished token may have
begun, the part of the vocabulary's trie read since and the token that ends
there. That set is one state of a deterministic transducer whose moves give
the token that ends at each byte. States and moves are made when first
needed. A token is settled once all places of the state lead back to it, which
takes a lookahead of a few tokens.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterable, Iterator

import regex

NEVER = 1 << 62
FLUSH_BYTES = 4096  # of a long piece, after which settled tokens are written
MOVES_KEPT = 400_000  # about 120 MB with their states


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Ranks from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _place(node: int, last: int) -> int:
    """A node of the trie and the token before it, in one number: states hold many."""
    return node << 32 | last + 1


class Moves(dict):
    """The next state and the token that ends, by state + byte. States are numbered
    in steps of 256. A move is made when first needed."""

    def __init__(self, make: Callable[[int], tuple[int, int]]):
        super().__init__()
        self.make = make

    def __missing__(self, key: int) -> tuple[int, int]:
        move = self[key] = self.make(key)
        return move


class MergeTransducer:
    """Encodes pieces by merge ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], moves_kept: int = MOVES_KEPT):
        self.ranks, self.moves_kept = ranks, moves_kept
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.depth = [0]
        self.token_at: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.trie[node]:
                    self.trie[node][byte] = len(self.trie)
                    self.trie.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.trie[node][byte]
            self.token_at[node] = rank
        self.edges: dict[int, tuple | None] = {}
        self._forget()

    def _forget(self) -> None:
        start = (_place(0, -1),)
        self.states, self.numbers = [start], {start: 0}
        self.moves = Moves(self._move)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        parts = [self.ranks[bytes([byte])] for byte in self.tokens[token]]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(self.tokens[a] + self.tokens[b], NEVER), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= token:
                return None
            parts[at:at + 2] = [rank]
        return tuple(parts)

    def _edge(self, token: int) -> tuple | None:
        """What stands at the token's left and right edge while it is merged:
        (part, rank of the merge that makes it, rank of the merge that ends it)."""
        if token not in self.edges:
            if len(self.tokens[token]) == 1:
                self.edges[token] = (((token, -1, NEVER),),) * 2
            elif (halves := self._halves(token)) is None or None in (
                    sides := [self._edge(half) for half in halves]):
                self.edges[token] = None
            else:
                self.edges[token] = tuple(
                    (*((part, made, min(ended, token)) for part, made, ended in sides[i][i]),
                     (token, token, NEVER)) for i in (0, 1))
        return self.edges[token]

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no pair across their boundary is
        merged while both of its parts exist. Of equal merges the left comes first."""
        right_edge = self._edge(right)
        if right_edge is None:
            return False
        if left < 0:
            return True
        for a, made_a, ended_a in self._edge(left)[1]:
            for b, made_b, ended_b in right_edge[0]:
                if made_a < ended_b and made_b < ended_a:
                    rank = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER)
                    if rank < ended_a and rank <= ended_b and rank < NEVER:
                        return False
        return True

    def _move(self, key: int) -> tuple[int, int]:
        """The next state and the token that ends with the key's byte."""
        after, ended, byte = [], -1, key & 255
        for place in self.states[key >> 8]:
            node, last = self.trie[place >> 32].get(byte), (place & 0xFFFFFFFF) - 1
            if node is None:
                continue
            token = self.token_at.get(node)
            if ended < 0 and token is not None and self.adjacent(last, token):
                ended = token
            if self.trie[node]:
                after.append(_place(node, last))
        state = (*after, _place(0, ended))
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states) << 8
            self.states.append(state)
        return number, ended

    def _back(self, ends: list[int], at: int) -> list[int]:
        """The tokens before a place, last first."""
        out = []
        while at:
            out.append(ends[at - 1])
            at -= self.sizes[out[-1]]
        return out

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is itself a token gives that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) > self.moves_kept:
            self._forget()
        out: list[int] = []
        ends: list[int] = []
        state, moves = 0, self.moves
        for at in range(0, len(piece), FLUSH_BYTES):
            if at:
                settled = self._settled(ends, state)
                out += settled
                del ends[:sum(self.sizes[token] for token in settled)]
            for byte in piece[at:at + FLUSH_BYTES]:
                state, token = moves[state + byte]
                ends.append(token)
        return out + self._back(ends, len(ends))[::-1]

    def _settled(self, ends: list[int], state: int) -> list[int]:
        """The first tokens that every place of the state leads back to."""
        paths = [self._back(ends, len(ends) - self.depth[place >> 32])[::-1]
                 for place in self.states[state >> 8]]
        shared = 0
        for tokens in zip(*paths):
            if len(set(tokens)) > 1:
                break
            shared += 1
        return paths[0][:shared]


class PieceEncoder:
    """Splits a text by a pattern and encodes each match by itself."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.transducer, self.pattern = MergeTransducer(ranks), regex.compile(pattern)

    def encode(self, text: str) -> list[int]:
        return [token for piece in self.pattern.findall(text) for token in self.transducer.encode(piece.encode())]


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], at_once: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, part by part. A character whose bytes are spread
    over tokens is held back until complete; bytes that are not UTF-8 give U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    ids = list(ids)
    for at in range(0, len(ids), at_once):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[at:at + at_once])))
    yield decoder.decode(b"", final=True)
