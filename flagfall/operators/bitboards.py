"""Vectorised replay of the games in an Arrow batch, with one NumPy step per ply.

A bitboard is a 64-bit set of squares, from a1 (bit 0) to h8 (bit 63). Boards are mirrored after
every ply, so the side to move always plays up the board and one set of rules serves both colours.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from flagfall.session import register_module_by_value

register_module_by_value(__name__)

# Row indices of the state array (one column per game). The first six hold both colours' pieces.
PAWN, KNIGHT, BISHOP, ROOK, QUEEN, KING, MOVER, UNMOVED, EN_PASSANT = range(9)
PIECE_LETTERS = "PNBRQK"

_SAN_PATTERN = re.compile(r"([NBRQK]?)([a-h]?)([1-8]?)(x?)([a-h])([1-8])(?:=([NBRQ]))?")
_E1 = 4
# Castling notation -> (king target, rook origin, rook target).
_CASTLINGS = {"O-O": (6, 7, 5), "O-O-O": (2, 0, 3)}
_NAMES_FILE, _NAMES_RANK = 1, 2
_MOVE_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("origins", "named_squares")]
    + [(name, np.int8) for name in ("piece", "becomes", "target", "captures", "names")]
    + [(name, np.int8) for name in ("rook_from", "rook_to")]
)
_INVALID_MOVE = (0,) * len(_MOVE_DTYPE)

_SQUARES = np.arange(64)
_BIT = np.uint64(1) << _SQUARES.astype(np.uint64)
_FILE = np.uint64(0x0101010101010101) << np.arange(8, dtype=np.uint64)
_RANK = np.uint64(0xFF) << np.arange(0, 64, 8, dtype=np.uint64)


def _build_attack_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build empty-board attack masks per piece and square, and in-between masks per square pair."""
    dx, dy = (axis[None, :] - axis[:, None] for axis in (_SQUARES % 8, _SQUARES // 8))
    distance = np.maximum(abs(dx), abs(dy))
    direction = 3 * np.sign(dy) + np.sign(dx)
    straight = (dx == 0) != (dy == 0)
    diagonal = (abs(dx) == abs(dy)) & (dy != 0)
    aligned = straight | diagonal
    pawn = diagonal & (dy == 1)
    knight = abs(dx * dy) == 2
    attacks = np.stack([pawn, knight, diagonal, straight, aligned, distance == 1])
    between = aligned[:, :, None] & aligned[:, None, :]
    between &= direction[:, :, None] == direction[:, None, :]
    between &= distance[:, :, None] > distance[:, None, :]
    return (attacks * _BIT).sum(axis=-1), (between * _BIT).sum(axis=-1)


_REACH, _BETWEEN = _build_attack_tables()


def _parse_move(san: str, mirrored: bool) -> tuple:
    """Parse a SAN move into a position-independent `_MOVE_DTYPE` record."""
    san = san[:-1] if san.endswith(("+", "#")) else san
    if san in _CASTLINGS:
        target, rook_from, rook_to = _CASTLINGS[san]
        return _BIT[_E1], _BIT[_E1], KING, KING, target, False, 0, rook_from, rook_to
    if not (match := _SAN_PATTERN.fullmatch(san)):
        return _INVALID_MOVE
    letter, from_file, from_rank, captures, file, rank, promotion = match.groups()
    files = "abcdefgh"
    ranks = "87654321" if mirrored else "12345678"
    piece = PIECE_LETTERS.index(letter or "P")
    row = ranks.index(rank)
    target = 8 * row + files.index(file)
    origin_mask = _FILE[files.index(from_file)] if from_file else ~np.uint64(0)
    origin_mask &= _RANK[ranks.index(from_rank)] if from_rank else origin_mask
    disambiguation = _NAMES_FILE * bool(from_file) + _NAMES_RANK * bool(from_rank)
    origins = _REACH[piece, target]
    if bool(promotion) != (piece == PAWN and row == 7):
        return _INVALID_MOVE
    if piece == PAWN:
        if row < 2 or disambiguation != _NAMES_FILE * bool(captures):
            return _INVALID_MOVE
        pushes = _BIT[target - 8] | (_BIT[target - 16] & _RANK[1])
        origins = _REACH[PAWN, target - 16] & origin_mask if captures else pushes
        disambiguation = 0
    result_piece = PIECE_LETTERS.index(promotion) if promotion else piece
    return (
        origins,
        origin_mask,
        piece,
        result_piece,
        target,
        bool(captures),
        disambiguation,
        0,
        0,
    )


def _square_index(bit: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bit - 1) & 63


def _iter_squares(boards: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan all boards' set bits, yielding indices of games with bits left and their lowest bits."""
    games = np.flatnonzero(boards)
    remaining = boards[games]
    while games.size:
        lowest_bit = remaining & (~remaining + 1)
        yield games, lowest_bit
        has_more = remaining != lowest_bit
        games = games[has_more]
        remaining = (remaining ^ lowest_bit)[has_more]


def _is_attacked(
    state: np.ndarray, square, enemies: np.ndarray, occupied: np.ndarray
) -> np.ndarray:
    square = np.broadcast_to(square, enemies.shape)
    candidates = (
        np.bitwise_or.reduce(_REACH.take(square, axis=1) & state[:MOVER]) & enemies
    )
    attacked = np.zeros(enemies.shape, bool)
    for games, origin in _iter_squares(candidates):
        attacked[games] |= (
            _BETWEEN[_square_index(origin), square[games]] & occupied[games] == 0
        )
    return attacked


def _legal_origins(
    state: np.ndarray, move: np.ndarray, enemies: np.ndarray
) -> np.ndarray:
    """Return the pieces that can make the move without leaving the king in check from `enemies`."""
    own, target = state[MOVER], move["target"]
    occupied = own | enemies | _BIT[target]
    king = np.where(move["piece"] == KING, target, _square_index(state[KING] & own))
    candidates = move["origins"] & own & state[move["piece"], np.arange(len(move))]
    legal = np.zeros_like(own)
    for games, origin in _iter_squares(candidates):
        occupied_after = occupied[games] & ~origin
        blocked = _BETWEEN[_square_index(origin), target[games]] & occupied_after != 0
        in_check = _is_attacked(
            state.take(games, axis=1), king[games], enemies[games], occupied_after
        )
        legal[games] |= origin * ~(blocked | in_check)
    return legal


def _required_disambiguation(
    origin: np.ndarray, other_origins: np.ndarray
) -> np.ndarray:
    """Return the SAN file and rank flags needed to distinguish `origin` from `other_origins`."""
    rank, file = np.divmod(_square_index(origin), 8)
    return np.select(
        [
            other_origins == 0,
            other_origins & _FILE[file] == 0,
            other_origins & _RANK[rank] == 0,
        ],
        [0, _NAMES_FILE, _NAMES_RANK],
        _NAMES_FILE + _NAMES_RANK,
    )


def _can_castle(state: np.ndarray, move: np.ndarray) -> np.ndarray:
    occupied = np.bitwise_or.reduce(state[:MOVER])
    allowed = ~state[UNMOVED] & (_BIT[_E1] | _BIT[move["rook_from"]]) == 0
    allowed &= _BETWEEN[_E1, move["rook_from"]] & occupied == 0
    for square in (_E1, move["rook_to"]):
        allowed &= ~_is_attacked(state, square, occupied & ~state[MOVER], occupied)
    return allowed


def _apply_move(state: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Apply one move per game in place and return a mask of the games where it was valid."""
    to_bit = _BIT[move["target"]]
    is_pawn = move["piece"] == PAWN
    enemies = np.bitwise_or.reduce(state[:MOVER]) & ~state[MOVER]
    captured = np.where(
        is_pawn & (to_bit == state[EN_PASSANT]), to_bit >> 8, to_bit & enemies
    )
    legal = _legal_origins(state, move, enemies & ~captured)
    origin = legal & move["named_squares"]

    valid = (np.bitwise_count(origin) == 1) & (to_bit & state[MOVER] == 0)
    valid &= (captured != 0) == move["captures"]
    valid &= _required_disambiguation(origin, legal & ~origin) == move["names"]
    if (games := np.flatnonzero(move["rook_to"])).size:
        castling = move[games]
        valid[games] &= _can_castle(state[:, games], castling)
        state[[[ROOK], [MOVER]], games] ^= (
            _BIT[castling["rook_from"]] | _BIT[castling["rook_to"]]
        )

    state &= ~(origin | captured)
    state[move["becomes"], np.arange(len(move))] |= to_bit
    state[MOVER] |= to_bit
    state[EN_PASSANT] = (to_bit >> 8) * (is_pawn & (origin << 16 == to_bit))
    return valid


def replay(move_lists: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """After each ply, yield its index, the games still valid and their mover-relative states."""
    lengths = move_lists.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    encoded = move_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_pylist()
    moves = [
        np.array([_parse_move(san, black) for san in vocabulary], _MOVE_DTYPE)
        for black in (0, 1)
    ]

    back_ranks = _RANK[0] | _RANK[7]
    start = np.zeros(EN_PASSANT + 1, np.uint64)
    start[[PAWN, MOVER, UNMOVED]] = _RANK[1] | _RANK[6], _RANK[0] | _RANK[1], back_ranks
    for file, letter in zip(_FILE, "RNBQKBNR"):
        start[PIECE_LETTERS.index(letter)] |= file & back_ranks

    games = np.flatnonzero(lengths)
    state = np.repeat(start[:, None], games.size, axis=1)
    ply = 0
    while games.size:
        valid = _apply_move(state, moves[ply % 2].take(codes[offsets[games] + ply]))
        games = games[valid]
        state = state.compress(valid, axis=1)
        yield ply, games, state
        ply += 1
        has_more = lengths[games] > ply
        games = games[has_more]
        state = state.compress(has_more, axis=1).byteswap()
        state[MOVER] ^= np.bitwise_or.reduce(state[:MOVER])
