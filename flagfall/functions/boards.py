"""Column functions for boards, encoded as structs of four 64-bit bitboards from a1 (bit 0) to h8.

`white` marks the squares occupied by White. The other three are the bit planes of each square's
piece code: 1 pawn, 2 knight, 3 bishop, 4 rook, 5 queen, 6 king. At 32 bytes, a board is a
collision-free grouping key about half the size of its text representation.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.games import BLACK, WHITE

BOARD_FIELDS = ("white", "ones", "twos", "fours")
_BIT_PLANES = {"ones": 1, "twos": 2, "fours": 4}
_PIECE_LETTERS = ".pnbrqk"


def starting_board() -> Column:
    """Return the board for the starting position."""
    pieces = "RNBQKBNR" + 8 * "P" + 32 * "." + 8 * "p" + "rnbqkbnr"

    def build_bitboard(predicate: Callable[[str], int]) -> Column:
        bits = sum(
            1 << square for square, piece in enumerate(pieces) if predicate(piece)
        )
        return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")

    bit_planes = [
        build_bitboard(
            lambda piece, mask=mask: _PIECE_LETTERS.index(piece.lower()) & mask
        ).alias(name)
        for name, mask in _BIT_PLANES.items()
    ]
    return F.struct(build_bitboard(str.isupper).alias("white"), *bit_planes)


def piece_bitboard(board: Column, piece_type: str) -> Column:
    """Return the bitboard of one piece type (`p`, `n`, `b`, `r`, `q` or `k`) for both colours."""
    piece_code = _PIECE_LETTERS.index(piece_type)
    return reduce(
        lambda left, right: left.bitwiseAND(right),
        (
            board[f] if piece_code & mask else F.bitwise_not(board[f])
            for f, mask in _BIT_PLANES.items()
        ),
    )


def count_pieces(board: Column, piece_types: str, side: str | None = None) -> Column:
    """Count the pieces of the given types for one side, or for both if `side` is None."""
    side_masks = {WHITE: board["white"], BLACK: F.bitwise_not(board["white"])}
    bitboards = [piece_bitboard(board, piece_type) for piece_type in piece_types]
    return sum(
        F.bit_count(bits.bitwiseAND(side_masks[side]) if side else bits)
        for bits in bitboards
    )


def placement(board: Column) -> Column:
    """Format the board as the piece placement field of Forsyth-Edwards Notation (FEN)."""
    symbols = F.lit(_PIECE_LETTERS + _PIECE_LETTERS.upper())

    def format_square(square: Column) -> Column:
        piece_code = sum(
            F.getbit(board[name], square) * mask for name, mask in _BIT_PLANES.items()
        )
        offset = F.getbit(board["white"], square) * len(_PIECE_LETTERS)
        return F.substr(symbols, offset + piece_code + 1, F.lit(1))

    def format_rank(start: Column) -> Column:
        return F.array_join(
            F.transform(F.sequence(start, start + 7), format_square), ""
        )

    fen = F.array_join(
        F.transform(F.sequence(F.lit(56), F.lit(0), F.lit(-8)), format_rank), "/"
    )
    for run_length in range(8, 0, -1):
        fen = F.replace(fen, F.lit("." * run_length), F.lit(str(run_length)))
    return fen
