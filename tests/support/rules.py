"""A simple, slow reference implementation of chess that lists legal moves in algebraic notation."""

import re
from dataclasses import dataclass
from functools import cache

from tests.support.rows import read_rows

ORTHOGONAL_DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
DIAGONAL_DIRECTIONS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
KNIGHT_OFFSETS = [
    (1, 2),
    (2, 1),
    (-1, 2),
    (-2, 1),
    (1, -2),
    (2, -1),
    (-1, -2),
    (-2, -1),
]
PIECE_OFFSETS = {
    "N": KNIGHT_OFFSETS,
    "B": DIAGONAL_DIRECTIONS,
    "R": ORTHOGONAL_DIRECTIONS,
} | dict.fromkeys("QK", ORTHOGONAL_DIRECTIONS + DIAGONAL_DIRECTIONS)


def parse_moves(text: str | None) -> list[str]:
    tokens = re.findall(r"\S+", re.sub(r"\{[^}]*\}?", " ", text or ""), re.ASCII)
    non_move_pattern = re.compile(r"\d+\.+|1-0|0-1|1/2-1/2|\*", re.ASCII)
    return [
        token.rstrip("?!") for token in tokens if not non_move_pattern.fullmatch(token)
    ]


def _square_name(square) -> str:
    return "abcdefgh"[square[0]] + str(square[1] + 1)


def _iter_attacked_squares(board, square, piece_type):
    for file_step, rank_step in PIECE_OFFSETS[piece_type]:
        file = square[0] + file_step
        rank = square[1] + rank_step
        while 0 <= file < 8 and 0 <= rank < 8:
            yield file, rank
            if (file, rank) in board or piece_type in "NK":
                break
            file, rank = file + file_step, rank + rank_step


def _is_attacked(board, square, by_white: bool) -> bool:
    to_symbol = str.upper if by_white else str.lower
    pawn_rank = square[1] - (1 if by_white else -1)
    return any(
        board.get((square[0] + file_step, pawn_rank)) == to_symbol("P")
        for file_step in (-1, 1)
    ) or any(
        board.get(origin) == to_symbol(piece_type)
        for piece_type in PIECE_OFFSETS
        for origin in _iter_attacked_squares(board, square, piece_type)
    )


@dataclass
class Position:
    board: dict
    white: bool = True
    touched: frozenset = frozenset()
    passed: tuple | None = None

    @classmethod
    def start(cls) -> "Position":
        ranks = {0: "RNBQKBNR", 1: "P" * 8, 6: "p" * 8, 7: "rnbqkbnr"}
        return cls(
            {(f, r): piece for r, row in ranks.items() for f, piece in enumerate(row)}
        )

    def placement(self) -> str:
        rows = (
            "".join(self.board.get((f, r), ".") for f in range(8))
            for r in range(7, -1, -1)
        )
        return re.sub(r"\.+", lambda match: str(len(match[0])), "/".join(rows))

    def successors(self, only_to: str | None = None) -> dict[str, "Position"]:
        """Map each legal move to its resulting position.

        If `only_to` is given, skip non-castling moves whose target square does not appear in it.
        """
        legal_moves = [
            (origin, target, promotion, next_position)
            for origin, target, promotion in self._attempts()
            if only_to is None or _square_name(target) in only_to
            if (next_position := self._after(origin, target, promotion))
        ]
        positions_by_move = dict(self._castlings())
        for origin, target, promotion, next_position in legal_moves:
            piece, capture_marker = self.board[origin], "x" * (
                len(next_position.board) < len(self.board)
            )
            candidate_origins = {
                start for start, end, *_ in legal_moves if end == target
            }
            ambiguous_origins = [
                start
                for start in candidate_origins - {origin}
                if self.board[start] == piece
            ]
            if piece in "Pp":
                prefix = _square_name(origin)[0] * len(capture_marker)
            elif not ambiguous_origins:
                prefix = piece.upper()
            elif all(other[0] != origin[0] for other in ambiguous_origins):
                prefix = piece.upper() + _square_name(origin)[0]
            elif all(other[1] != origin[1] for other in ambiguous_origins):
                prefix = piece.upper() + _square_name(origin)[1]
            else:
                prefix = piece.upper() + _square_name(origin)
            positions_by_move[
                prefix
                + capture_marker
                + _square_name(target)
                + (promotion and f"={promotion}")
            ] = next_position
        return positions_by_move

    def _attempts(self):
        forward = 1 if self.white else -1
        enemy_squares = {
            square
            for square, piece in self.board.items()
            if piece.isupper() != self.white
        }
        for origin in sorted(self.board.keys() - enemy_squares):
            piece_type, (file, rank) = self.board[origin].upper(), origin
            if piece_type != "P":
                for target in _iter_attacked_squares(self.board, origin, piece_type):
                    if target in enemy_squares or target not in self.board:
                        yield origin, target, ""
                continue
            targets = [
                t
                for t in [(file - 1, rank + forward), (file + 1, rank + forward)]
                if t in enemy_squares
            ]
            if self.passed in [(file - 1, rank + forward), (file + 1, rank + forward)]:
                targets.append(self.passed)
            if (file, rank + forward) not in self.board:
                targets.append((file, rank + forward))
                if (
                    rank == (1 if self.white else 6)
                    and (file, rank + 2 * forward) not in self.board
                ):
                    targets.append((file, rank + 2 * forward))
            for target in targets:
                for promotion in "NBRQ" if target[1] in (0, 7) else [""]:
                    yield origin, target, promotion

    def _after(self, origin, target, promotion="") -> "Position | None":
        to_symbol = str.upper if self.white else str.lower
        board = dict(self.board)
        piece = board.pop(origin)
        board[target] = to_symbol(promotion) or piece
        if piece in "Pp" and target == self.passed:
            del board[target[0], origin[1]]
        king_square = next(
            square for square, symbol in board.items() if symbol == to_symbol("K")
        )
        if _is_attacked(board, king_square, not self.white):
            return None
        is_double_push = piece in "Pp" and abs(target[1] - origin[1]) == 2
        en_passant_square = (
            (origin[0], (origin[1] + target[1]) // 2) if is_double_push else None
        )
        return Position(
            board, not self.white, self.touched | {origin, target}, en_passant_square
        )

    def _castlings(self):
        rank = 0 if self.white else 7
        for notation, rook_file, between_files, (transit_file, target_file) in [
            ("O-O", 7, (5, 6), (5, 6)),
            ("O-O-O", 0, (1, 2, 3), (3, 2)),
        ]:
            if (
                not self.touched & {(4, rank), (rook_file, rank)}
                and not any((file, rank) in self.board for file in between_files)
                and not any(
                    _is_attacked(self.board, (f, rank), not self.white)
                    for f in (4, transit_file)
                )
                and (next_position := self._after((4, rank), (target_file, rank)))
            ):
                next_position.board[transit_file, rank] = next_position.board.pop(
                    (rook_file, rank)
                )
                yield notation, next_position


def replay_moves(moves: list[str]) -> list[Position]:
    """Return the position after each move, stopping at the first invalid move."""
    positions = [Position.start()]
    for move in moves:
        next_position = (
            positions[-1].successors(only_to=move).get(re.sub(r"[+#]\Z", "", move))
        )
        if next_position is None:
            break
        positions.append(next_position)
    return positions[1:]


@cache
def replayed_games(data_dir: str) -> list[tuple[dict, list[str], list[Position]]]:
    """Return each game in `data_dir` with its parsed moves and the resulting positions."""
    parsed_games = [(game, parse_moves(game["moves"])) for game in read_rows(data_dir)]
    return [(game, moves, replay_moves(moves)) for game, moves in parsed_games]
