"""Rules for splitting a game into `beginning`, `middle` and `end` stages.

The ply that reaches a threshold belongs to the new stage. Counts are cumulative, so a stage never
reverts. A game that reaches the king-move threshold first skips `middle`.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGINNING, MIDDLE, END = STAGES = ("beginning", "middle", "end")


@dataclass(frozen=True)
class StageRule:
    """Thresholds that start `middle` (total captures) and `end` (king moves by a single side)."""

    captures: int = 5
    king_moves: int = 2

    def stage(self, capture_count: Column, max_king_moves: Column) -> Column:
        """Return the stage from the running capture count and the higher per-side king-move count."""
        return _classify_stage(
            capture_count >= self.captures, max_king_moves >= self.king_moves
        )

    def middle_from(self, capture_indexes: Column) -> Column:
        """Return the ply index where the capture threshold is reached, or null if it never is."""
        return F.get(capture_indexes, self.captures - 1)

    def end_from(self, king_move_indexes: Column) -> Column:
        """Return the first ply index where either side reaches the king-move threshold, or null."""
        white_indexes = F.filter(king_move_indexes, lambda index: index % 2 == 0)
        black_indexes = F.filter(king_move_indexes, lambda index: index % 2 == 1)
        return F.least(
            F.get(white_indexes, self.king_moves - 1),
            F.get(black_indexes, self.king_moves - 1),
        )


STANDARD_STAGES = StageRule()


def stage_at(ply_index: Column, middle_start: Column, end_start: Column) -> Column:
    """Return the stage at `ply_index`, given the start indexes of `middle` and `end`."""
    return _classify_stage(ply_index >= middle_start, ply_index >= end_start)


def _classify_stage(middle_reached: Column, end_reached: Column) -> Column:
    return F.when(end_reached, END).when(middle_reached, MIDDLE).otherwise(BEGINNING)
