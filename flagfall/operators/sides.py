"""Per-side game statistics, computed with array functions to avoid a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.games import side_sign
from flagfall.functions.numeric import array_mean, count_where, lag_array
from flagfall.functions.plies import BLUNDER, INACCURACY, MISTAKE, mark
from flagfall.functions.scoring import capped_eval, move_accuracy, win_percent
from flagfall.operators.games import player_appearances


def own(ply_array: Column | str) -> Column:
    """Filter a per-ply array to the entries for the row's `side_index`."""
    return F.filter(ply_array, lambda _, index: index % 2 == F.col("side_index"))


def opponent_entries(ply_array: Column | str) -> Column:
    """Filter a per-ply array to the opponent's entries."""
    return F.filter(ply_array, lambda _, index: index % 2 != F.col("side_index"))


def with_ply_changes(parsed_games: DataFrame) -> DataFrame:
    """Add `marks` and White's per-ply evaluation losses to the output of `with_ply_arrays`.

    `win_drops` is in percentage points of win probability and `eval_drops` in pawns of the capped
    evaluation. An entry is null unless the ply has an eval both before and after.
    """

    def compute_drops(name: str) -> Column:
        return F.zip_with(
            lag_array(F.col(name)), name, lambda before, after: before - after
        )

    return parsed_games.withColumns(
        {
            "marks": F.transform("ply_texts", mark),
            "win_percents": F.transform("evals", win_percent),
            "capped_evals": F.transform("evals", capped_eval),
        }
    ).withColumns(
        {
            "win_drops": compute_drops("win_percents"),
            "eval_drops": compute_drops("capped_evals"),
        }
    )


def summarize_sides(parsed_games: DataFrame) -> DataFrame:
    """Compute error counts and move quality per side from the output of `with_ply_arrays`.

    Extends `player_appearances` with `n_moves`, `n_inaccuracies`, `n_mistakes`, `n_blunders`,
    `avg_accuracy` and `avg_cp_loss`. The averages use the side's own perspective and are null if
    it has no scored plies.
    """
    sign = side_sign(F.col("side_index"))
    marks = F.col("own_marks")
    sides = player_appearances(with_ply_changes(parsed_games)).withColumns(
        {
            "own_marks": own("marks"),
            "own_accuracies": F.transform(
                own("win_drops"), lambda x: move_accuracy(sign * x)
            ),
            "own_cp_losses": F.transform(
                F.array_compact(own("eval_drops")),
                lambda x: F.greatest(sign * x * 100, F.lit(0.0)),
            ),
        }
    )
    return sides.withColumns(
        {
            "n_moves": F.array_size(marks),
            "n_inaccuracies": count_where(marks, lambda text: text == INACCURACY),
            "n_mistakes": count_where(marks, lambda text: text == MISTAKE),
            "n_blunders": count_where(marks, lambda text: text.contains(BLUNDER)),
            "avg_accuracy": array_mean(F.col("own_accuracies")),
            "avg_cp_loss": array_mean(F.col("own_cp_losses")),
        }
    )
