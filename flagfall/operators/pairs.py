"""Results summed per pair of players, and the way from pairs back to single players."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.games import white_score
from flagfall.operators.fixed_point import MAX_PASSES
from flagfall.operators.frames import fits_broadcast
from flagfall.operators.games import filter_finished_games, filter_valid_pairings
from flagfall.session import shuffle_partitions, tune_for_iterations
from flagfall.sources.scratch import materialize

PAIR_COLUMNS = ("first", "second")
# Even a grid for few pairs has several blocks to share those of a busy player.
_MIN_GRID_SIZE = 3


def aggregate_head_to_head(games: DataFrame, *by: str) -> DataFrame:
    """Finished games per pair of known players and per `by`: `n_games` and the first's `points`.

    `first` is the lower name and `second` the higher, whoever had White.
    """
    score = white_score(F.col("result"))
    points = F.when(F.col("white") < F.col("black"), score).otherwise(1 - score)
    return (
        filter_valid_pairings(filter_finished_games(games))
        .groupBy(
            *by,
            F.least("white", "black").alias("first"),
            F.greatest("white", "black").alias("second"),
        )
        .agg(F.count("*").alias("n_games"), F.sum(points).alias("points"))
    )


class PairTable:
    """Stored pairs, laid out once for many passes that each give their players new values.

    Values are broadcast only if those of `MAX_PASSES` passes together fit the broadcast limit.
    Otherwise the pairs are dealt once into a square grid of blocks, by one hash for each end, and
    stay there. A pass then sends each value only to the blocks that hold pairs of its player.
    These lie in one row and one column of the grid, which bounds the copies of a value and also
    spreads a busy player's pairs. The grid grows with the pairs, up to the shuffle partitions.

    `pairs` and `players` must belong to a `private_session`, which is tuned here. `players` has a
    `player` column and another for a value. Only the named `ends` of a pair get values.
    """

    def __init__(
        self, pairs: DataFrame, players: DataFrame, ends: Sequence[str] = PAIR_COLUMNS
    ):
        self._pairs = pairs
        self._ends = ends
        self._routes = None
        passes = pairs.sparkSession
        tasks = shuffle_partitions(passes)
        fits = fits_broadcast(players, times=MAX_PASSES)
        tune_for_iterations(passes, (players if fits else pairs).count(), tasks)
        if not fits:
            side = max(math.isqrt(shuffle_partitions(passes) - 1) + 1, _MIN_GRID_SIZE)
            row, column = (F.pmod(F.hash(end), F.lit(side)) for end in PAIR_COLUMNS)
            self._blocks = side * side
            self._pairs = materialize(
                self._dealt(pairs.withColumn("block", row * side + column))
            )
            self._routes = materialize(
                self._pairs.select(F.explode(F.array(*ends)).alias("player"), "block")
                .distinct()
                .groupBy("player")
                .agg(F.collect_list("block").alias("blocks"))
            )

    def with_values(self, values: DataFrame) -> DataFrame:
        """The pairs with an `<end>_value` for each end, from a `player` and a `value` column."""
        if self._routes is None:
            sent = F.broadcast(values.select("player", "value"))
            place = []
        else:
            routed = values.join(self._routes.hint("shuffle_hash"), "player")
            copies = routed.select(
                F.explode("blocks").alias("block"), "player", "value"
            )
            sent = self._dealt(copies).hint("shuffle_hash")
            place = ["block"]
        joined = self._pairs
        for end in self._ends:
            joined = joined.join(sent.toDF(*place, end, f"{end}_value"), [*place, end])
        return joined

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._blocks, "block")


def explode_pair_players(
    shared: Mapping[str, Column], opposite: Mapping[str, Column]
) -> Column:
    """A generator of one row per `player` of a pair. The second gets `opposite` values negated."""

    def row(player: str, sign: int) -> Column:
        return F.struct(
            F.col(player).alias("player"),
            *(value.alias(name) for name, value in shared.items()),
            *((sign * value).alias(name) for name, value in opposite.items()),
        )

    return F.inline(F.array(row("first", 1), row("second", -1)))
