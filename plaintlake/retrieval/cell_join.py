"""A similarity self-join that compares each document only with those in the cells around it.

Every document *visits* its few nearest cells and *resides* in the nearest. Cells that lie near each other
form a block, and a visitor is sent to a block once, however many of its cells it visits. A crowded block is
cut into tiles, so no task grows with the data and no pair in a cell is skipped.

``documents`` has ``doc_id`` and a unit ``embedding``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaintlake.functions.matrices import (
    top_k_mask,
    slice_batches,
    round_scores,
    to_matrix,
)
from plaintlake.operators.ordering import top_per_group
from plaintlake.operators.skew import join_lookup
from plaintlake.retrieval.cell_tree import MAX_FANOUT, CellTree
from plaintlake.retrieval.vectors import map_vectors
from plaintlake.session import materialize

# From numbers that stand for visitors and residents (in id order) and their cosines: the rows to emit, whose first
# two columns hold such numbers.
PairSelector = Callable[[pa.Array, pa.Array, np.ndarray], pa.Table]


@dataclass(frozen=True)
class CellJoin:
    """Cells of about ``cell_rows`` documents, of which about ``tile_rows`` at most are compared at once.

    A task holds up to about ``block_tiles`` times as many residents, while its visitors stream past them.
    """

    cell_rows: int = 512
    tile_rows: int = 2048
    fan: int = MAX_FANOUT
    block_tiles: int = 8

    def fit(self, documents: DataFrame) -> CellTree:
        return CellTree.fit(
            documents, math.ceil(documents.count() / self.cell_rows), self.fan
        )

    def neighbours(
        self, visitors: DataFrame, residents: DataFrame, tree: CellTree, k: int
    ) -> DataFrame:
        """For each visitor, the ``k`` nearest other residents of every tile that it meets."""

        def nearest(
            visiting: pa.Array, residing: pa.Array, scores: np.ndarray
        ) -> pa.Table:
            own = pc.index_in(visiting, residing).fill_null(-1).to_numpy()
            scores[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
            rows, columns = np.nonzero(top_k_mask(scores, k))
            found = [visiting.take(rows), residing.take(columns), scores[rows, columns]]
            return pa.table(found, ["doc_id", "related_doc_id", "score"])

        def best_of_all_cells(met: pa.Table) -> pa.Table:
            met = met.sort_by(
                [
                    ("doc_id", "ascending"),
                    ("score", "descending"),
                    ("related_doc_id", "ascending"),
                ]
            )
            visitor = met["doc_id"].to_numpy()
            return met.filter(
                np.arange(len(met)) - np.searchsorted(visitor, visitor) < k
            )

        schema = "doc_id string, related_doc_id string, score double"
        return self.meet(visitors, residents, tree, nearest, schema, best_of_all_cells)

    def thin_out(
        self, residents: DataFrame, threshold: float
    ) -> tuple[DataFrame, DataFrame]:
        """In crowded cells, let one resident stand for those of its tile that reach ``threshold`` with it.

        Returns the residents that stay, and each other ``doc_id`` with its ``leader``.
        """

        def elect(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            units = to_matrix(tile["embedding"])
            leader = np.arange(len(tile))
            for place, close in enumerate(round_scores(units @ units.T) >= threshold):
                if leader[place] == place:
                    leader[close & (leader > place)] = place
            led = np.flatnonzero(leader != np.arange(len(tile)))
            return pa.table(
                {
                    "doc_id": tile["doc_id"].take(led),
                    "leader": tile["doc_id"].take(leader[led]),
                }
            )

        followers = residents.selectExpr("doc_id", "doc_id AS leader").limit(0)
        before = math.inf
        is_crowded = F.col("count") > self.tile_rows
        cells = materialize(residents.groupBy("home").count().filter(is_crowded))
        # The leaders of a cell's tiles meet in turn, for as long as that halves their number.
        while 0 < (crowd := cells.agg(F.sum("count")).first()[0] or 0) <= before / 2:
            tile = F.pmod(F.hash("doc_id"), F.ceil(F.col("count") / self.tile_rows))
            tiles = join_lookup(residents, cells, ["home"], spread_by="doc_id").groupBy(
                "home", tile
            )
            led = materialize(tiles.applyInArrow(elect, "doc_id string, leader string"))
            residents = materialize(residents.join(led, "doc_id", "left_anti"))
            cells = materialize(
                residents.groupBy("home")
                .count()
                .join(cells.filter(is_crowded), "home", "left_semi")
            )
            followers, before = followers.union(led), crowd
        return residents, followers

    def meet(
        self,
        visitors: DataFrame,
        residents: DataFrame,
        tree: CellTree,
        meeting: PairSelector,
        schema: str,
        condense: Callable[[pa.Table], pa.Table] = lambda met: met,
    ) -> DataFrame:
        """Call ``meeting`` on every part of every cell, for visitors with ``cells`` and residents with a ``home``.

        ``condense`` gets the rows of some visitors from all cells of a tile, before they leave the task.
        """
        visits = visitors.select(
            "doc_id", "embedding", "cells", F.lit(True).alias("visits")
        )
        rows = visits.union(
            residents.select("doc_id", "embedding", F.array("home"), F.lit(False))
        )
        columns = StructType.fromDDL(schema).names
        at_once = self.tile_rows

        def receive(
            settled: list[tuple], guests: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            homes, names, matrices = zip(*settled)
            listed = pa.array(chain(*names), pa.string())
            ids = listed.sort()
            numbers = np.split(
                pc.index_in(listed, ids).to_numpy(),
                np.cumsum([len(own) for own in names]),
            )
            for came in guests:
                known, units = pa.concat_arrays(
                    [ids, came["doc_id"].cast(ids.type)]
                ), to_matrix(came["embedding"])
                visiting, wanted = (
                    pc.index_in(came["doc_id"], known),
                    came["cells"].flatten().to_numpy(),
                )
                asker = np.repeat(np.arange(len(came)), came["cells"].value_lengths())
                met = [
                    meeting(
                        visiting.take(some),
                        pa.array(residing),
                        round_scores(units[some] @ matrix.T),
                    )
                    for home, residing, matrix in zip(homes, numbers, matrices)
                    if len(some := asker[wanted == home])
                ]
                if met:
                    one, other, *rest = condense(pa.concat_tables(met)).columns
                    yield from pa.table(
                        [known.take(one), known.take(other), *rest], columns
                    ).to_batches()

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tile in groupby(
                slice_batches(_iter_tile_runs(batches), at_once),
                lambda run: run["tile"][0].as_py(),
            ):
                settled = []
                for are_guests, runs in groupby(
                    tile, lambda run: run["visits"][0].as_py()
                ):
                    if not are_guests:
                        settled += map(_copy_indexed_vectors, runs)
                    elif settled:
                        yield from receive(settled, runs)

        tiles, count = _assign_tiles(*self._blocks(rows, tree))
        return (
            rows.withColumn("tile", F.explode(tiles))
            .repartitionById(count, "tile")
            .sortWithinPartitions("tile", "visits", F.get("cells", 0), "doc_id")
            .mapInArrow(score, schema)
        )

    def _blocks(self, rows: DataFrame, tree: CellTree) -> np.ndarray:
        """The first cell of each block in order, and into how many parts its visitors and its residents are cut.

        A block's cells differ only in their last word, and a cell too large for a block gets one of its own.
        Like the bounds of a range partitioning, these numbers are all that leaves the executors.
        """
        visiting = F.col("visits")
        residents = F.col("residents")
        sizes = materialize(
            rows.select(
                "visits",
                F.size("cells").alias("visited"),
                F.explode("cells").alias("cell"),
            )
            .groupBy("cell")
            .agg(
                F.sum(visiting.cast("int") / F.col("visited")).alias("visitors"),
                F.count_if(~visiting).alias("residents"),
            )
        )
        per_core = (
            sizes.agg(F.sum(residents)).first()[0] or 0
        ) / rows.sparkSession.sparkContext.defaultParallelism
        room = min(max(per_core, self.tile_rows), self.block_tiles * self.tile_rows)
        family = F.expr(f"cell div {len(tree.codebooks[-1]) if tree.codebooks else 1}")
        before = (
            F.sum(residents).over(Window.partitionBy(family).orderBy("cell"))
            - residents
        )
        parts = F.ceil(F.sum("visitors") / (2 * room)), F.greatest(
            F.ceil(F.max(residents) / room), F.lit(1)
        )
        blocks = (
            sizes.withColumn("block", F.floor(before / room))
            .groupBy(family, "block", residents > room)
            .agg(F.array(F.min("cell"), *parts).alias("layout"))
        )
        return np.transpose(
            sorted(row[0] for row in blocks.select("layout").collect()) or [[0, 1, 1]]
        )


def _assign_tiles(
    starts: np.ndarray, visitor_parts: np.ndarray, resident_parts: np.ndarray
) -> tuple[Column, int]:
    """The tiles that a row goes to, and their total number. A tile pairs a part of each side of one block."""
    firsts = np.cumsum(np.r_[0, visitor_parts * resident_parts])
    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])

    def of(values: np.ndarray, block: Column) -> Column:
        return F.get(
            F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), block
        )

    def bisect(cell: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda at, by: F.when(of(starts, at + by) <= cell, at + by).otherwise(at),
        )

    def tiles_in(block: Column) -> Column:
        first, down, across = (
            of(values, block) for values in (firsts, visitor_parts, resident_parts)
        )
        row = first + F.pmod(F.hash("doc_id"), down) * across
        column = first + F.pmod(F.hash("doc_id"), across)
        as_resident = F.sequence(column, column + (down - 1) * across, across)
        return F.when(F.col("visits"), F.sequence(row, row + across - 1)).otherwise(
            as_resident
        )

    visited = F.filter(
        F.array_distinct(F.transform("cells", bisect)),
        lambda block: of(visitor_parts, block) > 0,
    )
    return F.flatten(F.transform(visited, tiles_in)).cast("array<int>"), max(
        int(firsts[-1]), 1
    )


def _iter_tile_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into runs within a tile: of its visitors, or of the residents of one cell."""
    for batch in slice_batches(batches):
        home = np.where(batch["visits"], -1, pc.list_element(batch["cells"], 0))
        changes = np.flatnonzero(np.diff(batch["tile"]) | np.diff(home)) + 1
        for start, end in pairwise([0, *changes, len(batch)]):
            yield batch[start:end]


def _copy_indexed_vectors(run: pa.RecordBatch) -> tuple[int, list[str], np.ndarray]:
    """Their home, ids and vectors, which don't keep the batch that they came in alive."""
    return (
        run["cells"][0][0].as_py(),
        run["doc_id"].to_pylist(),
        to_matrix(run["embedding"]),
    )


def with_assigned_cell(documents: DataFrame, tree: CellTree) -> DataFrame:
    return map_vectors(
        documents, lambda units: [tree.home(units)], "home bigint", keep=True
    )


def with_probe_cells(
    documents: DataFrame, tree: CellTree, sweeps: Sequence[int], at_once: int = 1
) -> DataFrame:
    """Add the ``cells`` to visit in the last ``at_once`` ``sweeps``. Each covers so many nearest cells and the home."""

    def route(units: np.ndarray) -> list:
        rows = np.arange(len(units) + 1) * tree.size
        home, *covered = [
            (rows[:-1, None] + tree.nearest(units, count)).ravel()
            for count in (1, *sweeps)
        ]
        seen = (
            np.concatenate([home, *covered[:-at_once]]) if len(sweeps) > at_once else []
        )
        visits = np.setdiff1d(np.concatenate([home, *covered[-at_once:]]), seen)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(visits, rows).astype(np.int32), visits % tree.size
            )
        ]

    return map_vectors(documents, route, "cells array<bigint>", keep=True)


def content() -> Column:
    """A digest that equal vectors share."""
    return F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))


def limit_duplicate_vectors(documents: DataFrame, copies: int) -> DataFrame:
    """Of documents with equal vectors, the ``copies`` with the least ids.

    Ties between neighbours go to the least id, so further copies could never be chosen anyway.
    """
    first = top_per_group(
        documents.withColumn("_content", content()),
        ["_content"],
        ["doc_id"],
        copies,
        "_copy",
    )
    return materialize(first.select(documents.columns))


def rank_related(pairs: DataFrame, k: int) -> DataFrame:
    """Each document's ``k`` best partners with ``hit_rank``. Ties go to the least id."""
    ranked = top_per_group(
        pairs, ["doc_id"], [F.desc("score"), "related_doc_id"], k, "hit_rank"
    )
    return ranked.select("doc_id", "hit_rank", "related_doc_id", "score")
