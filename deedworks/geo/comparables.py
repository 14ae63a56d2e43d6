"""Exact grid-based k-nearest-neighbour search for earlier sales of the same dwelling type.

Most cells are sparse. Sales surrounded only by sparse cells are shuffled once, by tile (a block of cells),
and compared with their neighbours within that tile.

Two optimizations avoid an all-pairs comparison in dense areas. Sales at the same site on the same day
are deduplicated into a single query. A candidate (an "offer") also expires once enough later sales at
its site outrank it, so each site contributes only a few rows to any query.

Queries are joined to cells before they are joined to candidates. A cell is pruned if it has no active
candidates on the query day, or if enough candidates are known to be closer. A cell with many sites is
never searched directly; it is subdivided, and the same pruning is applied to the smaller cells.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.groups import (
    over_cumulative_rows,
    top_n_per_group,
    over_clause,
)
from deedworks.operators.joins import null_safe_join, semi_join, union_all
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import COMPACT_CODEC, stage, stage_with_metrics

_SITE_KEYS = ("x", "y", "kind", "srid")
_QUERY_KEYS = (*_SITE_KEYS, "day")
_CELL_KEYS = ["cell_x", "cell_y", "kind", "srid"]
_TILE_KEYS = ["tile_x", "tile_y", "kind", "srid"]

_TILE_CELLS = 8
_SALES_PER_SITE = 8
_QUERY_BATCH_SIZE = 64

_CELL_SUBDIVISIONS = 4
_MIN_CELL_SIZE = 0.01
_PERIOD_DAYS = 365

# Tolerance in metres added to distance bounds so that rounding errors never exclude a candidate.
_MARGIN = 1e-4


@dataclass(frozen=True)
class ComparableSearch:
    """Find up to ``count`` comparable sales within a radius of ``metres`` and a lookback window of ``days``.

    A grid cell with more than ``crowded_sites`` sites is subdivided, unless it has at most eight times that
    many sales. This threshold only affects performance, never the result.
    """

    count: int = 5
    metres: float = 500.0
    days: int = 730
    crowded_sites: int = 256

    def run(self, located_sales_df: DataFrame) -> DataFrame:
        """Rank comparables by distance, then most recent date, then id. Requires ``srid``, ``x`` and ``y``."""
        sales_df = located_sales_df.selectExpr(
            "idmutinvar", "price_m2", *_SITE_KEYS, "unix_date(datemut) AS day"
        )
        sales_df = _with_grid_cell(
            stage(sales_df, "located-sales", COMPACT_CODEC).dropna(
                subset=list(_QUERY_KEYS)
            ),
            self._side,
        )
        dense_area_df, metrics = stage_with_metrics(
            self._around_busy_cells(sales_df), "busy-cells", cells="count(*)"
        )
        if not metrics["cells"]:
            return self._in_tiles(sales_df.selectExpr("*", "true AS asks"))
        sales_df = sales_df.join(broadcast_if_small(dense_area_df), _CELL_KEYS, "left")
        sparse_df = sales_df.filter("NOT steps <=> 0").selectExpr(
            "*", "NOT steps <=> 1 AS asks"
        )
        queries_df, candidates_df = (
            sales_df.filter(f"steps <= {n}").drop("cell_x", "cell_y", "steps")
            for n in (1, 2)
        )
        return self._in_tiles(sparse_df).union(
            self._in_busy_places(queries_df, candidates_df)
        )

    @property
    def _side(self) -> float:
        """The top-level cell size, chosen so all sales within the radius are in the same or an adjacent cell."""
        return self.metres * 1.001

    def _around_busy_cells(self, sales_df: DataFrame) -> DataFrame:
        """Return cells within two ``steps`` of the nearest cell too dense for an all-pairs comparison."""
        dense_df = (
            sales_df.groupBy(*_CELL_KEYS)
            .count()
            .filter(f"count > {self.crowded_sites * _SALES_PER_SITE}")
        )
        nearby_df = _explode_to_cells(
            dense_df.selectExpr("*", "cell_x AS x", "cell_y AS y"),
            "sequence({cell} - 2, {cell} + 2)",
        )
        return nearby_df.groupBy(*_CELL_KEYS).agg(
            *aliased_exprs(steps="min(greatest(abs(cell_x - x), abs(cell_y - y)))")
        )

    def _in_tiles(self, sales_df: DataFrame) -> DataFrame:
        """Find comparables for rows where ``asks`` is true. Each tile also receives the sales of bordering cells."""
        for axis in "xy":
            min_tile, home_tile, max_tile = (
                f"floor((cell_{axis} + {offset}) / {_TILE_CELLS})"
                for offset in (-1, 0, 1)
            )
            sales_df = sales_df.selectExpr(
                "*", f"explode(sequence({min_tile}, {max_tile})) AS tile_{axis}"
            )
            sales_df = sales_df.selectExpr(
                "* EXCEPT (asks)", f"asks AND tile_{axis} = {home_tile} AS asks"
            )
        schema_df = sales_df.selectExpr(
            "idmutinvar",
            "0 AS place",
            "idmutinvar AS comparable",
            "0D AS distance",
            "price_m2",
        )
        tiles = sales_df.select(
            *_TILE_KEYS, "idmutinvar", "price_m2", "x", "y", "day", "asks"
        ).groupBy(*_TILE_KEYS)
        limits = self.count, self.metres, self.days
        return tiles.applyInArrow(
            lambda tile: _find_nearest_sales(tile, *limits), schema_df.schema
        )

    def _in_busy_places(
        self, queries_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Find comparables for ``queries_df`` among ``candidates_df``, using a search that scales to dense areas."""
        matches_df = self._descend(
            queries_df.select(*_QUERY_KEYS).distinct(), self._offers(candidates_df)
        )
        nearest_df = top_n_per_group(
            matches_df, _QUERY_KEYS, "distance, first_day DESC, comparable", self.count
        )
        return null_safe_join(
            queries_df.drop("price_m2"), nearest_df, _QUERY_KEYS, "inner"
        ).select("idmutinvar", "place", "comparable", "distance", "price_m2")

    def _offers(self, sales_df: DataFrame) -> DataFrame:
        """Return the candidate sales, each with its validity interval from ``first_day`` to ``last_day``."""
        top_sales_df = top_n_per_group(sales_df, _QUERY_KEYS, "idmutinvar", self.count)
        outranked_after = (
            f"lead(day, {self.count}) {over_clause(_SITE_KEYS, 'day, idmutinvar DESC')}"
        )
        candidates_df = top_sales_df.selectExpr(
            *_SITE_KEYS,
            "idmutinvar AS comparable",
            "price_m2",
            "day + 1 AS first_day",
            f"least(day + {self.days}, {outranked_after}) AS last_day",
        )
        return candidates_df.filter("first_day <= last_day")

    def _descend(self, queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Match each query to in-range candidates that may be among its nearest, refining the grid iteratively."""
        cell_size, match_dfs = self._side, []
        query_cells_df = _explode_to_cells(
            _with_grid_cell(queries_df, cell_size), "sequence({cell} - 1, {cell} + 1)"
        )
        while True:
            candidates_df = stage(
                _with_grid_cell(candidates_df.drop("cell_x", "cell_y"), cell_size),
                "offers",
            )
            query_cells_df, metrics = stage_with_metrics(
                self._promising(query_cells_df, candidates_df, cell_size),
                "cells",
                any="bool_or(crowded)",
            )
            match_dfs.append(
                self._search(query_cells_df.filter("NOT crowded"), candidates_df)
            )
            if not metrics["any"]:
                return union_all(match_dfs)
            query_cells_df = query_cells_df.filter("crowded").drop("crowded")
            candidates_df = semi_join(candidates_df, query_cells_df, _CELL_KEYS)
            cell_size = cell_size / _CELL_SUBDIVISIONS
            query_cells_df = _explode_to_cells(
                query_cells_df,
                f"sequence({{cell}} * {_CELL_SUBDIVISIONS}, ({{cell}} + 1) * {_CELL_SUBDIVISIONS} - 1)",
            )

    def _promising(
        self, query_cells_df: DataFrame, candidates_df: DataFrame, cell_size: float
    ) -> DataFrame:
        """Prune each query's cells by distance bounds, and flag those that need subdividing as ``crowded``."""
        centre_offsets = [
            f"abs({axis} - (cell_{axis} + 0.5D) * {cell_size}D)" for axis in "xy"
        ]
        min_deltas = ", ".join(
            f"greatest({offset} - {cell_size / 2}D, 0)" for offset in centre_offsets
        )
        max_deltas = ", ".join(
            f"{offset} + {cell_size / 2}D" for offset in centre_offsets
        )
        non_empty_df = null_safe_join(
            query_cells_df,
            _count_candidates(query_cells_df, candidates_df),
            [*_CELL_KEYS, "day"],
            "inner",
        ).selectExpr(
            "*", f"hypot({min_deltas}) AS nearest", f"hypot({max_deltas}) AS farthest"
        )
        has_enough = f"sum(on_offer) {over_cumulative_rows(_QUERY_KEYS, 'farthest')} >= {self.count} AS enough"
        search_radius = f"least(min(if(enough, farthest, NULL)) {over_clause(_QUERY_KEYS)}, {self.metres}D) AS reach"
        is_crowded = (
            f"sites > {self.crowded_sites} AND {cell_size > _MIN_CELL_SIZE} AS crowded"
        )
        bounded_df = non_empty_df.selectExpr("*", has_enough).selectExpr(
            "*", search_radius
        )
        return bounded_df.filter(f"nearest <= reach + {_MARGIN}D").selectExpr(
            *query_cells_df.columns, is_crowded
        )

    def _search(self, query_cells_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        periods = f"sequence(first_day div {_PERIOD_DAYS}, last_day div {_PERIOD_DAYS})"
        binned_df = candidates_df.selectExpr(
            "* EXCEPT (x, y)",
            "x AS offer_x",
            "y AS offer_y",
            f"explode({periods}) AS period",
        )
        distance = "sqrt((x - offer_x) * (x - offer_x) + (y - offer_y) * (y - offer_y))"
        return (
            query_cells_df.selectExpr("*", f"day div {_PERIOD_DAYS} AS period")
            .join(binned_df, [*_CELL_KEYS, "period"])
            .filter(
                f"day BETWEEN first_day AND last_day AND {distance} <= {self.metres}D"
            )
            .selectExpr(
                *_QUERY_KEYS,
                "comparable",
                "price_m2",
                "first_day",
                f"{distance} AS distance",
            )
        )


def _find_nearest_sales(
    tile: pa.Table, k: int, max_distance: float, lookback_days: int
) -> pa.Table:
    """Find the ``k`` nearest earlier sales for each query in a tile, processing nearby queries in batches.

    Distance ties are broken by most recent date, then smallest id.
    """
    tile = tile.sort_by([("day", "descending"), ("idmutinvar", "ascending")])
    x, y, day = (tile[column].to_numpy() for column in ("x", "y", "day"))
    query_idx = np.flatnonzero(tile["asks"].to_numpy())
    radius = max_distance + _MARGIN
    query_idx = query_idx[np.lexsort((y[query_idx] // radius, x[query_idx] // radius))]
    neighbour_idx = np.zeros((len(query_idx), k), int)
    distances = np.full((len(query_idx), k), np.inf)
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch = query_idx[start : start + _QUERY_BATCH_SIZE, None]
        bounds = ((x, radius, radius), (y, radius, radius), (day, lookback_days, 0))
        in_bounds = [
            (v >= v[batch].min() - below) & (v <= v[batch].max() + above)
            for v, below, above in bounds
        ]
        candidates = np.flatnonzero(np.all(in_bounds, axis=0))
        rows = np.arange(len(batch))
        dist_matrix = np.sqrt(
            (x[batch] - x[candidates]) ** 2 + (y[batch] - y[candidates]) ** 2
        )
        age_days = day[batch] - day[candidates]
        dist_matrix[
            (dist_matrix > max_distance) | (age_days < 1) | (age_days > lookback_days)
        ] = np.inf
        for rank in range(k):
            nearest = dist_matrix.argmin(axis=1)
            neighbour_idx[start + rows, rank], distances[start + rows, rank] = (
                candidates[nearest],
                dist_matrix[rows, nearest],
            )
            dist_matrix[rows, nearest] = np.inf
    query_pos, rank = np.nonzero(np.isfinite(distances))
    return pa.table(
        {
            "idmutinvar": tile["idmutinvar"].take(query_idx[query_pos]),
            "place": pa.array(rank + 1, pa.int32()),
            "comparable": tile["idmutinvar"].take(neighbour_idx[query_pos, rank]),
            "distance": distances[query_pos, rank],
            "price_m2": tile["price_m2"].take(neighbour_idx[query_pos, rank]),
        }
    )


def _count_candidates(query_cells_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the active candidate count and the cell's ``sites`` count for each queried cell and day with candidates.

    The running total uses one row per cell and day, so window partition size is bounded by the date range.
    """
    deltas_df = candidates_df.selectExpr(
        *_CELL_KEYS,
        "inline(array((first_day, 1, false), (last_day + 1 AS first_day, -1, false)))",
    )
    events_df = query_cells_df.selectExpr(
        *_CELL_KEYS, "day", "0 AS change", "true AS is_asked"
    ).union(deltas_df)
    daily_df = events_df.groupBy(*_CELL_KEYS, "day").agg(
        *aliased_exprs(change="sum(change)", is_asked="bool_or(is_asked)")
    )
    cumulative_df = daily_df.selectExpr(
        "*", f"sum(change) {over_cumulative_rows(_CELL_KEYS, 'day')} AS on_offer"
    )
    site_counts_df = candidates_df.groupBy(*_CELL_KEYS).agg(
        *aliased_exprs(sites="count(DISTINCT x, y)")
    )
    return (
        cumulative_df.filter("is_asked AND on_offer > 0")
        .drop("change", "is_asked")
        .join(site_counts_df, _CELL_KEYS)
    )


def _with_grid_cell(df: DataFrame, cell_size: float) -> DataFrame:
    return df.selectExpr(
        "*", f"floor(x / {cell_size}D) AS cell_x", f"floor(y / {cell_size}D) AS cell_y"
    )


def _explode_to_cells(df: DataFrame, range_template: str) -> DataFrame:
    """Explode each row into one row per cell, applying ``range_template`` to its cell index on each axis."""
    for axis in ("cell_x", "cell_y"):
        df = df.selectExpr(
            f"* EXCEPT ({axis})",
            f"explode({range_template.format(cell=axis)}) AS {axis}",
        )
    return df
