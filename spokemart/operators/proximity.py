"""Exact neighbour searches on the sphere that stay sub-quadratic in dense regions.

*Probes* are the query points and *targets* are the points searched. Both have x, y and z in metres.
Three more columns are optional:

- `scope`: only points with the same scope can match.
- `owner`: results are separated by target owner. With `rivals`, only different owners can match.
- `weight`: the number of items a target represents, 1 by default.

Results have the probe's columns under their own names, and the target's prefixed with `other_`.

Space is partitioned into a grid of cubic cells, and a probe is compared with the targets in the
cells its radius overlaps, at most eight. A cell with more than `cell_limit` targets is never joined
row by row. It is recursively split into bounding boxes, which a probe prunes or accepts whole where
possible, so only the few targets near the search boundary are compared individually.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.geo import AXES, EARTH_RADIUS_M
from spokemart.operators.joins import lookup_join
from spokemart.storage.scratch import materialize

CELL_LIMIT = 512

_CELL = ["cell_x", "cell_y", "cell_z", "scope"]
_CHILD = ["parent", "other_owner", "child_x", "child_y", "child_z"]
# Tolerance for bounding box checks, covering rounding errors and ties at millimetre precision.
_MARGIN_M = 0.002
# Boxes narrower than this are not split further, so the level limit is never reached.
_SMALLEST_BOX_M = 1e-6
_MAX_LEVELS = 64


@dataclass(frozen=True)
class Neighbours:
    """The result of a radius search, covering each matching probe-target pair exactly once.

    `links` has the probe's columns, a `node`, its `other_owner` and its summed `other_weight`. A
    node is either a target's id, in which case it has a `distance_m`, or the negative id of a box
    of targets. `members` lists the `other_id`s in each box `node`, and is empty unless `has_boxes`.
    """

    links: DataFrame
    members: DataFrame
    has_boxes: bool

    def edges(self, condition: Column | None = None) -> DataFrame:
        """Build (src, dst) edges connecting probes to targets, for links matching `condition`."""
        filtered_links = (
            self.links if condition is None else self.links.filter(condition)
        )
        edges = filtered_links.select("id", "node").toDF("src", "dst")
        if not self.has_boxes:
            return edges
        edges = materialize(edges)
        boxes = (
            edges.filter(F.col("dst") < 0).select(F.col("dst").alias("node")).distinct()
        )
        return edges.union(lookup_join(self.members, boxes, ["node"], "left_semi"))


def find_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    rivals: bool = False,
    cell_limit: int = CELL_LIMIT,
) -> Neighbours:
    """Find all targets within the radius of each probe. Targets need a non-negative `id`."""
    search = _ProximitySearch(probes, radius_m, None, rivals, cell_limit).among(targets)
    output_cols = [*probes.columns, "other_owner", "other_weight"]
    pairs = reduce(DataFrame.union, search.pairs)
    links = pairs.select(*output_cols, F.col("other_id").alias("node"), "distance_m")
    for accepted in search.accepted:
        box_links = accepted.select(*output_cols, F.col("box").alias("node"))
        links = links.unionByName(box_links, allowMissingColumns=True)

    members = targets.select("id", "id").toDF("node", "other_id").filter(F.lit(False))
    for assigned in search.placed:
        members = members.union(assigned.select("box", "other_id"))
    return Neighbours(links, members, has_boxes=bool(search.accepted))


def find_nearest_candidates(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    k: int,
    rivals: bool = False,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Return probe-target pairs within the radius, with `distance_m`, for the caller to rank.

    The pairs include each probe's `k` nearest targets per owner, plus any ties at millimetre
    precision. A target counts as `weight` neighbours towards `k`.
    """
    search = _ProximitySearch(probes, radius_m, k, rivals, cell_limit).among(targets)
    return reduce(DataFrame.union, search.pairs)


class _ProximitySearch:
    """A single search that accumulates results at each level of the bounding box hierarchy.

    `pairs` holds individually compared probes and targets, `accepted` holds boxes entirely within
    a probe's radius, and `placed` maps each target in a dense cell to its box.
    """

    def __init__(
        self,
        probes: DataFrame,
        radius_m: float,
        k: int | None,
        rivals: bool,
        cell_limit: int,
    ) -> None:
        self._probes = _with_defaults(probes, scope=0)
        self._radius_m = radius_m
        self._wanted = k
        self._cell_limit = cell_limit
        self._may_meet = (
            F.col("owner") != F.col("other_owner") if rivals else F.lit(True)
        )
        # Convert the great-circle radius to a chord length.
        self._chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
        if radius_m >= math.pi * EARTH_RADIUS_M:
            self._chord_m = 2 * EARTH_RADIUS_M + _MARGIN_M
        # At this cell size, a probe's search area overlaps about three cells on average.
        self._cell_m = 3.0 * radius_m
        self.pairs: list[DataFrame] = []
        self.accepted: list[DataFrame] = []
        self.placed: list[DataFrame] = []

    def among(self, targets: DataFrame) -> _ProximitySearch:
        probe_cells = self._visits()
        target_cells = self._own_cells(targets)
        dense = _bounding_boxes(target_cells, _CELL, level=0).filter(
            F.col("size") > self._cell_limit
        )
        if dense.isEmpty():
            self._compare(probe_cells, target_cells, _CELL)
        else:
            dense = materialize(dense.drop("other_weight"))
            self._compare(
                probe_cells, lookup_join(target_cells, dense, _CELL, "left_anti"), _CELL
            )
            self._descend(
                lookup_join(probe_cells, dense, _CELL),
                lookup_join(target_cells, dense, _CELL),
            )
        return self

    def _visits(self) -> DataFrame:
        """Explode each probe into one row per grid cell that its search area overlaps."""
        probe_cells = self._probes
        curvature_pad = self._radius_m**2 / EARTH_RADIUS_M + _MARGIN_M
        for axis in AXES:
            pos = F.col(axis)
            # The search area is an almost flat disc, so it is thin along the surface normal.
            extent = (
                self._radius_m * F.sqrt(F.abs(1 - (pos / EARTH_RADIUS_M) ** 2))
                + curvature_pad
            )
            low = F.floor((pos - extent) / self._cell_m)
            high = F.floor((pos + extent) / self._cell_m)
            probe_cells = probe_cells.withColumn(
                f"cell_{axis}", F.explode(F.sequence(low, high))
            )
        return probe_cells

    def _own_cells(self, targets: DataFrame) -> DataFrame:
        """Assign each target to its grid cell and prefix its columns with `other_`."""
        targets = _with_defaults(targets, scope=0, owner=0, weight=1)
        target_cols = [
            F.col(name).alias(f"other_{name}")
            for name in targets.columns
            if name != "scope"
        ]
        cell_cols = [
            F.floor(F.col(axis) / self._cell_m).alias(f"cell_{axis}") for axis in AXES
        ]
        return targets.select(*target_cols, *cell_cols, "scope")

    def _descend(self, probes: DataFrame, targets: DataFrame) -> None:
        """Split boxes 4 x 4 x 4 per owner, until no probe has a large box left to resolve."""
        is_large = F.col("size") > max(self._cell_limit // 8, 1)
        can_divide = is_large & (F.col("width") > _SMALLEST_BOX_M)
        contained = F.col("whole")
        divisible = F.col("divisible")
        parent = F.col("box").alias("parent")
        for level in count(1):
            children = targets.select(
                *_target_columns(targets), parent, *map(_quarter_index, AXES)
            )
            boxes = materialize(
                _bounding_boxes(children, _CHILD, level).withColumn(
                    "divisible", can_divide
                )
            )
            assigned = materialize(
                lookup_join(children, boxes.drop("other_weight"), _CHILD)
            )
            candidates = materialize(
                self._sift(probes.select(*self._probes.columns, parent), boxes)
            )
            self.placed.append(assigned)
            self.accepted.append(candidates.filter(contained))
            self._compare(
                candidates.filter(~contained & ~divisible),
                assigned.filter(~divisible),
                ["box"],
            )
            probes = candidates.filter(~contained & divisible)
            targets = assigned.filter(divisible)
            if probes.isEmpty():
                return

    def _sift(self, probes: DataFrame, boxes: DataFrame) -> DataFrame:
        """Return each probe's candidate boxes. `whole` flags those accepted as fully in range."""
        bounds = [
            (F.col(axis), F.col(f"low_{axis}"), F.col(f"high_{axis}")) for axis in AXES
        ]
        min_dist = _euclidean_norm(
            F.greatest(low - pos, pos - high, F.lit(0.0)) for pos, low, high in bounds
        )
        max_dist = _euclidean_norm(
            F.greatest(pos - low, high - pos) for pos, low, high in bounds
        )
        in_range = self._may_meet & (min_dist <= self._chord_m + _MARGIN_M)
        candidates = lookup_join(probes, boxes, ["parent"], condition=in_range)
        if self._wanted:
            # A box with a total weight of at least k prunes all boxes beyond its farthest corner.
            upper_bound = F.when(
                F.col("other_weight") >= self._wanted, max_dist
            ).otherwise(self._chord_m)
            probe_window = Window.partitionBy(*self._probes.columns, "other_owner")
            candidates = candidates.withColumn(
                "bound", F.min(upper_bound).over(probe_window)
            )
            candidates = candidates.filter(min_dist <= F.col("bound") + _MARGIN_M)
            contained = F.lit(False)
        else:
            contained = max_dist <= self._chord_m - _MARGIN_M
        box_cols = ("box", "other_owner", "other_weight", "divisible")
        return candidates.select(
            *self._probes.columns, *box_cols, contained.alias("whole")
        )

    def _compare(self, probes: DataFrame, targets: DataFrame, keys: list[str]) -> None:
        probe_cols = self._probes.columns
        target_cols = _target_columns(targets)
        chord = _euclidean_norm(F.col(axis) - F.col(f"other_{axis}") for axis in AXES)
        in_range = (chord <= self._chord_m) & self._may_meet
        arc = (
            2
            * EARTH_RADIUS_M
            * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
        )
        pairs = lookup_join(
            probes.drop(*target_cols),
            targets.select(*keys, *target_cols),
            keys,
            condition=in_range,
        )
        self.pairs.append(
            pairs.select(*probe_cols, *target_cols, arc.alias("distance_m"))
        )


def _with_defaults(points: DataFrame, **defaults: int) -> DataFrame:
    missing = [name for name in defaults if name not in points.columns]
    return points.withColumns({name: F.lit(defaults[name]) for name in missing})


def _target_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("other_")]


def _bounding_boxes(targets: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Compute each target group's bounding box, with a negative id that is unique across levels."""
    lows = [F.min(f"other_{axis}") for axis in AXES]
    highs = [F.max(f"other_{axis}") for axis in AXES]
    boxes = targets.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.sum("other_weight").alias("other_weight"),
        *[low.alias(f"low_{axis}") for axis, low in zip(AXES, lows)],
        *[high.alias(f"high_{axis}") for axis, high in zip(AXES, highs)],
        F.greatest(*[high - low for low, high in zip(lows, highs)]).alias("width"),
    )
    return boxes.withColumn(
        "box", -1 - level - _MAX_LEVELS * F.monotonically_increasing_id()
    )


def _quarter_index(axis: str) -> Column:
    """Return the quarter of its box (0 to 3) that a target falls in along the axis."""
    fraction = F.try_divide(F.col(f"other_{axis}") - F.col(f"low_{axis}"), "width")
    return F.least(F.floor(4 * fraction), F.lit(3)).alias(f"child_{axis}")


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
