"""Groups of robots that stay together, continued through time by intersecting sets.

Robots together from one tick to a later one are the robots that shared a group
at each tick between.  So the open sets, those together until now, are
intersected with the groups of the next tick: what remains is still together,
and a set that no group holds whole has ended.

Time is cut into stretches that are worked on independently.  Within each,
robots that never meet, not even through others, are independent too.  Sets that
touch a stretch's border are then continued across it, in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.components import connected_components
from fleetlens.session import cut

Span = tuple[frozenset[int], int, int]  # robots together from a tick to another one, as long as possible


def continued(parts: Iterable[tuple[int, int, list[Span]]], least: int) -> Iterator[Span]:
    """Spans of at least ``least`` robots over all parts.

    ``parts`` are (first tick, last tick, spans found between them), in order of time.
    """
    together: dict[frozenset[int], int] = {}  # sets that reach the end of the last part, and since when
    end = None
    for first, last, found in parts:
        if end is not None and first != end + 1:
            yield from ((members, start, end) for members, start in together.items())
            together = {}
        crossing: dict[frozenset[int], tuple[int, int]] = {}
        from_start = [(members, until) for members, start, until in found if start == first]
        for members, start in together.items():
            for others, until in from_start:
                both = members & others
                if len(both) >= least:
                    since, latest = crossing.get(both, (start, until))
                    crossing[both] = min(since, start), max(latest, until)
            if members not in crossing:
                yield members, start, end
        spans = [(members, *ticks) for members, ticks in crossing.items()]
        spans += [x for x in found if x[1] > first or x[0] not in crossing]
        yield from (x for x in spans if x[2] < last)
        together, end = {members: start for members, start, until in spans if until == last}, last
    yield from ((members, start, end) for members, start in together.items())


def groups_of(pairs: Iterable[tuple[int, int]]) -> list[frozenset[int]]:
    """Robots linked by chains of pairs."""
    group: dict[int, set[int]] = {}
    for a, b in pairs:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            small, large = sorted((one, other), key=len)
            large |= small
            group.update(dict.fromkeys(small, large))
    return [frozenset(x) for x in {id(x): x for x in group.values()}.values()]


def _ticks(pairs: pd.DataFrame, least: int) -> Iterator[tuple[int, int, list[Span]]]:
    """The groups of each tick; ticks with the same groups as the one before them join it."""
    held = None
    rows = zip(pairs["tick"].tolist(), pairs["robot_a"].tolist(), pairs["robot_b"].tolist())
    for tick, entries in groupby(rows, lambda x: x[0]):
        groups = {x for x in groups_of((a, b) for _, a, b in entries) if len(x) >= least}
        if held and held[1] == tick - 1 and held[2] == groups:
            held = held[0], tick, groups
            continue
        if held:
            yield held[0], held[1], [(x, held[0], held[1]) for x in held[2]]
        held = tick, tick, groups
    if held:
        yield held[0], held[1], [(x, held[0], held[1]) for x in held[2]]


def find_convoys(near: DataFrame, min_robots: int = 3, min_ticks: int = 60, stretch: int = 1 << 14) -> DataFrame:
    """Largest sets of robots that share a group for at least ``min_ticks`` ticks in a row.

    ``near`` has ``tick``, ``robot_a`` and ``robot_b`` for robots near each
    other; chains of them form a group.  Returns ``members`` (in order),
    ``start_tick`` and ``end_tick``.  A task holds the pairs of one stretch of
    ticks among robots linked in it, then the sets that cross borders, at most
    a few for each stretch and robot.
    """
    schema = "members array<long>, start_tick long, end_tick long"
    near = cut(near.select((F.col("tick") / int(stretch)).cast("long").alias("part"), "tick", "robot_a", "robot_b"))
    edges = near.select("part", F.col("robot_a").alias("a"), F.col("robot_b").alias("b")).distinct()
    roots = connected_components(edges, ["part"]).withColumnRenamed("node", "robot_b")
    linked = near.join(roots, ["part", "robot_b"])  # the larger robot of a pair always has a row

    def within(pairs: pd.DataFrame) -> pd.DataFrame:
        first = int(pairs["part"].iloc[0]) * stretch
        spans = [(sorted(members), start, end) for members, start, end in continued(_ticks(pairs.sort_values("tick"), min_robots), min_robots)
                 if end - start + 1 >= min_ticks or start == first or end == first + stretch - 1]
        return pd.DataFrame(spans, columns=["members", "start_tick", "end_tick"])

    spans = cut(linked.groupBy("part", "component").applyInPandas(within, schema))
    part = lambda tick: (F.col(tick) / int(stretch)).cast("long")
    at_border = (F.col("start_tick") % int(stretch) == 0) | (F.col("end_tick") % int(stretch) == int(stretch) - 1)
    border = spans.where(at_border)
    chains = border.select(F.col("members")[0].alias("a"), F.explode("members").alias("b"))
    roots = connected_components(chains).withColumnRenamed("node", "last")
    border = border.select("*", part("start_tick").alias("part"), F.element_at("members", -1).alias("last")).join(roots, "last")

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for number, entries in rows.groupby("part"):
            found = [(frozenset(x.members), x.start_tick, x.end_tick) for x in entries.itertuples()]
            parts.append((number * stretch, (number + 1) * stretch - 1, found))
        whole = [(sorted(members), start, end) for members, start, end in continued(parts, min_robots) if end - start + 1 >= min_ticks]
        return pd.DataFrame(whole, columns=["members", "start_tick", "end_tick"])

    return spans.where(~at_border).unionByName(border.groupBy("component").applyInPandas(across, schema))
