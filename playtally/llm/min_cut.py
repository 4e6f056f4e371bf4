"""Two-way labelling of a small graph by its minimum cut."""

from __future__ import annotations

_TINY = 1e-9


def min_cut_labels(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label every node so that the sum of costs is least.

    A node labelled False pays ``costs[i]`` if positive; one labelled True pays ``-costs[i]`` if
    that is positive; each edge ``(i, j, weight)`` between different labels pays its weight.
    Positive costs are capacities from the source, negative ones to the sink; nodes that the
    source still reaches at maximum flow are True.

    Flow is sent in rounds. Each ranks the nodes by their distance from those with supply left and
    fills all shortest ways to open demand at once, so long pages need few rounds.
    """
    supply, demand = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    # Edge k leads to ends[k] with room[k] left; its reverse is k ^ 1.
    ways: list[list[int]] = [[] for _ in costs]
    ends, room = [], []
    for i, j, weight in edges:
        ways[i].append(len(ends))
        ways[j].append(len(ends) + 1)
        ends += [j, i]
        room += [weight, weight]
    while True:
        rank, open_demand = _ranks(supply, demand, ways, ends, room)
        if not open_demand:
            return [r >= 0 for r in rank]
        _fill(rank, supply, demand, ways, ends, room)


def _ranks(supply: list[float], demand: list[float], ways: list[list[int]], ends: list[int], room: list[float]) -> tuple[list[int], bool]:
    """Distance of each node from the nearest one with supply, -1 beyond reach, up to the first open demand."""
    rank = [0 if s > _TINY else -1 for s in supply]
    layer, found = [i for i, r in enumerate(rank) if r == 0], False
    while layer and not found:
        further = []
        for i in layer:
            found = found or demand[i] > _TINY
            for k in ways[i]:
                if room[k] > _TINY and rank[ends[k]] < 0:
                    rank[ends[k]] = rank[i] + 1
                    further.append(ends[k])
        layer = further
    return rank, found


def _fill(rank: list[int], supply: list[float], demand: list[float], ways: list[list[int]], ends: list[int], room: list[float]) -> None:
    """Send flow along ways of rising rank until none is left."""
    tried = [0] * len(rank)
    for start in [i for i, r in enumerate(rank) if r == 0]:
        path: list[int] = []
        while supply[start] > _TINY:
            node = ends[path[-1]] if path else start
            if demand[node] > _TINY:
                flow = min(supply[start], demand[node], *(room[k] for k in path))
                supply[start] -= flow
                demand[node] -= flow
                for k in path:
                    room[k] -= flow
                    room[k ^ 1] += flow
                # Go on from the first way that is full now.
                path = path[: next((n for n, k in enumerate(path) if room[k] <= _TINY), len(path))]
                continue
            while tried[node] < len(ways[node]):
                k = ways[node][tried[node]]
                if room[k] > _TINY and rank[ends[k]] == rank[node] + 1:
                    break
                tried[node] += 1
            if tried[node] < len(ways[node]):
                path.append(ways[node][tried[node]])
            elif path:
                tried[ends[path.pop() ^ 1]] += 1
            else:
                break
