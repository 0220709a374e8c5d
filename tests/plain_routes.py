"""Exhaustive-search reference implementation used to verify the router.

Each (node, accumulated delay) pair is a separate search state, so results do not depend on the router's pruning.
"""

import datetime as dt
import math
from collections import defaultdict, deque
from collections.abc import Callable
from itertools import pairwise

from metrolag.plans.network_sql import DELAYED_RIDES, LINE_EDGES
from tests.plain_replies import get_time_category, planned_headways
from tests.support import run_sql, read_table_rows

# Maps an edge to (seconds, delay, headway). The headway is None unless the edge boards a train.
EdgeCostFn = Callable[[dict], tuple[int, int, int | None]]


def time_category_at(timestamp: dt.datetime) -> str:
    return get_time_category(timestamp.weekday() > 4, timestamp.hour)


def _missed_transfer_probability(accumulated_delay: int, headway: int) -> float:
    return min(max(accumulated_delay - 60, 0) / headway, 1.0)


class ReferenceGraph:
    """A graph weighted by one edge cost function. ``nodes`` maps each node ID to its station and line."""

    def __init__(
        self, nodes: dict[str, tuple], edges: list[dict], cost_fn: EdgeCostFn
    ) -> None:
        self.nodes = nodes
        self._platforms = defaultdict(list)
        self.edges = defaultdict(dict)
        for node, (station, _) in nodes.items():
            self._platforms[station].append(node)
        for edge in edges:
            self.edges[edge["from_node"]][edge["to_node"]] = cost_fn(edge)
        # Accumulated delay above this cap cannot increase any transfer wait.
        self._saturation = 60 + max(
            (cost_fn(edge)[2] or 0 for edge in edges), default=0
        )
        self._costs = {}

    def _from(self, start: str) -> dict[str, int]:
        if start not in self._costs:
            state_costs = {(start, 0): 0}
            node_costs = {start: 0}
            queue = deque([(start, 0)])
            while queue:
                node, accumulated_delay = state = queue.popleft()
                for target, (seconds, delay, headway) in self.edges[node].items():
                    cost = (
                        state_costs[state]
                        + seconds
                        + (
                            int(
                                _missed_transfer_probability(accumulated_delay, headway)
                                * headway
                            )
                            if headway
                            else delay
                        )
                    )
                    next_state = target, (
                        0
                        if headway
                        else min(accumulated_delay + delay, self._saturation)
                    )
                    node_costs[target] = min(cost, node_costs.get(target, math.inf))
                    if (
                        cost < state_costs.get(next_state, math.inf)
                        and cost <= node_costs[target] + self._saturation
                    ):
                        state_costs[next_state] = cost
                        queue.append(next_state)
            self._costs[start] = node_costs
        return self._costs[start]

    def at(self, station: str | None, line: int | None = None) -> list[str]:
        return [
            node
            for node in self._platforms[station]
            if line in (None, self.nodes[node][1])
        ]

    def ends(self, request: dict) -> tuple[list[str], list[str]]:
        return self.at(request["origin"], request["start_line"]), self.at(
            request["destination"], request["end_line"]
        )

    def cheapest(self, request: dict) -> int | None:
        sources, targets = self.ends(request)
        return min(
            (self._from(a)[b] for a in sources for b in targets if b in self._from(a)),
            default=None,
        )

    def measure(self, path: list[str]) -> dict:
        base_time = total_delay = accumulated_delay = transfers = 0
        risk = 0.0
        for a, b in pairwise(path):
            seconds, delay, headway = self.edges[a][b]
            base_time = base_time + seconds
            transfers = transfers + (self.nodes[a][0] == self.nodes[b][0])
            if headway:
                miss_probability = _missed_transfer_probability(
                    accumulated_delay, headway
                )
                risk = risk + miss_probability
                total_delay = total_delay + int(miss_probability * headway)
                accumulated_delay = 0
            else:
                total_delay = total_delay + delay
                accumulated_delay = accumulated_delay + delay
        times = {
            "total_time": base_time + total_delay,
            "base_time": base_time,
            "total_delay": total_delay,
        }
        metrics = times | {
            "transfer_count": transfers,
            "transfer_failure_risk": risk,
            "node_count": len(path),
        }
        return (metrics if path else dict.fromkeys(metrics)) | {"reachable": bool(path)}

    def check(self, request: dict, route: dict) -> None:
        """Assert that the route satisfies the request at minimum cost and that its metrics match its path."""
        path, (sources, targets) = route["path"], self.ends(request)
        metrics = self.measure(path)
        assert metrics["total_time"] == self.cheapest(request), request
        assert not path or (path[0] in sources and path[-1] in targets)
        assert route == route | {
            name: value for name, value in metrics.items() if name in route
        }


def build_line_graph(
    data_dir: str, cost_fn: EdgeCostFn = lambda edge: (edge["seconds"], 0, None)
) -> ReferenceGraph:
    return build_line_graphs(data_dir, [None], lambda edge, _: cost_fn(edge))[None]


def build_line_graphs(
    data_dir: str, scenarios: list, cost_fn: Callable
) -> dict[object, ReferenceGraph]:
    station_lines = {
        (stop["station"], stop["line"])
        for stop in read_table_rows(data_dir, "line_stops")
    }
    nodes = {
        f"{station}_{line}호선": (station, line) for station, line in station_lines
    }
    edges = run_sql(data_dir, LINE_EDGES)
    return {
        name: ReferenceGraph(nodes, edges, lambda edge, name=name: cost_fn(edge, name))
        for name in scenarios
    }


def build_delayed_graphs(
    data_dir: str,
    scenarios: list,
    delay_fn: Callable,
    category_fn: Callable = lambda scenario: scenario,
) -> dict[object, ReferenceGraph]:
    """Build line graphs using ``delay_fn(edge, scenario)`` for ride delays and planned headways for transfers."""
    headways = planned_headways(data_dir)

    def get_edge_cost(edge: dict, scenario: object) -> tuple:
        if edge["is_transfer"]:
            return edge["seconds"], 0, headways[edge["to_line"], category_fn(scenario)]
        return edge["seconds"], delay_fn(edge, scenario), None

    return build_line_graphs(data_dir, scenarios, get_edge_cost)


def build_issued_graphs(data_dir: str) -> dict[str, ReferenceGraph]:
    issued_delays = {
        tuple(ride.values())[:4]: ride["delay_s"]
        for ride in run_sql(data_dir, DELAYED_RIDES)
    }
    return build_delayed_graphs(
        data_dir,
        ["rush_hour", "normal", "late_night", "weekend"],
        lambda edge, category: issued_delays[
            edge["from_station"], edge["to_station"], edge["to_line"], category
        ],
    )
