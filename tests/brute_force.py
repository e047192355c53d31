"""Brute-force reference implementations for testing the distributed algorithms on small graphs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq


def bfs_distances(
    sources: Iterable[str], adjacency: Mapping[str, set[str]]
) -> dict[str, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


class ReferenceGraph:
    def __init__(self, pairs: Iterable[tuple[str | None, str | None]]):
        self.edges = {pair for pair in pairs if None not in pair}
        self.nodes = sorted({node for edge in self.edges for node in edge})
        self.targets = {node: set() for node in self.nodes}
        self.sources = {node: set() for node in self.nodes}
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
        self.neighbours = {
            n: (self.targets[n] | self.sources[n]) - {n} for n in self.nodes
        }

    @classmethod
    def load(cls, data_dir: str) -> ReferenceGraph:
        return cls(
            zip(*pq.read_table(f"{data_dir}/link_pairs.parquet").to_pydict().values())
        )

    def personal_scores(self) -> np.ndarray:
        """Return the personalized PageRank matrix, where row ``i`` restarts at node ``i``."""
        index = {node: i for i, node in enumerate(self.nodes)}
        transition_matrix = np.zeros((len(index), len(index)))
        for src, dst in self.edges:
            transition_matrix[index[src], index[dst]] = 1 / len(self.targets[src])
        return 0.15 * np.linalg.inv(np.eye(len(index)) - 0.85 * transition_matrix)

    def limit_ranks(self) -> dict[str, float]:
        return dict(zip(self.nodes, self.personal_scores().sum(axis=0)))

    def weak_component(self, node: str) -> set[str]:
        return set(bfs_distances([node], self.neighbours))

    def strong_component(self, node: str) -> set[str]:
        return (
            bfs_distances([node], self.targets).keys()
            & bfs_distances([node], self.sources).keys()
        )

    def traps_rank(self, component: set[str]) -> bool:
        successors = set().union(*(self.targets[node] for node in component))
        return bool(successors) and successors <= component

    def zones(self) -> dict[str, str]:
        core = min(
            map(self.strong_component, self.nodes), key=lambda c: (-len(c), min(c))
        )
        regions = {
            "core": core,
            "in": bfs_distances(core, self.sources),
            "out": bfs_distances(core, self.targets),
            "attached": bfs_distances(core, self.neighbours),
            "apart": self.nodes,
        }
        return {
            n: next(zone for zone in regions if n in regions[zone]) for n in self.nodes
        }

    def core_numbers(self) -> dict[str, int]:
        remaining = {
            node: set(neighbours) for node, neighbours in self.neighbours.items()
        }
        cores, k = {}, 0
        while remaining:
            node = min(remaining, key=lambda n: len(remaining[n]))
            cores[node] = k = max(k, len(remaining[node]))
            for neighbour in remaining.pop(node):
                remaining[neighbour].remove(node)
        return cores

    def triangles(self, node: str) -> int:
        return sum(
            b in self.neighbours[a] for a, b in combinations(self.neighbours[node], 2)
        )

    def most_cocited(self, node: str) -> list[tuple[str, int]]:
        cocitation_counts = {
            other: len(self.sources[node] & self.sources[other] - {node, other})
            for other in self.nodes
            if other != node
        }
        related = [
            (other, count) for other, count in cocitation_counts.items() if count >= 2
        ]
        return sorted(related, key=lambda entry: (-entry[1], entry[0]))[:5]

    def similar_pairs(self, threshold: float) -> list[tuple[str, str, float]]:
        link_sets = {
            node: targets for node, targets in self.targets.items() if len(targets) >= 5
        }
        scored_pairs = (
            (a, b, len(link_sets[a] & link_sets[b]) / len(link_sets[a] | link_sets[b]))
            for a, b in combinations(link_sets, 2)
        )
        return [pair for pair in scored_pairs if pair[2] >= threshold]

    def modularity(self, community: Mapping[str, str]) -> float:
        volumes, internal_degree = Counter(), 0
        for node, neighbours in self.neighbours.items():
            volumes[community[node]] += len(neighbours)
            internal_degree += sum(
                community[other] == community[node] for other in neighbours
            )
        total = volumes.total()
        return internal_degree / total - sum(
            (volume / total) ** 2 for volume in volumes.values()
        )

    def betweenness(self) -> dict[str, float]:
        distances = {node: bfs_distances([node], self.targets) for node in self.nodes}
        path_counts = {node: {node: 1} for node in self.nodes}
        for source, counts in path_counts.items():
            for node, hops in list(distances[source].items())[1:]:
                parents = [
                    n
                    for n in self.sources[node]
                    if distances[source].get(n) == hops - 1
                ]
                counts[node] = sum(counts[n] for n in parents)
        return {
            node: sum(
                path_counts[source][node]
                * path_counts[node][target]
                / path_counts[source][target]
                for source in self.nodes
                if distances[source].get(node)
                for target, hops in distances[node].items()
                if hops and distances[source][target] == distances[source][node] + hops
            )
            for node in self.nodes
        }

    def betweenness_by_levels(self) -> dict[str, float]:
        """Compute betweenness with a vectorized Brandes algorithm, for up to a few thousand nodes.

        In Brandes's notation, ``sigma`` holds shortest-path counts and ``delta`` dependencies.
        """
        index = {node: i for i, node in enumerate(self.nodes)}
        src, dst = np.array([(index[a], index[b]) for a, b in self.edges]).T.copy()
        centrality = np.zeros(len(index))
        for source in range(len(index)):
            sigma, delta, levels = np.zeros(len(index)), np.zeros(len(index)), []
            sigma[source] = 1
            frontier = sigma > 0
            while frontier.any():
                out_edges = np.flatnonzero(frontier[src])
                levels.append(out_edges[sigma[dst[out_edges]] == 0])
                level_sigma = np.bincount(
                    dst[levels[-1]], sigma[src[levels[-1]]], len(index)
                )
                sigma = sigma + level_sigma
                frontier = level_sigma > 0
            for a, b in ((src[level], dst[level]) for level in reversed(levels[1:])):
                delta += np.bincount(
                    a, sigma[a] / sigma[b] * (1 + delta[b]), len(index)
                )
            centrality += delta
        return dict(zip(self.nodes, centrality))
