"""Brandes's algorithm (BFS and dependency accumulation) for a batch of sources, for use inside tasks."""

from typing import NamedTuple, Self

import numpy as np


class Adjacency(NamedTuple):
    """An undirected graph in CSR format. The neighbours of node ``i`` are ``neighbours[bounds[i]:bounds[i + 1]]``."""

    neighbours: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tails: np.ndarray, heads: np.ndarray, n_nodes: int) -> Self:
        order = np.argsort(tails)
        return cls(
            heads[order].astype(np.int32),
            np.searchsorted(tails[order], np.arange(n_nodes + 1)),
        )

    def sweep(
        self, sources: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source-by-node matrices of distances (-1 if unreachable) and dependencies.

        A source's dependency on a node is the sum, over all other targets, of the target's weight times
        the fraction of shortest paths to that target that pass through the node.
        """
        n_nodes = len(weights)
        distances = np.full(len(sources) * n_nodes, -1, np.int32)
        log_path_counts, scaled_path_sums, dependencies = np.zeros((3, len(distances)))
        frontier = np.arange(len(sources)) * n_nodes + sources
        levels = []
        while len(frontier):
            distances[frontier] = len(levels)
            nodes = frontier % n_nodes
            degrees = self.bounds[nodes + 1] - self.bounds[nodes]
            edge_indices = np.repeat(
                self.bounds[nodes + 1] - np.cumsum(degrees), degrees
            ) + np.arange(degrees.sum())
            heads = np.repeat(frontier - nodes, degrees) + self.neighbours[edge_indices]
            unvisited = np.flatnonzero(distances[heads] < 0)
            tails = np.repeat(frontier, degrees)[unvisited]
            heads = heads[unvisited]

            np.maximum.at(log_path_counts, heads, log_path_counts[tails])
            scaled_path_counts = np.exp(log_path_counts[tails] - log_path_counts[heads])
            np.add.at(scaled_path_sums, heads, scaled_path_counts)
            levels.append((tails, heads, scaled_path_counts / scaled_path_sums[heads]))
            frontier = np.unique(heads)
            log_path_counts[frontier] += np.log(scaled_path_sums[frontier])
        for tails, heads, path_fractions in reversed(levels[1:]):
            np.add.at(
                dependencies,
                tails,
                path_fractions * (weights[heads % n_nodes] + dependencies[heads]),
            )
        return distances.reshape(-1, n_nodes), dependencies.reshape(-1, n_nodes)
