"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import io
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from salesmart.plans.staging.review_files import REVIEW_COLUMNS


def components_of(edges: Iterable[tuple], nodes: Iterable = ()) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def ridge_effects(observations: list[tuple], penalty: float) -> dict[tuple, float]:
    """Solve the dense ridge normal equations for the exact seller and destination effects."""
    pairs = [
        (("seller", seller), ("destination", dest)) for seller, dest, _ in observations
    ]
    level_index = {
        level: i for i, level in enumerate({level for pair in pairs for level in pair})
    }
    design_matrix = np.zeros((len(pairs), len(level_index)))
    for row, pair in zip(design_matrix, pairs, strict=True):
        row[[level_index[level] for level in pair]] = 1
    outcomes = np.array([outcome for *_, outcome in observations])
    normal_matrix = design_matrix.T @ design_matrix + penalty * np.eye(len(level_index))
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (outcomes - outcomes.mean())
    )
    return dict(zip(level_index, effects.tolist(), strict=True))


def read_upload(text: str | None) -> tuple[str, list[str], list[list], int]:
    """Parse a CSV upload into its status, missing columns, valid records and malformed count."""
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [None]
    missing_columns = sorted(set(REVIEW_COLUMNS) - set(header or []))
    if header is None:
        return "empty", missing_columns, [], 0
    if any(header.count(name) != 1 for name in REVIEW_COLUMNS):
        return "bad_header", missing_columns, [], 0
    complete_records = records[:-1] if text.count('"') % 2 else records
    valid_records = [
        [record[header.index(name)] or None for name in REVIEW_COLUMNS]
        for record in complete_records
        if len(record) == len(header)
    ]
    return "accepted", missing_columns, valid_records, len(records) - len(valid_records)
