"""Reduce a dense link matrix to per-row link counts and one star per cluster."""

from __future__ import annotations

import numpy as np


def clusters(linked: np.ndarray) -> np.ndarray:
    """Component number (smallest member index) of each row of a symmetric boolean matrix."""
    n = len(linked)
    label = np.full(n, -1)
    for seed in range(n):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        frontier = np.array([seed])
        while frontier.size:
            reached = linked[frontier].any(axis=0) & (label < 0)
            frontier = np.flatnonzero(reached)
            label[frontier] = seed
    return label


def smallest_member(linked: np.ndarray, names: list) -> list:
    """For each row, the smallest name in its component."""
    label = clusters(linked)
    low: dict[int, object] = {}
    for mark, name in zip(label.tolist(), names):
        if mark not in low or name < low[mark]:
            low[mark] = name
    return [low[mark] for mark in label.tolist()]
