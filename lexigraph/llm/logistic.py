"""Small logistic models, fitted with NumPy on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Linear:
    """A logistic model: log-odds are ``x @ weights + bias``."""

    weights: np.ndarray
    bias: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> Linear:
    """Fit by accelerated gradient steps; classes weigh alike, however rare."""
    rate = max(1e-6, min(1 - 1e-6, float(y.mean())))
    share = np.where(y > 0.5, 0.5 / rate, 0.5 / (1 - rate)).astype(np.float32) / len(y)
    middle = x.mean(axis=0)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        probe /= max(1e-12, float(np.linalg.norm(probe)))
        probe = x.T @ (share * (x @ probe - middle @ probe))
    step = 1 / (0.25 * float(np.linalg.norm(probe)) * 1.5 + 0.25 + ridge)
    w, b, ahead, ahead_b = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1], np.float32), 0.0
    for i in range(steps):
        miss = share * (1 / (1 + np.exp(-np.clip(x @ ahead - middle @ ahead + ahead_b, -30, 30))) - y)
        new = ahead - step * (x.T @ miss - middle * miss.sum() + ridge * ahead)
        new_b = ahead_b - step * float(miss.sum())
        pull = i / (i + 3)
        ahead, ahead_b, w, b = new + pull * (new - w), new_b + pull * (new_b - b), new, new_b
    return Linear(w.astype(np.float32), float(b - middle @ w))


def calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Linear:
    """Logistic calibration by Newton's method; labels are drawn in slightly, so that it always ends."""
    good, bad = y.sum(), len(y) - y.sum()
    aim = np.where(y > 0.5, (good + 1) / (good + 2), 1 / (bad + 2))
    full = np.concatenate([x, np.ones((len(x), 1))], axis=1).astype(np.float64)
    w = np.zeros(full.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(full @ w, -30, 30)))
        curve = full.T @ (full * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(curve, full.T @ (weight * (p - aim)) + 1e-2 * w)
        w -= step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
    return Linear(w[:-1], float(w[-1]))
