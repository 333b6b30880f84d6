"""A multilayer perceptron in NumPy: leaky-ReLU hidden layers, softmax
output, Nesterov momentum and L2 penalty, Xavier start."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

LEAK = 0.01


def init(layers: Sequence[int], seed: int = 12345) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    state = {}
    for i, (a, b) in enumerate(zip(layers[:-1], layers[1:])):
        state[f"W{i}"] = rng.normal(0.0, np.sqrt(2.0 / (a + b)), size=(a, b))
        state[f"b{i}"] = np.zeros(b)
        state[f"vW{i}"] = np.zeros((a, b))
        state[f"vb{i}"] = np.zeros(b)
    return state


def n_layers(state) -> int:
    return sum(1 for k in state if k.startswith("W"))


def forward(state, x: np.ndarray) -> list[np.ndarray]:
    acts = [x]
    n = n_layers(state)
    for i in range(n):
        z = acts[-1] @ state[f"W{i}"] + state[f"b{i}"]
        if i < n - 1:
            acts.append(np.where(z > 0, z, LEAK * z))
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            acts.append(e / e.sum(axis=1, keepdims=True))
    return acts


def loss(state, x, y, l2: float = 1e-4) -> float:
    p = forward(state, x)[-1]
    ce = -np.log(p[np.arange(len(y)), y] + 1e-12).mean()
    return ce + 0.5 * l2 * sum((state[f"W{i}"] ** 2).sum() for i in range(n_layers(state)))


def gradients(state, x: np.ndarray, y: np.ndarray, l2: float = 1e-4) -> dict[str, np.ndarray]:
    acts = forward(state, x)
    n = n_layers(state)
    delta = acts[-1].copy()
    delta[np.arange(len(y)), y] -= 1.0
    delta /= len(y)
    grads = {}
    for i in range(n - 1, -1, -1):
        grads[f"W{i}"] = acts[i].T @ delta + l2 * state[f"W{i}"]
        grads[f"b{i}"] = delta.sum(axis=0)
        if i > 0:
            back = delta @ state[f"W{i}"].T
            delta = back * np.where(acts[i] > 0, 1.0, LEAK)
    return grads


def nesterov_step(state, x, y, rate: float = 0.02, momentum: float = 0.9, l2: float = 1e-4) -> None:
    """One Nesterov momentum update in place."""
    g = gradients(state, x, y, l2)
    for i in range(n_layers(state)):
        for p in (f"W{i}", f"b{i}"):
            v_prev = state["v" + p].copy()
            state["v" + p] = momentum * state["v" + p] - rate * g[p]
            state[p] += -momentum * v_prev + (1.0 + momentum) * state["v" + p]


def local_fit(batch_size: int = 16, rate: float = 0.02, momentum: float = 0.9, l2: float = 1e-4):
    """A ``local_fit`` for parameter averaging: mini-batches of the rows in order."""

    def fit(state, rows: pd.DataFrame):
        x = np.stack(rows["features"].to_numpy()).astype(float)
        y = rows["label"].to_numpy().astype(int)
        for s in range(0, len(y), batch_size):
            nesterov_step(state, x[s : s + batch_size], y[s : s + batch_size], rate, momentum, l2)
        return state

    return fit


def predict(state, x: np.ndarray) -> np.ndarray:
    return forward(state, x)[-1].argmax(axis=1)
