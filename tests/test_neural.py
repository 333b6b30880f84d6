import numpy as np

from tessera.operators import mlp


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    s = mlp.init([5, 7, 4, 3], seed=1)
    x = rng.normal(size=(6, 5))
    y = rng.integers(0, 3, size=6)
    g = mlp.gradients(s, x, y, l2=1e-3)
    for k in ("W0", "b1", "W2"):
        idx = tuple(rng.integers(0, d) for d in s[k].shape)
        old = s[k][idx]
        s[k][idx] = old + 1e-6
        up = mlp.loss(s, x, y, 1e-3)
        s[k][idx] = old - 1e-6
        down = mlp.loss(s, x, y, 1e-3)
        s[k][idx] = old
        assert abs((up - down) / 2e-6 - g[k][idx]) < 1e-5


def test_mlp_loss_falls():
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(40, 4)) + 3 * k for k in range(3)])
    y = np.repeat(np.arange(3), 40)
    s = mlp.init([4, 16, 3], seed=3)
    before = mlp.loss(s, x, y)
    for _ in range(50):
        mlp.nesterov_step(s, x, y)
    assert mlp.loss(s, x, y) < before / 2
