"""Small three-class learners, fitted inside Spark tasks on a bounded table of matches.

A match table has one narrow row per match, so even decades of football fit a task;
what is large is the number of fits that a search needs. Each (setting, fold) is one
task. Both learners are deterministic: rows are sampled by a hash of match and round.
"""

from __future__ import annotations

import numpy as np

CLASSES = 3
BINS = 32
#: Up to this depth it is faster to compare all rows with every split of a tree than to look up each row's own.
FLAT_DEPTH = 5


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_softmax(x: np.ndarray, y: np.ndarray, c: float, steps: int = 100) -> dict:
    """Multinomial logistic regression by Newton steps; weights are penalised by 1 / (2 c), intercepts are not."""
    x1 = np.column_stack([x, np.ones(len(x))])
    width, onehot = x1.shape[1], np.eye(CLASSES)[y]
    penalty = np.tile(np.append(np.full(width - 1, 1.0 / c), 1e-6), CLASSES)
    w = np.zeros(CLASSES * width)

    def cost(w):
        return -np.log(np.maximum(softmax(x1 @ w.reshape(CLASSES, -1).T)[np.arange(len(y)), y], 1e-300)).sum() + (penalty * w * w).sum() / 2

    now = cost(w)
    for _ in range(steps):
        p = softmax(x1 @ w.reshape(CLASSES, -1).T)
        gradient = ((p - onehot).T @ x1).ravel() + penalty * w
        hessian = np.diag(penalty)
        for i in range(CLASSES):
            for j in range(CLASSES):
                weight = p[:, i] * ((i == j) - p[:, j])
                hessian[i * width:(i + 1) * width, j * width:(j + 1) * width] += x1.T * weight @ x1
        step, scale = np.linalg.solve(hessian, gradient), 1.0
        while (then := cost(w - scale * step)) > now and scale > 1e-6:
            scale /= 2
        w, before, now = w - scale * step, now, then
        if before - now < 1e-10 * max(1.0, abs(now)):
            break
    return {"weights": w.reshape(CLASSES, -1).tolist()}


def sampled(ids: np.ndarray, round_: int, share: float, seed: int) -> np.ndarray:
    """Which rows take part in a round: a share of them, drawn by a hash of row and round."""
    h = (ids.astype(np.uint64) + np.uint64(1 + round_ * 1_000_003 + seed)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(11)) / 2.0**53 < share


def fit_trees(x: np.ndarray, y: np.ndarray, ids: np.ndarray, params: dict, seed: int = 42) -> dict:
    """Gradient-boosted trees that start from the class shares; every tree is shrunk by the rate.

    Each round grows one tree per class, level by level, from histograms of binned features.
    """
    rounds, depth, rate = int(params["rounds"]), int(params["depth"]), float(params["rate"])
    least, width = max(1, int(params.get("min_leaf", 1))), x.shape[1]
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned, at_row = np.array([np.searchsorted(cuts[f], x[:, f], side="left") for f in range(width)], np.uint8), np.arange(len(y))
    shares = (np.bincount(y, minlength=CLASSES) + 1e-3) / (len(y) + CLASSES * 1e-3)
    start = np.log(shares)
    scores, onehot = np.tile(start, (len(y), 1)), np.eye(CLASSES)[y]
    rng, trees = np.random.default_rng(seed), []
    for r in range(rounds):
        p = softmax(scores)
        rows = np.flatnonzero(sampled(ids, r, params["row_sample"], seed))
        columns = np.sort(rng.choice(width, max(1, round(params["col_sample"] * width)), replace=False))
        seen = [binned[c][rows] for c in columns]
        for k in range(CLASSES):
            g, h = onehot[:, k] - p[:, k], p[:, k] * (1 - p[:, k])
            gs, hs = g[rows], h[rows]
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(depth):
                count = 2**level
                base, sums = node[rows] * BINS, np.empty((3, count, len(columns), BINS))
                for i, values in enumerate(seen):
                    at = base + values
                    for s, of_rows in enumerate((gs, hs, None)):
                        sums[s, :, i] = np.bincount(at, of_rows, count * BINS).reshape(count, BINS)
                sums = sums.cumsum(axis=3)
                (gl, hl, nl), (ga, ha, na) = sums, [s[:, :, -1:] for s in sums]
                gain = gl**2 / (hl + 1) + (ga - gl)**2 / (ha - hl + 1) - ga**2 / (ha + 1)
                gain = np.where((nl >= least) & (na - nl >= least), gain, -1.0).reshape(count, -1)
                best = gain.argmax(axis=1)
                good = gain[np.arange(count), best] > 1e-9
                feature = np.where(good, columns[best // BINS], -1)
                bin_ = np.where(good, best % BINS, BINS)
                node = 2 * node + (binned[feature[node], at_row] > bin_[node])
                splits.append([[int(f), float(cuts[f][b]) if f >= 0 else 0.0] for f, b in zip(feature, bin_)])
            leaves = rate * np.bincount(node[rows], gs, 2**depth) / (np.bincount(node[rows], hs, 2**depth) + 1)
            scores[:, k] += leaves[node]
            trees.append({"class": k, "splits": splits, "leaves": leaves.tolist()})
    return {"start": start.tolist(), "trees": trees}


def _leaves(splits: list, columns: np.ndarray) -> np.ndarray:
    """The leaf that each row falls into; ``columns`` has a row per feature."""
    if len(splits) > FLAT_DEPTH:
        node, at_row = np.zeros(columns.shape[1], np.int64), np.arange(columns.shape[1])
        for level in splits:
            feature, cut = np.array([s[0] for s in level]), np.array([s[1] for s in level])
            node = 2 * node + ((feature[node] >= 0) & (columns[feature[node], at_row] > cut[node]))
        return node
    # From the lowest level up: where a row would end below each node.
    below = None
    for depth, level in reversed(list(enumerate(splits))):
        half, ends = 2**(len(splits) - depth - 1), []
        for i, (feature, cut) in enumerate(level):
            right = columns[feature] > cut if feature >= 0 else np.zeros(columns.shape[1], bool)
            ends.append(right.view(np.uint8) if below is None else np.where(right, below[2 * i + 1] + np.uint8(half), below[2 * i]))
        below = ends
    return below[0]


def probabilities(fitted: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities of either kind of fitted model."""
    if "weights" in fitted:
        return softmax(np.column_stack([x, np.ones(len(x))]) @ np.array(fitted["weights"]).T)
    columns = np.ascontiguousarray(x.T)
    scores = np.tile(np.array(fitted["start"])[:, None], len(x))
    for tree in fitted["trees"]:
        scores[tree["class"]] += np.array(tree["leaves"])[_leaves(tree["splits"], columns)]
    return softmax(scores.T)


def fit(kind: str, params: dict, x: np.ndarray, y: np.ndarray, ids: np.ndarray, seed: int = 42) -> dict:
    return fit_softmax(x, y, params["c"]) if kind == "logistic" else fit_trees(x, y, ids, params, seed)
