"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of characters are read in both directions; a linear layer gives each
character a score for every tag, and learned tag transitions decide the best
tag sequence. Training maximises the likelihood of labelled sequences with
Adam. All arrays have the shape (step, window, ...), so a step handles every
window of a batch at once.
"""

from __future__ import annotations

import numpy as np

UNITS = 16
EMBEDDING = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(codes: int, tags: int, seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"embed": draw(codes, EMBEDDING) * 2, "out": draw(2 * UNITS, tags), "bias": np.zeros(tags, np.float32)}
    for side in ("left", "right"):
        weights[f"{side}_w"] = draw(EMBEDDING + UNITS, 4 * UNITS)
        weights[f"{side}_b"] = np.repeat(np.array([0, 1, 0, 0], np.float32), UNITS)
    weights["moves"] = np.zeros((tags, tags), np.float32)
    return weights


def _lstm(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of both directions (step, direction, window, unit), and what the gradient needs of each step."""
    steps, sides, batch, _ = x.shape
    h, c = np.zeros((sides, batch, UNITS), np.float32), np.zeros((sides, batch, UNITS), np.float32)
    fed = x @ w[:, :EMBEDDING] + b[:, None]
    out, kept = np.empty((steps, sides, batch, UNITS), np.float32), []
    for t in range(steps):
        z = fed[t] + h @ w[:, EMBEDDING:]
        gates = _sigmoid(z[..., : 3 * UNITS])
        i, f, o = gates[..., :UNITS], gates[..., UNITS : 2 * UNITS], gates[..., 2 * UNITS :]
        g = np.tanh(z[..., 3 * UNITS :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, g, squashed))
        h = out[t] = o * squashed
    return out, kept


def _lstm_gradient(x, w, kept, dout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    dx, dw, db = np.empty_like(x), np.zeros_like(w), np.zeros((len(w), 4 * UNITS), np.float32)
    dh = dc = np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, g, squashed = kept[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 2)
        dw[:, :EMBEDDING] += x[t].transpose(0, 2, 1) @ dz
        dw[:, EMBEDDING:] += h.transpose(0, 2, 1) @ dz
        db += dz.sum(1)
        dx[t] = dz @ w[:, :EMBEDDING].transpose(0, 2, 1)
        dh, dc = dz @ w[:, EMBEDDING:].transpose(0, 2, 1), dc * f
    return dx, dw, db


def _longer(sizes: np.ndarray, steps: int) -> list[int]:
    """How many of the descending ``sizes`` are above each step."""
    return np.searchsorted(-sizes, -np.arange(steps), "left").tolist()


def _reading_weights(weights: dict, side: str) -> np.ndarray:
    """The weights of one direction for ``emissions``: a row for each memory part and gate, a column for each input and a last one for the bias.

    Half of 1 + tanh(x / 2) is the sigmoid of x. With the halves moved into the weights, one tanh serves all gates,
    and the hidden states come out doubled. The memory lies beside the gates, so that one product serves both its parts.
    """
    w = weights[f"{side}_w"].T.copy()
    w[:, EMBEDDING:] *= 0.5
    w = np.concatenate([w, weights[f"{side}_b"][:, None]], 1)
    w[: 3 * UNITS] *= 0.5
    return np.concatenate([w[3 * UNITS :], w[UNITS : 2 * UNITS], w[: UNITS], w[2 * UNITS : 3 * UNITS]])


def emissions(weights: dict, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tag scores (step, tag, window) of character codes (step, window).

    Windows are read up to their ``sizes``, which must descend; what lies beyond has no meaning. Both directions are
    read in the same steps, the second one from the end of each window.
    """
    steps, windows = codes.shape
    w = np.stack([_reading_weights(weights, side) for side in ("left", "right")])
    embed, out = np.ascontiguousarray(weights["embed"].T), 0.5 * weights["out"].reshape(2, UNITS, -1).transpose(0, 2, 1)
    backward = np.take_along_axis(codes, np.maximum(sizes - 1 - np.arange(steps)[:, None], 0), 0)
    both, parts = np.stack([codes, backward], 1), np.empty((steps, 2, out.shape[1], windows), np.float32)
    fed, state = np.ones((EMBEDDING + UNITS + 1, 2, windows), np.float32), np.zeros((5 * UNITS, 2, windows), np.float32)
    fed[EMBEDDING:-1], one, half, last = 0, np.float32(1), np.float32(0.5), 0
    for t, width in enumerate(_longer(sizes, steps)):
        if width != last:
            # Windows end here; the arrays are kept whole in memory, which is faster than parts of wider ones.
            fed, state, last = fed[..., :width].copy(), state[..., :width].copy(), width
            x, h, z, gates = fed[:EMBEDDING], fed[EMBEDDING:-1], state[UNITS:], state[2 * UNITS :]
            c, fresh, kept, added, o = np.split(state, 5)
            values, shares = state[: 2 * UNITS], state[2 * UNITS : 4 * UNITS]
            inputs, hidden, sums = (a.transpose(1, 0, 2) for a in (fed, h, z))
        np.take(embed, both[t, :, :width], 1, out=x, mode="clip")
        np.matmul(w, inputs, out=sums)
        np.tanh(z, out=z)
        np.add(gates, one, out=gates)
        np.multiply(shares, values, out=shares)
        np.multiply(np.add(kept, added, out=c), half, out=c)
        np.multiply(o, np.tanh(c, out=fresh), out=h)
        np.matmul(out, hidden, out=parts[t, :, :, :width])
    scores = parts[:, 0] + weights["bias"][:, None]
    for size in np.unique(sizes):
        own = slice(*np.searchsorted(-sizes, [-size, 1 - size]))
        scores[:size, :, own] += parts[:size, 1, :, own][::-1]
    return scores


def _step(weights: dict, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
    """Mean negative log-likelihood of the tag sequences and its gradient."""
    steps, batch = codes.shape
    x = weights["embed"][codes]
    both, w = np.stack([x, x[::-1]], 1), np.stack([weights["left_w"], weights["right_w"]])
    states, kept = _lstm(both, w, np.stack([weights["left_b"], weights["right_b"]]))
    hidden = np.concatenate([states[:, 0], states[::-1, 1]], 2)
    scores, moves = hidden @ weights["out"] + weights["bias"], weights["moves"]
    # Forward and backward sums as probabilities, scaled to one at every step.
    top, ways = scores.max(2, keepdims=True), np.exp(moves)
    likely = np.exp(scores - top)
    ahead, back, norm = np.empty_like(scores), np.ones_like(scores), np.empty_like(top)
    for t in range(steps):
        ahead[t] = likely[t] * (ahead[t - 1] @ ways) if t else likely[t]
        norm[t] = ahead[t].sum(1, keepdims=True)
        ahead[t] /= norm[t]
    likely /= norm
    for t in range(steps - 2, -1, -1):
        back[t] = (likely[t + 1] * back[t + 1]) @ ways.T
    total = np.log(norm).sum() + top.sum()
    dscores = ahead * back
    dmoves = ways * np.tensordot(ahead[:-1], (likely * back)[1:], ((0, 1), (0, 1)))
    rows, columns = np.ogrid[:steps, :batch]
    gold = scores[rows, columns, tags].sum() + moves[tags[:-1], tags[1:]].sum()
    dscores[rows, columns, tags] -= 1
    np.subtract.at(dmoves, (tags[:-1], tags[1:]), 1)
    dscores, dmoves = dscores / batch, dmoves / batch
    dhidden = dscores @ weights["out"].T
    grads = {"out": np.tensordot(hidden, dscores, ((0, 1), (0, 1))), "bias": dscores.sum((0, 1)), "moves": dmoves}
    dx, dw, db = _lstm_gradient(both, w, kept, np.stack([dhidden[:, :, :UNITS], dhidden[::-1, :, UNITS:]], 1))
    (grads["left_w"], grads["right_w"]), (grads["left_b"], grads["right_b"]) = dw, db
    used = np.eye(len(weights["embed"]), dtype=np.float32)[codes]
    grads["embed"] = np.tensordot(used, dx[:, 0] + dx[::-1, 1], ((0, 1), (0, 1)))
    return float(total - gold) / batch, grads


def fit(codes: np.ndarray, tags: np.ndarray, n_codes: int, n_tags: int, epochs: int = 8, batch: int = 64, rate: float = 0.01) -> dict:
    """Weights trained on labelled windows; rows are windows of equal length."""
    weights, rng, turn = new_weights(n_codes, n_tags), np.random.default_rng(5), 0
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for epoch in range(epochs):
        order = rng.permutation(len(codes))
        speed = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
        for at in range(0, len(order), batch):
            own, turn = order[at : at + batch], turn + 1
            _, grads = _step(weights, codes[own].T, tags[own].T)
            scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((g**2).sum()) for g in grads.values()))))
            for k, g in grads.items():
                g = g * scale
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                weights[k] -= (speed * first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)).astype(np.float32)
    return weights


def best_paths(scores: np.ndarray, begins: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of every run of characters, at the places of its scores.

    Run ``i`` has the rows ``begins[i]`` to ``begins[i] + sizes[i]`` of ``scores``. All runs advance together.
    """
    order = np.argsort(-sizes, kind="stable")
    rows, sizes = begins[order], sizes[order]
    active = _longer(sizes, sizes[0])
    totals, path = scores.copy(), np.zeros(len(scores), np.int8)
    total = totals[rows].T
    for t in range(1, sizes[0]):
        own = rows[: active[t]] + t
        total = (total[:, None, : len(own)] + moves[:, :, None]).max(0) + scores[own].T
        totals[own] = total.T
    onward = np.zeros((len(rows), scores.shape[1]), np.float32)
    for t in range(sizes[0] - 1, -1, -1):
        own = rows[: active[t]] + t
        path[own] = tags = (totals[own] + onward[: len(own)]).argmax(1)
        onward[: len(own)] = moves.T[tags]
    return path
