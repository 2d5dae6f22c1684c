"""A small gated recurrent language model over word numbers, in numpy.

The next word's probability is that of its group, times that of its class within the group, times that of the word
within the class.  So the time a word takes grows only with the cube root of the vocabulary.  Word numbers run from
0; 0 stands for all words outside the vocabulary and 1 for the end of a text.
"""

from __future__ import annotations

import numpy as np

OTHER, END = 0, 1
HIDDEN = 32
WINDOW = 24
STREAMS = 64
CACHED = 1 << 14


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, through tanh, which numpy computes faster than exp."""
    x *= 0.5
    np.tanh(x, x)
    x *= 0.5
    x += 0.5
    return x


def _places(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, class and place in the class of each word number; OTHER and END are groups of their own, without classes."""
    kind, place = np.divmod(numbers - 2, size)
    return np.where(numbers < 2, numbers, kind // size + 2), kind, place


def new_model(words: int, seed: int = 7) -> dict[str, np.ndarray]:
    size = max(1, int(np.ceil(np.cbrt(words))))
    classes = max(1, -(-(words - 2) // size))
    groups = -(-classes // size)
    draw = np.random.default_rng(seed)
    shapes = {"x": (words, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "c": (1, HIDDEN, 2 + groups), "c0": (1, 2 + groups),
              "v": (groups, HIDDEN, size), "v0": (groups, size), "w": (classes, HIDDEN, size), "w0": (classes, size)}
    return {k: (draw.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}


def _step(m: dict, word: np.ndarray, h: np.ndarray):
    """The next state, with what its gradient needs."""
    a, u = m["x"].take(word, 0), m["u"]
    keep, reset, inner = (h @ u[:, k: k + HIDDEN] for k in range(0, 3 * HIDDEN, HIDDEN))  # each in one piece of memory
    keep += a[:, :HIDDEN]
    reset += a[:, HIDDEN: 2 * HIDDEN]
    _sigmoid(keep)
    _sigmoid(reset)
    new = reset * inner
    new += a[:, 2 * HIDDEN:]
    np.tanh(new, new)
    next_ = h - new
    next_ *= keep
    next_ += new
    return next_, (h, keep, reset, new, inner)


def _choice(w: np.ndarray, w0: np.ndarray, which: np.ndarray, states: np.ndarray, target: np.ndarray, learn: bool):
    """Log probability of each target among the choices of its table ``which``, which is in order.

    With ``learn``, also the tables in use, their gradients, and the gradient of the states.  States lie within 1, so
    the exponentials can't overflow.
    """
    first, at = np.flatnonzero(np.diff(which, prepend=-1)), np.arange(len(which))
    used = which[first]
    spans = list(zip(used.tolist(), first.tolist(), [*first[1:].tolist(), len(which)]))
    x = np.empty((len(which), w.shape[2]), np.float32)
    for k, low, high in spans:
        np.matmul(states[low:high], w[k], out=x[low:high])
    x += w0[which] if len(w) > 1 else w0
    logp = x[at, target]
    np.exp(x, x)
    total = x @ np.ones(x.shape[1], np.float32)
    logp -= np.log(total)
    if not learn:
        return logp
    x *= (1 / total)[:, None]
    x[at, target] -= 1
    slope, slope0 = np.empty((len(used), *w.shape[1:]), np.float32), np.empty((len(used), w.shape[2]), np.float32)
    back, ones = np.empty_like(states), np.ones(len(which), np.float32)
    for i, (k, low, high) in enumerate(spans):
        own = x[low:high]
        np.matmul(states[low:high].T, own, out=slope[i])
        np.matmul(ones[low:high], own, out=slope0[i])
        np.matmul(own, w[k].T, out=back[low:high])
    return logp, used, slope, slope0, back


def _output(m: dict, states: np.ndarray, target: np.ndarray, grads: dict | None = None):
    """Log probability of each target; with ``grads``, puts gradients there and returns that of the states."""
    order = np.argsort(target.astype(np.uint16) if len(m["x"]) < 1 << 16 else target, kind="stable")  # short numbers sort faster
    states, target, size = states[order], target[order], m["w0"].shape[1]
    group, kind, place = _places(target, size)
    inner = int(np.searchsorted(target, 2))  # from here on, words have classes
    logp, back = np.zeros(len(target), np.float32), np.zeros_like(states)
    for name, start, which, chosen in (("c", 0, np.zeros_like(group), group), ("v", inner, kind // size, kind % size), ("w", inner, kind, place)):
        if start < len(target):
            found = _choice(m[name], m[f"{name}0"], which[start:], states[start:], chosen[start:], grads is not None)
            if grads is None:
                logp[start:] += found
            else:
                logp[start:] += found[0]
                grads[name], grads[f"{name}0"] = (found[1], found[2]), (found[1], found[3])
                back[start:] += found[4]
    sorted_logp, logp = logp, np.empty_like(logp)
    logp[order] = sorted_logp
    if grads is None:
        return logp
    sorted_back, back = back, np.empty_like(back)
    back[order] = sorted_back
    return logp, back


def counted_model(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A new model that predicts each word number by its count, whatever stands before."""
    m, counts = new_model(len(counts)), counts + 0.5
    groups, size = m["v0"].shape
    words = np.full(groups * size * size, 1e-9)  # the last class and group may have unused places
    words[: len(counts) - 2] = counts[2:] / counts.sum()
    classes = words.reshape(-1, size).sum(1)
    m["c0"][0] = np.log(np.concatenate([counts[:2] / counts.sum(), classes.reshape(groups, size).sum(1)]))
    m["v0"][:] = np.log(classes / classes.reshape(groups, size).sum(1).repeat(size)).reshape(groups, size)
    m["w0"][:] = np.log(words.reshape(-1, size) / classes[:, None])[: len(m["w0"])]
    return m


def _added_up(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words, and the sum of the rows of each."""
    order = np.argsort(words, kind="stable")
    rows, first = rows.take(order, 0), np.flatnonzero(np.diff(words[order], prepend=-1))
    out, n, ones = rows[first], np.diff(first, append=len(words)), np.ones(len(words), rows.dtype)
    for i in np.flatnonzero(n > 1).tolist():
        low = first[i]
        np.matmul(ones[: n[i]], rows[low: low + n[i]], out=out[i])
    return words[order[first]], out


def _learn(weights: np.ndarray, moments: tuple[np.ndarray, np.ndarray], used: np.ndarray, slope: np.ndarray, pace: float, step: int) -> None:
    """Move the rows in use against their slope, so few at a time that they stay in the processor's cache."""
    rows = max(1, CACHED // slope[0].size)
    for low in range(0, len(slope), rows):
        own, g = used[low: low + rows], slope[low: low + rows]
        mean, square = (part.take(own, 0) for part in moments)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        moments[0][own], moments[1][own] = mean, square
        weights[own] -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)


def train(texts: list[np.ndarray], words: int, rounds: int = 2, rate: float = 0.01, start: dict | None = None,
          width: int = STREAMS) -> dict[str, np.ndarray]:
    """Fit a model to texts of word numbers, each ending in END, by truncated backpropagation.

    The texts run through ``width`` parallel streams.  States pass from one window of words to the next, gradients
    don't, and every text starts from an empty state.  A window changes only the weights of its own words and
    classes.  With ``start``, learning goes on from that model.
    """
    flat = np.concatenate([*texts, np.full(width, END)]).astype(np.int64)
    m = {k: v.copy() for k, v in start.items()} if start else counted_model(np.bincount(flat, minlength=words))
    streams = flat[: len(flat) // width * width].reshape(width, -1).T
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in m.items()}
    step, steps = 0, max(1, rounds * (-(-len(streams) // WINDOW)))
    for _ in range(rounds):
        h, last = np.zeros((width, HIDDEN), np.float32), np.full(width, END)
        for at in range(0, len(streams), WINDOW):
            target = streams[at: at + WINDOW]
            inputs = np.vstack([last, target[:-1]])
            going = (inputs != END).astype(np.float32)[:, :, None]
            states, saved = np.empty((*target.shape, HIDDEN), np.float32), []
            for t, word in enumerate(inputs):
                h, kept = _step(m, word, h * going[t])
                states[t] = h
                saved.append(kept)
            grads: dict[str, tuple] = {}
            _, back = _output(m, states.reshape(-1, HIDDEN), target.reshape(-1), grads)
            back = back.reshape(states.shape)
            dh = np.zeros_like(h)
            da, db = (np.empty((*target.shape, 3 * HIDDEN), np.float32) for _ in range(2))
            for t in range(len(target) - 1, -1, -1):
                dh += back[t]
                before, keep, reset, new, inner = saved[t]
                held = dh * keep
                dnew = (dh - held) * (1 - new * new)
                da[t, :, :HIDDEN] = held * (before - new) * (1 - keep)
                da[t, :, HIDDEN: 2 * HIDDEN] = dnew * inner * reset * (1 - reset)
                da[t, :, 2 * HIDDEN:] = dnew
                db[t] = da[t]
                db[t, :, 2 * HIDDEN:] = dnew * reset
                dh = (held + db[t] @ m["u"].T) * going[t]
            before = np.concatenate([kept[0] for kept in saved])
            grads["u"] = np.arange(HIDDEN), before.T @ db.reshape(-1, 3 * HIDDEN)
            grads["x"] = _added_up(da.reshape(-1, 3 * HIDDEN), inputs.reshape(-1))
            last, step = target[-1], step + 1
            pace = rate * min(1, step / 20) * (1 - 0.9 * step / steps)
            for k, (used, g) in grads.items():
                g /= target.size
                _learn(m[k], moments[k], used, g, pace, step)
    return m


def log_likelihoods(m: dict[str, np.ndarray], texts: list[np.ndarray], together: int = 4000, window_words: int = 30_000) -> np.ndarray:
    """Natural log probability of each whole text of word numbers, every one ending in END.

    Texts of like length advance together, one word a step.  States carry over from window to window, so
    only the words and states of one window are held besides the texts.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    out = np.zeros(len(texts))
    for at in range(0, len(order), together):
        own = order[at: at + together]
        out[own] = _advance(m, [texts[i] for i in own], window_words)
    return out


def _advance(m: dict[str, np.ndarray], texts: list[np.ndarray], window_words: int) -> np.ndarray:
    """Log probabilities of texts given longest first."""
    lengths = np.array([len(t) for t in texts])
    flat, starts, falling = np.concatenate(texts), np.cumsum(lengths) - lengths, -lengths
    total = np.zeros(len(texts))
    h, last = np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), END)
    states, targets, rows, held = [], [], [], 0
    for t in range(lengths[0]):
        live = int(np.searchsorted(falling, -t, "left"))  # texts longer than t
        h, _ = _step(m, last[:live], h[:live])
        last = flat[starts[:live] + t]
        states.append(h)
        targets.append(last)
        rows.append(live)
        held += live
        if held >= window_words or t + 1 == lengths[0]:
            logp = _output(m, np.concatenate(states), np.concatenate(targets))
            which = np.concatenate([np.arange(r) for r in rows])
            total += np.bincount(which, logp, len(texts))
            states, targets, rows, held = [], [], [], 0
    return total
