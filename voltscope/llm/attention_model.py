"""A small causal self-attention model over words that enter as subword ids, with its gradients, in numpy.

A word's vector is the mean of the vectors of its subword ids.  From the words
before it, attention forms a context; the context weighs several guesses at the
next word: the words attended to, how frequent each word is in each part of the
training corpus, and how likely its spelling is there.  Every guess is a
distribution over words, so the weighted sum is one too.

Texts stand in one stream, each opened by the end mark, which is also what
follows its last word.  Windows of ``SCORED`` words and the ``BEFORE`` words ahead
of them cover the stream, so every word is scored once and with context.  A
mask keeps attention to earlier words of the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

WIDTH = 16
BEFORE, SCORED = 16, 32
AT_ONCE = 256
RATE, FADE, FADE_SQUARES = 0.01, 0.9, 0.99
#: No weight for a repeated word's guess goes beyond e to this power times the best other guess.
_MOST = 60.0


class Stream(NamedTuple):
    """Texts as numbers of different words, and what is known of each of those words.

    ``words`` and ``texts`` give each place its word and text.  Word i has the
    subword classes ``ids[starts[i]:starts[i + 1]]`` and the guesses
    ``exp(best[i]) * guesses[i]``.
    """

    words: np.ndarray
    texts: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    best: np.ndarray
    guesses: np.ndarray


def new_parameters(classes: int, guesses: int) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(13)
    some = lambda *shape: draw.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)
    return {
        "vectors": some(classes, WIDTH) * np.float32(classes**0.5),
        "query": some(WIDTH, WIDTH) * np.float32(0.1),
        "key": some(WIDTH, WIDTH),
        "value": some(WIDTH, WIDTH),
        "distance": np.zeros(BEFORE + SCORED, np.float32),
        "weigh": some(WIDTH, guesses + 1),
        "prior": np.zeros(guesses + 1, np.float32),
    }


def flat(parameters: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in parameters.values()])


def unflat(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The parameters that :func:`flat` joined; views of ``values`` where those are 32-bit floats."""
    ends = np.cumsum([p.size for p in like.values()])
    return {name: part.reshape(p.shape).astype(np.float32, copy=False) for (name, p), part in zip(like.items(), np.split(values, ends[:-1]), strict=True)}


def word_vectors(parameters: dict[str, np.ndarray], ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The mean vector of each word's ids, which lie between its start and the next."""
    sums = np.add.reduceat(parameters["vectors"][ids[starts[0] : starts[-1]]], starts[:-1] - starts[0], axis=0)
    return sums / np.diff(starts)[:, None].astype(np.float32)


_SEEN = BEFORE + SCORED
_ROWS = np.arange(SCORED)[:, None] + BEFORE
_COLUMNS = np.arange(_SEEN)[None, :]
_EARLIER = _COLUMNS <= _ROWS
_DISTANCE = np.where(_EARLIER, _ROWS - _COLUMNS, 0)
_NEVER = np.where(_EARLIER, 0, -1e9).astype(np.float32)


def _by_window(values: np.ndarray, windows: int) -> np.ndarray:
    """What each window sees of a run of places; neighbours share ``BEFORE`` places, so this is a view."""
    step, *inner = values.strides
    return as_strided(values, (windows, _SEEN, *values.shape[1:]), (SCORED * step, step, *inner), writeable=False)


def _windows(stream: Stream, at_once: int = AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Runs of windows: their words with those ahead, the words to guess (-1 beyond the end), and who may not attend to whom.

    The last is given for the windows that see several texts, after their numbers.
    """
    count = -(-len(stream.words) // SCORED)
    beyond = count * SCORED - len(stream.words)
    words, texts = np.pad(stream.words, (BEFORE, beyond)), np.pad(stream.texts, (BEFORE, beyond), constant_values=-1)
    following = np.concatenate([stream.words[1:], [0], np.full(beyond, -1)]).reshape(count, SCORED)
    for part in range(0, count, at_once):
        wanted = following[part : part + at_once]
        run = slice(part * SCORED, (part + len(wanted)) * SCORED + BEFORE)
        seen = _by_window(texts[run], len(wanted))
        mixed = np.flatnonzero(seen[:, 0] != seen[:, -1])
        yield words[run], wanted, (mixed, seen[mixed, None, :] != seen[mixed, BEFORE:, None])


def _guess(p: dict[str, np.ndarray], x: np.ndarray, words: np.ndarray, wanted: np.ndarray, apart: tuple[np.ndarray, np.ndarray], stream: Stream) -> tuple:
    """Everything between the word vectors of a run of windows and the probabilities of the wanted words.

    Attention stays undivided by its sums, which come with the context from a last column of ones in ``value``.
    """
    query = (x[BEFORE:] @ p["query"]).reshape(len(wanted), SCORED, WIDTH)
    key = _by_window(x @ p["key"], len(wanted))
    value = _by_window(np.hstack([x @ p["value"], np.ones((len(x), 1), x.dtype)]), len(wanted))
    attention = query @ key.transpose(0, 2, 1)
    attention += p["distance"][_DISTANCE] + _NEVER
    mixed, others = apart
    attention[mixed] = np.where(others, np.float32(-1e9), attention[mixed])
    attention -= attention.max(axis=2, keepdims=True)
    np.exp(attention, out=attention)
    sums = (attention @ value).reshape(-1, WIDTH + 1)
    size = sums[:, WIDTH:]
    mean = sums[:, :WIDTH] / size
    context = np.tanh(mean)

    weights = p["weigh"].T @ context.T + p["prior"][:, None]
    weights -= weights.max(axis=0)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=0)
    wanted = wanted.ravel()
    same = np.flatnonzero(_by_window(words, len(query))[:, None, :] == wanted.reshape(-1, SCORED, 1))
    row = same // _SEEN
    share = attention.ravel()[same] / size[row, 0]
    scale = np.exp(np.minimum(-stream.best[wanted], _MOST))
    guesses = np.empty_like(weights)
    guesses[0] = np.bincount(row, share, len(wanted)) * scale
    guesses[1:] = stream.guesses[wanted].T
    return query, key, value, attention, size, mean, context, weights, (same, row, share), scale, guesses, (weights * guesses).sum(axis=0)


def log_probabilities(parameters: dict[str, np.ndarray], stream: Stream, vectors: np.ndarray | None = None) -> np.ndarray:
    """For every place of the stream the natural logarithm of the probability of the word after it.

    ``vectors`` are those of the first words, where they are known already.
    """
    vectors = np.zeros((0, WIDTH), np.float32) if vectors is None else vectors
    if len(vectors) < len(stream.best):
        more = word_vectors(parameters, stream.ids, stream.starts[len(vectors) :])
        vectors = np.concatenate([vectors, more])
    found = []
    for words, wanted, apart in _windows(stream):
        total = _guess(parameters, vectors[words], words, wanted, apart, stream)[-1]
        found.append(stream.best[wanted.ravel()] + np.log(total))
    return np.concatenate(found)[: len(stream.words)]


def gradients(p: dict[str, np.ndarray], stream: Stream, words: np.ndarray, wanted: np.ndarray, apart: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """Of the mean negative log probability of a run of windows' words."""
    first = stream.starts[words]
    lengths = stream.starts[words + 1] - first
    before = np.cumsum(lengths) - lengths
    ids = stream.ids[np.arange(before[-1] + lengths[-1]) + np.repeat(first - before, lengths)]
    part = (1 / lengths).astype(np.float32)[:, None]
    x = np.add.reduceat(p["vectors"].take(ids, axis=0), before, axis=0) * part

    query, key, value, attention, size, mean, context, weights, (same, row, share), scale, guesses, total = _guess(p, x, words, wanted, apart, stream)
    counted = (wanted.ravel() >= 0).astype(np.float32)
    counted /= max(1, counted.sum())
    earned = weights * guesses / total * counted
    d_weights = weights * counted - earned
    d_context = (d_weights.T @ p["weigh"].T) * (1 - context**2)
    d_sums = np.hstack([d_context, earned[:1].T - (d_context * mean).sum(axis=1, keepdims=True)]) / size
    d_sums = d_sums.reshape(len(query), SCORED, WIDTH + 1)
    d_scores = attention * (d_sums @ value.transpose(0, 2, 1))
    d_scores.reshape(-1)[same] -= share * (weights[0] * scale / total * counted)[row]

    d_query = (d_scores @ key).reshape(-1, WIDTH)
    d_key = _by_place(d_scores.transpose(0, 2, 1) @ query)
    d_value = _by_place(attention.transpose(0, 2, 1) @ d_sums[:, :, :WIDTH])
    d_x = d_key @ p["key"].T + d_value @ p["value"].T
    d_x[BEFORE:] += d_query @ p["query"].T
    cells = ids[:, None] * WIDTH + np.arange(WIDTH)
    d_vectors = np.bincount(cells.ravel(), np.repeat(d_x * part, lengths, axis=0).ravel(), p["vectors"].size)
    return {
        "vectors": d_vectors.reshape(-1, WIDTH).astype(np.float32),
        "query": x[BEFORE:].T @ d_query,
        "key": x.T @ d_key,
        "value": x.T @ d_value,
        "distance": np.bincount(_DISTANCE.ravel(), d_scores.sum(axis=0).ravel(), _SEEN).astype(np.float32),
        "weigh": context.T @ d_weights.T,
        "prior": d_weights.sum(axis=1),
    }


def _by_place(found: np.ndarray) -> np.ndarray:
    """Add up what the windows of a run found for each place."""
    total = np.zeros((len(found) * SCORED + BEFORE, WIDTH), found.dtype)
    total[BEFORE:] = found[:, BEFORE:].reshape(-1, WIDTH)
    total[:-BEFORE].reshape(-1, SCORED, WIDTH)[:, :BEFORE] += found[:, :BEFORE]
    return total


class Trainer:
    """Adam over the windows of one stream after another."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = RATE) -> None:
        self.values = flat(parameters)
        self.parameters = unflat(self.values, parameters)
        self.rate, self.steps, self.windows = rate, 0, 0
        self.means, self.squares = np.zeros_like(self.values), np.zeros_like(self.values)

    def learn(self, stream: Stream, at_once: int = 32) -> None:
        """Take a step for each ``at_once`` of the stream's windows."""
        for words, wanted, apart in _windows(stream, at_once):
            self._step(flat(gradients(self.parameters, stream, words, wanted, apart)))
            self.windows += len(wanted)

    def _step(self, slope: np.ndarray) -> None:
        """Move all parameters at once: they are views of ``values``."""
        self.steps += 1
        self.means += (1 - FADE) * (slope - self.means)
        self.squares += (1 - FADE_SQUARES) * (slope**2 - self.squares)
        mean, square = self.means / (1 - FADE**self.steps), self.squares / (1 - FADE_SQUARES**self.steps)
        self.values -= np.float32(self.rate) * mean / (np.sqrt(square) + np.float32(1e-8))
