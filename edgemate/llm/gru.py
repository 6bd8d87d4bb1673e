"""A small gated recurrent network (Cho et al., 2014) over streams of symbols, for use in a task.

The softmax is factored (Goodman, 2001): it picks a class, and then a symbol of that class. Symbol
``END`` closes a document and clears the state, so documents never influence each other.

Units saturate as ``x / sqrt(1 + x * x)``, which is shaped like ``tanh`` at under half of its cost.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from edgemate.plans.tasks import register_modules_by_value

END = 0
# Symbols that are scored in one window, over all documents that advance together.
SCORING_WINDOW = 2**14
ADAM_BETAS = 0.9, 0.99
SAFE_EXPONENT = 40


class Layers(NamedTuple):
    """Views of a flat vector of weights.

    The first two have a plane each for the update gate, the reset gate and the candidate state.
    ``outward`` has a softmax for each class, then the one over classes, with the biases last.
    """

    inward: np.ndarray
    recurrent: np.ndarray
    outward: np.ndarray


class Adam:
    """Weights in training, with the running moments of their gradients (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray):
        self.weights, self._updates = weights.copy(), 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def update(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._updates += 1
        fast, slow = ((1 - decay) / (1 - decay**self._updates) for decay in ADAM_BETAS)
        self._mean += fast * (gradient - self._mean)
        self._square += slow * (gradient * gradient - self._square)
        self.weights -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-6)


class _SoftmaxOutput(NamedTuple):
    """Both softmaxes at each place of a window, with the places in ``order`` of their targets."""

    order: np.ndarray
    spans: list[slice]
    features: np.ndarray
    odds: np.ndarray
    answers: np.ndarray


@dataclass(frozen=True)
class Gru:
    """The shape of a network and how it trains. Its weights are one flat ``float32`` vector.

    There is an even number of ``hidden`` units, and ``classes`` classes of as many symbols each.
    Gradients flow back over at most ``window`` steps, while the state itself is carried on.
    """

    hidden: int = 16
    classes: int = 32
    window: int = 16
    learning_rate: float = 0.01

    @property
    def symbols(self) -> int:
        return self.classes**2

    def layers(self, weights: np.ndarray) -> Layers:
        shapes = self._shapes()
        spans = pairwise(accumulate(map(prod, shapes), initial=0))
        return Layers(
            *(
                weights[slice(*span)].reshape(shape)
                for span, shape in zip(spans, shapes)
            )
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Random weights under which each symbol has its share of ``frequencies`` everywhere."""
        size = sum(map(prod, self._shapes()))
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        net = self.layers(weights)
        by_class = frequencies.reshape(self.classes, self.classes)
        counts = np.vstack([by_class, by_class.sum(axis=1)])
        net.outward[:] = 0
        net.outward[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        # Some units start with a long memory and others with a short one.
        net.inward[0] += np.linspace(-3, 1, self.hidden)
        return weights

    def train(self, optimizer: Adam, stream: np.ndarray, lanes: int) -> None:
        """One pass of truncated backpropagation over documents end to end.

        The stream is cut into ``lanes`` that advance together, one window per update.
        """
        shape = (lanes, -(-len(stream) // lanes))
        weights = optimizer.weights
        inputs, targets = (
            np.resize(each, shape).T.copy() for each in (np.roll(stream, 1), stream)
        )
        state = np.zeros((lanes, self.hidden), weights.dtype)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            gradient, state = self.gradient(
                weights, inputs[steps], targets[steps], state
            )
            optimizer.update(gradient, self.learning_rate)

    def log_likelihoods(
        self, weights: np.ndarray, stream: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of each document, which lies between two ``offsets``.

        All documents advance together, window by window, and drop out as they end.
        """
        net = self.layers(weights)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        running = np.argsort(-lengths, kind="stable")
        state = np.zeros((len(lengths), self.hidden), weights.dtype)
        done = 0
        while len(running := running[lengths[running] > done]):
            span = min(-(-SCORING_WINDOW // len(running)), lengths[running[0]] - done)
            steps = np.arange(done - 1, done + span)[:, None]
            symbols = stream.take(offsets[running] + steps, mode="wrap")
            states, _ = self._recur(net, symbols[:-1], state[: len(running)])
            output = self._predict(net, states, symbols[1:])
            chosen = np.log(output.odds.take(output.answers) / output.odds.sum(axis=1))
            logs = np.empty(states.shape[:2])
            logs.ravel()[output.order] = chosen[0] + chosen[1]
            logs[steps[1:] >= lengths[running]] = 0
            totals[running] += logs.sum(axis=0)
            state, done = states[-1], done + span
        return totals

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean loss of a ``(steps, lanes)`` window, and the state after it."""
        gradient = np.zeros_like(weights)
        net = self.layers(weights)
        slope = self.layers(gradient)
        states, trace = self._recur(net, inputs, state)
        by_state = self._output_gradient(net, slope, states, targets)

        backward = net.recurrent.transpose(0, 2, 1).copy()
        by_drive = np.empty((3, *state.shape), weights.dtype)
        later = np.zeros_like(state)
        # Scattering costs by the index, so two units at a time are added, as one complex number.
        pair = np.result_type(weights.dtype, np.complex64)
        scatters = [
            *zip(*(each.view(pair).reshape(3, -1) for each in (slope.inward, by_drive)))
        ]
        cells = np.arange(self.symbols * self.hidden // 2).reshape(self.symbols, -1)
        for step in reversed(range(len(inputs))):
            before, gates, recalled, change, roots = trace[step]
            later += by_state[step]
            steepness = 1 / (roots * roots * roots)
            steepness[:2] *= 0.5
            updated = later * gates[0]
            np.multiply(updated, steepness[2], out=by_drive[2])
            by_recalled = by_drive[2] * gates[1]
            np.multiply(later, change, out=by_drive[0])
            np.multiply(by_drive[2], recalled, out=by_drive[1])
            by_drive[:2] *= steepness[:2]
            own = cells.take(inputs[step], axis=0).ravel()
            for plane, values in scatters:
                np.add.at(plane, own, values)
            by_drive[2] = by_recalled
            slope.recurrent[:] += before.T @ by_drive
            later -= updated
            for part in by_drive @ backward:
                later += part
            later[inputs[step] == END] = 0
        return gradient / inputs.size, states[-1]

    def _shapes(self) -> list[tuple[int, ...]]:
        h, k = self.hidden, self.classes
        return [(3, self.symbols, h), (3, h, h), (k + 1, k, h + 1)]

    def _recur(
        self, net: Layers, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The ``(steps, lanes, hidden)`` states, and what backpropagation needs of each step."""
        states = np.empty((len(inputs), *state.shape), state.dtype)
        trace = []
        for symbols, restarts, after in zip(
            inputs, (inputs == END).any(axis=1), states
        ):
            before = state
            if restarts:
                before = state.copy()
                before[symbols == END] = 0
            drive = net.inward.take(symbols, axis=1)
            recall = before @ net.recurrent
            gates = drive[:2]
            change = drive[2]
            roots = np.empty_like(drive)
            gates += recall[:2]
            _apply_activation(gates, roots[:2])
            gates += 1
            gates *= 0.5
            change += gates[1] * recall[2]
            _apply_activation(change, roots[2])
            change -= before
            state = np.add(before, gates[0] * change, out=after)
            trace.append((before, gates, recall[2], change, roots))
        return states, trace

    def _predict(
        self, net: Layers, states: np.ndarray, targets: np.ndarray
    ) -> _SoftmaxOutput:
        """``odds`` are not normalised, and ``answers`` are the flat indexes of the right ones."""
        k, places = self.classes, targets.size
        order = np.argsort(targets.ravel(), kind="stable")
        ranked = targets.take(order)
        classes = ranked // k
        bounds = classes.searchsorted(np.arange(k + 1, dtype=classes.dtype)).tolist()
        spans = [*map(slice, bounds, bounds[1:]), slice(None)]
        features = np.empty((places, self.hidden + 1), states.dtype)
        features[:, :-1], features[:, -1] = (
            states.reshape(places, -1).take(order, axis=0),
            1,
        )

        odds = np.empty((2, k, places), states.dtype)
        for number, span in enumerate(spans):
            np.matmul(
                net.outward[number], features[span].T, out=odds[number // k, :, span]
            )
        # Features lie between -1 and 1, so the weights bound what is exponentiated.
        if np.abs(net.outward).sum(axis=2).max() > SAFE_EXPONENT:
            odds -= odds.max(axis=1, keepdims=True)
            odds.clip(-2 * SAFE_EXPONENT, out=odds)
        np.exp(odds, out=odds)
        answers = np.array([ranked - classes * k, classes + k], np.int32) * places
        return _SoftmaxOutput(order, spans, features, odds, answers + np.arange(places))

    def _output_gradient(
        self, net: Layers, slope: Layers, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Fill in the ``slope`` of the output layers, and return that of ``states``."""
        output = self._predict(net, states, targets)
        errors = output.odds
        errors *= 1 / errors.sum(axis=1, keepdims=True)
        errors.ravel()[output.answers] -= 1
        by_state = np.empty((2, targets.size, self.hidden), states.dtype)
        for number, span in enumerate(output.spans):
            level = number // self.classes
            own = errors[level, :, span]
            np.matmul(own, output.features[span], out=slope.outward[number])
            np.matmul(own.T, net.outward[number, :, :-1], out=by_state[level, span])
        back = np.empty_like(output.order)
        back[output.order] = np.arange(targets.size)
        return (by_state[0] + by_state[1]).take(back, axis=0).reshape(states.shape)


def _apply_activation(values: np.ndarray, roots: np.ndarray) -> None:
    """Squeeze ``values`` between -1 and 1 in place. The slope there is ``roots ** -3``."""
    np.multiply(values, values, out=roots)
    roots += 1
    values /= np.sqrt(roots, out=roots)


register_modules_by_value(__name__)
