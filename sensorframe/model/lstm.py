"""What a task computes for a few examples at once: the logits of stacked LSTM layers, and their gradient.

A *stack* is a list of matrices. Each LSTM layer has one whose rows are its input kernel, its recurrent kernel
and its bias, and whose columns are the gates i, f, g and o. The last matrix is the output layer's kernel and
bias. Sequences are laid out as (step, unit, example), and all arithmetic is done in the stack's precision.

See Hochreiter and Schmidhuber (1997) and Gers et al. (2000) for the cell, Srivastava et al. (2014) for dropout,
and Chen et al. (2016) for recomputing activations in place of storing them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Layers work through a window in segments of this many steps, each in the same memory.
SEGMENT_STEPS = 16
# For a gradient, the last segments' activations are kept up to this size, and any others are computed again.
# It holds all 1,200 steps of 64 examples in three layers of 32, in single precision.
KEPT_BYTES = 192 << 20
# Examples that need far more go through in groups. Below this size, a group costs more than computing steps again.
MIN_GROUP = 24

_CACHE_LINE = 64
_N_UNITS = 6

LayerWeights = Sequence[np.ndarray]
# A layer's output and its cell.
State = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Dropout:
    """For each LSTM layer its rate and which outputs are kept: at every step, or for the last layer at the end."""

    rates: Sequence[float]
    kept: Sequence[np.ndarray]

    @classmethod
    def draw(
        cls,
        stack: LayerWeights,
        rates: Sequence[float],
        n_steps: int,
        seeds: np.ndarray,
    ) -> Dropout:
        """Draw from one seed per example, so that the outcome does not depend on how examples are grouped."""
        generators = [np.random.default_rng(seed) for seed in seeds.view(np.uint64)]
        *inner_widths, last_width = (matrix.shape[1] // 4 for matrix in stack[:-1])
        shapes = [*((n_steps, width) for width in inner_widths), (last_width,)]
        kept = [
            np.moveaxis(
                np.array(
                    [
                        generator.random(shape, np.float32) >= rate
                        for generator in generators
                    ]
                ),
                0,
                -1,
            )
            for shape, rate in zip(shapes, rates)
        ]
        return cls(rates, list(map(np.ascontiguousarray, kept)))

    def of(self, examples: slice) -> Dropout:
        """The dropout of some of the examples."""
        return Dropout(self.rates, [kept[..., examples] for kept in self.kept])

    def apply(
        self, values: np.ndarray, layer: int, steps: slice = slice(None)
    ) -> np.ndarray:
        """Zero the dropped values of a layer's output, or of its gradient, and scale up the others."""
        if not self.kept:
            return values
        result = self.kept[layer][steps].astype(values.dtype)
        result *= values
        result /= 1 - self.rates[layer]
        return result


NO_DROPOUT = Dropout((), ())


def _aligned_empty(dtype: np.dtype, *shape: int) -> np.ndarray:
    """An empty array that starts on a cache line. NumPy's own need not, and then each vector load spans two."""
    n_bytes = math.prod(shape) * dtype.itemsize
    memory = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE)


class ScratchBuffer:
    """Memory that one gradient after another keeps its activations in, so that a task asks for it only once."""

    @cached_property
    def _memory(self) -> np.ndarray:
        return _aligned_empty(np.dtype(np.uint8), KEPT_BYTES)

    def arrays(
        self, dtype: np.dtype, shapes: Sequence[tuple[int, ...]]
    ) -> list[np.ndarray]:
        """Empty arrays of at most ``KEPT_BYTES`` together, which last until the next call."""
        ends = np.cumsum([math.prod(shape) * dtype.itemsize for shape in shapes])
        return [
            part.view(dtype).reshape(shape)
            for part, shape in zip(np.split(self._memory, ends), shapes)
        ]


class _ActivationBuffers:
    """Room for what a layer computes over a segment, with each step's views cut once for all segments that use it.

    Per step, ``joined`` has the input, the previous output and a one. For a gradient, ``units`` has a copy of the
    layer's ``unit`` after each step.
    """

    def __init__(
        self, n_steps: int, n_inputs: int, width: int, n_examples: int, dtype: np.dtype
    ) -> None:
        joined = _aligned_empty(dtype, n_steps + 1, n_inputs + width + 1, n_examples)
        joined[:, -1] = 1
        self.joined = joined[:-1]
        self.inputs = joined[:-1, :n_inputs]
        self.first_output = joined[0, n_inputs:-1]
        self.outputs = joined[1:, n_inputs:-1]
        self.units: np.ndarray | None = None
        self.by_step = list(zip(joined, self.outputs))

    def restore(self, state: State) -> None:
        """Fill in the outputs of an earlier run from ``state``, whose ``units`` were kept."""
        self.first_output[:] = state[0]
        np.multiply(self.units[:, 0], self.units[:, 4], self.outputs)


class _GradientBuffers:
    """Room for a layer's gradients over a segment."""

    def __init__(
        self, n_inputs: int, width: int, n_examples: int, dtype: np.dtype
    ) -> None:
        by_gate = _aligned_empty(dtype, SEGMENT_STEPS, 4, width, n_examples)
        self.gates = by_gate.reshape(SEGMENT_STEPS, 4 * width, n_examples)
        self.slopes = _aligned_empty(dtype, _N_UNITS, width, n_examples)
        joined = _aligned_empty(dtype, SEGMENT_STEPS, n_inputs + width, n_examples)
        self.inputs = joined[:, :n_inputs]
        self.state = _aligned_empty(dtype, 2, width, n_examples)
        self.by_example = _aligned_empty(dtype, n_examples, n_inputs + width + 1)
        self.matrices = _aligned_empty(dtype, 2, 4 * width, n_inputs + width + 1)
        self.by_step = [
            (*gates, *others)
            for gates, *others in zip(by_gate, self.gates, joined, joined[:, n_inputs:])
        ]


class _Layer:
    """One LSTM layer, set up for a fixed number of examples.

    Every step works in the same ``unit``, which so stays in the processor's cache. It has the gates o, i, f and g,
    the tanh of the new cell, and what that cell retains of the previous one.
    """

    def __init__(self, matrix: np.ndarray, n_examples: int) -> None:
        width = matrix.shape[1] // 4
        self.sizes = len(matrix) - width - 1, width, n_examples, matrix.dtype
        self.kernels = matrix[:-1]
        self.zero_state = tuple(np.zeros((2, width, n_examples), matrix.dtype))
        self.unit = _aligned_empty(matrix.dtype, _N_UNITS, width, n_examples)
        self.cell = _aligned_empty(matrix.dtype, width, n_examples)
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one call of either function serves all four gates. In double
        # precision NumPy's tanh is slow, and the sigmoid 1 / (1 + 2 ** (-z / ln 2)) is the cheaper of the two.
        self.by_sigmoid = matrix.dtype == np.float64
        by_gate = np.array([0.5, 0.5, 0.5, 1], matrix.dtype) * (
            -2 / math.log(2) if self.by_sigmoid else 1
        )
        scales = by_gate.repeat(width)[:, None]
        # With o first, the three sigmoids are neighbours.
        self.scaled_matrix = np.ascontiguousarray(
            np.roll(matrix.T, width, axis=0) * scales
        )
        self.half = np.array(0.5, matrix.dtype)
        self.one = np.array(1, matrix.dtype)
        self.traces: dict[int, _ActivationBuffers] = {}

    @cached_property
    def gradients(self) -> _GradientBuffers:
        """The room for ``backward``."""
        return _GradientBuffers(*self.sizes)

    @cached_property
    def spare_units(self) -> np.ndarray:
        """The room for the units of a segment that is computed again."""
        return _aligned_empty(self.unit.dtype, SEGMENT_STEPS, *self.unit.shape)

    def trace(self, n_steps: int) -> _ActivationBuffers:
        """Room for a segment. The next segment of that length overwrites it."""
        if n_steps not in self.traces:
            self.traces[n_steps] = _ActivationBuffers(n_steps, *self.sizes)
        return self.traces[n_steps]

    def forward(self, trace: _ActivationBuffers, state: State) -> None:
        """Run the layer over the ``inputs`` of a trace, starting from ``state``. The last cell is left in ``cell``."""
        matrix = self.scaled_matrix
        half = self.half
        one = self.one
        unit = self.unit
        cell = self.cell
        o, i, f, g, squashed, retained = unit
        gates = unit[:4].reshape(len(matrix), -1)
        sigmoids = unit[:3]
        trace.first_output[:], cell[:] = state
        for step, (joined, output) in enumerate(trace.by_step):
            np.matmul(matrix, joined, gates)
            if self.by_sigmoid:
                np.reciprocal(np.add(np.exp2(gates, gates), one, gates), gates)
                g += g
                g -= one
            else:
                np.tanh(gates, gates)
                sigmoids *= half
                sigmoids += half
            np.multiply(f, cell, retained)
            np.add(np.multiply(i, g, cell), retained, cell)
            np.multiply(o, np.tanh(cell, squashed), output)
            if trace.units is not None:
                trace.units[step] = unit

    def backward(
        self, trace: _ActivationBuffers, d_outputs: np.ndarray | None, d_state: State
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the gradients of any outputs and of the final state, those of the matrix, inputs and first state.

        That of the matrix is transposed. All three last until the next call.
        """
        d, one, unit = self.gradients, self.one, self.unit
        o, i, f, g, _, retained = unit
        o_slope, i_slope, f_slope, g_slope, cell_slope, added = d.slopes
        sigmoids = unit[:3]
        tanhs = unit[3:5]
        sigmoid_slopes = d.slopes[:3]
        tanh_slopes = d.slopes[3:5]
        d_output, d_cell = d.state
        d_output[:], d_cell[:] = d_state
        for step, (_, output) in reversed(list(enumerate(trace.by_step))):
            unit[:] = trace.units[step]
            np.subtract(one, sigmoids, sigmoid_slopes)
            np.subtract(one, np.square(tanhs, tanh_slopes), tanh_slopes)
            o_slope *= output
            i_slope *= np.multiply(i, g, added)
            f_slope *= retained
            g_slope *= i
            cell_slope *= o

            d_i, d_f, d_g, d_o, d_gates, d_joined, d_earlier_output = d.by_step[step]
            if d_outputs is not None:
                d_output += d_outputs[step]
            cell_slope *= d_output
            d_cell += cell_slope
            np.multiply(o_slope, d_output, d_o)
            np.multiply(i_slope, d_cell, d_i)
            np.multiply(f_slope, d_cell, d_f)
            np.multiply(g_slope, d_cell, d_g)
            d_cell *= f
            np.matmul(self.kernels, d_gates, d_joined)
            d_output = d_earlier_output
        d.state[0] = d_output

        d_matrix, of_step = d.matrices
        d_matrix[:] = 0
        for joined, d_gates in zip(trace.joined, d.gates):
            # BLAS multiplies small matrices much faster if neither is given as a transposed view.
            d.by_example[:] = joined.T
            d_matrix += np.matmul(d_gates, d.by_example, of_step)
        return d_matrix, d.inputs[: len(trace.outputs)], d.state


class _ForwardPass:
    """The LSTM layers run over whole windows.

    A gradient needs ``scratch``. Then ``states[k]`` has each layer's state before segment ``k``, and for the last
    segments ``kept[k]`` has each layer's units.
    """

    def __init__(
        self,
        stack: LayerWeights,
        signals: np.ndarray,
        dropout: Dropout,
        scratch: ScratchBuffer | None = None,
    ) -> None:
        n_examples = signals.shape[-1]
        per_line = _CACHE_LINE // stack[0].itemsize
        # Blank examples fill up longer rows, so that each starts on a cache line. Their gradient is zero.
        n_blanks = -n_examples % per_line if n_examples > 2 * per_line else 0
        self.signals = _pad_examples(signals, n_blanks)
        self.dropout = Dropout(
            dropout.rates, [_pad_examples(kept, n_blanks) for kept in dropout.kept]
        )
        self.layers = [_Layer(matrix, n_examples + n_blanks) for matrix in stack[:-1]]
        self.segments = [
            slice(start, start + SEGMENT_STEPS)
            for start in range(0, len(signals), SEGMENT_STEPS)
        ]
        self.states, self.kept = [], (
            self._room_to_keep(scratch, stack[0].dtype) if scratch else {}
        )
        states = [layer.zero_state for layer in self.layers]
        for segment, steps in enumerate(self.segments):
            traces = self.traces(steps, states, self.kept.get(segment, ()))
            if scratch:
                self.states.append(states)
            states = [
                np.array([trace.outputs[-1], layer.cell])
                for layer, trace in zip(self.layers, traces)
            ]
        self.features = self.dropout.apply(states[-1][0], -1).T[:n_examples]

    def _room_to_keep(
        self, scratch: ScratchBuffer, dtype: np.dtype
    ) -> dict[int, Sequence[np.ndarray]]:
        segment_bytes = SEGMENT_STEPS * sum(layer.unit.nbytes for layer in self.layers)
        n_kept = min(KEPT_BYTES // max(segment_bytes, 1), len(self.segments))
        by_layer = scratch.arrays(
            dtype, [(n_kept, SEGMENT_STEPS, *layer.unit.shape) for layer in self.layers]
        )
        return dict(enumerate(zip(*by_layer), start=len(self.segments) - n_kept))

    def traces(
        self,
        steps: slice,
        states: Sequence[State],
        units: Sequence[np.ndarray],
        filled: bool = False,
    ) -> list[_ActivationBuffers]:
        """Run all layers over one segment from ``states``, filling any ``units``. Those already ``filled`` spare it."""
        signals, traces = self.signals[steps], []
        for number, (layer, state) in enumerate(zip(self.layers, states)):
            trace = layer.trace(len(signals))
            trace.inputs[:] = (
                self.dropout.apply(traces[-1].outputs, number - 1, steps)
                if traces
                else signals
            )
            trace.units = units[number][: len(signals)] if units else None
            if filled:
                trace.restore(state)
            else:
                # A power that overflows is a closed gate, and gives exactly 0.
                with np.errstate(over="ignore"):
                    layer.forward(trace, state)
            traces.append(trace)
        return traces

    def backward(self, d_features: np.ndarray) -> list[np.ndarray]:
        """From the gradient of ``features``, that of each layer's matrix."""
        d_matrices = [np.zeros(layer.scaled_matrix.shape) for layer in self.layers]
        d_states = [np.array(layer.zero_state) for layer in self.layers]
        d_states[-1][0] = self.dropout.apply(
            _pad_examples(d_features.T, self.signals.shape[-1] - len(d_features)), -1
        )
        exponent = 0
        for segment, steps in reversed(list(enumerate(self.segments))):
            exponent += _rescale_gradients(d_states)
            units = self.kept.get(segment) or [
                layer.spare_units for layer in self.layers
            ]
            traces = self.traces(
                steps, self.states.pop(), units, filled=segment in self.kept
            )
            d_outputs = None
            for number, layer in reversed(list(enumerate(self.layers))):
                d_matrix, d_inputs, d_states[number] = layer.backward(
                    traces[number], d_outputs, d_states[number]
                )
                d_matrices[number] += np.ldexp(d_matrix.astype(float), exponent)
                if number > 0:
                    d_outputs = self.dropout.apply(d_inputs, number - 1, steps)
        return [np.ascontiguousarray(d_matrix.T) for d_matrix in d_matrices]


def _pad_examples(values: np.ndarray, n_blanks: int) -> np.ndarray:
    return (
        np.pad(values, [(0, 0)] * (values.ndim - 1) + [(0, n_blanks)])
        if n_blanks
        else values
    )


def _rescale_gradients(d_states: Sequence[np.ndarray]) -> int:
    """Divide the states' gradients in place by a power of two, which loses nothing, and return its exponent.

    Gradients fade on the way back, each example's at its own pace, and arithmetic on subnormal numbers is many times
    slower. A value goes only if its ratio to the largest is itself subnormal. The largest is kept far above 1, so
    that the smallest that stay, and their products, are still normal numbers.
    """
    limits = np.finfo(d_states[0].dtype)
    sizes = [np.abs(d_state) for d_state in d_states]
    largest = math.frexp(max(size.max() for size in sizes))[1]
    shift = largest - limits.maxexp // 2
    for d_state, size in zip(d_states, sizes):
        d_state[size < math.ldexp(limits.tiny, largest)] = 0
        np.ldexp(d_state, -shift, d_state)
    return shift


def features(stack: LayerWeights, signals: np.ndarray) -> np.ndarray:
    """The last LSTM layer's last output, one row per example."""
    return _ForwardPass(stack, signals, NO_DROPOUT).features


def logits(stack: LayerWeights, signals: np.ndarray) -> np.ndarray:
    """The raw class scores, one row per example."""
    return append_bias_column(features(stack, signals)) @ stack[-1]


def loss_and_gradient(
    stack: LayerWeights,
    signals: np.ndarray,
    labels: np.ndarray,
    dropout: Dropout = NO_DROPOUT,
    scratch: ScratchBuffer | None = None,
) -> tuple[float, int, list[np.ndarray]]:
    """The examples' summed cross-entropy, their number of right predictions, and the sum's gradient."""
    scratch = scratch or ScratchBuffer()
    by_group = [
        _backpropagate(
            stack, signals[..., group], labels[group], dropout.of(group), scratch
        )
        for group in _split_microbatches(stack, len(signals), len(labels))
    ]
    losses, n_right, d_stacks = zip(*by_group)
    return sum(losses), sum(n_right), [sum(d_matrices) for d_matrices in zip(*d_stacks)]


def _split_microbatches(
    stack: LayerWeights, n_steps: int, n_examples: int
) -> list[slice]:
    """Cut the examples into nearly equal groups whose activations come closest to ``KEPT_BYTES``."""
    step_bytes = _N_UNITS * sum(
        matrix.shape[1] // 4 * matrix.itemsize for matrix in stack[:-1]
    )
    wanted = round(n_examples * n_steps * step_bytes / max(KEPT_BYTES, 1))
    count = max(min(wanted, n_examples // MIN_GROUP), 1)
    return [
        slice(n_examples * number // count, n_examples * (number + 1) // count)
        for number in range(count)
    ]


def _backpropagate(
    stack: LayerWeights,
    signals: np.ndarray,
    labels: np.ndarray,
    dropout: Dropout,
    scratch: ScratchBuffer,
) -> tuple[float, int, list[np.ndarray]]:
    forward = _ForwardPass(stack, signals, dropout, scratch)
    rows = append_bias_column(forward.features)
    log_shares = log_softmax(rows @ stack[-1])
    truth = labels[:, None] == np.arange(log_shares.shape[1])
    d_logits = np.exp(log_shares) - truth
    d_stack = [*forward.backward(d_logits @ stack[-1][:-1].T), rows.T @ d_logits]
    return (
        -log_shares[truth].sum(),
        int((log_shares.argmax(axis=1) == labels).sum()),
        d_stack,
    )


def append_bias_column(rows: np.ndarray) -> np.ndarray:
    """Append a column of ones, which meets the bias in a layer's matrix."""
    return np.pad(rows, ((0, 0), (0, 1)), constant_values=1)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """From ``logits``, the logarithm of each class's probability."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
