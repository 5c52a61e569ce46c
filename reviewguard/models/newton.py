"""A quasi-Newton method for regularised linear models over stored feature rows.

The rows are written once, as blocks of sparse vectors in binary columns.  A pass over them
adds up a gradient inside each task; only sums of vocabulary width leave the executors.
Each step needs one pass.  Steps are scaled by an estimate of the curvature: exact for the
commonest terms, with which most others go together, and diagonal for the rest.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewguard.models.sums import LOTS, summed
from reviewguard.sources.workspace import stored

BLOCK_ROWS = 2048
COMMON_TERMS = 256  # terms whose curvature with every other term is known
CURVATURE_ROWS = 2**17  # about as many rows estimate it; they decide how fast steps converge, not where to
BANDS = 32  # the estimate is added up in this many bands of terms
KEPT_STEPS = 30  # steps that correct the estimate

_COLUMNS = {"lengths": np.int32, "indices": np.int32, "values": np.float64, "labels": np.float64, "weights": np.float64}
#: Most of a pass is reading, so a block keeps these in the first type that holds them exactly; their size tells which.
_NARROW = {"indices": (np.uint8, np.uint16, np.int32), "values": (np.uint8, np.float64)}


@dataclass
class Rows:
    """A block of sparse rows."""

    row: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, *columns: np.ndarray) -> Rows:
        return cls(np.repeat(np.arange(len(lengths)), lengths), *columns)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Each row times the coefficients, plus the intercept, which comes last."""
        return np.bincount(self.row, self.values * vector[self.indices], len(self.labels)) + vector[-1]

    def combined(self, factors: np.ndarray, size: int) -> np.ndarray:
        """The sum of all rows, each multiplied by its factor, with the sum of the factors last."""
        total = np.bincount(self.indices, self.values * factors[self.row], size)
        total[-1] = factors.sum()
        return total

    def first(self, n: int) -> Rows:
        """The first ``n`` rows."""
        inside = np.searchsorted(self.row, n)
        return Rows(self.row[:inside], self.indices[:inside], self.values[:inside], self.labels[:n], self.weights[:n])


#: A loss gives each row's loss, slope and curvature, from its margin and label.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half the squared error."""
    return (margin - label) ** 2 / 2, margin - label, np.ones_like(margin)


def logistic(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The negative log-likelihood of labels 0 and 1."""
    chance = (1 + np.tanh(margin / 2)) / 2
    return np.logaddexp(0, margin) - label * margin, chance - label, chance * (1 - chance)


def _bytes(name: str, numbers: pa.Array) -> bytes:
    whole = np.asarray(numbers).astype(_COLUMNS[name])
    with np.errstate(invalid="ignore"):
        narrow = (whole.astype(kind) for kind in _NARROW.get(name, ()))
        return next((x for x in narrow if np.array_equal(x, whole)), whole).tobytes()


def _numbers(name: str, data: bytes, entries: int) -> np.ndarray:
    kinds = _NARROW.get(name, (_COLUMNS[name],))
    kind = next((kind for kind in kinds if entries * np.dtype(kind).itemsize == len(data)), _COLUMNS[name])
    return np.frombuffer(data, kind)


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` (features, label, weight) in blocks."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                vectors, labels, weights = batch.slice(start, BLOCK_ROWS).columns
                indices, values = (pc.struct_field(vectors, name) for name in ("indices", "values"))
                arrays = (pc.list_value_length(indices), indices.flatten(), values.flatten(), labels, weights)
                data = list(map(_bytes, _COLUMNS, arrays))
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in data], list(_COLUMNS))

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in _COLUMNS))


def _blocks(batches):
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            entries = np.frombuffer(row[0], np.int32).sum()
            lengths, indices, values, labels, weights = (_numbers(name, x, entries) for name, x in zip(_COLUMNS, row))
            yield Rows.of(lengths, indices, values.astype(float), labels, weights)


def _added(blocks: DataFrame, size: int, of: Callable[[Rows], np.ndarray]) -> np.ndarray:
    """The sum of a vector that is computed for every block."""
    few = len(blocks.inputFiles()) <= LOTS
    return summed(blocks, size, lambda batch: sum(map(of, _blocks([batch])), np.zeros(size)), lots=not few)


def _curvature_with(blocks: DataFrame, size: int, common: np.ndarray, factors: Callable[[Rows], np.ndarray], share: float) -> np.ndarray:
    """The curvature between every coefficient and the ``common`` ones, the intercept among them.

    It is taken from the given share of each block and scaled up.
    """
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    edges = np.linspace(0, size, BANDS + 1).astype(int)

    def packed(band: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([band], pa.int32()), pa.array([total.tobytes()])], ["band", "total"])

    def add(batches):
        total = np.zeros((size, len(common)), np.float32)
        for block in _blocks(batches):
            part = block.first(int(np.ceil(share * len(block.labels))))
            held = np.zeros((len(part.labels), len(common)), np.float32)
            known = place[part.indices] >= 0
            held[part.row[known], place[part.indices[known]]] = part.values[known]
            held[:, place[-1]] = 1
            held *= factors(part)[:, None]
            total[-1] += held.sum(axis=0)
            # Equal terms side by side: each term's rows are one run to add up.
            order = np.argsort(part.indices, kind="stable")
            for start in range(0, len(order), 4096):
                some = order[start : start + 4096]
                terms = part.indices[some]
                runs = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
                total[terms[runs]] += np.add.reduceat(held[part.row[some]] * part.values[some, None].astype(np.float32), runs)
        for band in range(BANDS):
            yield packed(band, total[edges[band] : edges[band + 1]])

    def add_band(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32) for x in parts["total"])
        return pa.Table.from_batches([packed(parts["band"][0].as_py(), total)])

    # Every task sends a whole estimate, so there are no more tasks than can run at once.
    tasks = blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)
    bands = tasks.mapInArrow(add, "band int, total binary").groupBy("band").applyInArrow(add_band, "band int, total binary").collect()
    found = np.concatenate([np.frombuffer(b.total, np.float32) for b in sorted(bands, key=lambda b: b.band)])
    return found.reshape(size, len(common)).astype(float) / share


def _inverse(own: np.ndarray, common: np.ndarray, columns: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies by the inverse of a matrix with the diagonal ``own`` and the given ``columns`` at ``common``.

    Other coefficients are taken to depend on each other through the common ones only.
    """
    other = np.ones(len(own), bool)
    other[common] = False
    inner = columns[common]
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    values = np.maximum(values, max(values.max(), 1e-300) * 1e-10)
    shared = columns[other]
    rest = np.maximum(own[other] - ((shared @ turn) ** 2 / values).sum(axis=1), 1e-3 * own[other])

    def solve(right: np.ndarray) -> np.ndarray:
        return turn @ (turn.T @ right / values)

    def times(vector: np.ndarray) -> np.ndarray:
        out, first = np.empty_like(vector), solve(vector[common])
        out[other] = (vector[other] - shared @ first) / rest
        out[common] = first - solve(shared.T @ out[other])
        return out

    return times


def minimise(rows: DataFrame, width: int, loss: Loss, penalty: float, tolerance: float = 1e-7, most_steps: int = 1000) -> np.ndarray:
    """Coefficients of ``width`` features, and last the intercept, that minimise

        sum of weight * loss + penalty / 2 * |coefficients|²

    over ``rows``: features (sparse vectors), label and weight.  Steps go on until the gradient is
    ``tolerance`` times as long as at the start.
    """
    size = width + 1
    blocks = stored(_packed(rows), "feature_rows")
    ridge = np.append(np.full(width, penalty), 0.0)

    def slope(at: np.ndarray) -> tuple[float, np.ndarray, float]:
        def of(part: Rows) -> np.ndarray:
            lost, slopes, _ = loss(part.times(at), part.labels)
            return np.append(part.combined(part.weights * slopes, size), [part.weights @ lost, len(lost)])

        total = _added(blocks, size + 2, of)
        return total[-2] + ridge @ at**2 / 2, total[:-2] + ridge * at, total[-1]

    def inverse_curvature(at: np.ndarray, share: float) -> Callable[[np.ndarray], np.ndarray]:
        def factors(part: Rows) -> np.ndarray:
            return part.weights * loss(part.times(at), part.labels)[2]

        own = _added(blocks, size, lambda part: replace(part, values=part.values**2).combined(factors(part), size)) + ridge
        own = np.maximum(own, 1e-12)
        common = np.append(np.argsort(-own[:-1], kind="stable")[:COMMON_TERMS], width)
        columns = _curvature_with(blocks, size, common, factors, share)
        columns[common, np.arange(len(common))] += ridge[common]
        return _inverse(own, common, columns)

    at = np.zeros(size)
    value, gradient, n = slope(at)
    if not np.isfinite(value):
        raise ValueError("a feature, label or weight is missing")
    goal = tolerance * np.linalg.norm(gradient)
    kept: deque = deque(maxlen=KEPT_STEPS)
    scale, renewal = 1.0, 0
    for count in range(most_steps):
        if np.linalg.norm(gradient) <= goal:
            break
        # The curvature of squared errors is the same everywhere; others change less and less.
        if count == 0 or (count == renewal and loss is not squared):
            inverse, renewal = inverse_curvature(at, min(1.0, CURVATURE_ROWS / n)), count + count // 2 + 3
        step = -_corrected(gradient, kept, lambda x: scale * inverse(x))
        size_of_step = 1.0
        while True:
            new_value, new_gradient, _ = slope(at + size_of_step * step)
            if new_value <= value + 1e-4 * size_of_step * (gradient @ step) + 1e-12 * abs(value) or size_of_step < 1e-6:
                break
            size_of_step /= 2
        moved, change = size_of_step * step, new_gradient - gradient
        if moved @ change > 0:
            kept.append((moved, change))
            scale = (moved @ change) / (change @ inverse(change))
        at, value, gradient = at + moved, new_value, new_gradient
    return at


def _corrected(gradient: np.ndarray, kept: deque, inverse: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The gradient times the inverse curvature, corrected by how past steps changed the gradient (L-BFGS)."""
    rest, parts = gradient.copy(), []
    for moved, change in reversed(kept):
        parts.append((moved @ rest) / (moved @ change))
        rest = rest - parts[-1] * change
    out = inverse(rest)
    for (moved, change), part in zip(kept, reversed(parts)):
        out = out + (part - (change @ out) / (moved @ change)) * moved
    return out
