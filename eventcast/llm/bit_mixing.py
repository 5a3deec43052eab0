"""Online logistic mixing of bit predictors.

A symbol is coded bit by bit. For each context, a hash of the context and of the symbol's bits so
far picks a slot that holds how often a one and a zero followed in the texts learned from. The
slots' log odds are the inputs of a logistic mix whose weights depend on the bit's place and are
corrected after every bit. All runs of RUN symbols advance together, each with weights of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

RUN = 128
COUNT_SYMBOLS = 1 << 19
MIX_SYMBOLS = 1 << 18
RATE = 0.02
START_WEIGHT = 0.25
LEAST = np.float32(1e-4)
Inputs = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def hashed(seed: int, *parts: np.ndarray) -> np.ndarray:
    """32-bit hash of the parts, element by element."""
    out = np.full(len(parts[0]), (seed * 0x9E3779B1 + 1) & 0xFFFFFFFF, np.uint32)
    for part in parts:
        out = (out ^ part.astype(np.uint32)) * np.uint32(0x85EBCA6B)
        out ^= out >> np.uint32(15)
    return out


def _slots(contexts: np.ndarray, symbols: np.ndarray, bits: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit from the highest: every context's slot, and the bit; `size` is a power of two."""
    whole = symbols.astype(np.uint32)
    for b in range(bits):
        node = (whole >> np.uint32(bits - b)) | np.uint32(1 << b)
        slot = (contexts ^ (node * np.uint32(0x9E3779B1))) * np.uint32(0xC2B2AE35)
        yield slot >> np.uint32(33 - size.bit_length()), (whole >> np.uint32(bits - 1 - b)) & np.uint32(1)


def count_bits(contexts: np.ndarray, symbols: np.ndarray, bits: int, size: int) -> np.ndarray:
    """How often each of `size` slots was followed by a zero and by a one."""
    counts = np.zeros(2 * size, np.int64)
    for at in range(0, len(symbols), COUNT_SYMBOLS):
        part = slice(at, at + COUNT_SYMBOLS)
        for slot, bit in _slots(contexts[:, part], symbols[part], bits, size):
            counts += np.bincount((2 * slot + bit).ravel(), minlength=2 * size)
    return counts


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Input of each slot; nought where nothing was seen."""
    zero, one = counts.reshape(-1, 2).T + 0.4
    return np.log(one / zero).astype(np.float32)


def mixed_cost(contexts: np.ndarray, symbols: np.ndarray, bits: int, starts: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Bits that each sequence costs.

    Sequence i holds the symbols from starts[i] up to starts[i + 1].
    """

    def inputs(at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return ((odds[slot], bit) for slot, bit in _slots(np.take(contexts, at, 1), symbols[at], bits, len(odds)))

    return cost_of_inputs(inputs, starts, [START_WEIGHT] * len(contexts))


def cost_of_inputs(inputs: Inputs, starts: np.ndarray, weights: list[float]) -> np.ndarray:
    """Bits that each sequence costs; `inputs` gives, for every bit of the symbols at some places, the log odds to mix and the bit."""
    runs = -(-np.diff(starts) // RUN)
    owner = np.repeat(np.arange(len(runs)), runs)
    begin = starts[owner] + RUN * (np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs))
    size = np.minimum(RUN, starts[owner + 1] - begin)
    order = np.argsort(-size, kind="stable")
    cost = np.zeros(len(owner))
    for lanes in np.split(order, np.flatnonzero(np.diff(np.cumsum(size[order]) // MIX_SYMBOLS)) + 1):
        cost[lanes] = _run_costs(inputs, begin[lanes], size[lanes], weights)
    return np.bincount(owner, cost, len(runs))


def _run_costs(inputs: Inputs, begin: np.ndarray, size: np.ndarray, weights: list[float]) -> np.ndarray:
    """Bits that each run costs. The longest comes first, so that those still going on stand side by side."""
    live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    edges = np.concatenate([[0], np.cumsum(live)])
    at = np.concatenate([begin[:n] + step for step, n in enumerate(live.tolist())] or [begin])
    found = [(given, bit.astype(np.float32)) for given, bit in inputs(at)]
    own = np.tile(np.array(weights, np.float32)[:, None], (len(found), 1, len(begin)))
    cost = np.zeros(len(begin))
    for n, a, z in zip(live.tolist(), edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        likely = np.ones(n, np.float32)
        for b, (odds, truth) in enumerate(found):
            given, weight = odds[:, a:z], own[b, :, :n]
            total = np.einsum("kn,kn->n", given, weight)
            miss = truth[a:z] - 1 / (1 + np.exp(-total))
            likely *= np.maximum(1 - np.abs(miss), LEAST)
            miss *= RATE
            weight += miss * given
        cost[:n] -= np.log2(likely)
    return cost
