"""A linear-chain conditional random field with two tags, over hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from clickloom.llm.kernels.arrays import GOLDEN, mix64, lengths_to_offsets
from clickloom.llm.kernels.texts import BYTE_MASKS, Words

_SLOT_BITS = 22

# Prefixes serve as stems, since a word's inflections and compounds share its leading bytes.
STEM_BYTES = (4, 5, 6)

_LEARNING_RATE = 1.0
_MIN_EPOCHS = 2
_MIN_STEPS = 200

# Clip gradients so that a heavily repeated word cannot stall AdaGrad updates for its weights.
_CLIP_LIMIT = 5.0


class Chains(NamedTuple):
    """Texts as one word sequence, with weight indices per feature and a mask of text starts."""

    slots: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chains":
        start_mask = np.zeros(len(words.starts), bool)
        start_mask[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = True
        unigram, *stems = hash_words_and_stems(words)
        bigram = mix64(np.where(start_mask, 0, np.roll(unigram, 1)) * GOLDEN + unigram)
        # Each unigram gets two slots, so a hash collision in one shares only part of its weight.
        features = (unigram, unigram << _SLOT_BITS, bigram, *stems)
        return cls(
            np.array([hashes >> 64 - _SLOT_BITS for hashes in features], np.int32),
            start_mask,
        )


def hash_words_and_stems(words: Words) -> list[np.ndarray]:
    """Hash each word and its prefix for each length in ``STEM_BYTES``."""
    prefixes = words.heads()
    return [
        words.hashes(),
        *(mix64(prefixes & BYTE_MASKS[size] | size << 56) for size in STEM_BYTES),
    ]


@dataclass
class Crf:
    """A binary CRF that scores a tagged word as the sum of its feature weights and ``bias``.

    Two consecutive tagged words add the transition score ``link``. With two tags, these parameters
    can express any transition matrix within a chain.
    """

    weights: np.ndarray
    bias: float
    link: float

    @classmethod
    def train(cls, batches: Sequence[tuple[Chains, np.ndarray]]) -> "Crf":
        """Maximize the conditional likelihood of the tags with AdaGrad, in deterministic order."""
        n_tagged, n_words = (
            sum(agg(tags) for _, tags in batches) for agg in (np.sum, len)
        )
        bias = float(np.log((n_tagged + 1e-3) / (n_words - n_tagged + 1)))
        model = cls(np.zeros(1 << _SLOT_BITS, np.float32), bias, 0.0)
        grad_sq_sums = np.ones_like(model.weights)
        shared_sq_sums = np.ones(2)
        n_steps = max(_MIN_STEPS, _MIN_EPOCHS * len(batches)) if n_tagged else 0
        for step in np.random.default_rng(0).permutation(n_steps):
            chains, tags = batches[step % len(batches)]
            tag_probs, pair_probs = model.marginals(chains)
            residuals = tags - tag_probs
            link_residual = (
                tags[1:] & tags[:-1] & ~chains.begins[1:]
            ).sum() - pair_probs.sum()

            shared_grad = np.clip(
                [residuals.sum(), link_residual], -_CLIP_LIMIT, _CLIP_LIMIT
            )
            shared_sq_sums += shared_grad**2
            bias_step, link_step = (
                _LEARNING_RATE * shared_grad / np.sqrt(shared_sq_sums)
            ).tolist()
            model.bias, model.link = model.bias + bias_step, model.link + link_step

            # Skip words with negligible residuals (nearly all), as they barely affect the weights.
            active = np.abs(residuals) > 1e-4
            slots, inverse = np.unique(chains.slots[:, active], return_inverse=True)
            gradient = np.bincount(
                inverse.ravel(), np.tile(residuals[active], len(chains.slots))
            )
            gradient = gradient.clip(-_CLIP_LIMIT, _CLIP_LIMIT)
            grad_sq_sums[slots] += gradient**2
            model.weights[slots] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[slots])
            )
        return model

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(word tagged) and P(word and previous word tagged) with forward-backward."""
        scores = self.bias + self.weights[chains.slots].sum(axis=0, dtype=np.float64)
        odds = np.exp(scores.clip(-30, 30))
        transitions = np.where(chains.begins, 1.0, np.exp(self.link))
        # Each message is the factor by which all words on one side change a word's odds.
        forward = _compute_messages(np.roll(odds, 1), transitions)
        backward = _compute_messages(
            np.roll(odds, -1)[::-1], np.roll(transitions, -1)[::-1]
        )[::-1]
        posterior = forward * odds * backward
        tag_probs = posterior / (1 + posterior)
        prev_odds = np.roll(forward * odds, 1) * transitions
        return tag_probs, np.where(
            chains.begins, 0.0, tag_probs * prev_odds / (1 + prev_odds)
        )

    def __getstate__(self) -> tuple:
        """Serialize only the few nonzero weights to keep task payloads small."""
        slots = self.weights.nonzero()[0].astype(np.int32)
        return slots, self.weights[slots], self.bias, self.link

    def __setstate__(self, state: tuple) -> None:
        slots, weights, self.bias, self.link = state
        self.weights = np.zeros(1 << _SLOT_BITS, np.float32)
        self.weights[slots] = weights


def _compute_messages(prev_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve m[i] = (transitions[i] * prev_odds[i] * m[i - 1] + 1) / (prev_odds[i] * m[i - 1] + 1).

    A transition factor of 1, as at the start of every chain, resets the message to 1.
    """
    return _scan_mobius_maps(
        transitions * prev_odds, np.ones_like(transitions), prev_odds
    )


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute a prefix scan of the maps x -> (a x + b) / (c x + 1), starting from 0.

    These maps are closed under composition, so each recursion level halves the sequence. The result
    is exact and needs no per-word loop, regardless of text length.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _scan_mobius_maps(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_values = values[1:-1:2]
    values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values
