"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from matchmill.llm.arrays import to_numpy, segment_sums
from matchmill.llm.linear import softmax
from matchmill.llm.text import SPACE, Words, all_characters, ngram_hashes

BAD, GOOD, ABSTAIN = 0, 1, 2

# Character class bit flags and their patterns. Unmatched characters default to SYMBOL.
LOWER = 1
UPPER = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
_CHARACTER_CLASS_PATTERNS = {
    LOWER: r"[\p{L}\p{M}]+",
    UPPER: r"\p{Lu}+",
    DIGIT: r"\p{N}+",
    PUNCTUATION: r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}\p{Zs}()¿¡…]+",
}
_LETTER = LOWER | UPPER
_NEARBY_WORDS = 4


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = all_characters().tobytes().decode("utf-32-le", errors="surrogatepass")
    classes = np.full(len(all_chars), SYMBOL, np.uint8)
    for flag, pattern in _CHARACTER_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = flag
    classes[SPACE] = 0
    return classes


class SurfaceFeatures:
    """Language-independent character and word features for a batch of texts."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        self.words = Words(texts)
        self.owners, self.hashes = self.words.owners(), self.words.hashes()
        self.characters = classes.take(self.words.code_points())
        self.offsets = np.concatenate([[0], np.flatnonzero(self.characters == 0) + 1])
        self.word_classes = np.bitwise_or.reduceat(self.characters, self.offsets[:-1])

    def character_share(self, class_mask: int) -> np.ndarray:
        """Return the fraction of each text's non-space characters that belong to any class in ``class_mask``."""
        bounds = self.offsets[self.words.bounds]
        return segment_sums(self.characters & class_mask > 0, bounds) / np.maximum(
            np.diff(bounds) - self.words.counts, 1
        )

    def word_share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``mask``."""
        return segment_sums(mask, self.words.bounds) / np.maximum(self.words.counts, 1)

    def echo_distances(self) -> np.ndarray:
        """Return each word's distance to its previous occurrence in its text, or 0 if not within ``_NEARBY_WORDS``."""
        distances = np.zeros(len(self.words), np.uint8)
        for lag in range(_NEARBY_WORDS, 0, -1):
            is_repeat = (self.hashes[lag:] == self.hashes[:-lag]) & (
                self.owners[lag:] == self.owners[:-lag]
            )
            distances[lag:][is_repeat] = lag
        return distances

    def repeats_phrase(self) -> np.ndarray:
        """Flag each word that starts a trigram already seen in the same text."""
        trigrams = ngram_hashes(self.hashes + self.owners.view(np.uint64), 3)
        codes = to_numpy(pa.array(trigrams).dictionary_encode().indices)
        is_repeat = np.zeros(len(self.words), bool)
        is_repeat[1 : len(codes)] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
        return is_repeat


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds a defect metric.

    Votes ``GOOD`` below ``good_below`` and ``BAD`` above ``bad_above``. Abstains in between, or if the text
    has fewer than ``least_words`` words.
    """

    name: str
    measure: Callable[[SurfaceFeatures], np.ndarray]
    good_below: float
    bad_above: float
    least_words: int = 1

    def vote(self, features: SurfaceFeatures) -> np.ndarray:
        """Return one vote per text."""
        metric = self.measure(features)
        too_short = features.words.counts < self.least_words
        conditions = [too_short, metric < self.good_below, metric > self.bad_above]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN).astype(np.int8)


# The labellers overlap on purpose: their accuracies can only be estimated from their agreement.
LABELLERS = (
    Labeller("symbols", lambda features: features.character_share(SYMBOL), 0.02, 0.06),
    Labeller(
        "few_letters",
        lambda features: 1 - features.character_share(_LETTER),
        0.1,
        0.3,
        8,
    ),
    Labeller(
        "words_with_symbols",
        lambda features: features.word_share(features.word_classes & SYMBOL > 0),
        0.08,
        0.2,
    ),
    Labeller(
        "words_without_letters",
        lambda features: features.word_share(features.word_classes & _LETTER == 0),
        0.1,
        0.25,
        5,
    ),
    Labeller(
        "words_without_lower_case",
        lambda features: features.word_share(features.word_classes & LOWER == 0),
        0.15,
        0.3,
        5,
    ),
    Labeller(
        "capitals", lambda features: features.character_share(UPPER), 0.15, 0.4, 3
    ),
    Labeller(
        "stutter",
        lambda features: features.word_share(features.echo_distances() == 1),
        0.1,
        0.25,
        5,
    ),
    Labeller(
        "echoes",
        lambda features: features.word_share(features.echo_distances() > 0),
        0.15,
        0.3,
        8,
    ),
    Labeller(
        "repeated_phrases",
        lambda features: features.word_share(features.repeats_phrase()),
        0.3,
        0.55,
        15,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) for bad and good texts, and each labeller's per-class ``accuracies``."""

    shares: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of ``BAD`` and ``GOOD`` for each row of votes."""
        log_likelihoods = [
            (votes == label) @ np.log(accuracy)
            + (votes == 1 - label) @ np.log1p(-accuracy)
            for label, accuracy in enumerate(self.accuracies)
        ]
        return softmax(np.log(self.shares) + np.column_stack(log_likelihoods))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
) -> LabelModel:
    """Fit a label model to distinct vote patterns and their counts.

    Uses expectation-maximisation (Dawid and Skene, 1979) and ignores abstentions. Pseudo-counts of correct
    and incorrect votes keep the estimates away from 0 and 1. They also encode the prior that a labeller
    rarely flags a good text, but detects only some kinds of bad text.
    """
    prior_correct = np.array([[2.0], [20.0]])
    prior_incorrect = np.array([[2.0], [0.1]])
    has_bad_vote = (votes == BAD).any(axis=1)
    posterior = np.column_stack([has_bad_vote, ~has_bad_vote]).astype(float)
    while True:
        expected_counts = posterior.T * counts
        correct_votes = (
            np.array(
                [expected_counts[label] @ (votes == label) for label in (BAD, GOOD)]
            )
            + prior_correct
        )
        total_votes = (
            expected_counts @ (votes != ABSTAIN) + prior_correct + prior_incorrect
        )
        model = LabelModel(
            (expected_counts.sum(axis=1) + 1) / (counts.sum() + 2),
            correct_votes / total_votes,
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) <= tolerance:
            return model
