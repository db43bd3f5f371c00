"""Estimate the accuracy of noisy labellers from their agreement, without ground-truth labels.

Implements the binary Dawid-Skene model. Each labeller votes 1 (positive), -1 (negative) or 0 (abstain) and has a
separate accuracy for each true class. Items with identical votes are interchangeable, so the model is fitted on vote
pattern counts. The size of that table depends on the number of labellers rather than the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mixlake.llm.training import sigmoid


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the positive class ``prior`` and each labeller's accuracy on positive and negative items."""

    prior: float
    right_on_yes: np.ndarray
    right_on_no: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of ``votes``."""
        pos_weights = np.log(self.right_on_yes / (1 - self.right_on_no))
        neg_weights = np.log(self.right_on_no / (1 - self.right_on_yes))
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + (votes > 0) @ pos_weights
            - (votes < 0) @ neg_weights
        )

    def refined(
        self,
        votes: np.ndarray,
        counts: np.ndarray,
        trust: float = 10,
        learn_prior: bool = True,
        steps: int = 100,
    ) -> LabelModel:
        """Fit a new model by expectation-maximisation from this one, given the ``counts`` of each row of ``votes``.

        The initial parameters act as a prior with a pseudo-count of ``trust`` items per class. This keeps a labeller
        that rarely votes close to its initial accuracy, and leaves the model unchanged when there is no data.
        """
        model = self
        for _ in range(steps):
            pos_counts = counts * model.posterior(votes)
            neg_counts = counts - pos_counts
            model = LabelModel(
                (
                    (pos_counts.sum() + trust * self.prior) / (counts.sum() + trust)
                    if learn_prior
                    else self.prior
                ),
                (pos_counts @ (votes > 0) + trust * self.right_on_yes)
                / (pos_counts @ (votes != 0) + trust),
                (neg_counts @ (votes < 0) + trust * self.right_on_no)
                / (neg_counts @ (votes != 0) + trust),
            )
        return model
