"""Learns without labels how far each rule's votes can be trusted.

The model is that of Dawid and Skene (1979), as used for weak supervision (Ratner et al., "Data
programming", 2016): a document is good or bad, and given that, rules that vote err independently.
Expectation-maximisation needs only how often each combination of votes occurs, and R rules have at
most 3^R combinations however large the corpus is.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Accuracy:
    """How often a rule's vote is right on good documents, and on bad ones."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """What a vote adds to the log-odds of quality; nothing if the rule is worse than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad)


# What is believed before any vote is seen: a rule seldom objects to good text, and knows only some
# kinds of bad text. The belief weighs as a few documents plus a share of the corpus, which keeps
# the two classes from swapping, or from splitting a corpus that has only one.
_PRIOR_ACCURACY = Accuracy(on_good=0.98, on_bad=0.4)
_PRIOR_GOOD_PROBABILITY = 0.8
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE_OF_CORPUS = 0.002


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy."""

    good_share: float
    accuracies: tuple[Accuracy, ...]

    def probability(self, votes: Votes) -> float:
        """The posterior probability that a document with these votes is good."""
        evidence = sum(
            rule.evidence(vote) for rule, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def probability_column(self, votes: Sequence[Column]) -> Column:
        """`probability` as an expression."""
        log_odds = F.lit(self._prior_log_odds())
        for rule, vote in zip(self.accuracies, votes, strict=True):
            by_vote = F.lit(
                [rule.evidence(BAD), rule.evidence(ABSTAIN), rule.evidence(GOOD)]
            )
            log_odds += F.get(by_vote, vote - BAD)
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """The model that best explains how often each combination of votes occurs."""
    counts = dict(sorted(counts.items()))
    model = LabelModel(_PRIOR_GOOD_PROBABILITY, (_PRIOR_ACCURACY,) * n_rules)
    posterior = {votes: model.probability(votes) for votes in counts}
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(counts, posterior, n_rules)
        before, posterior = posterior, {
            votes: model.probability(votes) for votes in counts
        }
        if all(
            abs(posterior[votes] - before[votes]) < _CONVERGENCE_TOLERANCE
            for votes in counts
        ):
            break
    return model


def _maximisation_step(
    counts: Mapping[Votes, int], posterior: Mapping[Votes, float], n_rules: int
) -> LabelModel:
    weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE_OF_CORPUS * sum(counts.values())
    good = {votes: count * posterior[votes] for votes, count in counts.items()}
    bad = {votes: count - good[votes] for votes, count in counts.items()}

    def share(hits: float, misses: float, prior: float) -> float:
        return (hits + weight * prior) / (hits + misses + weight)

    def accuracy(
        documents: Mapping[Votes, float], rule: int, right: int, prior: float
    ) -> float:
        hits = sum(count for votes, count in documents.items() if votes[rule] == right)
        misses = sum(
            count for votes, count in documents.items() if votes[rule] == -right
        )
        return share(hits, misses, prior)

    return LabelModel(
        share(sum(good.values()), sum(bad.values()), _PRIOR_GOOD_PROBABILITY),
        tuple(
            Accuracy(
                accuracy(good, rule, GOOD, _PRIOR_ACCURACY.on_good),
                accuracy(bad, rule, BAD, _PRIOR_ACCURACY.on_bad),
            )
            for rule in range(n_rules)
        ),
    )
