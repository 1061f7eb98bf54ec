"""Document quality by weak supervision: rules vote, a label model weighs them.

Each rule looks at a text's signals and votes good (1), bad (-1) or abstains
(0).  No rule is trusted outright: expectation-maximisation over the vote
patterns of the whole corpus estimates how often good and bad documents get
each vote, without labels, and a document's score is the posterior probability
that it is good.

Votes are grouped into patterns first (at most 3 to the number of rules), so
the label model fits a table of bounded size however many documents there are.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.workers import text_function

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    w.encode()
    for w in (
        "the of and to in is that it for on with as was at by an be this from or are "
        "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
        "de la le et les des en un du une que est pour qui dans par sur au avec "
        "el y los se del las por con no para al lo como más"
    ).split()
)

SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_function_words long, n_upper_words long, n_distinct_words long"
)


def text_signals(text: str) -> tuple[int, ...]:
    """The counts named in SIGNALS for one text; words are split at ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(FUNCTION_WORDS.__contains__, data.lower().split())),
        sum(map(bytes.isupper, words)),
        len(set(words)),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def signals_column(text: Column) -> Column:
    """Signals of each text; a NULL text counts as empty."""
    return text_function(lambda value: text_signals(value or ""), SIGNALS)(text)


SHORTEST_VOTED = 50  # words; every rule abstains on shorter texts, whose shares say little


def rule_votes(signals: str) -> dict[str, Column]:
    """Each rule's vote on the struct column ``signals``."""

    def _vote(good: Column, bad: Column) -> Column:
        return F.when(s["n_words"] < SHORTEST_VOTED, 0).when(bad, -1).when(good, 1).otherwise(0)

    s = {name: F.col(f"{signals}.{name}") for name in (part.split()[0] for part in SIGNALS.split(", "))}
    words = F.greatest(s["n_words"], F.lit(1))
    mean = s["word_chars"] / words
    return {
        "repetition": _vote(10 * s["n_repeat_words"] < s["n_words"], 10 * s["n_repeat_words"] > 3 * s["n_words"]),
        "symbols": _vote(100 * s["n_symbols"] < s["n_words"], 10 * s["n_symbols"] > s["n_words"]),
        "word_length": _vote((mean >= 3.5) & (mean <= 8), (mean < 2.5) | (mean > 12)),
        # Clean text without known function words may be in a language that the list doesn't cover.
        "function_words": _vote(
            10 * s["n_function_words"] > s["n_words"],
            (50 * s["n_function_words"] < s["n_words"]) & (50 * s["n_symbols"] > s["n_words"]),
        ),
        "capitals": _vote(20 * s["n_upper_words"] < s["n_words"], 10 * s["n_upper_words"] > 3 * s["n_words"]),
        "duplicate_lines": _vote(20 * s["n_dup_lines"] < s["n_lines"], 10 * s["n_dup_lines"] > 3 * s["n_lines"]),
    }


class LabelModel:
    """Vote frequencies of good and bad documents, fitted by expectation-maximisation.

    The start assumes that a rule objects to half of the bad documents, each bad
    in its own way, and to few good ones.  Pseudo-counts keep a rule that never
    votes from deciding anything.  Fitting an empty corpus leaves the start values.
    """

    def __init__(self, rules: list[str], prior_good: float = 0.8):
        self.rules = rules
        self.prior = prior_good
        bad, good = [0.5, 1.0, 0.5], [0.03, 1.0, 0.97]  # chance of a bad vote; an abstention tells nothing; of a good vote
        self.rates = np.stack([np.tile(bad, (len(rules), 1)), np.tile(good, (len(rules), 1))])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of good for each row of votes."""
        chance = np.log(self.rates)[:, np.arange(len(self.rules)), votes + 1].sum(axis=2)
        odds = chance[1] - chance[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def fit(self, votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> LabelModel:
        start, total = self.rates.copy(), counts.sum()
        for _ in range(steps if total else 0):
            good = self.posterior(votes)
            weights = np.stack([(1 - good) * counts, good * counts])
            against, for_it = (weights @ (votes == v) + 0.01 * total * start[:, :, v + 1] for v in (-1, 1))
            self.rates[:, :, 0] = against / (against + for_it)
            self.rates[:, :, 2] = for_it / (against + for_it)
            self.prior = float(np.clip(weights[1].sum() / total, 0.05, 0.95))
        return self

    def column(self, votes: dict[str, Column]) -> Column:
        """The posterior as a column expression over vote columns."""
        odds = np.log(self.rates[1]) - np.log(self.rates[0])
        terms = [
            F.element_at(F.array(*[F.lit(float(x)) for x in odds[i]]), votes[rule] + 2)
            for i, rule in enumerate(self.rules)
        ]
        return 1 / (1 + F.exp(-(reduce(add, terms) + float(np.log(self.prior / (1 - self.prior))))))


def fit_label_model(signals: DataFrame, column: str = "signals") -> LabelModel:
    """The label model of all rows of a table with a signals struct."""
    votes = rule_votes(column)
    patterns = signals.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect()
    table = np.array([list(row) for row in patterns], np.int64).reshape(-1, len(votes) + 1)
    return LabelModel(list(votes)).fit(table[:, :-1], table[:, -1].astype(float))


def base_failed(column: str = "signals") -> Column:
    """Documents no vote can save: under 50 words, or more than half of the words in repeated windows."""
    words = F.col(f"{column}.n_words")
    return (words < 50) | (100 * F.col(f"{column}.n_repeat_words") > 50 * words)


def quality_verdict(model: LabelModel, column: str = "signals", threshold: float = 0.5) -> tuple[Column, Column]:
    """Score (posterior of good) and whether the document is kept."""
    score = model.column(rule_votes(column))
    return score, ~base_failed(column) & (score >= threshold)


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents whose quality holds, with all their columns.

    Texts are read twice, once to fit the label model and once to filter, since
    keeping a second copy of them costs more than the counts.  NULL and empty
    texts have too few words and go; an empty table stays empty.
    """
    signals = signals_column(F.col(text))
    model = fit_label_model(docs.select(signals.alias("signals")))
    _, kept = quality_verdict(model, "_signals", threshold)
    return docs.withColumn("_signals", signals).where(kept).select(*docs.columns)
