"""Licence scans: matching statistics against all licence templates at once.

One suffix automaton holds every run of words of every template and phrase.
Reading a text through it word by word gives, at each word, the longest run that
ends there and occurs in a template.  Phrases are read off directly: a phrase
ends at a word exactly if it is an end of that run.  Long runs are chained: runs
that follow each other in the text and in one template, with small gaps, form a
span, and the share of the template that it covers decides whether the licence
is reported.  The words that name the licence and its version must be among them,
and a span inside another one that matches more words is not reported.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

from pyspark.sql import Column

from starmart.llm.license_texts import NAMES, PHRASES, TEMPLATES
from starmart.llm.workers import text_function

SHORTEST_RUN = 3  # words; shorter runs don't take part in chains
WIDEST_GAP = 10  # words of the text between two runs of a chain
REPORTED_COVER = 0.75  # share of a template's words

# Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans string"
)


def text_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class TemplateAutomaton:
    """Suffix automaton over the words of all templates, each followed by an end mark that no text contains."""

    def __init__(self, templates: tuple[tuple[str, str], ...], phrases: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in (*templates, *phrases)]
        self.sizes = []
        self.naming: list[list[int]] = []  # places of the words that a text must share
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [[]]
        last = 0
        for number, (label, wording) in enumerate((*templates, *phrases)):
            words = text_words(wording)
            self.sizes.append(len(words))
            names = {*text_words(label), *text_words(NAMES)}
            self.naming.append([place for place, word in enumerate(words) if word in names])
            for place, word in enumerate((*words, number)):
                last = self._extend(last, word)
                self.ends[last].append((number, place))
        # A state's runs also end wherever the longer runs of the states linked to it do.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for label, wording in phrases:
            words, end = text_words(wording), 0
            for word in words:
                end = self.next[end][word]
            for state in range(1, len(self.next)):
                at = state
                while at > 0 and at != end:
                    at = self.link[at]
                if at == end:
                    self.phrases[state].append((len(words), label))

    def _extend(self, last: int, word) -> int:
        state = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] > self.length[at] + 1:
                copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = copy
                    at = self.link[at]
                self.link[target] = target = copy
            self.link[state] = target
        return state

    def _state(self, edges: dict, link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrase places (start, label) and maximal runs (end, length, state) of a text."""
        edges, link, length, phrases = self.next, self.link, self.length, self.phrases
        places, runs, state, size = [], [], 0, 0
        for i, word in enumerate(words):
            follow = edges[state].get(word)
            if follow is None:
                if not state:
                    continue
                if size >= SHORTEST_RUN:
                    runs.append((i, size, state))
                while state and follow is None:
                    state = link[state]
                    follow = edges[state].get(word)
                size = length[state]
                if follow is None:
                    continue
            state = follow
            size += 1
            for n, label in phrases[state]:
                if n <= size:
                    places.append((i - n + 1, label))
        if size >= SHORTEST_RUN:
            runs.append((len(words), size, state))
        return places, runs

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[float, str, int, int, int, bool]]:
        """Spans of templates, from runs chained in text and template order.

        Each is (cover, label, first word, end, words covered, whether all naming words are covered).
        """
        open_chains: dict[int, list[int]] = {}  # template: text start, text end, template end, words and names covered
        done = []
        for end, size, state in runs:
            nearest: dict[int, list[int]] = defaultdict(list)
            for template, place in self.ends[state]:
                nearest[template].append(place + 1)
            for template, ends in nearest.items():
                chain = open_chains.get(template)
                if chain and end - size - chain[1] <= WIDEST_GAP and (later := [e for e in ends if e > chain[2]]):
                    covered = min(size, min(later) - chain[2])
                    chain[1:] = end, min(later), chain[3] + covered, chain[4] + self._names(template, min(later), covered)
                else:
                    if chain:
                        done.append((template, chain))
                    open_chains[template] = [end - size, end, min(ends), size, self._names(template, min(ends), size)]
        done += open_chains.items()
        return [(c[3] / self.sizes[t], self.labels[t], c[0], c[1], c[3], c[4] == len(self.naming[t])) for t, c in done]

    def _names(self, template: int, end: int, size: int) -> int:
        return sum(end - size <= place < end for place in self.naming[template])

    @staticmethod
    def held(spans: list[tuple[float, str, int, int, int, bool]]) -> list[tuple[str, int, int]]:
        """Label, first word and end of the spans to report."""
        kept, widest, most = set(), -1, 0
        for cover, label, start, end, covered, named in sorted(spans, key=lambda s: (s[2], -s[3], -s[4])):
            if cover < REPORTED_COVER or not named or (end <= widest and covered < most):
                continue
            kept.add((label, start, end))
            if end >= widest:
                widest, most = end, covered
        return sorted(kept, key=lambda s: (s[1], s[0]))

    def report(self, text: str) -> tuple:
        words = text_words(text)
        places, runs = self.scan(words)
        spans = self.chains(runs)
        held = self.held(spans)
        base = {label for _, label in places}
        starts = [start for start, _ in places]
        return (
            len(words),
            len(places),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | {s[0] for s in held})),
            1.0 if places else min(1.0, max((s[0] for s in spans), default=0.0)),
            ",".join(f"{label}:{start}:{end}" for label, start, end in held),
        )


@lru_cache(maxsize=2)
def automaton(templates: tuple, phrases: tuple) -> TemplateAutomaton:
    """One TemplateAutomaton per worker process, kept between tasks."""
    return TemplateAutomaton(templates, phrases)


def license_column(text: Column, templates=TEMPLATES, phrases=PHRASES) -> Column:
    """Struct of the fields in RESULT for each whole text.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are
    their smallest and largest start (NULL without any).  ``labels`` adds the
    licences whose template is covered, its naming words included; ``spans`` tells where, in words.  ``score``
    is the best cover of a template, 1 for a phrase.  NULL and empty texts have no words and no labels.
    """
    return text_function(lambda value: automaton(templates, phrases).report(value or ""), RESULT)(text)
