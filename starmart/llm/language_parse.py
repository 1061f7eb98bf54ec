"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a reference text.
A word is cut into phrases, each the longest piece that the reference contains;
familiar words need one or two, foreign ones many.  The language whose phrases
cost the fewest bits per character wins.  A phrase costs about the logarithm of
the reference's length, which makes references of different lengths comparable.

Phrases end at word ends, so a word's costs are worked out once and remembered.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.workers import text_function

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 400_000


class SuffixAutomaton:
    """All substrings of a text: following characters from state 0 succeeds exactly for them."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state = self._add({}, link, length, length[last] + 1)
            at = last
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = state
                at = link[at]
            if at >= 0:
                target = self.next[at][char]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = self._add(dict(self.next[target]), link, length, length[at] + 1)
                    link[copy] = link[target]
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            else:
                link[state] = 0
            last = state

    def _add(self, edges: dict[str, int], link: list[int], length: list[int], size: int) -> int:
        self.next.append(edges)
        link.append(0)
        length.append(size)
        return len(link) - 1

    def phrases(self, word: str) -> int:
        """Into how many longest known pieces a word falls; an unknown character is a piece of its own."""
        edges, count, state = self.next, 0, 0
        for char in word:
            follow = edges[state].get(char)
            if not state or follow is None:
                count += 1
            state = edges[0].get(char, 0) if follow is None else follow
        return count


class LanguageParser:
    """Scores texts against the reference text of each language."""

    def __init__(self, references: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in references]
        self.automata = [SuffixAutomaton(text) for _, text in references]
        self.cost = [math.log2(len(text) + 2) for _, text in references]
        self.seen: dict[str, int] = {}

    def predict(self, text: str) -> tuple[str, float]:
        words = WORD.findall(text.lower())
        # Signs like ½ and Ⅷ count as word characters but are no letters.
        if not self.languages or not any(char.isalpha() for word in words for char in word):
            return UNKNOWN, 0.0
        seen = self.seen
        if len(seen) > CACHED_WORDS:
            seen.clear()
        for word in set(words):
            if word not in seen:
                # One integer carries the phrase counts of all languages, 40 bits each, so texts add up in one pass.
                spaced = f" {word} "
                seen[word] = sum(a.phrases(spaced) << (40 * i) for i, a in enumerate(self.automata))
        total = sum(map(seen.__getitem__, words))
        characters = sum(map(len, words)) + len(words)
        bits = [(total >> (40 * i) & (1 << 40) - 1) * cost / characters for i, cost in enumerate(self.cost)]
        best = min(range(len(bits)), key=bits.__getitem__)
        # Share of the winner if each language's chance halves with every bit it needs more per character.
        return self.languages[best], 1 / sum(2 ** min(50, 4 * (bits[best] - b)) for b in bits)


@lru_cache(maxsize=2)
def parser(references: tuple) -> LanguageParser:
    """One LanguageParser per worker process, kept between tasks."""
    return LanguageParser(references)


def reference_texts(
    labelled: DataFrame, text: str = "text", lang: str = "lang", pieces: int = 60, characters: int = 500
) -> tuple[tuple[str, str], ...]:
    """Lower-cased reference text per language from a bounded sample of labelled texts.

    Whole texts are cut into pieces of up to ``characters`` characters, and up to
    ``pieces`` distinct ones per language are picked by a hash, from any place in a
    text.  Copies count once, and every language with a text keeps at least one piece.
    Rows without a label and pieces without letters don't take part.
    """
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{characters}}}"), F.lit(0))
    usable = labelled.where(F.col(lang).isNotNull()).select(lang, F.explode(cut).alias("piece")).where(F.col("piece").rlike(r"\p{L}"))
    piece = F.col("piece")
    order = F.pmod(F.xxhash64(piece), F.lit(1 << 30)) / float(1 << 30)
    # An estimate is enough: twice as many pieces as needed are drawn.
    counts = usable.groupBy(lang).agg(F.approx_count_distinct(order).alias("count"), F.min(order).alias("first"))
    # One row per language; the references of all languages have to fit in every worker anyway.
    few = F.broadcast(counts.select(F.col(lang).alias("lang"), "count", "first"))
    picked = usable.select(F.col(lang).alias("lang"), piece, order.alias("place")).join(few, "lang")
    drawn = (F.col("place") * F.col("count") < 2 * pieces) | (F.col("place") == F.col("first"))
    rows = picked.where(drawn).groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_set(F.struct("place", "piece"))), 1, pieces).alias("rows")
    )
    found = [(r["lang"], " ".join(WORD.findall(" ".join(x["piece"] for x in r["rows"]).lower()))) for r in rows.collect()]
    return tuple(sorted((language, f" {words} ") for language, words in found if words))


def language_column(text: Column, references: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 for a text without letters or NULL."""
    return text_function(lambda value: parser(references).predict(value or ""), "lang_pred string, score double")(text)
