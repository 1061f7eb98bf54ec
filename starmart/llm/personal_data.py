"""Personal data in texts: rules for well-formed identifiers, boosted trees for the rest.

Four kinds have exact rules (e-mail address, IPv4 address, payment card, phone
number) and are always reported.  For everything without a fixed form, generous
generators propose spans: any token that mixes digits with other characters, whole
and cut at each kind of separator; IPv6 addresses; any value that follows a word
like "password"; and any longer number.  Gradient-boosted trees score each proposal
from its format and the words before it, and a threshold calibrated per generator
on held-out examples decides.  Proposals may overlap; the likeliest wins, and none
replaces a rule's span.

The trees are trained here with Spark ML on examples that this module makes up,
so training needs no labelled documents and gives the same model everywhere.
"""

from __future__ import annotations

import ipaddress
import math
import random
import re
from collections import Counter
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.workers import text_function

BASE_KINDS = ("email", "ip", "card", "phone")
PROPOSED_KINDS = ("secret", "password", "number")
KINDS = (*BASE_KINDS, *PROPOSED_KINDS)

LOCAL_PART = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Every number-like identifier lies within one such run, so only runs are searched further.
NUMBER_RUN = re.compile(r"[+0-9][\x20().+0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LONG_NUMBER = re.compile(r"(?<!\w)[0-9(](?:[\x20()./-]{0,2}[0-9]){6,}+(?!\w)")
EDGES = ".,;:!?()[]{}<>\"'"

# A run without white space that holds a digit.  Matches start only where a run does, so the time stays linear.
CHUNK = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
# Pieces of a chunk, cut at more and more kinds of separators; "=" at the end of a piece pads it and belongs to it.
OUTER = r"\s\"'`\\,;&?#|<>(){}\[\]"
PIECES = (
    re.compile(rf"[^{OUTER}]+"),
    re.compile(rf"[^{OUTER}=]+(?:=++(?![^{OUTER}]))?"),
    re.compile(rf"[^{OUTER}=:@]+(?:=++(?![^{OUTER}]))?"),
)
LOWER_RUN = re.compile("[a-z]{3,}")  # few and long in names made of words
URL_PATH = re.compile(r"(?<=://)[^\s?#\"'<>]+")
PATH_PART = re.compile(r"[^/]+")
IPV6 = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f:][0-9A-Fa-f:.]{5,44}+(?!\w)")

# Words before a value that tell what it is.
PASSWORD_WORDS = ("password", "passwd", "passwort", "passphrase", "pwd", "kennwort", "contraseña", "mot de passe")
SECRET_WORDS = (*PASSWORD_WORDS, "secret", "token", "key", "credential")
CONTACT_WORDS = ("tel", "phone", "call", "mobile", "fax", "ssn", "account", "passport", "iban", "id")
JOINT = r"[\"'\])]{0,2}\s{0,3}(?:[:=]>?|\b(?:is|ist|est|es)\b)\s{0,3}"
NAMED_VALUE = re.compile(rf"(?i)(?:{'|'.join(SECRET_WORDS)})s?{JOINT}(?:\"([^\"\n]{{4,400}})\"|'([^'\n]{{4,400}})'|([^{OUTER}]\S*))")
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
NAMED = re.compile(rf"({'|'.join(SECRET_WORDS)})s?{JOINT}[\"']?$")

Span = tuple[int, int, str]  # start, end, kind


def luhn_valid(digits: str) -> bool:
    """The checksum that payment card numbers satisfy."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, found from each @ outwards: the time stays linear in texts without spaces."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans of the four kinds with exact rules, by start and then kind."""
    found = emails(text)
    for run in NUMBER_RUN.finditer(text):
        begin, end = run.span()
        if end - begin < 7:
            continue
        for m in IP.finditer(text, begin, end):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text, begin, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text, begin, end):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its ends."""
    while start < end and text[start] in EDGES:
        start += 1
    while end > start and text[end - 1] in EDGES:
        end -= 1
    return start, end


def is_ipv6(value: str) -> bool:
    if value.count(":") < 2:
        return False
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def mixed_values(text: str) -> set[tuple[int, int]]:
    """Spans of letters and digits in each chunk: the whole chunk, its pieces, path parts of URLs, IPv6 addresses."""
    found, addresses = set(), set()
    for chunk in CHUNK.finditer(text):
        begin, end = chunk.span()
        spans = {(begin, end)}
        for pieces in PIECES:
            spans.update(m.span() for m in pieces.finditer(text, begin, end))
        for path in URL_PATH.finditer(text, begin, end):
            spans.update(m.span() for m in PATH_PART.finditer(text, *path.span()))
        for span in spans:
            start, stop = trimmed(text, *span)
            if stop - start >= 10 and DIGITS.search(text, start, stop) and any(map(str.isalpha, text[start:stop])):
                found.add((start, stop))
        if text.count(":", begin, end) > 1:
            for m in IPV6.finditer(text, begin, end):
                # A single colon at either end is punctuation, a double one belongs to the address.
                start = m.start() + (m[0][0] == ":" != m[0][1])
                stop = start + len(text[start : m.end()].rstrip("."))
                stop -= text[stop - 1] == ":" != text[stop - 2]
                if is_ipv6(text[start:stop]) and DIGITS.search(text, start, stop):
                    addresses.add((start, stop))
    return found | addresses


def named_values(text: str) -> set[tuple[int, int]]:
    """Spans that follow a word for a secret, with or without digits: up to the closing quote, a separator or white space."""
    lowered, found = text.lower(), set()
    if not any(word in lowered for word in SECRET_WORDS):
        return found
    for m in NAMED_VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(text[start:end].rstrip(".,;:"))
            if piece := PIECES[0].match(text, start, end):
                found.add(piece.span())
        found.add((start, end))
    return {(start, end) for start, end in found if end - start >= 4}


def proposals(text: str) -> list[Span]:
    """Generous, possibly overlapping spans that may hold other personal data."""
    mixed = mixed_values(text)
    found = [(*span, "secret") for span in sorted(mixed)]
    found += [(*span, "password") for span in sorted(named_values(text) - mixed)]
    return found + [(*m.span(), "number") for m in LONG_NUMBER.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a span and hints from the 24 characters before it."""
    start, end, kind = span
    value, before = text[start:end], text[max(0, start - 24) : start].lower()
    n = len(value)
    counts = Counter(value)
    classes = [0 if c.isdigit() else 1 if c.isupper() else 2 if c.isalpha() else 3 for c in value]
    name = NAMED.search(before)
    return [
        float(PROPOSED_KINDS.index(kind)),
        float(min(n, 200)),
        classes.count(0) / n,
        classes.count(1) / n,
        classes.count(2) / n,
        classes.count(3) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(a != b for a, b in zip(classes, classes[1:])) / n,
        float(set(value) <= set("0123456789abcdef")),
        float(any(w in before for w in SECRET_WORDS)),
        float(any(re.search(rf"\b{w}\b", before) for w in CONTACT_WORDS)),
        float(before.rstrip("\"' ").endswith(("=", ":"))),
        0.0 if not name else 2.0 if name[1] in PASSWORD_WORDS else 1.0,
        float(sum(c in "\"'`,;&?{}<>=" for c in value.rstrip("="))),
        float(":" in value or "/" in value),
        float(is_ipv6(value)),
        float(UUID.fullmatch(value) is not None),
        len(LOWER_RUN.findall(value)) / n,
        float(text[end : end + 1] in ("=", ":", "@")),
    ]


def made_up_examples(count: int, seed: int = 7) -> list[tuple[str, int, int]]:
    """Invented lines with the span of their personal or secret value, an empty one in harmless lines."""
    rng = random.Random(seed)

    def some(chars: str, low: int, high: int) -> str:
        return "".join(rng.choice(chars) for _ in range(rng.randint(low, high)))

    digits, hexes, letters = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    upper = letters.upper()
    mark = "\0"  # stands on both sides of the value

    def secret() -> str:
        return rng.choice(
            [
                lambda: some(hexes, 12, 40),
                lambda: some(letters + upper + digits, 16, 40),
                lambda: some(letters + upper + digits + "+/", 20, 60) + rng.choice(["", "=", "=="]),
            ]
        )()

    def name() -> str:
        return rng.choice([*SECRET_WORDS, "api_key", "access_token", "client_secret", "db_password"])

    def field() -> str:
        return rng.choice([f'"{some(letters, 2, 8)}":{some(digits, 1, 6)}', f'"{some(letters, 2, 8)}":"{some(letters, 3, 12)}"'])

    def address() -> str:
        groups = [some(hexes, 1, 4) for _ in range(8)]
        cut = rng.randint(1, 6)
        return rng.choice([":".join(groups), ":".join(groups[:cut]) + "::" + ":".join(groups[cut + 1 :][: rng.randint(1, 3)])])

    def chosen_word() -> str:
        return rng.choice([some(letters, 5, 14), some(letters + upper, 6, 16), some(letters + upper + "!$%*-_.", 8, 16) + "x"])

    personal = [
        lambda: f"{mark}AKIA{some(upper + digits, 16, 16)}{mark}",
        lambda: f"{name()}{rng.choice(['=', ': ', ' = '])}{mark}{secret()}{mark}",
        lambda: f'{name()}{rng.choice(["=", ": ", " = "])}"{mark}{secret()}{mark}"',
        lambda: f'{{{field()},"{name()}":"{mark}{secret()}{mark}",{field()}}}',
        lambda: f'{{"{name()}":"{mark}{secret()}{mark}",{field()}}}',
        lambda: f"https://{some(letters, 5, 12)}.example/{some(letters, 3, 9)}?{name()}={mark}{secret()}{mark}&{some(letters, 1, 5)}={some(digits, 1, 4)}",
        lambda: f"{mark}{rng.choice(['sk-', 'ghp_', ''])}{some(letters + upper + digits, 30, 40)}{mark}",
        lambda: f"{rng.choice(['', 'ip=', 'from ', '['])}{mark}{address()}{mark}",
        lambda: f"{rng.choice(PASSWORD_WORDS)}{rng.choice(['=', ': ', ':', ' = '])}{mark}{chosen_word()}{mark}",
        lambda: f'"{rng.choice(PASSWORD_WORDS)}":"{mark}{chosen_word()}{mark}",{field()}',
        lambda: f"{name()}{rng.choice(['=', ': ', ' is '])}{mark}{some(letters + upper, 14, 30)}{mark}",
        lambda: f"{rng.choice(PASSWORD_WORDS)}{rng.choice(['=', ': ', ' is '])}{mark}{some(letters, 3, 10)}{some(digits, 1, 4)}{mark}",
        lambda: f"call {mark}{some(digits, 3, 3)}-{some(digits, 3, 3)}-{some(digits, 4, 4)}{mark}",
        lambda: f"tel {mark}0{some(digits, 2, 4)} {some(digits, 6, 8)}{mark}",
        lambda: f"ssn {mark}{some(digits, 3, 3)}-{some(digits, 2, 2)}-{some(digits, 4, 4)}{mark}",
        lambda: f"iban {mark}DE{some(digits, 20, 20)}{mark}",
    ]
    harmless = [
        lambda: f"20{some(digits, 2, 2)}-0{some('123456789', 1, 1)}-1{some(digits, 1, 1)} 12:{some('12345', 1, 1)}0",
        lambda: f"20{some(digits, 2, 2)}-0{some('123456789', 1, 1)}-1{some(digits, 1, 1)}T12:30:00Z",
        lambda: some(digits, 7, 30),
        lambda: " ".join(some(digits, 1, 4) for _ in range(rng.randint(4, 12))),
        lambda: f"{some(letters, 4, 12)}-{some(letters, 3, 10)}-{some(digits, 1, 4)}",
        lambda: f"{some(letters, 9, 16)}{some(digits, 1, 4)}",
        lambda: "-".join(some(hexes, n, n) for n in (8, 4, 4, 4, 12)),
        lambda: "".join(some(letters, 3, 10).capitalize() + rng.choice(["", "", some(digits, 1, 1)]) for _ in range(rng.randint(2, 5))) + "2",
        lambda: f"https://{some(letters, 5, 12)}.example/{some(letters, 3, 9)}/{some(digits, 1, 6)}",
        lambda: f"https://{some(letters, 5, 12)}.example/{some(letters, 6, 12)}-{some(digits, 1, 4)}?page={some(digits, 1, 3)}&q={some(letters, 8, 14)}{some(digits, 1, 2)}",
        lambda: f"{{{field()},{field()},{field()}}}",
        lambda: f"v{some(digits, 1, 2)}.{some(digits, 1, 2)}.{some(digits, 1, 2)}-release.{some(digits, 1, 2)}",
        lambda: f"{some(digits, 1, 3)},{some(digits, 3, 3)},{some(digits, 3, 3)}.{some(digits, 2, 2)}",
        lambda: f"{some(digits, 1, 2)}x{some(letters, 8, 14)}",
        lambda: f"{rng.choice(['key', 'token', 'secret'])}{rng.choice([': ', ' is '])}{some(letters, 2, 10)} {some(letters, 2, 10)}",
        lambda: f"{rng.choice(PASSWORD_WORDS)} is {some(letters, 2, 10)} {some(letters, 2, 10)}",
    ]
    lines = []
    for i in range(count):
        filler = "".join(some(letters, 1, 10) + " " for _ in range(rng.randint(0, 5)))
        before, *value = (filler + rng.choice(personal if i % 2 else harmless)()).split(mark)
        line = before + "".join(value)
        lines.append((line, len(before), len(before) + len(value[0]) if value else len(before)))
    return lines


def _nested(node) -> float | tuple:
    """A Spark ML tree node as nested (feature, threshold, left, right) tuples; a leaf is its value."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nested(node.leftChild()), _nested(node.rightChild())


class SpanScorer:
    """Probability that a proposed span is personal, and the threshold for each generator."""

    def __init__(self, trees: list[tuple[float, float | tuple]], thresholds: dict[str, float]):
        self.trees = trees
        self.thresholds = thresholds

    def probability(self, values: list[float]) -> float:
        margin = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if values[node[0]] <= node[1] else node[3]
            margin += weight * node
        return 1 / (1 + math.exp(-2 * margin))

    def all_spans(self, text: str) -> list[Span]:
        """Rule spans and accepted proposals, by start and then kind."""
        kept, taken, scored = rule_spans(text), [], []
        covered = bytearray(len(text))  # 1 at each position inside a span, so overlap checks stay linear in long texts

        def free(span: Span) -> bool:
            return covered.find(1, span[0], span[1]) < 0

        def cover(span: Span) -> None:
            covered[span[0] : span[1]] = b"\1" * (span[1] - span[0])

        for span in kept:
            cover(span)
        for span in filter(free, proposals(text)):
            chance = self.probability(features(text, span))
            if chance >= self.thresholds[span[2]]:
                scored.append((-chance, span))
        for _, span in sorted(scored):
            if free(span):
                cover(span)
                taken.append(span)
        return sorted(kept + taken, key=lambda s: (s[0], KINDS.index(s[2])))


@lru_cache(maxsize=4)
def _trained(_application: str, count: int, precision: float) -> SpanScorer:
    spark = SparkSession.active()
    rows = []
    for i, (line, start, end) in enumerate(made_up_examples(count)):
        # Only the exact value is right, so that the trees prefer it to the proposals that overlap it.
        # All proposals of a line are either learned from or held out.
        rows += [(float(span[:2] == (start, end)), features(line, span), span[2], i % 3 == 0) for span in proposals(line)]
    train = [row[:3] for row in rows if not row[3]]
    table = spark.createDataFrame([(y, Vectors.dense(x)) for y, x, _ in train], ["label", "features"])
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(table.coalesce(1))
    trees = [(w, _nested(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
    scorer = SpanScorer(trees, {})
    for kind in PROPOSED_KINDS:
        held_out = sorted(((scorer.probability(x), y) for y, x, k, held in rows if held and k == kind), reverse=True)
        scorer.thresholds[kind] = calibrated_threshold(held_out, precision)
    return scorer


def calibrated_threshold(scored: list[tuple[float, float]], precision: float) -> float:
    """The lowest score, at least one half, down to which the given share of examples is personal.

    ``scored`` holds (probability, label), highest first; 1.01 if no score qualifies.
    """
    best, right = 1.01, 0.0
    for i, (score, label) in enumerate(scored, 1):
        right += label
        last_of_ties = i == len(scored) or scored[i][0] < score
        if last_of_ties and score >= 0.5 and right / i >= precision:
            best = score
    return best


def train_scorer(spark: SparkSession, examples: int = 4000, precision: float = 0.99) -> SpanScorer:
    """Boosted trees fitted on ``examples`` made-up lines, thresholds on a held-out third of them."""
    return _trained(spark.sparkContext.applicationId, examples, precision)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def spans_column(text: Column, scorer: SpanScorer) -> Column:
    """Struct of ``base`` (rule spans) and ``spans`` (all), each written kind:start:end, comma-joined.

    Positions count code points; ends are exclusive.  NULL and empty texts have no spans.
    """

    def find(value: str | None) -> tuple[str, str]:
        spans = scorer.all_spans(value or "")
        return _written([s for s in spans if s[2] in BASE_KINDS]), _written(spans)

    return text_function(find, "base string, spans string")(text)


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with each span, or overlapping group of spans, replaced by its first kind in brackets."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced by markers; NULL texts stay NULL."""
    scorer = train_scorer(docs.sparkSession)

    def clean(value: str | None) -> str | None:
        return value and redact_text(value, scorer.all_spans(value))

    return docs.withColumn(text, text_function(clean, "string")(F.col(text)))
