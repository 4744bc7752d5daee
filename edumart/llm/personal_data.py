"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find addresses, IPs, card and phone numbers in their usual form.  Other forms (``name
(at) host dot org``, a phone number without country code, two numbers that run into each other)
are found by a model.  It scores whole candidate spans, and dynamic programming over the text picks the
spans and kinds that are likeliest together.  A span of the patterns always stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import prepare

KINDS = ["email", "ip", "card", "phone"]
#: Tokens of a span at most.
SPAN_TOKENS = 24
#: Snippets of the corpus in which made-up examples are placed for training.
CONTEXTS = 400
EXAMPLES = 1200
_BUCKETS = 1 << 14

# -- the fixed patterns ------------------------------------------------------------------------------

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match, by kind, then start.  Time grows with the text's length only."""
    found, end = [], 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            end = host.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() < 38 and _is_card(_digits(m[0]))]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


# -- candidate spans and their features --------------------------------------------------------------

_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
# Where a span can be: seven digits close together, four dotted numbers, or an at-sign, also in words.
_ANCHOR = re.compile(
    r"[0-9](?:\W{0,3}[0-9]){6,}|[0-9]+(?:\W{1,3}[0-9]+){3}|@|[(\[{]\s*at\s*[)\]}]|\sat\s+[A-Za-z0-9-]+\s*[(\[{]?\s*dot\b", re.IGNORECASE
)
_CONTEXT = 40


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % _BUCKETS


@lru_cache(maxsize=1 << 16)
def _shape_features(shape: str) -> tuple[int, ...]:
    """Buckets of what a span's shape says: the whole, its signs, its groups and both ends."""
    signs = re.sub(r"[a0-9<>]+", "", shape)
    sizes = re.findall(r"<([0-9]+)>", shape)
    parts = [shape, "signs " + signs, "kinds of signs " + "".join(sorted(set(signs))), "groups " + " ".join(sizes), f"digits {sum(map(int, sizes))}",
             f"number of groups {len(sizes)}", "start " + shape[:2], "end " + shape[-4:], f"letters {'a' in shape}", f"at {'@' in shape}", "any"]
    return tuple(map(_bucket, parts))


class Lattice:
    """The candidate spans of a stretch of text: first and last token, features, and the kinds they can have."""

    def __init__(self, text: str):
        self.tokens = [m.span() for m in _TOKEN.finditer(text)]
        words = [text[a:b] for a, b in self.tokens]
        low = [w.lower() for w in words]
        begin, end, features, possible = [], [], [], []
        for i, word in enumerate(words):
            if not (word.isalnum() or word in "+("):
                continue
            before = f"before {low[i - 1]}" if i else "first"
            glued = "glued" if i and self.tokens[i - 1][1] == self.tokens[i][0] and words[i - 1].isalnum() else "apart"
            shape, digits, groups, at = "", "", [], False
            for j in range(i, min(i + SPAN_TOKENS, len(words))):
                w = words[j]
                if j > i and self.tokens[j - 1][1] < self.tokens[j][0]:
                    shape += " "
                if "0" <= w[0] <= "9":
                    digits += w
                    groups.append(w)
                    shape += f"<{len(w)}>"
                elif low[j] in ("at", "@"):
                    at, shape = True, shape + "@"
                else:
                    shape += "." if low[j] == "dot" else "a" if w.isalpha() else w
                if len(digits) > 19:
                    break
                if not w.isalnum():
                    continue
                letters = "a" in shape
                kinds = (
                    at and letters and "." in shape[shape.rindex("@") :] and shape.count("@") == 1 and shape[0] in "a<",
                    not at and not letters and len(groups) == 4 and all(map(_is_octet, groups)),
                    not at and not letters and _is_card(digits),
                    not at and not letters and 7 <= len(digits) <= 15,
                )
                if not any(kinds):
                    continue
                after = "end" if j + 1 == len(words) else "glued" if self.tokens[j][1] == self.tokens[j + 1][0] else "apart"
                begin.append(i)
                end.append(j + 1)
                possible.append(kinds)
                follows = "" if after == "end" else "." if low[j + 1] == "dot" else low[j + 1][0] if after == "glued" else "word"
                context = before, f"{glued} {after}", f"{after} {follows}", f"last {low[j] if w.isalpha() else ''}"
                features.append((*_shape_features(shape), *map(_bucket, context)))
        self.begin, self.end = np.array(begin, int), np.array(end, int)
        self.features = np.array(features, int) if features else np.zeros((0, 1), int)
        self.possible = np.array(possible, bool).reshape(len(begin), len(KINDS))


class SemiMarkovModel:
    """Weights of span features for every kind; text outside of spans scores zero."""

    def __init__(self):
        self.weights = np.zeros((_BUCKETS, len(KINDS)))
        self._squares = np.full((_BUCKETS, len(KINDS)), 1e-2)

    def _scores(self, lattice: Lattice) -> np.ndarray:
        return np.where(lattice.possible, self.weights[lattice.features].sum(axis=1), -np.inf)

    def best(self, lattice: Lattice) -> list[tuple[int, int, int]]:
        """The likeliest segmentation: (kind, first token, end) of its spans."""
        scores = self._scores(lattice)
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1, initial=-np.inf)
        total, back = np.zeros(len(lattice.tokens) + 1), [None] * (len(lattice.tokens) + 1)
        at = np.searchsorted(lattice.begin, np.arange(len(total) + 1))
        total[1:] = -np.inf
        for i in range(len(total) - 1):
            if total[i] >= total[i + 1]:
                total[i + 1], back[i + 1] = total[i], None
            for k in range(at[i], at[i + 1]):
                if (score := total[i] + tops[k]) > total[j := lattice.end[k]]:
                    total[j], back[j] = score, k
        out, j = [], len(total) - 1
        while j:
            k = back[j]
            if k is not None:
                out.append((int(kinds[k]), int(lattice.begin[k]), int(lattice.end[k])))
            j = j - 1 if k is None else lattice.begin[k]
        return out[::-1]

    def learn(self, lattice: Lattice, truth: set[tuple[int, int, int]], rate: float = 0.3) -> None:
        """One gradient step towards the true spans: expected minus observed features."""
        if not len(lattice.begin):
            return
        scores = self._scores(lattice)
        n = len(lattice.tokens)
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        both = np.logaddexp.reduce(scores, axis=1)
        for j in range(1, n + 1):
            k = lattice.end == j
            ahead[j] = np.logaddexp.reduce(np.append(ahead[lattice.begin[k]] + both[k], ahead[j - 1]))
        for i in range(n - 1, -1, -1):
            k = lattice.begin == i
            behind[i] = np.logaddexp.reduce(np.append(behind[lattice.end[k]] + both[k], behind[i + 1]))
        step = np.exp(ahead[lattice.begin][:, None] + scores + behind[lattice.end][:, None] - ahead[n])
        for k, span in enumerate(zip(lattice.begin.tolist(), lattice.end.tolist(), strict=True)):
            for kind in range(len(KINDS)):
                step[k, kind] -= (kind, *span) in truth
        gradient = np.repeat(step, lattice.features.shape[1], axis=0)
        rows, place = np.unique(lattice.features.ravel(), return_inverse=True)
        summed = np.zeros((len(rows), len(KINDS)))
        np.add.at(summed, place, gradient)
        self._squares[rows] += summed**2
        self.weights[rows] -= rate * summed / np.sqrt(self._squares[rows])


# -- training ----------------------------------------------------------------------------------------


class _Examples:
    """Made-up personal data in many forms, numbers that only look like it, and snippets around them."""

    def __init__(self, contexts: list[str], seed: int):
        self.rng, self.contexts = np.random.default_rng(seed), contexts or ["the"]

    def pick(self, *options: str) -> str:
        return options[self.rng.integers(0, len(options))]

    def number(self, n: int) -> str:
        return "".join(map(str, [self.rng.integers(1, 10), *self.rng.integers(0, 10, n - 1)]))

    def word(self) -> str:
        return "".join(self.rng.choice(list("abcdefghiklmnoprstuvw"), self.rng.integers(2, 9)))

    def card(self, valid: bool = True) -> str:
        digits = self.number(int(self.rng.choice([13, 15, 16, 16, 16, 16, 19])))
        while passes_luhn(digits) != valid:
            digits = self.number(len(digits))
        sign = self.pick("", "", " ", "-", ".", "–", "\xa0")
        return sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))

    def email(self) -> str:
        at, dot = self.pick("@", "@", " @ ", "(at)", " (at) ", " [at] "), self.pick(".", ".", " dot ", "(dot)", " [dot] ", "[.]")
        if "dot" in dot:
            at = self.pick(at, " at ")
        name = self.pick(self.word(), f"{self.word()}.{self.word()}", f"{self.word()}{self.number(2)}", f"{self.word()}.{self.number(2)}", f"{self.word()}_{self.word()}")
        host = [self.word() + self.pick("", "", self.number(1)), *(self.word() for _ in range(self.rng.integers(0, 3))), self.pick("com", "org", "net", "de", "fr", "es", "edu")]
        return name + at + dot.join(host)

    def ip(self, top: int = 256) -> str:
        return self.pick(".", ".", "[.]", " . ").join(str(self.rng.integers(top - 256, top)) for _ in range(4))

    def phone(self) -> str:
        a, b, c = self.number(3), self.number(3), self.number(4)
        local = self.pick(f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"({a}) {b} {c}", f"({a}){b}-{c}")
        return self.pick(local, local, f"+{self.number(1)} {local}", f"+{self.number(2)} {a} {b}{c}", f"00{self.number(2)} {a} {b}{c}")

    def other(self) -> str:
        year, n = self.number(4), lambda k: f"{self.rng.integers(1, k):02}"
        return self.pick(
            self.card(valid=False), self.card(valid=False), self.ip(top=900), f"{year}-{n(13)}-{n(29)} {n(24)}:{n(60)}:{n(60)}", f"{n(29)}.{n(13)}.{year}",
            f"{self.number(1)}.{self.number(3)}.{self.number(3)},{n(99)}", f"{self.number(1)},{self.number(3)},{self.number(3)}", self.number(int(self.rng.integers(7, 13))),
            self.number(25), f"978-{self.number(1)}-{self.number(4)}-{self.number(4)}-{self.number(1)}", f"{year}-{self.number(4)}", f"@{self.word()}",
            f"{self.word()}@{self.word()}", f"{year}, {self.number(4)}, {self.number(4)} {self.number(4)}", "".join(self.rng.choice(list("0123456789abcdef"), 40)),
            f"{self.number(1)}.{self.number(1)}.{self.number(2)}", self.pick(" ", " ", ", ", "-").join(self.number(k) for k in self.rng.integers(1, 4, self.rng.integers(3, 12))),
            f"{self.word()} at {self.word()}. {self.word()}",
        )

    def __iter__(self) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
        """Texts and the (kind, start, end) of their personal data."""
        while True:
            text, spans = self.pick(*self.contexts) + self.pick(" ", " ", ", ", ": "), []
            for _ in range(self.rng.integers(1, 4)):
                kind = int(self.rng.integers(0, 2 * len(KINDS)))
                if kind < len(KINDS):
                    added = (self.email, self.ip, self.card, self.phone)[kind]()
                    spans.append((kind, len(text), len(text) + len(added)))
                else:
                    added = self.other()
                text += added + self.pick(" ", " ", ", ", f" {self.word()} ", self.pick(". ", "!! ", '" ', "### "))
            yield text + self.pick(*self.contexts), spans


def train(docs: DataFrame, contexts: int = CONTEXTS, examples: int = EXAMPLES, seed: int = 0) -> SemiMarkovModel:
    """Learn from ``examples`` made-up spans, placed between at most ``contexts`` short snippets of ``docs``.

    The snippets are those of the documents whose texts have the smallest hashes.  NULL and empty texts give
    none; without any snippet the model still learns the forms.
    """
    prepare(docs.sparkSession)
    text = F.col("text").cast("string")
    snippets = docs.select(F.xxhash64(text).alias("h"), F.substring(text, 1, _CONTEXT).alias("s")).where("s <> ''").orderBy("h", "s").limit(contexts)
    model, made_up = SemiMarkovModel(), iter(_Examples([re.sub(r"[0-9@]", "", r.s) for r in snippets.collect()], seed))
    for text, spans in (next(made_up) for _ in range(examples)):
        lattice = Lattice(text)
        first, end = ({t[side]: i + side for i, t in enumerate(lattice.tokens)} for side in (0, 1))
        model.learn(lattice, {(kind, first[a], end[b]) for kind, a, b in spans})
    return model


# -- finding -----------------------------------------------------------------------------------------


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text that can hold a span, with some text around; parts that touch are one."""
    start, end = None, 0
    for anchor in _ANCHOR.finditer(text):
        a, b = max(0, anchor.start() - _CONTEXT), anchor.end() + _CONTEXT
        while a and not text[a - 1].isspace() and anchor.start() - a < 2 * _CONTEXT:
            a -= 1
        if start is not None and a <= end:
            end = b
            continue
        if start is not None:
            yield start, end
        start, end = a, b
    if start is not None:
        yield start, end


def find_spans(text: str, model: SemiMarkovModel) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, added) of all personal data, by kind, then start; ``added`` marks what only the model found."""
    base = pattern_spans(text)
    found = [(*span, False) for span in base]
    for a, b in _stretches(text):
        lattice = Lattice(text[a:b])
        for kind, i, j in model.best(lattice) if len(lattice.begin) else ():
            start, end = a + lattice.tokens[i][0], a + lattice.tokens[j - 1][1]
            if not any(start < e and s < end for _, s, e in base):
                found.append((KINDS[kind], start, end, True))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


_SPANS = "array<struct<kind:string,start:long,end:long,added:boolean>>"


def personal_data_of(text: Column, model: SemiMarkovModel) -> Column:
    """The spans of a whole text (see ``find_spans``), counted in characters; none for a NULL."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())]))
    names = [field.name for field in kind.value_type]

    @F.arrow_udf(_SPANS)
    def find(column: pa.Array) -> pa.Array:
        texts = (t.as_py() for t in pc.fill_null(column, ""))
        return pa.array([[dict(zip(names, span, strict=True)) for span in find_spans(t, model)] for t in texts], kind)

    return find(text.cast("string"))


def find_personal_data(docs: DataFrame, model: SemiMarkovModel) -> DataFrame:
    """(doc_id, found) of every document; ``found`` lists its spans.  Columns other than doc_id and text aren't read."""
    return docs.select("doc_id", personal_data_of(F.col("text"), model).alias("found"))
