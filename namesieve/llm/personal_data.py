"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment card numbers and
international phone numbers. A linear-chain conditional random field over word
shapes adds secrets, account numbers and national phone numbers. It is fitted
to a small labelled table and decoded by Viterbi for a whole batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\S+")

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "account", "contact")
KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)

#: Made-up lines; [kind:...] marks what a line holds.
LABELLED = """
token = "[secret:0f4be1c9a7d25386e0b1f7a96c4d8e2357ab90cf]" was left in the file
the token = "[secret:9b1c77e2d0a84f6b35ce8f1027ad64be91f03d5a]" and more text
access_token: [secret:7d9f2b6ae01c48b5937fd2e6a8c1b04f]
api_key = [secret:sk4f8J2mQ9xT7bLw3ZrV6nYc]
password: [secret:blue42Horse]
the password is [secret:Xk92-plm0]
secret="[secret:a1b2c3d4e5f60718]"
api key [secret:AKX7Q2M9ZT5B3W8R1LPD] for the service
TOKEN = "[secret:4C1E99B7D03FA8526BE7F4A1D2C8093E5F6A7B10]"!! NOW
card [account:4929817365501283] was charged
and then [account:7302918465520917] of the
that [account:5584120936671024] [account:6127734409815526] in it
number [account:8810275534196602]!! AND
account [account:0072918834] at the bank
account no. [account:44-1029-3381-07] since May
IBAN [account:DE44500105175407324931] please
iban: [account:FR7630006000011234567890189]
policy [account:882-190-4471] was renewed
call [contact:(555) 010-7734] today
phone: [contact:555-010-2291] or write
tel. [contact:0171 5550192] after six
mobile [contact:0660 555 01 23] only
fax [contact:(020) 7946 0958]
reach me at [contact:212-555-0147] tomorrow
Licensed under CC BY-NC 4.0.
Licensed under the Apache License, Version 2.0.
the GNU General Public License, version 3.
version 2.4.11 of the tool
in 1998 and 2004 there were
on 2024-05-17 at 10:45 they met
about 300,000 people and 12.50 euros
page 27 of 310
chapter 3 verse 16
it grew by 45% in 7 years
the 3rd and 21st of May
room 101 on floor 5
between 1914-1918 and 1939-1945
a 4x4 matrix of x86_64 code
H2O and CO2 at 20C
route 66 is 3940 km long
the year 2000 problem
10 20 30 40 50
won 3-1 and 2-0
costs $1,299.99 now
MP3 or MP4 files of 700MB
"""


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each pattern, by start and then kind; ends are exclusive."""
    found = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(_small(p) for p in m[0].split("."))]
        found += [Span("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= _digits(m[0]) <= 15]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _emails(text: str) -> Iterator[Span]:
    """Each @ with what can stand before and after it; looking back from the @ keeps long words cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield Span("email", start, done)
        at = text.find("@", done)


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def _is_card(text: str) -> bool:
    if len(text) > 40:  # 19 digits with separators are at most 37 characters
        return False
    digits = [int(c) for c in text if c in "0123456789"]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


class Chain(NamedTuple):
    """Neighbouring words that hold a digit: their places and their features."""

    places: list[tuple[int, int]]
    features: list[list[str]]


def digit_chains(text: str) -> Iterator[Chain]:
    """Only words with a digit can carry a label, so each run of them can be labelled on its own."""
    digit = DIGIT.search(text)
    while digit:
        start = text.rfind("\n", 0, digit.start()) + 1
        end = text.find("\n", digit.end())
        end = len(text) if end < 0 else end
        words = [m for m in WORD.finditer(text, start, end)]
        plain = [m[0].lower().strip("\"'=:.,;!?()[]#$%&*|")[:20] for m in words]
        places, features = [], []
        for k, word in enumerate(words):
            if DIGIT.search(word[0]):
                places.append(word.span())
                near = (plain[k - 1] if k else "", plain[k - 2] if k > 1 else "", plain[k + 1] if k + 1 < len(plain) else "")
                features.append(_features(word[0], *near))
            elif places:
                yield Chain(places, features)
                places, features = [], []
        if places:
            yield Chain(places, features)
        digit = DIGIT.search(text, end)


def _features(word: str, before: str, before_that: str, after: str) -> list[str]:
    core = word.strip("\"'=:.,;!?[]#$%&*|")
    digits, letters = _digits(core[:64]), sum(c.isalpha() for c in core[:64])
    others = "".join(sorted(set(re.sub(r"[^\W_]", "", core[:64]))))
    kind = ("d" if digits else "") + ("a" if letters else "")
    turns = len(re.findall(r"[0-9]+", core[:64]))
    named = next((k for k in ("token", "key", "password", "secret", "iban") if k in word.lower()), "")
    size = min(len(core), 40) // 4
    digit_word = lambda w: "#" if DIGIT.search(w) else w
    return [
        "always",
        f"kind {kind} {others}",
        f"kind {kind} size {size}",
        f"digits {min(digits, 16)} {bool(letters)}",
        f"turns {min(turns, 4)} {kind}",
        f"named {named}",
        f"before {digit_word(before)}",
        f"before that {digit_word(before_that)}",
        f"after {digit_word(after)}",
        f"quoted {word[:1] == chr(34)} {size > 2}",
    ]


class RandomField:
    """A linear-chain conditional random field with one label per kind and one for everything else."""

    def __init__(self, rate: float = 0.1, decay: float = 0.003, steps: int = 250):
        self.labels = ("", *LEARNED_KINDS)
        self.names: dict[str, int] = {}
        self.rate, self.decay, self.steps = rate, decay, steps

    def fit(self, chains: Sequence[Chain], labels: Sequence[Sequence[str]]) -> RandomField:
        """Maximise the labels' likelihood, with a penalty on large weights, by adaptive gradient steps."""
        for chain in chains:
            for name in (n for features in chain.features for n in features):
                self.names.setdefault(name, len(self.names))
        k = len(self.labels)
        self.weights, self.moves = np.zeros((len(self.names), k)), np.zeros((k, k))
        index = [[[self.names[n] for n in f] for f in c.features] for c in chains]
        gold = [[self.labels.index(x) for x in row] for row in labels]
        squares = [np.full_like(p, 1e-8) for p in (self.weights, self.moves)]
        for _ in range(self.steps):
            steps = [-self.decay * self.weights, -self.decay * self.moves]
            for rows, truth in zip(index, gold):
                scores = np.array([self.weights[row].sum(axis=0) for row in rows])
                single, pairs = self._marginals(scores)
                for row, label, share in zip(rows, truth, single):
                    steps[0][row] -= share
                    steps[0][row, label] += 1
                steps[1] -= pairs
                np.add.at(steps[1], (truth[:-1], truth[1:]), 1)
            for parameter, step, square in zip((self.weights, self.moves), steps, squares):
                square += step**2
                parameter += self.rate * step / np.sqrt(square)
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each label's share at each place, and each pair's share over all neighbours (forward-backward)."""
        n = len(scores)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, n):
            ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + self.moves, axis=0)
        for t in range(n - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.moves + scores[t + 1] + back[t + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = np.zeros_like(self.moves)
        for t in range(1, n):
            pairs += np.exp(ahead[t - 1][:, None] + self.moves + scores[t] + back[t] - total)
        return np.exp(ahead + back - total), pairs

    def decode(self, chains: Sequence[Chain]) -> list[list[str]]:
        """The most likely labels of each chain: Viterbi over all chains side by side, longest first."""
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i].features))
        lengths = np.array([len(chains[i].features) for i in order])
        best, steps = np.zeros((len(chains), len(self.labels))), []
        for t in range(lengths[0] if len(chains) else 0):
            active = int((lengths > t).sum())
            scores = np.array(
                [self.weights[[self.names[n] for n in chains[i].features[t] if n in self.names]].sum(axis=0) for i in order[:active]]
            )
            if t:
                ways = best[:active, :, None] + self.moves
                steps.append(ways.argmax(axis=1))
                scores += ways.max(axis=1)
            best[:active] = scores
        found: list[list[str]] = [[]] * len(chains)
        for row, i in enumerate(order):
            path = [int(best[row].argmax())]
            for t in range(lengths[row] - 2, -1, -1):
                path.append(int(steps[t][row, path[-1]]))
            found[i] = [self.labels[x] for x in reversed(path)]
        return found


def labelled_chains(table: str = LABELLED) -> tuple[list[Chain], list[list[str]]]:
    """Chains and labels from lines in which [kind:...] marks a span."""
    chains, labels = [], []
    for line in filter(None, table.split("\n")):
        text, spans = "", []
        for part in re.split(r"(\[\w+:[^\]]+\])", line):
            mark = re.fullmatch(r"\[(\w+):([^\]]+)\]", part)
            if mark:
                spans.append((len(text), len(text) + len(mark[2]), mark[1]))
            text += mark[2] if mark else part
        for chain in digit_chains(text):
            chains.append(chain)
            labels.append([next((k for a, b, k in spans if a < end and start < b), "") for start, end in chain.places])
    return chains, labels


def learned_spans(texts: Sequence[str], field: RandomField) -> list[list[Span]]:
    """Per text, what the random field finds: neighbouring words of one kind, without outer punctuation."""
    chains = [(i, chain) for i, text in enumerate(texts) for chain in digit_chains(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, chain), labels in zip(chains, field.decode([c for _, c in chains])):
        last = ""
        for (start, end), kind in zip(chain.places, labels):
            word = texts[i][start:end]
            key = re.match(r"""[^"'=:]*[=:]+""", word)
            start += key.end() if key and kind == "secret" and key.end() < len(word) else 0
            word = texts[i][start:end]
            start += len(word) - len(word.lstrip("\"'=:#$%&*|[!?.,;"))
            end -= len(word) - len(word.rstrip("\"'=:#$%&*|]!?.,;"))
            if kind and start < end:
                if kind == last == "contact":
                    start = found[i].pop().start
                found[i].append(Span(kind, start, end))
            last = kind
    return found


def personal_data(text: str | Column, table: str = LABELLED) -> Column:
    """All spans of a text as an array of (kind, start, end), by start.

    Places count code points and ends are exclusive. ``email``, ``ip``, ``card`` and
    ``phone`` come from the patterns alone; a learned span that overlaps one of
    them is left out. NULL and empty texts have no spans.
    """
    field = RandomField().fit(*labelled_chains(table))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find(batch: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(batch), 256):
            texts = [t or "" for t in batch.slice(at, 256).to_pylist()]
            for text, learned in zip(texts, learned_spans(texts, field)):
                sure = pattern_spans(text)
                free = _free(learned, sure) if learned else []
                rows.append([s._asdict() for s in _ordered(sure + free)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return find(text)


def _free(learned: list[Span], sure: list[Span]) -> list[Span]:
    """The learned spans that overlap none of the sure ones; both are in order of their starts."""
    free, furthest, at = [], 0, 0
    for span in learned:
        while at < len(sure) and sure[at].start < span.end:
            furthest = max(furthest, sure[at].end)
            at += 1
        if furthest <= span.start:
            free.append(span)
    return free


def listed(spans: str | Column, kinds: Sequence[str] = KINDS) -> Column:
    """Spans of the given kinds as text: kind:start:end, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for value, places in zip(texts.to_pylist(), found.to_pylist()):
            parts, done = [], 0
            for place in places or []:
                if place["end"] > done:
                    parts += [value[done : max(done, place["start"])], f"[{place['kind']}]"]
                    done = place["end"]
            rows.append(None if value is None else "".join(parts) + value[done:])
        return pa.array(rows, pa.string())

    return redact(F.col(text), F.col(spans))
