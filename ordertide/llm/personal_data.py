"""Personal data in texts: fixed patterns, and a linear-chain CRF for what they miss."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.frames import map_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

EXAMPLES = (
    # made-up sentences; [kind text] marks personal data
    "please call me at [phone 555-713-2040] after noon",
    "phone: [phone (017) 555-7713] or write",
    "tel [phone 030 5557 7130] daily",
    "my number is [phone 017 555 7713] thanks",
    "call [phone 1-800-555-0199] now",
    "telefon [phone 0171/5557713] abends",
    "write to [email ana(at)mail.example.org] soon",
    "mail [email j.doe[at]example.com] today",
    "contact [email ana.lee (at) example.org] for more",
    "reach bob(at)mail.org or his office",
    "write eva(at)web.net, then wait",
    "send it to [email info@example.org] please",
    "from [ip 10.20.30.40] we saw traffic",
    "paid with card [card 4111 1111 1111 1111] yesterday",
    "card number [card 4111-1111-1111-1111] expires soon",
    "the order 4980781576280449 shipped in 2024",
    "License, Version 2.0. and CC BY-NC 4.0.",
    "version 3. of the text has 120 pages",
    "in 1999 and 2003 there were 12 or 15 cases",
    "token = \"9233a8ecf7c5b09fe5949719b6b82bc4\" is secret",
    "section 4.2.1 shows 3.14 and 2,500 items",
    "between 10-12 and 14-16 on 2025-01-31 at 10:30",
    "a total of 1 234 567 units (3) were sold",
    "[phone 555-713-2040] [phone 555-713-2041] [phone 555-713-2042]",
    "call [phone 555-713-2040,] [phone 555-713-2041,] [phone 555-713-2042] now",
    "[phone 030 5557 7130] [phone 030 5557 7131] [phone 030 5557 7132]",
    "tel [phone 030 5557 7130,] [phone 030 5557 7131,] [phone 030 5557 7132] daily",
    "[phone 017 555 7713] [phone 017 555 7714] [phone 017 555 7715]",
    "[phone (017) 555-7713] [phone (017) 555-7714,] [phone (017) 555-7715]",
    "[phone 0171/5557713] [phone 0171/5557714,] [phone 0171/5557715]",
    "[email ana(at)mail.example.org] [email bea(at)mail.example.org,] [email eva(at)mail.example.org]",
    "[email ana(at)mail.org,] [email bea(at)mail.org] [email eva(at)mail.org]",
    "Ana [phone 030 5557 7130] Bea [phone 030 5557 7131] Eva [phone 030 5557 7132]",
    "[email ana (at) example.org] [email bea (at) example.org,] [email eva (at) example.org]",
    "[card 4111 1111 1111 1111] [card 4111 1111 1111 1111,] [card 4111 1111 1111 1111]",
    "meet at (at) the corner 5 times",
)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(x for x in text if x in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # from each @ outwards: trying every letter of a long word as a start would be quadratic
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the patterns' matches: leftmost, not overlapping within a kind.

    An IP's parts are at most 255; a card has 13 to 19 digits that pass the
    Luhn check; a phone number starts with + and has 9 to 15 digits.
    """
    spans = [(0, start, end) for start, end in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        spans += [(3, *match.span()) for match in PHONE.finditer(text) if 9 <= len(_digits(match[0])) <= 15]
    return spans


TOKEN = re.compile(r"\S+")
ANCHOR = re.compile(r"[0-9@]|[(\[]at[)\]]")
REACH = 4
"""Tokens around one with a digit or an at-sign that the CRF sees; all others are no personal data."""
WINDOW, OVERLAP = 224, 24
"""Tokens tagged at once, and those shown on either side of them; an item has at most 19."""


def token_features(token: str) -> tuple[str, ...]:
    """Shape of a whole token, its digits, and the word if it is one; short tokens are remembered."""
    return _short_token_features(token) if len(token) <= 80 else _token_features(token)


def _token_features(token: str) -> tuple[str, ...]:
    shape = re.sub(r"[A-Z]+", "A", re.sub(r"[a-z]+", "a", re.sub(r"[^\W\d_]", lambda x: "A" if x[0].isupper() else "a", token)))
    runs = re.sub(r"[0-9]+", lambda x: f"<{min(len(x[0]), 9)}>", shape)
    count = sum(x.isdigit() for x in token)
    plain = token.strip(".,:;!?").lower()
    return (f"shape={runs}", f"loose={re.sub(r'[0-9]+', '9', shape)}", f"digits={min(count, 17)}", f"word={plain if plain.isalpha() else ''}")


_short_token_features = functools.lru_cache(maxsize=100_000)(_token_features)


def _sequence_features(tokens: list[str]) -> list[list[str]]:
    own = [token_features(token) for token in tokens]
    edge = ("edge",)
    return [
        [*own[i], *(f"before {x}" for x in (own[i - 1] if i else edge)), *(f"after {x}" for x in (own[i + 1] if i + 1 < len(own) else edge))]
        for i in range(len(own))
    ]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Crf:
    """Linear-chain conditional random field over tags: 0 is none, then two for each kind.

    The odd one begins an item, the even one after it goes on with it, so
    neighbouring items of one kind stay apart.
    """

    def __init__(self, sequences: list[tuple[list[str], list[int]]], rounds: int = 150, rate: float = 0.3, decay: float = 0.01):
        data = [(_sequence_features(tokens), np.array(tags)) for tokens, tags in sequences]
        self.places = {x: i for i, x in enumerate(sorted({x for rows, _ in data for row in rows for x in row}))}
        tags = 2 * len(KINDS) + 1
        self.emit, self.move = np.zeros((len(self.places), tags)), np.zeros((tags, tags))
        sums = [np.full(self.emit.shape, 1e-6), np.full(self.move.shape, 1e-6)]
        coded = [([[self.places[x] for x in row] for row in rows], gold) for rows, gold in data]
        for _ in range(rounds):
            steps = [decay * self.emit, decay * self.move]
            for rows, gold in coded:
                self._add_gradient(rows, gold, steps)
            for weights, total, step in zip((self.emit, self.move), sums, steps):
                total += step**2
                weights -= rate * step / np.sqrt(total)

    def _add_gradient(self, rows: list[list[int]], gold: np.ndarray, steps: list[np.ndarray]) -> None:
        """Expected minus seen counts of one sequence, by the forward-backward recursion."""
        score = np.array([self.emit[row].sum(axis=0) for row in rows])
        ahead, back = score.copy(), np.zeros_like(score)
        for i in range(1, len(rows)):
            ahead[i] += _log_sum(ahead[i - 1][:, None] + self.move, 0)
        for i in range(len(rows) - 2, -1, -1):
            back[i] = _log_sum(self.move + score[i + 1] + back[i + 1], 1)
        whole = _log_sum(ahead[-1], 0)
        belief = np.exp(ahead + back - whole)
        belief[np.arange(len(rows)), gold] -= 1
        for row, part in zip(rows, belief):
            steps[0][row] += part
        for i in range(1, len(rows)):
            steps[1] += np.exp(ahead[i - 1][:, None] + self.move + score[i] + back[i] - whole)
            steps[1][gold[i - 1], gold[i]] -= 1

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """Best tags of many sequences at once: Viterbi over one padded array."""
        if not sequences:
            return []
        sizes = np.array([len(x) for x in sequences])
        score = np.zeros((len(sequences), sizes.max(), len(self.move)))
        for k, tokens in enumerate(sequences):
            for i, row in enumerate(_sequence_features(tokens)):
                score[k, i] = self.emit[[self.places[x] for x in row if x in self.places]].sum(axis=0)
        best, came = score[:, 0], np.zeros(score.shape, np.int64)
        for i in range(1, score.shape[1]):
            ways = best[:, :, None] + self.move
            came[:, i] = ways.argmax(axis=1)
            best = np.where((i < sizes)[:, None], ways.max(axis=1) + score[:, i], best)
        tags = np.zeros(score.shape[:2], np.int64)
        each = np.arange(len(sequences))
        now = best.argmax(axis=1)
        for i in range(score.shape[1] - 1, -1, -1):
            tags[:, i] = now
            now = np.where(i < sizes, came[each, i, now], now)
        return [tags[k, :size] for k, size in enumerate(sizes)]


def read_example(example: str) -> tuple[list[str], list[int]]:
    """Tokens and tags of a sentence in which [kind text] marks personal data."""
    tokens, tags = [], []
    for part in re.split(r"(\[(?:" + "|".join(KINDS) + r") (?:\[at\]|[^\]])*\])", example):
        kind = next((k for k, name in enumerate(KINDS) if part.startswith(f"[{name} ")), None)
        words = (part if kind is None else part[len(KINDS[kind]) + 2 : -1]).split()
        tokens += words
        tags += [0] * len(words) if kind is None else [2 * kind + 1] + [2 * kind + 2] * (len(words) - 1)
    return tokens, tags


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens that lie within reach of a digit or an at-sign."""
    if not ANCHOR.search(text):
        return
    tokens = [match.span() for match in TOKEN.finditer(text)]
    starts = np.array([start for start, _ in tokens])
    marked = np.unique(np.searchsorted(starts, [match.start() for match in ANCHOR.finditer(text)], "right") - 1)
    breaks = np.flatnonzero(np.diff(marked) > 2 * REACH) + 1
    for run in np.split(marked, breaks):
        yield tokens[max(0, run[0] - REACH) : run[-1] + REACH + 1]


def _valid(kind: int, text: str) -> bool:
    digits = _digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+\s?[(\[]at[)\]]\s?[\w-]+(\.[\w-]+)+", text))
    if kind == 2:
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == 3 and 9 <= len(digits) <= 15 and bool(re.fullmatch(r"[0-9 ()./+-]+", text)) and not text.isdigit()


def _items(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(kind, first, last) of the items that a run's tags mark."""
    kinds = (tags + 1) // 2
    cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) | (tags[1:] % 2 == 1)) + 1
    for first, end in zip([0, *cuts], [*cuts, len(tags)]):
        if kinds[first]:
            yield int(kinds[first]) - 1, first, end - 1


def crf_spans(texts: list[str], crf: Crf) -> list[list[tuple[int, int, int]]]:
    """Spans that the CRF tags and that hold what their kind must hold.

    Long runs are tagged in windows. These overlap by more than the longest
    item, and each token has its tag from the window that shows both its sides.
    """
    runs = [(k, run) for k, text in enumerate(texts) for run in _runs(text)]
    tags = [np.zeros(len(run), np.int64) for _, run in runs]
    windows = [(i, start, min(start + WINDOW, len(run))) for i, (_, run) in enumerate(runs) for start in range(0, len(run), WINDOW)]
    windows.sort(key=lambda x: x[2] - x[1])
    for first in range(0, len(windows), 512):
        part = windows[first : first + 512]
        shown = [(runs[i], max(0, start - OVERLAP), end + OVERLAP) for i, start, end in part]
        for (i, start, end), found in zip(part, crf.decode([[texts[k][a:b] for a, b in run[low:high]] for (k, run), low, high in shown])):
            skip = min(start, OVERLAP)
            tags[i][start:end] = found[skip : skip + end - start]
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (k, run), marks in zip(runs, tags):
        for kind, first, last in _items(marks):
            start = run[first][0]
            piece = texts[k][start : run[last][1]].rstrip(".,;:!?|$%&*#")
            if _valid(kind, piece):
                spans[k].append((kind, start, start + len(piece)))
    return spans


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_data(documents: DataFrame, examples: tuple[str, ...] = EXAMPLES) -> DataFrame:
    """Personal data of every whole text: one row per input row.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count the patterns'
    matches and ``base_spans`` lists them as kind:start:end, in code points,
    by kind and start. ``spans`` adds what a CRF trained on the sentences of
    ``examples`` finds elsewhere, such as phone numbers without a plus sign
    and addresses with (at).

    A null or empty text has no spans. Repeated rows stay; other columns are
    ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Crf([read_example(x) for x in examples]))

    def rows(batch: pa.RecordBatch) -> dict:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        out = {f"n_{kind}": [] for kind in KINDS} | {"base_spans": [], "spans": []}
        for text, more in zip(texts, crf_spans(texts, shared.value)):
            base = pattern_spans(text)
            for k, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(x[0] == k for x in base))
            added = [x for x in more if not any(x[1] < end and start < x[2] for _, start, end in base)]
            out["base_spans"].append(_written(base))
            out["spans"].append(_written(base + added))
        return {"doc_id": batch.column("doc_id")} | out

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_texts(docs, rows, f"doc_id long, {counts}, base_spans string, spans string")
