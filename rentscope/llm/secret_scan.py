"""Credentials in texts: patterns, and automata inferred from labelled credentials.

Labelled strings of each class become a prefix tree. States whose continuations
are statistically alike are merged, which leaves a small probabilistic automaton.
Every candidate string of a text is then scored: it is a secret if its format is
likelier among credentials than among ordinary strings.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentscope.llm.words import slices, texts_of

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32
#: What the automata score: strings of this length at least that hold a letter and a digit.
MIN_CANDIDATE = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % MIN_CANDIDATE)

#: Formats to draw labelled credentials from: prefix, characters, length behind the prefix.
_ALL = string.ascii_letters + string.digits
CREDENTIAL_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("", "0123456789abcdef", 32),
    ("", "0123456789abcdef", 40),
    ("", "0123456789abcdef", 64),
    ("", "0123456789ABCDEF", 40),
    ("", _ALL, 32),
    ("", _ALL + "+/", 40),
    ("ghp_", _ALL, 36),
    ("sk_live_", _ALL, 24),
    ("AIza", _ALL + "-_", 35),
    ("eyJ", _ALL + "-_", 60),
]
#: Ordinary long strings: ``w`` stands for a word, ``W`` for one with a capital, ``9`` for a number.
ORDINARY_FORMATS = ["w-w-w-9", "w_w_w_9", "www.w.w.org/w/9.html", "w/w/w-9.txt", "9-9-9-9-9", "9.9.9.9.9", "wwwww9", "WwWwWw9", "W.W.w.9", "w=9-w=9-w=w", "9999-w-w", "w+w+w+9", "W9W9W9wwww", "----w9----"]
EXAMPLES_PER_FORMAT = 60

#: Certainty of the test that keeps two states apart.
_ALPHA = 0.05
#: Log-likelihood per character by which the credential format must lead.
MARGIN = 0.3
_KINDS_OF_CHARACTERS = str.maketrans({c: "9" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else "A" for c in _ALL})

_MARK = np.zeros(256, bool)
_MARK[[*range(48, 58), ord(":"), ord("=")]] = True
_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[[*range(48, 58), *range(97, 103)]] = True


@dataclass
class _State:
    """Strings that pass and that end here, and how many go on to which state, by character."""

    passed: int = 0
    ended: int = 0
    taken: Counter[str] = field(default_factory=Counter)
    moves: dict[str, _State] = field(default_factory=dict)


def _prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.passed += 1
        for symbol in example.translate(_KINDS_OF_CHARACTERS):
            state.taken[symbol] += 1
            state = state.moves.setdefault(symbol, _State())
            state.passed += 1
        state.ended += 1
    return root


def _alike(a: _State, b: _State) -> bool:
    """Whether both states, and all that follows them, agree within what chance explains (Hoeffding's bound)."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        bound = math.sqrt(0.5 * math.log(2 / _ALPHA)) * (1 / math.sqrt(a.passed) + 1 / math.sqrt(b.passed))
        if abs(a.ended / a.passed - b.ended / b.passed) > bound:
            return False
        if any(abs(a.taken[s] / a.passed - b.taken[s] / b.passed) > bound for s in {*a.moves, *b.moves}):
            return False
        pairs += [(a.moves[s], b.moves[s]) for s in a.moves.keys() & b.moves.keys()]
    return True


def _fold(kept: _State, tree: _State) -> None:
    """Adds the counts of a part of the prefix tree to a kept state and to what follows it."""
    pairs = [(kept, tree)]
    while pairs:
        kept, tree = pairs.pop()
        kept.passed += tree.passed
        kept.ended += tree.ended
        kept.taken += tree.taken
        for symbol, follower in tree.moves.items():
            if symbol in kept.moves:
                pairs.append((kept.moves[symbol], follower))
            else:
                kept.moves[symbol] = follower


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str]) -> None:
        root = _prefix_tree(examples)
        kept = [root]
        number = {id(root): 0}
        while edge := next(((state, s) for state in kept for s in sorted(state.moves) if id(state.moves[s]) not in number), None):
            parent, symbol = edge
            state = parent.moves[symbol]
            same = next((k for k in kept if _alike(k, state)), None)
            if same is None:
                number[id(state)] = len(kept)
                kept.append(state)
            else:
                parent.moves[symbol] = same
                _fold(same, state)
        #: For each state the next one and the log-probability by character.
        self.moves = [{s: (number[id(to)], math.log(state.taken[s] / (state.passed + 1))) for s, to in state.moves.items()} for state in kept]

    def log_likelihood(self, text: str) -> float:
        """Per character; one that cannot follow counts as a chance of 1 in 100 and leaves the state."""
        state, total = 0, 0.0
        for symbol in text.translate(_KINDS_OF_CHARACTERS):
            state, part = self.moves[state].get(symbol, (state, -4.6))
            total += part
        return total / max(1, len(text))


def _ordinary(pattern: str, random: Random) -> str:
    """Fills a pattern of ``ORDINARY_FORMATS`` with words of random syllables and numbers."""
    word = lambda: "".join(random.choice("bcdfghlmnprstvw") + random.choice("aeiou") + random.choice(["", "n", "r", "s"]) for _ in range(random.randint(1, 3)))
    fill = {"w": word, "W": lambda: word().capitalize(), "9": lambda: str(random.randint(0, 10 ** random.randint(1, 4)))}
    return "".join(fill[c]() if c in fill else c for c in pattern)


@dataclass
class SecretModel:
    """The automata of credentials and of ordinary strings."""

    credentials: Automaton
    ordinary: Automaton

    def lead(self, text: str) -> float:
        """How much likelier the format is among credentials, per character (natural logarithm)."""
        return self.credentials.log_likelihood(text) - self.ordinary.log_likelihood(text)


def labelled_strings(seed: int = 1) -> list[tuple[str, bool]]:
    """Invented strings to learn from, with whether they stand for credentials."""
    random = Random(seed)
    secret = [(prefix + "".join(random.choices(characters, k=length)), True) for prefix, characters, length in CREDENTIAL_FORMATS for _ in range(EXAMPLES_PER_FORMAT)]
    return secret + [(_ordinary(pattern, random), False) for pattern in ORDINARY_FORMATS for _ in range(EXAMPLES_PER_FORMAT)]


def learn(labelled: Iterable[tuple[str, bool]] | None = None) -> SecretModel:
    """Infers both automata from labelled strings, by default the invented ones."""
    rows = list(labelled_strings() if labelled is None else labelled)
    return SecretModel(Automaton(s for s, secret in rows if secret), Automaton(s for s, secret in rows if not secret))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, begin and end of every pattern match that is long enough."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED] if ":" in text or "=" in text else []
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS] if "AKIA" in text else []
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text) if len(m[0]) >= MIN_HEX]


def find_spans(text: str, model: SecretModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The pattern spans, and further strings in the format of credentials that touch none of them."""
    base = pattern_spans(text)
    more = []
    for m in _CANDIDATE.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and all(m.end() <= a or b <= m.start() for _, a, b in base) and model.lead(m[0]) > MARGIN:
            more.append(("format", m.start(), m.end()))
    return base, more


def _worth_reading(texts: pa.Array) -> np.ndarray:
    """Texts that may hold a secret: those with a digit, ``:``, ``=``, ``AKIA`` or a long run of hexadecimal letters."""
    view = texts_of(texts)
    marks = np.concatenate([[0], np.cumsum(_MARK[view.data])])[view.bounds]
    runs = np.concatenate([[0], np.cumsum(_HEX_BYTE[view.data], dtype=np.int64)])
    long = np.flatnonzero(runs[MIN_HEX:] - runs[:-MIN_HEX] == MIN_HEX) if len(runs) > MIN_HEX else np.zeros(0, np.int64)
    found = np.diff(marks) > 0
    access = np.array([m.start() for m in re.finditer(b"AKIA", view.data)], np.int64)
    found[np.searchsorted(view.bounds, np.concatenate([long, access]), "right") - 1] = True
    return found


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Spans of credentials in every whole text.

    Returns one row per document: ``doc_id``, the number of pattern spans of each kind
    (``n_assign``, ``n_access``, ``n_hex``), ``base_spans`` (those of the patterns) and
    ``spans`` (with those the automata add, of kind ``format``), as ``kind:start:end`` in
    characters, comma-joined in the order of their start. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            found = [find_spans(texts[i].as_py(), model) if worth else ([], []) for i, worth in enumerate(_worth_reading(texts))]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS[:3]]
            base, every = (pa.array([_joined(x) for x in column], pa.string()) for column in ([b for b, _ in found], [b + more for b, more in found]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, base, every], ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")
