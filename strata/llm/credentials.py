"""Secrets in text: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments, access keys and long hexadecimal strings.  The random
field finds what stands in running text or has another form: it tags every token as the
begin, inside or outside of a secret, by its shape, its neighbours and the kind of file.
"""

from __future__ import annotations

import hashlib
import random
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import read_table

KINDS = ("assign", "access", "hex")
ADDED = "secret"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Text between white space that has a digit, or a capital after a small letter.  Tokens of
# any other text are always outside, so every run of such pieces is a chain of its own.
_PIECE = r"(?:[^\s0-9A-Z]|(?<![a-z])[A-Z])*+[0-9A-Z]\S*+"
_CHAIN = re.compile(rf"(?<!\S){_PIECE}(?:\s++{_PIECE})*+")
_PART = re.compile(r"\S+")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_WORD = re.compile(r"[^\W\d_]+")
_SWITCH = re.compile(r"[a-zA-Z][0-9]|[0-9][a-zA-Z]|[a-z][A-Z]")
_SETTING = re.compile(r"^[ \t]*[\w.\"'-]+[ \t]*[:=]", re.MULTILINE)

# Words that announce a secret.
CUES = frozenset("password passwd passphrase passcode pwd pass secret token key apikey bearer credential credentials auth authorization private".split())
CUE_REACH = 4

OUTSIDE, BEGIN, INSIDE = range(3)
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all pattern matches, by start, then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[1], (*KINDS, ADDED).index(span[0])


def _size(n: int, *steps: int) -> str:
    return next((f"up to {s}" for s in steps if n <= s), f"over {steps[-1]}")


def file_features(text: str) -> tuple[str, ...]:
    """What the whole text says about each of its tokens."""
    lines = text.count("\n") + 1
    settings = sum(1 for _ in _SETTING.finditer(text))
    return ("file of settings" if settings * 3 > lines else "file of prose",)


def _piece_features(piece: str) -> tuple[str, ...]:
    """What the text between two white spaces says about each of its tokens."""
    if "@" in piece or "://" in piece:
        return ("piece: address",)
    if not re.search(r"[^\W\d_]", piece):
        return ("piece: number",)
    classes = sum(bool(re.search(c, piece)) for c in ("[a-z]", "[A-Z]", "[0-9]"))
    length, switches = _size(len(piece), 5, 9, 15, 23), _size(sum(1 for _ in _SWITCH.finditer(piece)), 0, 1, 3, 6)
    return f"piece: length {length}", f"piece: switches {switches}", f"piece: {classes} classes", f"piece: {length}, {switches}"


def _kind(token: str) -> str:
    if not token[0].isalnum() and token[0] != "_":
        return token if token in "-_.:/=+\"'(),@" else "symbol"
    return "digits" if token.isdigit() else "letters" if token.isalpha() else "mixed"


def chain_tokens(text: str, start: int, end: int, whole: tuple[str, ...]) -> Iterator[tuple[int, int, list[str]]]:
    """``(start, end, features)`` of every token of a chain."""
    heard = deque((w.lower() in CUES for w in _WORD.findall(text, max(0, start - 60), start)), maxlen=CUE_REACH)
    for piece in _PART.finditer(text, start, end):
        shared, before = _piece_features(piece[0]), "space"
        for token in _TOKEN.finditer(text, *piece.span()):
            kind, follower = _kind(token[0]), text[token.end() : token.end() + 1]
            after = "space" if not follower or follower.isspace() else "text" if follower.isalnum() else "symbol"
            cue = "announced" if any(heard) else "not announced"
            yield *token.span(), [
                "any", f"{kind}, {_size(len(token[0]), 1, 3, 7, 15, 23)}", f"after {before}", f"before {after}", f"{before}, {kind}, {after}",
                cue, *shared, *whole, *(f"{cue}, {s}" for s in shared), *(f"{cue}, {w}" for w in whole),
            ]
            before = kind
            if kind in ("letters", "mixed"):
                heard.extend(w.lower() in CUES for w in _WORD.findall(token[0][:60]))


class TagField:
    """A linear-chain conditional random field over the tags outside, begin and inside."""

    def __init__(self) -> None:
        self.weights: dict[str, tuple[float, float]] = {}  # for begin and inside; outside has 0
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -np.inf

    def _scores(self, features: list[str]) -> tuple[float, float, float]:
        known = [self.weights[f] for f in features if f in self.weights]
        return 0.0, sum(w[0] for w in known), sum(w[1] for w in known)

    def best(self, tokens: Iterator[tuple[int, int, list[str]]]) -> list[tuple[int, int]]:
        """The secrets ``(start, end)`` in the most likely tags of a chain (Viterbi)."""
        starts, ends, back = array("q"), array("q"), bytearray()
        moves, total = self.moves.T.tolist(), [0.0, -np.inf, -np.inf]  # as if after an outside token
        for start, end, features in tokens:
            starts.append(start)
            ends.append(end)
            new = []
            for own, into in zip(self._scores(features), moves, strict=True):
                options = [t + m for t, m in zip(total, into, strict=True)]
                before = options.index(max(options))
                back.append(before)
                new.append(options[before] + own)
            total = new
        spans, tag, stop = [], total.index(max(total)), None
        for i in reversed(range(len(starts))):
            if tag != OUTSIDE and stop is None:
                stop = ends[i]
            if tag == BEGIN:
                spans.append((starts[i], stop))
                stop = None
            tag = back[3 * i + tag]
        return spans[::-1]

    def fit(self, chains: list[list[tuple[list[str], int]]], rounds: int = 200, rate: float = 0.3, decay: float = 0.01) -> TagField:
        """Raise the likelihood of the tagged chains by gradient steps, all chains at once."""
        names = {f: i for i, f in enumerate(dict.fromkeys(f for chain in chains for features, _ in chain for f in features))}
        longest = max(map(len, chains))
        known = np.zeros((sum(map(len, chains)), len(names)))  # one row per token
        tags, there = np.zeros((longest, len(chains), 3)), np.zeros((longest, len(chains), 1), dtype=bool)
        places = [(t, c) for c, chain in enumerate(chains) for t in range(len(chain))]
        for row, (t, c) in zip(known, places, strict=True):
            features, tag = chains[c][t]
            row[[names[f] for f in features]] = tags[t, c, tag] = there[t, c] = 1
        places = tuple(np.array(places).T)
        first = np.array([[1.0, 0.0, 0.0]] * len(chains))  # every chain starts after an outside token
        observed_moves = np.einsum("tca,tcb->ab", np.concatenate([first[None], tags[:-1]]), tags)
        allowed = np.isfinite(self.moves)
        weights, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
        seen_weights, seen_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
        for _ in range(rounds):
            own, step = np.ones((longest, len(chains), 3)), np.exp(moves) * allowed
            own[places] = np.exp(known @ weights)
            forward, backward = [first], [np.ones((len(chains), 3))]
            for t in range(longest):  # scaled to sum to one, which leaves all shares as they are
                new = np.where(there[t], forward[-1] @ step * own[t], forward[-1])
                forward.append(new / new.sum(axis=1, keepdims=True))
            for t in reversed(range(longest)):
                new = np.where(there[t], (backward[-1] * own[t]) @ step.T, backward[-1])
                backward.append(new / new.sum(axis=1, keepdims=True))
            backward = backward[::-1]
            pairs = np.stack([forward[t][:, :, None] * step * (own[t] * backward[t + 1])[:, None, :] for t in range(longest)])
            pairs *= there[..., None] / pairs.sum(axis=(2, 3), keepdims=True)
            slope = known.T @ (tags - pairs.sum(axis=2))[places] - decay * weights
            slope_moves = observed_moves - pairs.sum(axis=(0, 1)) - decay * moves
            seen_weights += slope**2
            seen_moves += slope_moves**2
            weights += rate * slope / np.sqrt(seen_weights)
            moves += rate * slope_moves / np.sqrt(seen_moves)
        relative = weights[:, 1:] - weights[:, :1]
        self.weights = {f: (float(relative[i, 0]), float(relative[i, 1])) for f, i in names.items()}
        self.moves = np.where(allowed, moves, -np.inf)
        return self


def made_up_texts(count: int, seed: int) -> list[tuple[str, set[tuple[int, int]]]]:
    """Labelled texts with invented secrets, and numbers, names and codes that are none."""
    draw = random.Random(seed)
    letters, capitals, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    some = lambda alphabet, low, high: "".join(draw.choice(alphabet) for _ in range(draw.randint(low, high)))
    word = lambda: some(letters, 2, 9)
    number = lambda low, high: some(digits, low, high)

    def mixed(low: int, high: int) -> str:
        return draw.choice(letters) + number(1, 1) + some(letters + capitals + digits, low, high) + number(1, 1) + draw.choice(capitals)

    long = [
        lambda: mixed(18, 40),
        lambda: draw.choice(["ghp_", "glpat-", "sk_live_", "npm_"]) + mixed(20, 36),
        lambda: mixed(10, 20) + draw.choice("+/") + mixed(10, 20) + draw.choice(["", "=", "=="]),
        lambda: ".".join(["ey" + mixed(12, 20), "ey" + mixed(20, 40), mixed(20, 40)]),
    ]
    short = [lambda: mixed(3, 9), lambda: word() + number(1, 4) + draw.choice(["", *"!#$&*"]), lambda: mixed(1, 4) + draw.choice("!#$&*") + mixed(1, 4), lambda: word().title() + number(1, 3) + word(), lambda: word() + "-" + number(2, 3) + "-" + word()]
    plain = [
        lambda: number(1, 4), lambda: number(16, 16), lambda: f"{number(1, 3)}.{number(1, 3)}.{number(1, 3)}.{number(1, 3)}", lambda: f"+{number(1, 2)} {number(3, 3)} {number(3, 3)}-{number(4, 4)}",
        lambda: f"{word()}.{number(1, 2)}@mail{number(1, 1)}.example.com", lambda: f"{word().title()}.{number(1, 2)}@{word()}.example.org", lambda: f"20{number(2, 2)}-0{number(1, 1)}-1{number(1, 1)}", lambda: f"{number(1, 2)}:{number(2, 2)}",
        lambda: f"v{number(1, 1)}.{number(1, 2)}.{number(1, 2)}", lambda: word() + number(1, 2), lambda: number(1, 3) + some(letters, 1, 2), lambda: word() + word().title(), lambda: word().title() + word().title(),
        lambda: f"https://www.example.com/{word()}/{number(2, 6)}?{word()}={number(1, 3)}", lambda: f"{word()}_{number(4, 4)}_{word()}.pdf", lambda: some(capitals, 1, 5) + "-" + number(1, 4), lambda: f"${number(1, 3)}.{number(2, 2)}",
        lambda: number(1, 2) + draw.choice(["%", "%%%", "$$$", "###", "&&&", "***"]), lambda: f"978-{number(1, 1)}-{number(2, 2)}-{number(6, 6)}-{number(1, 1)}", lambda: f"({number(4, 4)})", lambda: f"{word()},{number(1, 3)}",
        lambda: "-".join(some("abcdef" + digits, n, n) for n in (8, 4, 4, 4, 12)), lambda: word() + "." + word().title(),
    ]
    announced = ["the password is ", "pwd ", "password for the server: ", "my secret is ", "Authorization: Bearer ", "AUTH_PASS=", "use the token ", "credentials admin / ", "the private key ", "pass phrase "]

    texts = []
    for _ in range(count):
        settings, text, secrets = draw.random() < 0.3, "", set()
        for _ in range(draw.randint(1, 4)):
            text += f"{word()}{draw.choice([':', '='])} " if settings else " ".join(word() for _ in range(draw.randint(5, 8))) + " "
            roll = draw.random()
            if roll < 0.45:
                text += draw.choice(announced) if roll < 0.3 else ""
                secret = draw.choice(long if roll >= 0.3 or roll < 0.1 else short)()
                secrets.add((len(text), len(text) + len(secret)))
                text += secret
            else:
                text += draw.choice(["", "", "", "page key ", "the token of ", "password reset at "]) + " ".join(draw.choice(plain)() for _ in range(draw.randint(1, 3)))
            text += draw.choice(["", "", ".", ","]) + ("\n" if settings else " ")
        texts.append((text, secrets))
    return texts


def trained_field(texts: int = 800, seed: int = 1) -> TagField:
    """The random field fitted to made-up texts; the same for the same arguments."""
    chains = []
    for text, secrets in made_up_texts(texts, seed):
        starts, whole = {start for start, _ in secrets}, file_features(text)
        for chain in _CHAIN.finditer(text):
            tokens = chain_tokens(text, *chain.span(), whole)
            inside = lambda start: any(a <= start < b for a, b in secrets)
            chains.append([(features, BEGIN if start in starts else INSIDE if inside(start) else OUTSIDE) for start, _, features in tokens])
    return TagField().fit(chains)


def find_spans(text: str | None, field: TagField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: those and the secrets that the random field finds beside them."""
    text = text or ""
    base, added, whole = pattern_spans(text), [], None
    taken = iter(sorted((start, end) for _, start, end in base))
    start, end = next(taken, (len(text), len(text)))
    for chain in _CHAIN.finditer(text):
        whole = whole or file_features(text)
        for a, b in field.best(chain_tokens(text, *chain.span(), whole)):
            while end <= a and start < len(text):
                start, end = next(taken, (len(text), len(text)))
            if b <= start:
                added.append((ADDED, a, b))
    return base, sorted(base + added, key=_place)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, field: TagField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, a count per pattern, a digest of the pattern spans, and all ``spans``, for every row.

    Places are in code points, ends exclusive.  Null and empty texts have no spans, and
    repeated rows each get their own.
    """
    counts = [f"n_{k}" for k in KINDS]

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text, field)
            rows.append([*(sum(s[0] == kind for s in base) for kind in KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)])
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    scanned = F.pandas_udf(scan, ", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    return docs.select(id_col, scanned(text_col).alias("found")).select(id_col, "found.*")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, tables, "documents"), trained_field())
