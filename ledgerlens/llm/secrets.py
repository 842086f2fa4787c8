"""Find secrets: fixed patterns, and a conditional random field that knows more.

The patterns find assigned passwords, access keys and long hexadecimal strings.
A linear-chain conditional random field learns from their finds in a sample of
the documents how secrets look and what stands around them, and tags the tokens
of every text as outside, begin or inside of a secret.  It so finds values that
no pattern describes.  Features are a token's shape, the words before and after
it, and how much of the text looks like values.

Most tokens are plain words that no secret around them could pay for, whatever the
transitions add.  They are outside on every best path, so that Viterbi decoding only
has to visit the short runs between them.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import free_name, id_and_text, map_texts
from ledgerlens.llm.words import WordCodes

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_KEYS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "model")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

SAMPLE_ROWS = 20_000
WINDOWS_PER_TEXT = 4
PLAIN_WINDOWS = 2_000  # windows without finds to learn from
WINDOW = 15  # tokens of a text to learn from at once
_TOKEN = re.compile(r"""[^\s"'`,;:=()<>\[\]{}|]+""")
SHAPES, CUES, FILE_LEVELS = 7 * 4 * 4 * 2 * 2 * 4, 1024, 8
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
NO_CUE = -1
ROUNDING = 1e-6


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of each fixed pattern."""
    found = []
    lower = text.lower()
    if any(k in lower for k in ASSIGN_KEYS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end() - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _token_code(token: str) -> int:
    """A token's shape and, for plain words, a hash of the word as cue."""
    n = len(token)
    if token.isalpha():
        upper = 0 if token.islower() else 3 if token.isupper() and n > 1 else 1 if token[1:].islower() else 2
        digits = changes = symbols = 0
        lower = upper != 3
        cue = zlib.crc32(token.lower().encode()) % CUES
    else:
        kinds = ["d" if c.isdigit() else "a" if c.isalpha() else "s" for c in token]
        share = kinds.count("d") / n
        digits = (share > 0) + (share >= 0.25) + (share >= 0.6)
        changes = min(3, sum(map(str.__ne__, kinds, kinds[1:])) // 2)
        symbols = kinds[:-1].count("s") > 0
        capitals = sum(map(str.isupper, token))
        upper = 0 if not capitals else 3 if capitals == kinds.count("a") else 1 if capitals == 1 else 2
        lower = any(map(str.islower, token))
        cue = NO_CUE
    length = (n > 3) + (n > 7) + (n > 11) + (n > 15) + (n > 19) + (n > 31)
    shape = ((((length * 4 + digits) * 4 + upper) * 2 + lower) * 2 + symbols) * 4 + changes
    return shape * (CUES + 1) + cue + 1


def _codes(words: list[str]) -> list[bytes]:
    return [np.array([_token_code(t) for t in _TOKEN.findall(w)], dtype=np.int32).tobytes() for w in words]


def token_codes() -> WordCodes:
    return WordCodes(_codes, np.int32)


def _has_digits() -> np.ndarray:
    return np.arange(SHAPES) // (4 * 2 * 2 * 4) % 4 > 0


class SecretTagger:
    """A linear-chain conditional random field over token codes."""

    def __init__(self):
        self.shape = np.zeros((SHAPES, 3))
        self.before = np.zeros((CUES + 1, 3))
        self.after = np.zeros((CUES + 1, 3))
        self.file = np.zeros((FILE_LEVELS, 3))
        self.step = np.zeros((3, 3))

    def scores(self, codes: np.ndarray, level: np.ndarray | int) -> np.ndarray:
        """Scores of each label, for tokens along the last axis of ``codes``."""
        shape, cue = np.divmod(codes, CUES + 1)
        scores = self.shape[shape] + self.file[level]
        scores[..., 1:, :] += self.before[cue[..., :-1]]
        scores[..., :-1, :] += self.after[cue[..., 1:]]
        return scores

    def fit(self, codes: np.ndarray, labels: np.ndarray, level: np.ndarray, steps: int = 150, rate: float = 0.2, shrink: float = 1e-4) -> None:
        """Raise the likelihood of ``labels`` (a row for each window) by Adam."""
        n, length = codes.shape
        shape, cue = np.divmod(codes, CUES + 1)
        names = ("shape", "before", "after", "file", "step")
        moments = {k: (np.zeros_like(getattr(self, k)), np.zeros_like(getattr(self, k))) for k in names}
        truth = np.eye(3)[labels]
        steps_seen = np.einsum("nla,nlb->ab", truth[:, :-1], truth[:, 1:])
        for t in range(1, steps + 1):
            score = self.scores(codes, level[:, None])
            ahead, back = score.copy(), np.zeros_like(score)
            for i in range(1, length):
                ahead[:, i] += np.logaddexp.reduce(ahead[:, i - 1, :, None] + self.step, axis=1)
            for i in range(length - 2, -1, -1):
                back[:, i] = np.logaddexp.reduce(self.step + (score[:, i + 1] + back[:, i + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            error = truth - np.exp(ahead + back - total[:, None, None])
            pairs = ahead[:, :-1, :, None] + self.step + (score + back)[:, 1:, None, :] - total[:, None, None, None]
            slopes = {"step": steps_seen - np.exp(pairs).sum(axis=(0, 1))}
            for k, at, e in (
                ("shape", shape, error), ("before", cue[:, :-1], error[:, 1:]), ("after", cue[:, 1:], error[:, :-1]),
                ("file", np.repeat(level, length), error),
            ):
                size = len(getattr(self, k))
                slopes[k] = np.stack([np.bincount(at.ravel(), weights=e[..., y].ravel(), minlength=size) for y in range(3)], axis=1)
            for k in names:
                weights, (mean, square) = getattr(self, k), moments[k]
                slope = slopes[k] / n - shrink * weights
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)

    def decode(self, codes: np.ndarray, level: int) -> np.ndarray:
        """The best label of each token."""
        labels = np.zeros(len(codes), dtype=np.int64)
        if not len(codes):
            return labels
        scores = self.scores(codes, level)
        gain = self.step - self.step[OUTSIDE, OUTSIDE]
        enter, stay, leave = gain[OUTSIDE, 1:].max(), gain[1:, 1:].max(), gain[1:, OUTSIDE].max()
        # A secret adds to a path at most the worth of its tokens, less the price.  One at
        # the start of a text isn't entered, and one at the end isn't left.
        price = stay - enter - leave
        sums = np.concatenate([[0], np.cumsum(scores[:, 1:].max(axis=1) - scores[:, 0] + stay)])
        starts, ends = sums[:-1].copy(), sums[1:].copy()
        starts[0] += enter
        ends[-1] -= leave
        most = np.maximum.accumulate(ends[::-1])[::-1] - np.minimum.accumulate(starts)
        unsure = np.flatnonzero(most >= price - ROUNDING)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
            if len(run):
                labels[run] = self._viterbi(scores[run], run[0] > 0, run[-1] < len(codes) - 1)
        return labels

    def _viterbi(self, scores: np.ndarray, outside_before: bool, outside_after: bool) -> list[int]:
        best = scores[0] + (self.step[OUTSIDE] if outside_before else 0)
        came = []
        for score in scores[1:]:
            ways = best[:, None] + self.step
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        labels = [int(np.argmax(best + (self.step[:, OUTSIDE] if outside_after else 0)))]
        for last in reversed(came):
            labels.append(int(last[labels[-1]]))
        return labels[::-1]


def file_level(codes: np.ndarray, digits: np.ndarray) -> int:
    """How much of a text looks like values, from 0 to 7."""
    share = np.count_nonzero(digits[codes // (CUES + 1)]) / max(len(codes), 1)
    return int(min(FILE_LEVELS - 1, 16 * share))


def _windows(texts: list[str], codes_of: WordCodes, per_text: int) -> dict:
    """Labelled windows of tokens: around pattern finds, or else anywhere."""
    found: dict[str, list] = {"rows": [], "codes": [], "labels": [], "level": []}
    digits = _has_digits()
    for row, (text, codes) in enumerate(zip(texts, codes_of(texts), strict=True)):
        if len(codes) < WINDOW:
            continue
        labels = np.zeros(len(codes), dtype=np.int64)
        spans = pattern_spans(text)
        middles = []
        if spans:
            starts = np.array([m.start() for m in _TOKEN.finditer(text)])
            for _, _, end, start in spans:
                first = max(int(np.searchsorted(starts, start, side="right")) - 1, 0)
                labels[first : max(int(np.searchsorted(starts, end)), first + 1)] = INSIDE
                labels[first] = BEGIN
                middles.append(first)
        else:
            middles = [zlib.crc32(text[:100].encode()) % len(codes), int(np.argmax(digits[codes // (CUES + 1)]))]
        for middle in middles[:per_text]:
            at = min(max(middle - WINDOW // 2, 0), len(codes) - WINDOW)
            for k, v in (("rows", row), ("codes", codes[at : at + WINDOW].tolist()), ("labels", labels[at : at + WINDOW].tolist()), ("level", file_level(codes, digits))):
                found[k].append(v)
    return found


def _trusted(codes: np.ndarray, labels: np.ndarray, plain_windows: int) -> np.ndarray:
    """Which windows to learn from.

    A window without finds may still hold a secret that no pattern describes, so
    it is left out if a token's shape belongs to secrets more often than not.  Of the
    others, the first ``plain_windows`` are taken.
    """
    shape = codes // (CUES + 1)
    secret = np.bincount(shape[labels > 0], minlength=SHAPES) * 2 > np.bincount(shape.ravel(), minlength=SHAPES)
    finds = (labels > 0).any(axis=1)
    plain = ~finds & ~secret[shape].any(axis=1)
    return finds | plain & (np.cumsum(plain) <= plain_windows)


def train_tagger(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, plain_windows: int = PLAIN_WINDOWS, windows_per_text: int = WINDOWS_PER_TEXT
) -> SecretTagger:
    """Learn from windows of at most ``sample_rows`` documents.

    A text gives at most ``windows_per_text`` windows, around its first finds; one of
    fewer than ``WINDOW`` tokens gives none.  These bounds are for learning alone: every
    text is searched whole.  At most ``plain_windows`` windows are without finds.
    Documents come in the order of a hash of their id, so that both are spread over
    all ids.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).withColumn("place", F.xxhash64("doc_id"))
    chosen = ids.orderBy("place", "doc_id").limit(sample_rows).distinct()

    def setup():
        codes = token_codes()
        return lambda texts: _windows(texts, codes, windows_per_text)

    sample = id_and_text(docs).join(F.broadcast(chosen), "doc_id")
    rows = map_texts(sample, None, "codes array<int>, labels array<int>, level int", setup).toPandas()
    tagger = SecretTagger()
    if len(rows):
        rows = rows.sort_values(["place", "doc_id"], kind="stable")
        codes, labels = np.stack(rows["codes"]), np.stack(rows["labels"])
        known = _trusted(codes, labels, plain_windows)
        tagger.fit(codes[known], labels[known], rows["level"].to_numpy()[known])
    return tagger


def tagged_spans(text: str, codes: np.ndarray, tagger: SecretTagger, digits: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each secret that the tagger sees."""
    labels = tagger.decode(codes, file_level(codes, digits))
    if not labels.any():
        return []
    found: list[list[int]] = []
    last = OUTSIDE
    for label, m in zip(labels.tolist(), _TOKEN.finditer(text), strict=True):
        if label == INSIDE and last != OUTSIDE:
            found[-1][1] = m.end()
        elif label != OUTSIDE:
            found.append([m.start(), m.end()])
        last = label
    return [(a, b) for a, b in found]


def _find_secrets(docs: DataFrame, sample_rows: int, plain_windows: int):
    """Make, for each task, a function from texts to their sorted spans."""
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(docs, sample_rows, plain_windows))

    def setup():
        codes_of, tagger, digits = token_codes(), shared.value, _has_digits()

        def find(texts: list[str]) -> list[list[tuple[int, int, int]]]:
            found = []
            for text, codes in zip(texts, codes_of(texts), strict=True):
                spans = [(start, kind, end) for start, kind, end, _ in pattern_spans(text)]
                new = [(a, 3, b) for a, b in tagged_spans(text, codes, tagger, digits) if not any(s <= a and b <= e for s, _, e in spans)]
                found.append(sorted(spans + new))
            return found

        return find

    return setup


def secret_spans(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, plain_windows: int = PLAIN_WINDOWS) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind) of the secrets in each document.

    Kinds are ``assign``, ``access``, ``hex`` and, for finds of the tagger that
    no pattern's span covers whole, ``model``; these may overlap the others.  Spans
    are sorted by start, then kind; places count code points.  A null or empty text
    has none.
    """
    finder = _find_secrets(docs, sample_rows, plain_windows)

    def setup():
        find = finder()
        return lambda texts: {"spans": [[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans] for spans in find(texts)]}

    return map_texts(id_and_text(docs), None, "spans array<struct<start: int, end: int, kind: string>>", setup)


def without_secrets(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, mark: str = "[secret]", plain_windows: int = PLAIN_WINDOWS
) -> DataFrame:
    """The same rows and columns with ``mark`` in the place of each secret.

    Texts without secrets, null ones included, stay as they are.
    """
    finder = _find_secrets(docs, sample_rows, plain_windows)
    new = free_name(docs, "clean_text")

    def setup():
        find = finder()

        def each(texts: list[str | None]) -> dict:
            clean = []
            for text, spans in zip(texts, find([t or "" for t in texts]), strict=True):
                parts, at = [], 0
                for start, _, end in spans:
                    if end > at:
                        parts += [text[at:start], mark] if start >= at else []
                        at = end
                clean.append("".join([*parts, text[at:]]) if spans else text)
            return {new: clean}

        return each

    return map_texts(docs, None, f"`{new}` string", setup).withColumnRenamed(new, "text").select(docs.columns)
