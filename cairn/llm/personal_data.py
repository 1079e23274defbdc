"""Personal data in whole texts: fixed patterns, joined by a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms. The random field reads stretches of neighbouring words that hold a digit or an @ and scores
whole spans of them, so that it also finds data which the patterns miss, such as a card number that
follows a phone number and so looks like part of it. A dynamic program chooses boundaries and kinds
together. Its weights are fitted to the patterns' own findings in a bounded sample of the texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: A word with a digit or an @, read from its start so that long words are passed over once.
CLUE = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")

LONGEST_SPAN = 5  # words in an entity
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 20_000


def luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def small_part(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def emails(text: str) -> Iterator[Span]:
    """Reads outwards from each @, which takes linear time even in a text without white space."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at - LOCAL.match(text[done:at][::-1]).end()
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in code points by the fixed patterns, by kind and then start.

    Kinds are searched independently and may overlap each other.
    """
    out = list(emails(text))
    if CLUE.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(map(small_part, m.group().split(".")))]
        for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
            for m in pattern.finditer(text):
                digits = NOT_DIGIT.sub("", m.group())
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    out.append((kind, *m.span()))
    return out


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring clue words as (start, end), one character of white space apart."""
    run: list[tuple[int, int]] = []
    for m in CLUE.finditer(text):
        if run and m.start() != run[-1][1] + 1:
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation around it."""
    while end > start and not (text[end - 1].isalnum()):
        end -= 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    return start, end


def features(span: str, words: int) -> tuple[str, ...]:
    """What a whole span looks like."""
    digits = sum(map(str.isdigit, span))
    letters = sum(map(str.isalpha, span))
    numeric = not letters and digits
    shape = "@" if "@" in span else "x" if letters else "9"
    return (
        "bias", f"words{words}{shape}", f"digits{min(digits, 20)}{shape}", f"dots{min(span.count('.'), 4)}{shape}",
        f"plus{span[:1] == '+'}{shape}", f"bracket{'(' in span}{shape}", f"dash{'-' in span}{shape}",
        f"luhn{bool(numeric and 13 <= digits <= 19 and luhn(NOT_DIGIT.sub('', span)))}",
        f"letters{min(letters, 3)}{shape}",
    )


class SpanField:
    """The random field. An entity is a span of up to LONGEST_SPAN words; any other word stands
    alone with score 0, so that without weights nothing is found."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = {} if weights is None else weights

    def segments(self, text: str, run: list[tuple[int, int]]):
        """For each last word i: (first word, kind, score, features) of the entities that end there."""
        for i in range(len(run)):
            ending = []
            for j in range(max(0, i - LONGEST_SPAN + 1), i + 1):
                start, end = trimmed(text, run[j][0], run[i][1])
                seen = features(text[start:end], i - j + 1)
                for kind in KINDS:
                    ending.append((j, kind, sum(self.weights.get((kind, f), 0.0) for f in seen), seen))
            yield ending

    def best(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The entities of the best-scored segmentation; on a tie fewer and shorter entities."""
        score, back = [0.0], []
        for i, ending in enumerate(self.segments(text, run)):
            top, how = score[i], None
            for j, kind, s, _ in ending:
                if score[j] + s > top + 1e-9:
                    top, how = score[j] + s, (j, kind)
            score.append(top)
            back.append(how)
        out, i = [], len(run)
        while i:
            if how := back[i - 1]:
                out.append((how[1], *trimmed(text, run[how[0]][0], run[i - 1][1])))
                i = how[0]
            else:
                i -= 1
        return out[::-1]

    @classmethod
    def fit(cls, texts: list[str], steps: int = 12, rate: float = 0.3, decay: float = 1e-3) -> SpanField:
        """Maximise the conditional likelihood of the patterns' findings by stochastic gradients."""
        examples = []
        for text in texts:
            known = pattern_spans(text)
            for run in stretches(text):
                gold = set()
                for kind, start, end in known:
                    inside = [i for i, (s, e) in enumerate(run) if s < end and e > start]
                    if inside and len(inside) <= LONGEST_SPAN:
                        gold.add((inside[0], inside[-1], kind))
                if len(run) <= 40:
                    examples.append((text, run, gold))
        field = cls(defaultdict(float))
        for step in range(steps):
            for text, run, gold in examples:
                field._step(text, run, gold, rate / (1 + step), decay)
        return cls({k: round(v, 6) for k, v in field.weights.items() if abs(v) > 1e-4})

    def _step(self, text, run, gold, rate, decay) -> None:
        """Moves the weights by observed less expected features, from forward and backward sums."""
        n, ending = len(run), list(self.segments(text, run))
        forward = [0.0]
        for i in range(n):
            forward.append(log_sum([forward[i], *(forward[j] + s for j, _, s, _ in ending[i])]))
        backward = [-math.inf] * n + [0.0]
        for i in range(n - 1, -1, -1):
            for j, _, s, _ in ending[i]:
                backward[j] = log_sum([backward[j], s + backward[i + 1]])
            backward[i] = log_sum([backward[i], backward[i + 1]])
        for i in range(n):
            for j, kind, s, seen in ending[i]:
                move = ((j, i, kind) in gold) - math.exp(forward[j] + s + backward[i + 1] - forward[n])
                if abs(move) > 1e-4:
                    for f in seen:
                        self.weights[kind, f] += rate * (move - decay * self.weights[kind, f])


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def overlap_test(spans: list[Span]):
    """A function that says whether the stretch from start to end overlaps any of the spans."""
    starts, ends = [], []
    for start, end in sorted((s, e) for _, s, e in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def overlaps(start: int, end: int) -> bool:
        at = bisect_right(ends, start)
        return at < len(starts) and starts[at] < end

    return overlaps


def all_spans(text: str, base: list[Span], field: SpanField) -> list[Span]:
    """The patterns' spans and those of the field that overlap none of them, by kind and then start."""
    taken, out = overlap_test(base), list(base)
    for run in stretches(text):
        if len(run) > 1 or not taken(*run[0]):
            out += [x for x in field.best(text, run) if not taken(x[1], x[2])]
    return sorted(out, key=lambda x: (KINDS.index(x[0]), x[1]))


def fit_field(docs: DataFrame) -> SpanField:
    """Fit the random field on SAMPLE_TEXTS texts with digits or an @, chosen by a hash."""
    order = F.xxhash64("text")
    usable = (F.length("text") <= SAMPLE_CHARS) & F.col("text").rlike("[0-9@]")
    # The hashes alone are ranked, so that the driver gets no text but those of the sample.
    hashes = docs.where(usable).select(order.alias("h")).distinct().orderBy("h").limit(SAMPLE_TEXTS).collect()
    if not hashes:
        return SpanField()
    texts = docs.where((order <= hashes[-1]["h"]) & usable).select("text").distinct().collect()
    return SpanField.fit(sorted(r["text"] for r in texts))


SPAN = "array<struct<kind:string,start:int,end:int>>"


def span_finder(field: SpanField):
    """A function of a text column giving struct<base, spans>: the patterns' spans, and all spans.

    NULL texts have none. Offsets are code points, end exclusive.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        base, spans = [], []
        for text in texts:
            text = text.as_py() or ""
            found = pattern_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in all_spans(text, found, field)])
        return pa.StructArray.from_arrays([pa.array(base, kind), pa.array(spans, kind)], names=["base", "spans"])

    return F.arrow_udf(find, f"base {SPAN}, spans {SPAN}")


def redactor(field: SpanField):
    """A function of a text column that puts [EMAIL], [IP], [CARD] or [PHONE] for each span.

    Where spans overlap, the one that starts first (then the longest) names the whole stretch.
    NULL stays NULL.
    """

    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py()
            if text:
                parts, at = [], 0
                for kind, start, end in sorted(
                        all_spans(text, pattern_spans(text), field), key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [text[at:start], f"[{kind.upper()}]"]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string")


def written(spans):
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for every row of `docs`.

    The counts and the digest are of the fixed patterns' spans, `spans` has those and the random
    field's. NULL and empty texts have none. Repeated rows are searched each; other columns of
    `docs` are ignored.
    """
    find = span_finder(field or fit_field(docs))
    found = docs.select("doc_id", find("text").alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(written(F.col("found.base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found.spans")).alias("spans"),
    )


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data(read_table(spark, data_dir, "documents"))
