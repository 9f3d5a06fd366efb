"""Find credentials in text: known forms by pattern, unknown ones by randomness.

Three patterns find assignments such as ``token = ...``, cloud access keys and
long hexadecimal strings.  What they leave of runs of key-like characters goes through
a battery of tests under the encoding it seems to use (hex, base32, base64 or
alphanumeric): a chi-squared test that its characters are spread evenly over
the alphabet, a runs test on changes of character class, and a test of serial
correlation.  Written language fails them by more the longer the run, so the
expected values under "this is ordinary text" grow with the length.  The three
results give one p-value per run; false discoveries are controlled by the
Benjamini-Hochberg rule over the whole corpus, separately per length band.

Defined results: a missing or empty text has no secret; spans are code points
with the end excluded; other columns of the documents are kept; repeated rows
are each reported and each count once in the corpus figures.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

KNOWN = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: What every secret contains; one fast search for it spares most texts the patterns above.
SIGNS = r"(?i)password|passwd|secret|token|api_?key|AKIA|[a-z0-9+/_-]{20}"

HEX_DIGITS = "0123456789abcdef"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encoding, alphabet, and the chance that two characters of ordinary text in it are equal.
ENCODINGS = (
    ("hexadecimal", HEX_DIGITS, 0.12),
    ("hexadecimal", HEX_DIGITS.upper(), 0.12),
    ("base32", UPPER + "234567", 0.066),
    ("alphanumeric", UPPER + LOWER + DIGITS, 0.066),
    ("base64", UPPER + LOWER + DIGITS + "+/", 0.066),
    ("base64url", UPPER + LOWER + DIGITS + "-_", 0.066),
    ("mixed", UPPER + LOWER + DIGITS + "+/-_", 0.066),
)
#: Ordinary text changes between upper case, lower case, digits and signs at most this often.
TEXT_CHANGES = 0.12
#: Serial correlation in standard deviations that a random string hardly ever exceeds.
MOST_CORRELATION = 3.0
#: Runs of at least so many characters form a band of their own.
BANDS = (20, 32, 64)
#: p-values are counted in steps of a tenth of their decimal logarithm, down to 1e-30.
STEPS = 300

SPANS = "array<struct<kind:string,start:int,end:int,p_step:int,band:int>>"


def _tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness_p_value(run: str) -> tuple[str, float]:
    """The encoding ``run`` seems to use and the chance that ordinary text looks as random."""
    used = set(run)
    encoding, alphabet, repeat = next(e for e in ENCODINGS if used <= set(e[1]))
    n, size = len(run), len(alphabet)
    codes = np.array([alphabet.index(c) for c in run], float)
    # Chi-squared against an even spread; under text it is far larger, in proportion to n.
    counts = np.bincount(codes.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    excess = n * (size * repeat - 1)
    even = (size - 1 + excess - chi) / math.sqrt(2 * (size - 1) + 4 * excess)
    # Runs: how often the character class changes.
    classes = [c.isdigit() + 2 * c.isupper() + 3 * c.islower() for c in run if c.isalnum()]
    steps = max(1, len(classes) - 1)
    changes = sum(a != b for a, b in zip(classes, classes[1:], strict=False))
    runs = (changes - steps * TEXT_CHANGES) / math.sqrt(steps * TEXT_CHANGES * (1 - TEXT_CHANGES))
    # Serial correlation of neighbouring codes.
    a, b = codes[:-1] - codes[:-1].mean(), codes[1:] - codes[1:].mean()
    spread = math.sqrt(float((a * a).sum() * (b * b).sum()))
    serial = abs(float((a * b).sum())) / spread * math.sqrt(n - 1) if spread else math.inf
    # Sequences and repeats can be spread evenly, so a correlation beyond chance settles the matter.
    # The mean of the two other values is safe however much the tests depend on each other.
    return encoding, 1.0 if serial > MOST_CORRELATION else _tail((even + runs) / 2)


def _outside(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a run outside the spans ``taken``, without the sign that joins them to a span."""
    for a, b in taken:
        if a >= end:
            break
        if a > start:
            yield start, a - (text[a - 1] in "+/-_")
        if b > start:
            start = b + (text[b : b + 1] in ("+", "/", "-", "_"))
    yield start, end


def scan_text(text: str) -> tuple[list[dict], list[int]]:
    """Spans in order of start and kind, and how many runs of each length band were tested."""
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [("access", *m.span()) for m in ACCESS.finditer(text)]
    known += [("hex", *m.span()) for m in HEX.finditer(text)]
    rows = [{"kind": kind, "start": a, "end": b, "p_step": None, "band": None} for kind, a, b in known]
    taken = sorted((a, b) for _, a, b in known)
    tests = [0] * len(BANDS)
    for m in CANDIDATE.finditer(text):
        while taken and taken[0][1] <= m.start():
            taken.pop(0)
        for a, b in _outside(text, *m.span(), taken):
            if b - a < BANDS[0]:
                continue
            band = sum(b - a >= least for least in BANDS) - 1
            tests[band] += 1
            encoding, p = randomness_p_value(text[a:b])
            if p < 0.1:
                step = min(STEPS, int(-10 * math.log10(max(p, 1e-30))))
                rows.append({"kind": encoding, "start": a, "end": b, "p_step": step, "band": band})
    order = {kind: i for i, kind in enumerate(KNOWN)}
    return sorted(rows, key=lambda r: (r["start"], order.get(r["kind"], len(KNOWN)))), tests


def scan_texts(documents: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The columns in ``keep`` with candidate ``spans`` and ``tests``, the runs tested per length band."""
    schema = documents.select(*keep, F.array().cast(SPANS).alias("spans"), F.array().cast("array<int>").alias("tests")).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("p_step", pa.int32()), ("band", pa.int32())])
        for batch in batches:
            spans, tests = [], []
            signs = pc.match_substring_regex(batch["_text"], SIGNS)
            for text, sign in zip(batch["_text"], signs.to_pylist(), strict=True):
                found = scan_text(text.as_py()) if sign else ([], [0] * len(BANDS))
                spans.append(found[0])
                tests.append(found[1])
            columns = [*(batch[name] for name in keep), pa.array(spans, pa.list_(types)), pa.array(tests, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "spans", "tests"])

    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(scan, schema)


def discovery_steps(scanned: DataFrame, rate: float) -> list[int]:
    """Per length band, the smallest p-value step at which at most ``rate`` of the finds are expected to be false.

    The figures gathered are counts for each band and step, whatever the size of the corpus.
    """
    total = scanned.agg(*(F.coalesce(F.sum(F.col("tests")[i]), F.lit(0)) for i in range(len(BANDS)))).first()
    spans = scanned.select(F.explode("spans").alias("s")).where("s.p_step is not null")
    counts = {(r.band, r.p_step): r["count"] for r in spans.groupBy("s.band", "s.p_step").count().collect()}
    steps = []
    for band, tests in enumerate(total):
        passed, best = 0, STEPS + 1
        for step in range(STEPS, -1, -1):
            passed += counts.get((band, step), 0)
            if passed and 10 ** (-step / 10) * tests <= rate * passed:
                best = step
        steps.append(best)
    return steps


def find_secrets(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), rate: float = 0.001) -> DataFrame:
    """The columns in ``keep`` and ``spans``: kind, start and end of every secret found in ``text``.

    Texts are read once; the spans, which are small, are stored while the
    corpus-wide figures for the discovery rate are gathered.
    """
    scanned = stored(scan_texts(documents, keep), "secret-spans")
    steps = F.array(*map(F.lit, discovery_steps(scanned, rate)))
    kept = F.filter("spans", lambda s: s["p_step"].isNull() | (s["p_step"] >= steps[s["band"]]))
    return scanned.select(*keep, F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
