"""Secret scan: fixed patterns plus a small character convolutional network.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.
Every other run of at least 16 key-like characters is a candidate: the network reads it with the
text around it and says how likely it is a secret.  Of a long run it reads one window after the
other, and the likeliest counts, so that a key inside a path is seen.  It is trained in numpy
on labelled findings, its scores are calibrated on findings it has not seen, and for each
shape of candidate the threshold still finds `recall` of those secrets; where that leaves a gap
above all false findings, it lies in the middle of the gap.  A shape without labelled secrets is never reported.

Positions are code points, ends exclusive.  A null or empty text has no findings.  Findings of
different patterns may overlap; findings of the network never overlap those of the patterns.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import table

KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SHORTEST = 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)

AROUND, INSIDE, WIDTH, DEPTH, FILTERS = 20, 40, 5, 8, 16
STEP = 8  # characters from one window on a long candidate to the next
LENGTH = 2 * AROUND + INSIDE
SPANS = "spans array<struct<start:int,end:int,kind:string>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the fixed patterns find."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Key-like runs, without the parts that a pattern has found in them."""
    found = []
    for run in CANDIDATE.finditer(text):
        at, end = run.span()
        for a, b in sorted((a, b) for a, _, b in taken if a < end and at < b):
            found.append((at, a))
            at = max(at, b)
        found.append((at, end))
    return [(a, b) for a, b in found if b - a >= SHORTEST]


def windows(text: str, start: int, end: int) -> np.ndarray:
    """Codes of each window on the candidate, with the text before and after the window."""
    last = max(start, end - INSIDE)
    rows = []
    for at in [*range(start, last, STEP), last]:
        to = min(end, at + INSIDE)
        rows.append(text[max(0, at - AROUND) : at].rjust(AROUND, "\0") + text[at:to].ljust(INSIDE, "\0") + text[to : to + AROUND].ljust(AROUND, "\0"))
    codes = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(codes, 127).astype(np.uint8).reshape(len(rows), LENGTH)


def shape(value: str) -> str:
    if value.strip(string.digits + "-.") == "":
        return "number"
    return "hex" if value.strip(string.hexdigits + "-") == "" else "mixed"


@dataclass
class Network:
    """Embedding, one convolution, the maximum inside and around the candidate, logistic output."""

    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] | None = None

    @classmethod
    def new(cls, seed: int) -> Network:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 0.3, (128, DEPTH)), r.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)), np.zeros(FILTERS), np.zeros(2 * FILTERS + 1))

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, pooled values and the places of the maxima."""
        x = self.embedding[codes]
        places = LENGTH - WIDTH + 1
        z = sum(x[:, k : k + places] @ self.kernel[k * DEPTH : (k + 1) * DEPTH] for k in range(WIDTH)) + self.bias
        inner = np.zeros(places, bool)
        inner[AROUND - WIDTH // 2 : AROUND + INSIDE - WIDTH // 2] = True
        at = np.concatenate([np.where(side[None, :, None], z, -np.inf).argmax(1) for side in (inner, ~inner)], 1)
        twice = np.tile(np.arange(FILTERS), 2)
        pooled = np.maximum(0, z[np.arange(len(z))[:, None], at, twice])
        return pooled @ self.output[:-1] + self.output[-1], pooled, at

    def train(self, codes: np.ndarray, firsts: np.ndarray, secret: np.ndarray, epochs: int = 12, seed: int = 5) -> None:
        """Adam on the logistic loss; the gradient flows through the places of the maxima only.

        `firsts` has the first window of each finding; an epoch learns from its likeliest window."""
        r = np.random.default_rng(seed)
        weights = [self.embedding, self.kernel, self.bias, self.output]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        twice = np.tile(np.arange(FILTERS), 2)
        owner = np.repeat(np.arange(len(firsts)), np.diff([*firsts, len(codes)]))
        for _ in range(epochs):
            order = np.lexsort((-self.forward(codes)[0], owner))
            likeliest = order[firsts]
            for own in np.array_split(r.permutation(len(firsts)), max(1, len(firsts) // 64)):
                rows = likeliest[own]
                score, pooled, at = self.forward(codes[rows])
                error = (1 / (1 + np.exp(-score)) - secret[own]) / len(rows)
                back = error[:, None] * self.output[:-1] * (pooled > 0)
                under = codes[rows][np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
                seen = self.embedding[under].reshape(len(rows), 2 * FILTERS, -1)
                gradients = [np.zeros_like(w) for w in weights]
                np.add.at(gradients[0], under, (back[:, :, None] * self.kernel.T[twice]).reshape(*under.shape, DEPTH))
                both = np.einsum("nf,nfk->kf", back, seen)
                gradients[1] += both[:, :FILTERS] + both[:, FILTERS:]
                gradients[2] += back.sum(0)[:FILTERS] + back.sum(0)[FILTERS:]
                gradients[3][:-1], gradients[3][-1] = error @ pooled, error.sum()
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.forward(codes)[0] + b, -30, 30)))

    def calibrate(self, codes: np.ndarray, firsts: np.ndarray, secret: np.ndarray, shapes: np.ndarray, recall: float) -> None:
        """Fit the score's scale by gradient steps, then set each shape's threshold."""
        score, (a, b) = np.maximum.reduceat(self.forward(codes)[0], firsts), (1.0, 0.0)
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(a * score + b, -30, 30))) - secret
            a, b = a - 0.05 * float((error * score).mean()), b - 0.05 * float(error.mean())
        self.scale = (a, b)
        chance = np.maximum.reduceat(self.probability(codes), firsts)
        self.thresholds = {}
        for own in np.unique(shapes[secret]):
            most = float(np.quantile(chance[(shapes == own) & secret], 1 - recall))
            wrong = float(chance[(shapes == own) & ~secret].max(initial=0.0))
            self.thresholds[own] = (most + wrong) / 2 if wrong < most else most


#: Parts of long words, names and paths that hold no secret.
PARTS = """inter national ization counter revolution ary micro scopic psycho logical under standing knowledge throughput
abstract factory proxy controller service manager exception handler buffer queue java python example main config object
schiff fahrt gesellschaft wirtschaft versicherung recht schutz zwischen pflicht geschwindigkeit begrenzung krankenhaus
anti constitution nellement developpement responsabilidad desarrollo extra ordinaire jeux quiz web xml http jpg""".split()


def example_findings(rows: int = 6000, seed: int = 3) -> pd.DataFrame:
    """Labelled findings (before, value, after, secret) made from the public formats of keys and
    of the strings that are mistaken for them.  All values are random."""
    r = np.random.default_rng(seed)
    pick = lambda options: options[r.integers(len(options))]
    chars = lambda alphabet, n: "".join(np.array(list(alphabet))[r.integers(0, len(alphabet), n)])
    word = lambda: chars("aeiounrstlhd", r.integers(2, 9))
    letters = string.ascii_letters + string.digits
    path = lambda n, mark="/": mark + mark.join(word() for _ in range(n)) + mark
    compound = lambda case, mark: mark.join(case(pick(PARTS)) for _ in range(r.integers(3, 9)))
    secrets = [
        lambda: chars(letters, r.integers(20, 48)), lambda: chars(letters + "+/", 40), lambda: "ghp_" + chars(letters, 36),
        lambda: "sk_live_" + chars(letters, 24), lambda: "eyJ" + chars(letters + "_-", 60), lambda: chars("0123456789ABCDEF", pick([32, 40, 64])),
        lambda: "xoxb-" + chars(string.digits, 12) + "-" + chars(letters, 24),
        lambda: path(r.integers(1, 5)) + chars(letters, r.integers(20, 41)) + path(r.integers(1, 5)),
    ]
    others = [
        lambda: chars(string.digits, r.integers(16, 20)), lambda: f"{word()}.{r.integers(99)}@mail{r.integers(9)}.example.com",
        lambda: f"/{word()}/{word()}/{r.integers(9999)}/{word()}.html", lambda: f"{word()}-{word()}-{word()}-{r.integers(9999)}",
        lambda: f"20{r.integers(10, 30)}-0{r.integers(1, 9)}-1{r.integers(9)}-{word()}-{word()}", lambda: f"{word()}_{word()}_{word()}_v{r.integers(99)}",
        lambda: f"www.{word()}{r.integers(99)}.example.org/{word()}", lambda: f"{word()}{word()}{word()}{r.integers(99)}.{word()}",
        lambda: path(r.integers(4, 14), pick("/.-_")) + "index.html", lambda: "".join(word() for _ in range(r.integers(4, 9))),
        *[lambda: compound(pick([str.lower, str.title, str.upper]), pick(["", "", "-", ".", "_", "/"]))] * 4,
        lambda: pick("=-._a") * r.integers(16, 90),
    ]
    places = ['key = "', "Authorization: Bearer ", "set KEY ", "", "id: ", "see ", "(", '"']
    made = []
    for _ in range(rows):
        secret = bool(r.integers(2))
        before = " ".join(word() for _ in range(4)) + " " + pick(places)
        after = pick(['"', '",', " ", ". ", "\n", ")", "!!"]) + word() + " " + word()
        if r.random() < 0.3:  # the letter case of the surroundings says nothing
            before, after = before.upper(), after.upper()
        made.append((before, pick(secrets if secret else others)(), after, secret))
    return pd.DataFrame(made, columns=["before", "value", "after", "secret"])


def train(findings: pd.DataFrame, recall: float = 0.95, seed: int = 1) -> Network:
    """Train on three quarters of the labelled findings; calibrate on the rest."""
    codes = [windows(b + v + a, len(b), len(b) + len(v)) for b, v, a in zip(findings["before"], findings["value"], findings["after"])]
    secret, shapes = findings["secret"].to_numpy(bool), findings["value"].map(shape).to_numpy()
    held_out = np.random.default_rng(seed).random(len(codes)) < 0.25

    def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = [codes[k] for k in np.nonzero(chosen)[0]]
        return np.concatenate(own), np.cumsum([0, *map(len, own[:-1])]), secret[chosen]

    network = Network.new(seed)
    network.train(*part(~held_out))
    network.calibrate(*part(held_out), shapes[held_out], recall)
    return network


def find_secrets(texts: list[str | None], network: Network) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of all findings in each text, by start, then kind."""
    found, owners, places, codes = [], [], [], []
    for number, text in enumerate(texts):
        text = text or ""
        found.append(pattern_spans(text))
        for start, end in candidates(text, found[-1]):
            owners.append(number)
            places.append((start, end, network.thresholds.get(shape(text[start:end]), 2.0)))
            codes.append(windows(text, start, end))
    if codes:
        firsts, codes = np.cumsum([0, *map(len, codes[:-1])]), np.concatenate(codes)
        chances = np.concatenate([network.probability(codes[at : at + 512]) for at in range(0, len(codes), 512)])
        for number, chance, (start, end, threshold) in zip(owners, np.maximum.reduceat(chances, firsts), places):
            if chance >= threshold:
                found[number].append((start, 3, end))
    return [[(start, end, KINDS[kind]) for start, kind, end in sorted(spans)] for spans in found]


def with_secrets(documents: DataFrame, network: Network) -> DataFrame:
    """Add `secrets`: the spans found in `text`, and the text with each replaced by <secret>."""

    @F.pandas_udf(f"{SPANS}, redacted string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        spans = find_secrets(list(texts), network)
        return pd.DataFrame({
            "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in own] for own in spans],
            "redacted": [redact(t, own) if own else None for t, own in zip(texts, spans)],
        })

    return documents.withColumn("secrets", scan("text"))


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace each span, overlapping ones together, by a placeholder."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], "<secret>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    found = with_secrets(table(spark, root, "documents").select("doc_id", "text"), train(example_findings()))
    spans = F.col("secrets.spans")
    base = F.filter(spans, lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
