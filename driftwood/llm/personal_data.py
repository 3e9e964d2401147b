"""Personal data in texts: patterns, and a skip-chain conditional random field that finds what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
#: Labels of a token: none, or one more than the place in KINDS.
LABELS = len(KINDS) + 1
#: The signs around an @, and the other kinds.  A number that starts inside a run of digits never matches when the whole run doesn't.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Only texts with one of these can hold personal data of these kinds.
SIGNS = "[0-9@]"
TOKEN, SIGN, CORE = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(SIGNS), re.compile(r"[A-Za-z0-9+(].*[A-Za-z0-9)]|[A-Za-z0-9]", re.S)
NOT_DIGIT, NOT_SHOWN = re.compile("[^0-9]+"), re.compile(r"[\W_]+")

#: Texts that the field's weights are learned from, about.
SAMPLE_TEXTS = 20_000
#: How strongly linked tokens agree before anything is learned, how firmly weights keep to their first values, and steps of learning.
AGREEMENT, FIRMNESS, STEPS = 3.0, 0.5, 400
#: A token that no pattern matches counts as personal data from this probability on.
SURE = 0.9
#: Weight of a pattern's match, rounds of message passing, and the share of an old message that a new one keeps.
CERTAIN, ROUNDS, DAMPING = 30.0, 12, 0.3
#: Tokens of at least so many digits are alike if the last of them are the same.
LIKE_DIGITS = 7

SPANS = "array<struct<kind: string, start: int, end: int, matched: boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("matched", pa.bool_())])


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a card number makes true."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_address(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def emails(text: str) -> Iterable[tuple[int, int]]:
    """Spans of mail addresses, from every @ outwards, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def matches(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of what the patterns match, in this order."""
    found = [(a, 1, b) for a, b in emails(text)]
    found += [(m.start(), 2, m.end()) for m in ADDRESS.finditer(text) if is_address(m[0].split("."))]
    found += [(m.start(), 3, m.end()) for m in CARD.finditer(text) if is_card(NOT_DIGIT.sub("", m[0]))]
    found += [(m.start(), 4, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def looks(token: str) -> list[bool]:
    """What a token looks like; patterns are not asked, so that the weights tell how their matches look."""
    digits, parts = NOT_DIGIT.sub("", token), token.strip(".,;:!?").split(".")
    n, whole = len(digits), all(p.isascii() and p.isdigit() for p in parts)
    return [True, "@" in token, "." in token.partition("@")[2], "+" in token, "(" in token or ")" in token, "-" in token,
            any(c.isalpha() for c in token), "=" in token or '"' in token or "/" in token, n < 3, n == 3, 4 <= n < 7, n == 7, 8 <= n < 12,
            12 <= n <= 19, n > 19, is_card(digits), len(parts) == 4 and whole and is_address(parts), len(parts) > 1 and whole]


LOOKS = len(looks(""))


def likenesses(token: str) -> list[str]:
    """Keys that tokens share if they are the same but for signs, end in the same digits, or have a name before @ in common."""
    plain, digits, name = NOT_SHOWN.sub("", token).lower(), NOT_DIGIT.sub("", token), token.partition("@")
    return [f"={plain}", *([f"#{digits[-LIKE_DIGITS:]}"] if len(digits) >= LIKE_DIGITS else []),
            *([f"@{NOT_SHOWN.sub('', name[0]).lower()}"] if name[1] else [])]


class Field:
    """Tokens with digits or @ of some texts: their looks, labels from patterns, and links.

    ``chain`` links neighbours, ``skip`` every token to the next one in its text that is like it, however far away.
    """

    def __init__(self, texts: Iterable[str | None]) -> None:
        self.matches, self.tokens = [], []
        seen, chain, skip, labels = [], [], [], []
        for number, text in enumerate(texts):
            spans = matches(text) if text else []
            self.matches.append(spans)
            latest, before = {}, None
            ahead = 0
            for place, m in enumerate(TOKEN.finditer(text or "")):
                token = m[0]
                if not SIGN.search(token):
                    continue
                me = len(self.tokens)
                while ahead < len(spans) and spans[ahead][2] <= m.start():
                    ahead += 1
                over = next((s[1] for s in spans[ahead:ahead + 4] if s[0] < m.end() and s[2] > m.start()), 0)
                core = CORE.search(token)
                self.tokens.append((number, place, m.start() + (core.start() if core else 0), m.start() + (core.end() if core else len(token))))
                labels.append(over)
                seen.append(looks(token))
                if before is not None and self.tokens[before][1] == place - 1:
                    chain.append((before, me))
                before = me
                linked = set()
                for key in likenesses(token):
                    if key in latest:
                        linked.add(latest[key])
                    latest[key] = me
                skip += [(other, me) for other in linked if (other, me) not in chain[-1:]]
        self.looks = np.array(seen, float).reshape(-1, LOOKS)
        self.labels = np.array(labels, np.int64)
        self.chain, self.skip = (np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip))

    def surroundings(self) -> np.ndarray:
        """For each token its own label, those of its neighbours (LABELS where there is none), and how many links lead to each label."""
        beside = np.full((len(self.labels), 2), LABELS)
        beside[self.chain[:, 1], 0] = self.labels[self.chain[:, 0]]
        beside[self.chain[:, 0], 1] = self.labels[self.chain[:, 1]]
        linked = np.zeros((len(self.labels), LABELS), np.int64)
        np.add.at(linked, (self.skip[:, 0], self.labels[self.skip[:, 1]]), 1)
        np.add.at(linked, (self.skip[:, 1], self.labels[self.skip[:, 0]]), 1)
        return np.column_stack([self.labels, beside, np.minimum(linked, 3)])


class SkipChain:
    """The field's weights: of looks for each label, of labels side by side, and of agreement along links."""

    def __init__(self) -> None:
        self.looks, self.beside, self.agreement = np.zeros((LOOKS, LABELS)), np.zeros((LABELS, LABELS)), AGREEMENT
        self.looks[0, 1:] = -AGREEMENT  # without evidence a token is no personal data

    @classmethod
    def fit(cls, texts: DataFrame, column: str = "text") -> SkipChain:
        """Learns, from what the patterns match in about SAMPLE_TEXTS of the texts, how such tokens look and follow each other.

        Maximises the pseudo-likelihood: each token's label given those around it.  Spark counts tokens that look the
        same in the same surroundings; the driver gets one row for each such case.
        """
        def cases(batch: pa.Array) -> pa.Array:
            field = Field(batch.to_pylist())
            rows = np.column_stack([field.looks.astype(np.int64), field.surroundings()]).astype("U1")
            ends = np.searchsorted([t[0] for t in field.tokens], np.arange(len(batch) + 1))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(["".join(r) for r in rows], pa.string()))

        with_signs = texts.where(F.col(column).rlike(SIGNS)).select(column)
        share = min(1.0, SAMPLE_TEXTS / max(texts.count(), 1))
        some = with_signs if share == 1 else with_signs.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < share * 1_000_000)
        counts = some.select(F.explode(F.arrow_udf(cases, "array<string>")(column)).alias("case")).groupBy("case").count().orderBy("case").collect()
        model = cls()
        if counts:
            model.learn(np.array([list(map(int, r["case"])) for r in counts]), np.array([float(r["count"]) for r in counts]))
        return model

    def learn(self, cases: np.ndarray, times: np.ndarray) -> None:
        looks, label, left, right, linked = np.split(cases, np.cumsum([LOOKS, 1, 1, 1]), axis=1)
        label, left, right = label[:, 0], np.eye(LABELS + 1)[left[:, 0], :LABELS], np.eye(LABELS + 1)[right[:, 0], :LABELS]
        weights = [self.looks, self.beside, np.array(self.agreement)]
        first = [w.copy() for w in weights]
        speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        truth, times = np.eye(LABELS)[label], times[:, None] / times.sum()
        for step in range(1, STEPS + 1):
            score = looks @ weights[0] + left @ weights[1] + right @ weights[1].T + weights[2] * linked
            chance = np.exp(score - score.max(1, keepdims=True))
            off = times * (truth - chance / chance.sum(1, keepdims=True))
            slopes = [looks.T @ off, left.T @ off + off.T @ right, (off * linked).sum()]
            for k, slope in enumerate(slopes):  # Adam's steps
                slope = slope - FIRMNESS * 1e-3 * (weights[k] - first[k])
                speed[k] = 0.9 * speed[k] + 0.1 * slope
                size[k] = 0.99 * size[k] + 0.01 * slope ** 2
                weights[k] = weights[k] + 0.1 * speed[k] / (1 - 0.9 ** step) / (np.sqrt(size[k] / (1 - 0.99 ** step)) + 1e-8)
        self.looks, self.beside, self.agreement = weights[0], weights[1], max(float(weights[2]), 0.0)

    def chances(self, field: Field) -> np.ndarray:
        """Probability of each label for each token, by loopy belief propagation along neighbours and links."""
        alone = field.looks @ self.looks + CERTAIN * (np.eye(LABELS)[field.labels] * (field.labels > 0)[:, None])
        agree = self.agreement * np.eye(LABELS)
        a, b = np.concatenate([field.chain, field.skip]).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        n = len(field.chain), len(field.skip)
        potentials = np.concatenate([np.repeat(p[None], k, 0) for p, k in zip((self.beside, agree, self.beside.T, agree), n * 2)])
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), LABELS))
        belief = alone
        for _ in range(ROUNDS if len(source) else 0):
            new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + potentials, axis=1)
            sent = DAMPING * sent + (1 - DAMPING) * (new - new.max(1, keepdims=True))
            belief = alone.copy()
            np.add.at(belief, target, sent)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    def found(self, texts: Iterable[str | None]) -> list[list[tuple[int, int, int, bool]]]:
        """(start, label, end, matched) of each text's personal data, in this order."""
        field = Field(texts)
        out = [[(*span, True) for span in spans] for spans in field.matches]
        if field.tokens:
            chance = self.chances(field)
            best = np.where((field.labels == 0) & (chance[:, 1:].max(1) >= SURE), chance[:, 1:].argmax(1) + 1, 0)
            last = None
            for k in np.flatnonzero(best):
                number, place, start, end = field.tokens[k]
                if KINDS[best[k] - 1] == "phone" and last == (number, place - 1, best[k]):  # one number in several words
                    start = out[number].pop()[0]
                out[number].append((start, int(best[k]), end, False))
                last = number, place, best[k]
        return [sorted(spans) for spans in out]

    def spans(self, text: Column) -> Column:
        """array<struct<kind, start, end, matched>>: personal data in each text by start, then kind; characters count from 0.

        ``matched`` tells what the patterns match; the rest is like it, in looks and in what it is linked to.  Null and
        empty texts have none.
        """
        def search(texts: pa.Array) -> pa.Array:
            found = self.found(texts.to_pylist())
            rows = [(KINDS[label - 1], start, end, matched) for spans in found for start, label, end, matched in spans]
            columns = [pa.array(c, t.type) for c, t in zip(zip(*rows) if rows else [[]] * 4, _SPAN)]
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                                            pa.StructArray.from_arrays(columns, fields=list(_SPAN)))

        return F.arrow_udf(search, SPANS)(F.when(text.rlike(SIGNS), text))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how often the patterns match, their spans' checksum, and all spans."""
    docs = corpus_table(spark, folder, "documents")
    found = docs.select("doc_id", SkipChain.fit(docs).spans(F.col("text")).alias("found"))
    matched = F.filter("found", lambda s: s["matched"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        (F.size("found") - F.size(matched)).cast("long").alias("n_added"))
