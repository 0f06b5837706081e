"""Detect secrets in text with three regex rules, plus character-level Markov chains for other random-looking tokens."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import arrow_column, text_or_empty, uniform_hash
from tallylake.operators.frames import all_not_null

Span = tuple[str, int, int]

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
MIN_TOKEN_CHARS = 16
MIN_ASSIGNED_CHARS = 12

# Character classes that appear in keys and identifiers.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ASSIGNMENT_KEYWORDS = (b"passw", b"secret", b"token", b"key")
_TOKEN_RULES = {
    "access": re.compile(rb"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(rb"[0-9a-f]{16,}"),
}
# Search for tokens in a copy of the text with every ALPHABET character masked as "x", since literals match fastest.
_ALPHABET_MASK_TABLE = bytes(
    ord("x" if chr(byte) in ALPHABET else " ") for byte in range(256)
)
_MASKED_TOKEN_PATTERN = re.compile(b"x" * MIN_TOKEN_CHARS + b"x*")
_STATE_OF_BYTE = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))
_CLASS_SMOOTHING = 0.25


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio, in bits, of each character transition in random strings versus identifiers."""

    step_bits: np.ndarray

    def bits_per_char(self, token: bytes) -> float:
        """Return the token's mean log-likelihood ratio. Positive values suggest a random string."""
        states = np.frombuffer(token.translate(_STATE_OF_BYTE), np.uint8)
        return float(self.step_bits[states[:-1], states[1:]].mean())

    def spans(self, text: str, min_bits: float) -> list[Span]:
        """Return the secret spans in a single text. See ``find_secrets`` for details."""
        ascii_bytes = text.encode("ascii", "replace")
        secret_spans = _find_assignment_spans(ascii_bytes.lower())
        for token in _MASKED_TOKEN_PATTERN.finditer(
            ascii_bytes.translate(_ALPHABET_MASK_TABLE)
        ):
            start, end = token.span()
            rule_spans = [
                (kind, *match.span())
                for kind, rule in _TOKEN_RULES.items()
                for match in rule.finditer(ascii_bytes, start, end)
            ]
            is_new_span = all(span[1:] != (start, end) for span in rule_spans)
            secret_spans += rule_spans
            if is_new_span and self.bits_per_char(ascii_bytes[start:end]) >= min_bits:
                secret_spans.append((MODEL_KIND, start, end))
        return sorted(secret_spans, key=lambda span: span[1])


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit one Markov chain to the ``sample`` strings of each ``is_secret`` class, skipping rows with nulls.

    Transitions are counted in Spark, and only the two count tables are collected to the driver. If either class has
    no samples, every token scores zero.
    """
    valid_samples = samples.filter(
        all_not_null("sample", "is_secret") & (F.length("sample") > 1)
    )
    positions = valid_samples.select(
        "is_secret",
        "sample",
        F.explode(F.sequence(F.lit(1), F.length("sample") - 1)).alias("at"),
    )
    transitions = positions.groupBy(
        "is_secret", F.col("sample").substr(F.col("at"), F.lit(2)).alias("step")
    ).count()
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for is_secret, bigram, count in transitions.filter(
        F.translate("step", ALPHABET, "") == ""
    ).collect():
        counts[int(is_secret), ALPHABET.index(bigram[0]), ALPHABET.index(bigram[1])] = (
            count
        )
    if not counts.any(axis=(1, 2)).all():
        return SecretModel(np.zeros_like(counts[0]))
    return SecretModel(
        np.log2(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )
    )


def generate_training_samples(
    docs: DataFrame, num_docs: int = 200, num_secrets: int = 12_000
) -> DataFrame:
    """Generate synthetic training samples: keys in common encodings and identifiers built from corpus words.

    Words come from up to roughly ``num_docs`` documents, sampled by a hash of the id.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    secrets = docs.sparkSession.range(num_secrets, numPartitions=1).select(
        _choose_by_hash(keys, F.col("id")), F.lit(True)
    )

    sampled_docs = docs.filter(uniform_hash("doc_id") < num_docs / max(docs.count(), 1))
    words = F.lower(
        F.regexp_replace("text", r"(?:(?<!\w)[A-Za-z]*+\d\w*+|[^A-Za-z])++", " ")
    )
    phrases = sampled_docs.select(
        F.explode(F.regexp_extract_all(words, F.lit(r"\b\w++(?: \w++){0,2}"), 0)).alias(
            "phrase"
        )
    )
    phrase = F.col("phrase")
    number = F.pmod(F.hash("phrase"), F.lit(20_000))
    snake = F.translate(phrase, " ", "_")
    camel = F.translate(F.initcap(phrase), " ", "")
    dated = F.concat_ws(
        "-", F.translate(phrase, " ", "-"), F.date_from_unix_date(number).cast("string")
    )
    numbered = F.concat(camel, number.cast("string"))
    path = F.translate(phrase, " ", "/")
    styles = [snake, F.upper(snake), camel, numbered, path, dated]
    return secrets.union(
        phrases.select(_choose_by_hash(styles, phrase), F.lit(False))
    ).toDF("sample", "is_secret")


def find_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each row.

    Each span has ``start`` and ``end`` offsets in code points (end exclusive) and a ``kind``:

    - ``assign``: a password, secret, token or API key assigned 12 or more characters. Covers the name and the value.
    - ``access``: a cloud access key id.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: any other token of 16 or more ``ALPHABET`` characters scoring at least ``min_bits`` per character.

    Spans are sorted by start, then by kind in the order above, and spans of different kinds may overlap. Null or empty
    texts have no spans. Rows are scanned independently, so null and duplicate ids are allowed.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        return [model.spans(text, min_bits) for text in texts.to_pylist()]

    spans = arrow_column(
        scan_batch,
        "array<struct<kind: string, start: long, end: long>>",
        text_or_empty(),
    )
    return docs.select("doc_id", spans.alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a hash of the rule matches, plus all spans as a string."""
    docs = read_corpus(spark, data_dir)
    detections = find_secrets(docs, train_secret_model(generate_training_samples(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_assignment_spans(lower_text: bytes) -> list[Span]:
    if not any(keyword in lower_text for keyword in _ASSIGNMENT_KEYWORDS):
        return []
    return [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(lower_text)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    ]


def _choose_by_hash(choices: list[Column], key: Column) -> Column:
    return F.elt(
        (F.pmod(F.xxhash64(key), F.lit(len(choices))) + 1).cast("int"), *choices
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities, smoothed by character class so unseen words are not over-penalized."""
    in_class = np.array(
        [[char in members for members in CHARACTER_CLASSES] for char in ALPHABET], float
    )
    class_counts = in_class.T @ counts @ in_class + 1
    class_transitions = class_counts / class_counts.sum(axis=1, keepdims=True)
    class_probs = in_class @ (class_transitions / in_class.sum(axis=0)) @ in_class.T
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - _CLASS_SMOOTHING) * char_probs + _CLASS_SMOOTHING * class_probs
