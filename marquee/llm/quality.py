"""Quality rules as a short-circuit cascade.

Every rule is first tried on a sample, to learn what it costs and what it rejects. The cascade then
runs the rules with the most rejections per second first, and stops at the first that rejects. The
order decides how soon a document is rejected and by which rule, never whether it is.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from marquee.llm.arrays import map_texts
from marquee.llm.documents import WHITESPACE, with_struct_fields

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PHRASE_WORDS = 3
SAMPLE_ROWS = 2_000

SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in "-*•‣◦")
ELLIPSES = (b"...", "…".encode())
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class Text:
    """One text as UTF-8, with measures that are computed when a rule first asks for them.

    Words are separated by ASCII white space, and lines by line feeds.
    """

    def __init__(self, raw: bytes):
        self.raw = raw

    def count(self, byte_values: bytes) -> int:
        """How many of the text's bytes are among the given ones."""
        return len(self.raw) - len(self.raw.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        """The words, in order."""
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self.raw) - self.count(WHITESPACE.encode() + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are typical of markup."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that have a word and equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words inside any three-word phrase that the text has more than once."""
        phrases = list(
            zip(*(self.words[skip:] for skip in range(PHRASE_WORDS)), strict=False)
        )
        counts = Counter(phrases)
        covered = reach = 0
        if len(counts) < len(phrases):
            for start, phrase in enumerate(phrases):
                if counts[phrase] > 1:
                    covered += start + PHRASE_WORDS - max(start, reach)
                    reach = start + PHRASE_WORDS
        return covered


Rule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    """Fewer than 50 words."""
    return text.n_words < MIN_WORDS


def repeated_phrases(text: Text) -> bool:
    """Over half of the words lie in repeated phrases."""
    return 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words


def repeated_lines(text: Text) -> bool:
    """Over 30% of the lines, and more than three, repeat an earlier one."""
    return text.n_dup_lines > max(3, 0.3 * len(text.lines))


def many_symbols(text: Text) -> bool:
    """More than one markup character in ten words."""
    return text.n_symbols > 0 and text.n_symbols > 0.1 * text.n_words


def odd_word_length(text: Text) -> bool:
    """The mean word has fewer than 3 or more than 12 characters."""
    return not 3 * text.n_words <= text.word_chars <= 12 * text.n_words


def few_letters(text: Text) -> bool:
    """Over 40% of the characters in words are digits or ASCII punctuation."""
    return (
        text.count((string.digits + string.punctuation).encode())
        > 0.4 * text.word_chars
    )


def shouting(text: Text) -> bool:
    """Over half of the characters in words are capitals from A to Z."""
    return text.count(string.ascii_uppercase.encode()) > 0.5 * text.word_chars


def bullet_list(text: Text) -> bool:
    """Over 90% of the lines, and more than three, start with a bullet."""
    bulleted = sum(line.lstrip().startswith(BULLETS) for line in text.lines)
    return bulleted > max(3, 0.9 * len(text.lines))


def cut_off_lines(text: Text) -> bool:
    """Over 30% of the lines, and more than three, end in an ellipsis, as teasers do."""
    cut_off = sum(line.rstrip().endswith(ELLIPSES) for line in text.lines)
    return cut_off > max(3, 0.3 * len(text.lines))


def placeholder(text: Text) -> bool:
    """The text holds a layout's filler."""
    return b"lorem ipsum dolor" in text.raw.lower()


def broken_encoding(text: Text) -> bool:
    """Over 1% of the characters in words are replacement characters."""
    broken = text.raw.count("\N{REPLACEMENT CHARACTER}".encode())
    return broken > 0 and broken > 0.01 * text.word_chars


RULES: tuple[Rule, ...] = (
    too_short,
    repeated_phrases,
    repeated_lines,
    many_symbols,
    odd_word_length,
    few_letters,
    shouting,
    bullet_list,
    cut_off_lines,
    placeholder,
    broken_encoding,
)


@dataclass(frozen=True)
class Step:
    """A rule, its seconds per document, and the share it rejects of those that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Step]:
    """Order the rules by rejections per second on a sample of about ``sample_rows`` documents.

    Each place goes to the best rule for the documents that the earlier rules let through, so a rule
    gains nothing by repeating another. Where rejections tie, the cheaper rule comes first. An empty
    table leaves the rules in the order given.
    """
    outcomes = _profile_rules(docs, rules, sample_rows).collect()
    shape = (len(outcomes), len(rules))
    rejects = np.array([row.rejects for row in outcomes], bool).reshape(shape)
    reaching = np.array([row.documents for row in outcomes], float)
    seconds = np.array([row.seconds for row in outcomes], float).reshape(shape)
    costs = np.maximum(seconds.sum(axis=0) / max(1, reaching.sum()), 1e-9)

    steps, waiting = [], list(range(len(rules)))
    while waiting:
        shares = reaching @ rejects / max(1, reaching.sum())
        best = waiting.pop(np.lexsort((costs[waiting], -(shares / costs)[waiting]))[0])
        steps.append(Step(rules[best], float(costs[best]), float(shares[best])))
        reaching = reaching * ~rejects[:, best]
    return steps


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Step], measures: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, the name of the first rule to reject as ``rejected_by``, and any ``measures``.

    Measures are whole-number attributes of :class:`Text`, and are reported for rejected documents
    too. Every row is judged alone on its whole text, so repeated rows and null ids need no care. A
    null text counts as empty, and the default rules reject both as too short.
    """
    return with_struct_fields(docs, _evaluate_cascade(cascade, measures))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that no rule rejects, unchanged; see :func:`apply_cascade`."""
    return docs.where(_evaluate_cascade(plan_cascade(docs, rules), ())["kept"])


def _evaluate_cascade(cascade: Sequence[Step], measures: Sequence[str]) -> Column:
    rules = [step.rule for step in cascade]
    result = pa.struct(
        {
            **dict.fromkeys(measures, pa.int64()),
            "kept": pa.bool_(),
            "rejected_by": pa.string(),
        }
    )

    def judge(text: Text) -> tuple:
        rejected_by = next((rule.__name__ for rule in rules if rule(text)), None)
        return (
            *(getattr(text, measure) for measure in measures),
            rejected_by is None,
            rejected_by,
        )

    return map_texts(
        lambda texts: pa.array([judge(Text(raw)) for raw in texts.to_pylist()], result),
        result,
    )


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> DataFrame:
    """For each combination of verdicts in the sample, its documents and each rule's seconds."""
    result = pa.list_(pa.struct({"rejects": pa.bool_(), "seconds": pa.float64()}))

    def timed(rule: Rule, raw: bytes) -> tuple[bool, float]:
        start = time.perf_counter()
        return bool(rule(Text(raw))), time.perf_counter() - start

    def try_all(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[timed(rule, raw) for rule in rules] for raw in texts.to_pylist()], result
        )

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    tried = (
        docs.select("text").sample(fraction, seed=1).select(map_texts(try_all, result))
    )
    seconds = [F.sum(col("tried")[index]["seconds"]) for index in range(len(rules))]
    return (
        tried.toDF("tried")
        .groupBy(col("tried.rejects").alias("rejects"))
        .agg(F.count("*").alias("documents"), array(*seconds).alias("seconds"))
    )
