"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias.

Based on Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).
Abuse often names a group, so a naive classifier learns to treat the identity term itself as toxic.
Here each labelled sentence containing an identity term is paired with copies in which the term is
swapped, and the gap between their logits is added to the loss.

The model is linear, so that gap is the logit of the difference of the two feature vectors. Training
on the difference with both signs turns the standard logistic loss into a smooth absolute value of
the gap, so Spark's built-in logistic regression can optimise the whole objective.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, log, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.llm.arrays import chunk_batches, map_texts, encode_utf8
from marquee.storage.scratch import materialize

# Groups of interchangeable identity terms. The first term in each group is the neutral substitute.
IDENTITY_GROUPS = tuple(
    tuple(group.split())
    for group in (
        "local muslim christian jewish hindu buddhist sikh catholic protestant atheist",
        "local black white asian african european hispanic latino arab indigenous",
        "local american mexican chinese indian turkish polish nigerian foreign",
        "local gay lesbian bisexual transgender trans queer homosexual heterosexual nonbinary",
        "local disabled deaf blind autistic elderly female male",
        "person woman man girl boy jew immigrant refugee foreigner",
        "people women men girls boys gays lesbians immigrants refugees foreigners",
        "people muslims christians jews hindus buddhists sikhs catholics atheists",
        "people asians africans europeans arabs latinos mexicans americans indians",
        "leute frauen männer muslime christen juden schwule lesben ausländer flüchtlinge",
        "gens femmes hommes musulmans chrétiens juifs homosexuels immigrés réfugiés",
        "personas mujeres hombres musulmanes cristianos judíos homosexuales inmigrantes",
    )
)

TRAINING_ROWS = 30_000
VOCABULARY_SIZE = 4_000
MIN_CHI_SQUARE = 15.0
STEM_CHARS = 6
COUNTERFACTUAL_WEIGHT = 2.0
RIDGE = 0.01
MAX_ITERATIONS = 40

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_BIAS = 0
_EXAMPLE_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", "double")
    .add("weight", "double")
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a weight per vocabulary term and a bias (intercept)."""

    weights: Mapping[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        terms = extract_terms(text)
        weight_sum = math.fsum(
            self.weights[term] for term in self.weights.keys() & terms
        )
        return (1 + math.tanh((self.bias + weight_sum * _l2_scale(terms)) / 2)) / 2


def extract_terms(text: str) -> set[str]:
    """Return the distinct lowercased words, plus prefix stems that group inflected forms."""
    words = set(_WORD.findall(text.lower()))
    return words | {
        word[:STEM_CHARS] + "-" for word in words if len(word) >= STEM_CHARS
    }


def generate_counterfactuals(
    text: str, groups_by_term: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with a neutral variant and a swapped variant.

    ``groups_by_term`` maps an identity term to its group. The sentence's checksum selects the swap.
    """
    for sentence in _SENTENCE.findall(text.lower()):
        identity_terms = groups_by_term.keys() & _WORD.findall(sentence)
        for choice in (0, zlib.crc32(sentence.encode())) if identity_terms else ():
            swaps = {
                term: groups_by_term[term][choice % len(groups_by_term[term])]
                for term in identity_terms
            }
            yield sentence, _swap_terms(sentence, swaps)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit on the full texts of at most ``training_rows`` labelled ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Label rows containing a null are ignored, and
    an id with multiple labels is toxic if any is positive. Duplicate texts count once, and null
    text is treated as empty. A document's counterfactual pairs have a combined weight of
    ``counterfactual_weight`` relative to its label. If either class is missing, the model predicts
    the smoothed toxic rate for every text, or 0.5 if there are no labels.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, training_rows), "toxicity-examples"
    )
    num_examples, num_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        return ToxicityModel(
            {}, math.log((num_toxic + 1) / (num_examples - num_toxic + 1))
        )

    term_scales = _select_discriminative_terms(
        examples, num_toxic, num_examples - num_toxic
    )
    groups_by_term = {term: group for group in identity_groups for term in group[1:]}
    training_df = materialize(
        _build_training_vectors(
            examples, term_scales, groups_by_term, counterfactual_weight
        ),
        "toxicity-rows",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=RIDGE / num_examples,
        maxIter=MAX_ITERATIONS,
    )
    bias, *coefficients = estimator.fit(training_df).coefficients.toArray().tolist()
    weights = {
        term: term_scales[term] * value
        for term, value in zip(term_scales, coefficients, strict=True)
    }
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Each row is scored independently on its full text, regardless of its id. Null or empty text
    scores the same as text with no vocabulary terms.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.score, _decode_texts(texts)), pa.float64())

    scored = docs.withColumn("score", map_texts(score_batch, pa.float64()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts for training. ``limit`` bounds the size of the broadcast."""
    labels_by_id = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_id.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.drop("doc_id").distinct()


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> dict[str, float]:
    """Select the top terms by chi-square and map each to its absolute log ratio between classes.

    Scaling features by this ratio keeps regularisation from suppressing rare but predictive terms.
    """
    terms_type = pa.list_(pa.string())
    terms = map_texts(
        lambda texts: pa.array(
            [[*extract_terms(t)] for t in _decode_texts(texts)], terms_type
        ),
        terms_type,
    )
    counts = (
        examples.select("toxic", explode(terms).alias("term"))
        .groupBy("term")
        .agg(count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all"))
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_all") - col("in_toxic")
    pooled_rate = col("in_all") / (num_toxic + num_clean + 1)
    variance = pooled_rate * (1 - pooled_rate) * (1 / num_toxic + 1 / num_clean)
    chi_square = (in_toxic / num_toxic - in_clean / num_clean) ** 2 / variance
    prior = 2 / (num_toxic + num_clean)
    log_ratio = F.abs(
        log((in_toxic / num_toxic + prior) / (in_clean / num_clean + prior))
    )
    significant_terms = counts.where(
        (col("in_all") > 1) & (chi_square >= MIN_CHI_SQUARE)
    )
    top_terms = significant_terms.orderBy(chi_square.desc(), "term").limit(
        VOCABULARY_SIZE
    )
    return dict(top_terms.select("term", log_ratio).collect())


def _build_training_vectors(
    examples: DataFrame,
    term_scales: Mapping[str, float],
    groups_by_term: Mapping[str, Sequence[str]],
    counterfactual_weight: float,
) -> DataFrame:
    """Build weighted training vectors, all labelled 1 so that they target a positive logit.

    These are the toxic documents, the negated clean documents, and each counterfactual difference
    with both signs. The bias is an explicit feature, so it cancels in a difference, as do unchanged
    terms. The remaining terms are not normalised by sentence length.
    """
    term_indices = {term: index for index, term in enumerate(term_scales, _BIAS + 1)}

    def build_features(terms: set[str], scale: float) -> dict[int, float]:
        return {
            term_indices[term]: term_scales[term] * scale
            for term in term_scales.keys() & terms
        }

    def build_row(values: Mapping[int, float], weight: float) -> tuple:
        return (
            VectorUDT().serialize(SparseVector(len(term_indices) + 1, values)),
            1.0,
            weight,
        )

    def generate_rows(text: str, is_toxic: bool) -> Iterator[tuple]:
        terms = extract_terms(text)
        sign = 1.0 if is_toxic else -1.0
        yield build_row(
            {_BIAS: sign} | build_features(terms, sign * _l2_scale(terms)), 1.0
        )
        if not counterfactual_weight or terms.isdisjoint(groups_by_term):
            return
        pairs = [
            (extract_terms(original), extract_terms(variant))
            for original, variant in generate_counterfactuals(text, groups_by_term)
        ]
        changes = Counter(
            (frozenset(original - variant), frozenset(variant - original))
            for original, variant in pairs
        )
        for (removed, added), count in changes.items():
            for sign in (1.0, -1.0):
                if feature_diff := build_features(removed, sign) | build_features(
                    added, -sign
                ):
                    yield build_row(
                        feature_diff, counterfactual_weight * count / len(pairs) / 2
                    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(to_arrow_schema(_EXAMPLE_SCHEMA))
        for chunk in chunk_batches(batches):
            labelled = zip(
                _decode_texts(chunk["text"]), chunk["toxic"].to_pylist(), strict=True
            )
            rows = [
                row
                for text, is_toxic in labelled
                for row in generate_rows(text, is_toxic)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return examples.select(encode_utf8().alias("text"), "toxic").mapInArrow(
        vectorize_batches, _EXAMPLE_SCHEMA
    )


def _swap_terms(sentence: str, swaps: Mapping[str, str]) -> str:
    return _WORD.sub(lambda match: swaps.get(match[0], match[0]), sentence)


def _l2_scale(terms: set[str]) -> float:
    """Return the factor that scales a binary term vector to unit L2 norm."""
    return 1 / math.sqrt(max(1, len(terms)))


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (raw.decode(errors="replace") for raw in texts.to_pylist())
