"""Licence notice detection using logistic regression over the word n-grams of each paragraph.

This module uses only Spark expressions and MLlib. The trained model is small and of fixed size, so it is embedded in
the query plan as literals: scanning a corpus takes one pass, with no shuffle and no Python on the executors.
"""

import json
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    map_keys,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cashweir.llm.license_notices import HARD_NEGATIVES, STOP_WORDS, TEMPLATES
from cashweir.llm.selection import hash_sample
from cashweir.sources.scratch import materialize

UNKNOWN = "unknown"

# A blank line, or a line break that does not fall in the middle of a sentence.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n\s*|(?<![\p{L},]\r?\n))"
WORD_BREAK = r"[^a-z0-9\x{C0}-\x{1FFF}]+"

# Each example is augmented into variants by word dropout, and one variant in four is held out for calibration.
VARIANTS = 24
CALIBRATION_FOLDS = 4
DROPPED_WORDS = 0.1
TEMPERATURES = (0.4, 0.55, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0)
UNKNOWN_BIASES = (-2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0)

# An unlabelled paragraph at least this similar to a template may be a notice, so it is not used as a negative example.
SUSPECT_SIMILARITY_THRESHOLD = 0.3

WEIGHT_BUCKETS = 512

# Normalized n-gram weights, indexed by class and then by template.
Templates = list[list[dict[str, float]]]
TEMPLATES_TYPE = "array<array<map<string,double>>>"


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated coefficients per class, ``unknown`` first, and the weighted n-grams of each class's templates."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Templates


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    sample_paragraphs: int = 1_000,
) -> LicenseModel:
    """Fit the classifier on each family's ``templates``, augmented with word dropout and unrelated context.

    The ``unknown`` class is trained on ``hard_negatives``, single words from notices, and one paragraph from each of
    at most ``sample_paragraphs`` of the ``docs``, which may be empty. A temperature and a bias for ``unknown`` are then
    chosen to minimize log loss on held-out variants. The features are the n-grams of the given sentences, so the
    model's size does not depend on the corpus.
    """
    classes = [UNKNOWN, *templates]
    labelled = enumerate([hard_negatives, *templates.values()])
    sentences = [
        {"label": label, "text": text} for label, texts in labelled for text in texts
    ]
    seeds = docs.sparkSession.tvf.inline(
        _nested_literal(sentences, "array<struct<label:int,text:string>>")
    )
    seeds = seeds.select("label", "text", _words(col("text")).alias("words"))
    seed_ngrams = seeds.select("label", _ngrams(col("words"))).collect()
    template_weights = _weight_template_ngrams(
        [
            [ngrams for seed_label, ngrams in seed_ngrams if seed_label == label]
            for label in range(len(classes))
        ]
    )
    vocabulary = sorted({ngram for _, ngrams in seed_ngrams for ngram in ngrams})

    examples = _build_training_examples(
        seeds, _sample_negative_paragraphs(docs, template_weights, sample_paragraphs)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    examples = vectorizer.transform(
        materialize(examples.repartition(1).sortWithinPartitions(*examples.columns))
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(examples.where(~col("held_out")))
    temperature, bias = _calibrate(lr_model.transform(examples.where("held_out")))

    intercepts = lr_model.interceptVector.toArray() / temperature
    intercepts[0] += bias
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).round(4)
    return LicenseModel(
        classes,
        intercepts.round(4).tolist(),
        dict(zip(vocabulary, weights.tolist())),
        template_weights,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Classify every paragraph of each ``text`` and add ``notices`` and ``licenses`` columns.

    ``notices`` lists the paragraphs whose predicted class is not ``unknown``: the zero-based ``paragraph`` index,
    ``family``, calibrated ``probability``, and ``similarity``, the highest weighted fraction of n-grams it contains
    from any one template of that family. A notice is ``confirmed`` at or above ``min_similarity``. ``licenses`` lists
    the distinct families of the confirmed notices, sorted. Ties between classes are broken by model order.

    A paragraph that shares no word with any template could never be confirmed, so it is ``unknown`` without being
    scored. A null or empty text yields two empty lists. All rows and columns are preserved, except that existing
    columns with the two output names are replaced.
    """
    keywords = sorted(
        {
            ngram
            for family in model.templates
            for ngrams in family
            for ngram in ngrams
            if " " not in ngram
        }
    )
    tokenized = transform(_split_paragraphs(), _words)
    paragraphs = transform(
        tokenized,
        lambda words, index: struct(index.alias("index"), words.alias("words")),
    )
    candidates = F.filter(
        paragraphs,
        lambda paragraph: exists(paragraph.words, lambda word: word.isin(keywords)),
    )

    def classify(paragraph: Column) -> Column:
        return _let(
            _ngrams(paragraph.words),
            lambda ngrams: _classify_paragraph(model, paragraph["index"], ngrams),
        )

    def confirm(notice: Column) -> Column:
        return notice.withField("confirmed", notice.similarity >= min_similarity)

    notices = transform(
        F.filter(
            transform(candidates, classify), lambda notice: notice.family != UNKNOWN
        ),
        confirm,
    )
    families = transform(
        F.filter("notices", lambda notice: notice.confirmed),
        lambda notice: notice.family,
    )
    return docs.withColumn("notices", notices).withColumn(
        "licenses", sort_array(array_distinct(families))
    )


def _classify_paragraph(model: LicenseModel, index: Column, ngrams: Column) -> Column:
    def build_prediction(logits: Column) -> Column:
        predicted_label = (array_position(logits, array_max(logits)) - 1).cast("int")
        templates = _nested_literal(model.templates, TEMPLATES_TYPE)[predicted_label]
        return struct(
            index.alias("paragraph"),
            _nested_literal(model.classes, "array<string>")[predicted_label].alias(
                "family"
            ),
            exp(array_max(logits) - _log_sum_exp(logits)).alias("probability"),
            _similarity(ngrams, templates).alias("similarity"),
        )

    return _let(_logits(model, ngrams), build_prediction)


def _logits(model: LicenseModel, ngrams: Column) -> Column:
    """Compute per-class logits. Spark map lookups are linear scans, so weights are hashed into many small maps."""
    buckets = [{} for _ in range(WEIGHT_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % WEIGHT_BUCKETS][ngram] = weights
    lookup = _nested_literal(buckets, "array<map<string,array<double>>>")
    ngram_weights = transform(
        ngrams, lambda ngram: lookup[(crc32(ngram) % WEIGHT_BUCKETS).cast("int")][ngram]
    )
    intercepts = _nested_literal(model.intercepts, "array<double>")
    return aggregate(array_compact(ngram_weights), intercepts, _add_vectors)


def _weight_template_ngrams(sentences: list[list[list[str]]]) -> Templates:
    """Weight each template's n-grams by inverse class frequency.

    This stops generic phrases such as "licensed under" from confirming a notice. ``unknown`` has no templates.
    """
    class_counts = Counter(
        ngram
        for class_sentences in sentences
        for ngram in set().union(*class_sentences)
    )

    def compute_weights(ngrams: list[str]) -> dict[str, float]:
        total = sum(1 / class_counts[ngram] for ngram in ngrams)
        return {ngram: round(1 / class_counts[ngram] / total, 6) for ngram in ngrams}

    return [
        [],
        *(
            list(map(compute_weights, class_sentences))
            for class_sentences in sentences[1:]
        ),
    ]


def _sample_negative_paragraphs(
    docs: DataFrame, templates: Templates, limit: int
) -> DataFrame:
    """Return the ``words`` of one paragraph per sampled document, excluding paragraphs similar to a template."""
    text_hash = xxhash64("text")
    paragraph = _let(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[pmod(text_hash, size(paragraphs)).cast("int")],
    )
    sample = hash_sample(docs.select("text"), col("text"), limit, docs.count())
    sample = sample.select(_words(paragraph).alias("words"))
    all_templates = flatten(_nested_literal(templates, TEMPLATES_TYPE))
    return materialize(
        sample.where(
            _similarity(_ngrams(col("words")), all_templates)
            < SUSPECT_SIMILARITY_THRESHOLD
        )
    )


def _build_training_examples(seeds: DataFrame, negatives: DataFrame) -> DataFrame:
    """Build augmented training examples with ``label``, ``ngrams`` and ``held_out`` columns."""
    variants = seeds.withColumn("variant", explode(sequence(lit(0), lit(VARIANTS - 1))))
    bucketed = negatives.withColumn(
        "variant", pmod(xxhash64("words"), lit(VARIANTS)).cast("int")
    )
    contexts = (
        bucketed.where(col("variant") % 3 == 0)
        .groupBy("variant")
        .agg(F.max("words").alias("around"))
    )

    def should_keep_word(_: Column, index: Column) -> Column:
        return pmod(xxhash64("text", "variant", index), lit(100)) >= 100 * DROPPED_WORDS

    augmented_words = concat(
        coalesce("around", array()), F.filter("words", should_keep_word)
    )
    single_word = F.slice("words", col("variant") + 1, 1)
    examples = (
        variants.join(contexts, "variant", "left")
        .select("label", "variant", augmented_words.alias("words"))
        .union(
            variants.where(size(single_word) > 0).select(lit(0), "variant", single_word)
        )
        .union(bucketed.select(lit(0), "variant", "words"))
    )
    held_out = col("variant") % CALIBRATION_FOLDS == CALIBRATION_FOLDS - 1
    return examples.select(
        "label", _ngrams(col("words")).alias("ngrams"), held_out.alias("held_out")
    )


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and ``unknown`` bias that minimize log loss."""
    grid = [
        {"temperature": temperature, "bias": bias}
        for temperature, bias in product(TEMPERATURES, UNKNOWN_BIASES)
    ]
    raw_logits = predictions.select(
        "label", vector_to_array("rawPrediction").alias("raw")
    )
    trials = raw_logits.select(
        "*",
        inline(_nested_literal(grid, "array<struct<temperature:double,bias:double>>")),
    )

    def calibrate_logit(logit: Column, label: Column) -> Column:
        return logit / col("temperature") + when(label == 0, col("bias")).otherwise(0.0)

    loss = _let(
        transform("raw", calibrate_logit),
        lambda logits: _log_sum_exp(logits) - logits[col("label")],
    )
    losses = trials.groupBy("temperature", "bias").agg(avg(loss).alias("loss"))
    return losses.orderBy("loss", "temperature", "bias").first()[:2]


def _split_paragraphs() -> Column:
    return split(coalesce(col("text").cast("string"), lit("")), PARAGRAPH_BREAK)


def _words(text: Column) -> Column:
    return split(lower(text), WORD_BREAK)


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams after removing stop words and numbers, such as versions and years."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, index: concat(word, lit(" "), get(tokens, index + 1))
        )
        return array_union(tokens, array_compact(bigrams))

    return _let(
        F.filter(words, lambda word: ~word.isin(*STOP_WORDS) & (word >= "a")),
        add_bigrams,
    )


def _similarity(ngrams: Column, templates: Column) -> Column:
    def score(template: Column, terms: Column) -> Column:
        shared_ngrams = array_intersect(map_keys(template), terms)
        return aggregate(
            shared_ngrams, lit(0.0), lambda total, ngram: total + template[ngram]
        )

    return _let(
        ngrams,
        lambda terms: F.round(
            array_max(transform(templates, lambda tmpl: score(tmpl, terms))), 3
        ),
    )


def _add_vectors(ones: Column, others: Column) -> Column:
    return zip_with(ones, others, lambda x, y: x + y)


def _log_sum_exp(logits: Column) -> Column:
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda total, logit: total + exp(logit - max_logit))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON, which Catalyst parses only once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
