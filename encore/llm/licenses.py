"""License scanning in pure Spark SQL.

A sparse multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a license family
or 'unknown'. It is trained on known notices augmented with word dropout, plus a corpus sample for the unknown class.
The probability of 'unknown' is calibrated on held-out examples. A prediction is confirmed if the paragraph contains
most bigrams of one of its family's notices. The fitted model is a column expression, so scanning needs no shuffle.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.expressions import nested_literal, let, text_or_empty
from encore.llm.license_notices import HARD_NEGATIVES, NOTICES
from encore.llm.sampling import bounded_sample
from encore.operators.joins import union_by_name
from encore.sources.scratch import working_tables

UNKNOWN = "unknown"

# English stop words. N-grams made up only of stop words and numbers are excluded from the features.
_STOP_WORDS = "a all an and any are as at be by for from has in is it may no not of on or the this to with you"

# Split on a line break that follows the end of a sentence, or precedes a line that is blank except for comment markers.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r#*/]*+\n|(?<=[.!?]\r?\n))"

_NUM_AUGMENTATIONS = 40
_WORD_DROPOUT_PERCENT = 12
_NUM_SYNTHETIC_NEGATIVES = 1000
_HELD_OUT_EVERY = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Paragraph-level license classifier. Model size is bounded by the size of the notices.

    Attributes:
        families: Class labels, with 'unknown' first.
        intercepts: One intercept per class.
        weights: Per-class weights for each n-gram with at least one nonzero weight.
        templates: The bigrams of each notice, keyed by family.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.6
    ) -> DataFrame:
        """Scan every paragraph of each row's text for licenses, adding or replacing these columns:

        - ``findings``: each ``paragraph`` (zero-based) whose predicted ``family`` is known and whose ``probability``
          is at least ``min_probability``, with its template ``similarity`` and a ``confirmed`` flag that is set when
          the similarity is at least ``min_similarity``.
        - ``licenses``: the distinct confirmed families, sorted.

        Both are empty for null or empty text. Ties between families are broken by name.
        """

        def build_finding(paragraph: Column, probs: Column) -> Column:
            family = F.get(
                F.lit(self.families),
                F.array_position(probs, F.array_max(probs)).cast("int") - 1,
            )
            templates = F.try_element_at(
                nested_literal(self.templates, "map<string, array<array<string>>>"),
                family,
            )
            return let(
                _max_containment(paragraph.words, templates),
                lambda similarity: F.struct(
                    paragraph.number.alias("paragraph"),
                    family.alias("family"),
                    F.array_max(probs).alias("probability"),
                    similarity.alias("similarity"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )

        def classify(paragraph: Column) -> Column:
            return let(
                _softmax(self.logits(paragraph.words)),
                lambda probs: build_finding(paragraph, probs),
            )

        # Every weighted n-gram contains a keyword. Paragraphs with none score only the intercepts, so they are unknown.
        keywords = sorted(
            {
                word
                for ngram in self.weights
                for word in ngram.split()
                if _is_content_word(word)
            }
        )
        paragraphs = F.transform(
            _split_paragraphs(),
            lambda text, i: F.struct(i.alias("number"), _tokenize(text).alias("words")),
        )
        candidates = F.filter(
            paragraphs,
            lambda paragraph: F.exists(
                paragraph.words, lambda word: word.isin(keywords)
            ),
        )
        findings = F.filter(
            F.transform(candidates, classify),
            lambda finding: (finding.family != UNKNOWN)
            & (finding.probability >= min_probability),
        )
        confirmed = F.filter("findings", lambda finding: finding.confirmed)["family"]
        return docs.withColumn("findings", findings).withColumn(
            "licenses", F.array_sort(F.array_distinct(confirmed))
        )

    def logits(self, words: Column) -> Column:
        """Compute the per-class logits for a tokenized paragraph."""
        weights = nested_literal(self.weights, "map<string, array<double>>")
        features = F.array_distinct(
            F.filter(_ngrams(words), lambda ngram: ngram.isin(list(self.weights)))
        )
        intercepts = nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            features,
            intercepts,
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )


def fit_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = 2000,
    penalty: float = 3e-4,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on ``notices``, with one negative paragraph from each of up to ``max_background`` documents.

    Sampled paragraphs that resemble a notice are excluded. With an empty corpus, only the built-in negatives are used.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted(notices)]
    notice_rows = (
        _tokenize_examples(spark, notices)
        .select("family", _bigrams(F.col("words")).alias("pairs"), "words")
        .collect()
    )
    templates = {
        family: [sorted(set(row.pairs)) for row in notice_rows if row.family == family]
        for family in notices
    }
    ngrams = {ngram for row in notice_rows for ngram in row.words + row.pairs}
    vocabulary = sorted(
        ngram for ngram in ngrams if any(map(_is_content_word, ngram.split()))
    )

    with working_tables() as store:
        augmented = _augment_with_dropout(
            _tokenize_examples(spark, {**notices, UNKNOWN: HARD_NEGATIVES}), seed
        )
        negatives = [
            _sample_background(docs, templates, max_background, seed),
            _generate_synthetic_negatives(spark, vocabulary, seed),
        ]
        examples = union_by_name([augmented, *negatives]).select(
            (
                F.array_position(F.lit(families), F.coalesce("family", F.lit(UNKNOWN)))
                - 1
            )
            .cast("int")
            .alias("label"),
            (F.pmod(F.xxhash64("words", "variant"), F.lit(_HELD_OUT_EVERY)) == 0).alias(
                "held_out"
            ),
            "words",
        )
        examples = store(examples.coalesce(1), "licenses")
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=penalty,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=40,
        )
        lr_model = estimator.fit(
            vectorizer.transform(
                examples.filter("NOT held_out").withColumn("grams", _ngrams("words"))
            )
        )
        coefficients = lr_model.coefficientMatrix.toArray().T.tolist()
        weights = {
            ngram: coefs for ngram, coefs in zip(vocabulary, coefficients) if any(coefs)
        }
        model = LicenseModel(
            families, lr_model.interceptVector.toArray().tolist(), weights, templates
        )
        return _calibrate(model, examples.filter("held_out"))


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Apply the temperature and unknown-class logit shift that minimize held-out log loss, found by grid search."""
    grid = list(itertools.product(_TEMPERATURES, _UNKNOWN_SHIFTS))
    temperature_col = F.col("choice")[0]
    shift_col = F.col("choice")[1]
    adjusted = F.transform(
        "logits",
        lambda logit, i: logit / temperature_col
        + F.when(i == 0, shift_col).otherwise(0.0),
    )
    temperature, shift = (
        held_out.select("label", model.logits(F.col("words")).alias("logits"))
        .withColumn("choice", F.explode(nested_literal(grid, "array<array<double>>")))
        .groupBy("choice")
        .agg(F.avg(-F.log(F.get(_softmax(adjusted), "label"))).alias("loss"))
        .orderBy("loss", "choice")
        .first()
        .choice
    )
    intercepts = [value / temperature for value in model.intercepts]
    weights = {
        ngram: [value / temperature for value in coefs]
        for ngram, coefs in model.weights.items()
    }
    return replace(
        model, intercepts=[intercepts[0] + shift, *intercepts[1:]], weights=weights
    )


def _tokenize_examples(
    spark: SparkSession, texts: Mapping[str, Sequence[str]]
) -> DataFrame:
    family_texts = spark.range(1).select(
        F.explode(nested_literal(texts, "map<string, array<string>>")).alias(
            "family", "texts"
        )
    )
    return family_texts.select(
        "family", F.explode(F.transform("texts", _tokenize)).alias("words")
    )


def _augment_with_dropout(examples: DataFrame, seed: int) -> DataFrame:
    """Generate copies of each example with random word dropout, so the model does not rely on any single n-gram."""

    def should_keep(word: Column, index: Column) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(seed), "words", "variant", index), F.lit(100))
            >= _WORD_DROPOUT_PERCENT
        )

    copies = examples.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_NUM_AUGMENTATIONS)))
    )
    return copies.withColumn("words", F.filter("words", should_keep))


def _generate_synthetic_negatives(
    spark: SparkSession, vocabulary: Sequence[str], seed: int
) -> DataFrame:
    """Generate negative examples, each made of a few words sampled at random from the notice vocabulary."""
    words = nested_literal(
        [ngram for ngram in vocabulary if " " not in ngram], "array<string>"
    )
    positions = F.sequence(F.lit(0), F.col("id") % 4)
    sampled_words = F.transform(
        positions,
        lambda i: F.get(words, F.pmod(F.hash(F.lit(seed), "id", i), F.size(words))),
    )
    return spark.range(_NUM_SYNTHETIC_NEGATIVES).select(sampled_words.alias("words"))


def _sample_background(
    docs: DataFrame, templates: Mapping[str, list], limit: int, seed: int
) -> DataFrame:
    all_templates = nested_literal(
        [bigrams for group in templates.values() for bigrams in group],
        "array<array<string>>",
    )
    paragraph = let(
        _split_paragraphs(),
        lambda paragraphs: F.get(
            paragraphs, F.pmod(F.hash(F.lit(seed), "text"), F.size(paragraphs))
        ),
    )
    sample = bounded_sample(docs.select("doc_id", "text"), ["doc_id"], limit, seed)
    return sample.select(_tokenize(paragraph).alias("words")).filter(
        _max_containment(F.col("words"), all_templates) < 0.5
    )


def _is_content_word(word: str) -> bool:
    return not word.isdigit() and word not in _STOP_WORDS.split()


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), _PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(r"[\pL\pN]+"),
        0,
    )


def _bigrams(words: Column | str) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
    )


def _ngrams(words: Column | str) -> Column:
    return F.concat(words, _bigrams(words))


def _max_containment(words: Column, templates: Column) -> Column:
    """Return the largest fraction of any template's bigrams that appear in ``words``."""

    def compute_containments(bigrams: Column) -> Column:
        return F.transform(
            templates,
            lambda template: F.try_divide(
                F.size(F.array_intersect(bigrams, template)), F.size(template)
            ),
        )

    return F.when(
        templates.isNotNull(), F.array_max(let(_bigrams(words), compute_containments))
    )


def _softmax(logits: Column) -> Column:
    def normalize(exps: Column) -> Column:
        return let(
            F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x),
            lambda total: F.transform(exps, lambda x: x / total),
        )

    return let(
        let(
            logits,
            lambda values: F.transform(
                values, lambda logit: F.exp(logit - F.array_max(values))
            ),
        ),
        normalize,
    )
