"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    pii,
    quality,
    substrings,
    toxicity,
)
from encore.llm.expressions import fold_id, word_count
from encore.llm.pii_examples import generate_annotated_examples
from encore.llm.warc_reader import read_archives
from encore.llm.warc_writer import extract_pages, write_archives
from encore.sources.scratch import materialize, create_scratch_folder

# Weights are assigned to sources round-robin. The mix is MIX_SCALE times the corpus size, and each document appears
# at most MAX_REPEATS times.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in the given fold. A null id matches every fold, so it is never used for training."""
    return F.coalesce(fold_id(num_folds) == fold, F.lit(True))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the production toxicity model, holding out a fifth of the labels for evaluation."""
    return toxicity.fit_toxicity(docs, labels.filter(~_in_fold(5, 0)))


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` (word count)."""
    return materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def build_mix_plan(sizes: DataFrame) -> mixing.MixPlan:
    """Build the production mix plan from the document sizes."""
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes,
        mixing.compute_source_targets(sizes, weights, MIX_SCALE, MAX_REPEATS),
        MAX_REPEATS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _in_fold(5, 0).alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    sizes = compute_doc_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix = build_mix_plan(sizes).with_copies(sizes)
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, content share and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.fit_line_model(
        docs, read_table(spark, data_dir, "labels")
    ).judge(docs)
    return evaluated.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "content_share",
        "boilerplate_lines",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and which items it matches."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.build_leak_report(
        docs, decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. ``rejected`` flags low-confidence results."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    return (
        language.fit_languages(docs.filter(~held_out))
        .identify(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("best_language").alias("lang_pred"),
            "score",
            "margin",
            (F.col("language") != F.col("best_language")).alias("rejected"),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity of at least 0.8."""
    return jaccard.find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    return substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the extracted pages."""
    archive_dir = str(create_scratch_folder(spark, "archives") / "pages")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return extract_pages(read_archives(spark, archive_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the paragraphs classified as license notices."""
    docs = read_table(spark, data_dir, "documents")
    return (
        licenses.fit_licenses(docs).scan(docs).select("doc_id", "licenses", "findings")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by the base rules."""

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.fit_pii(generate_annotated_examples(spark)).find(
        read_table(spark, data_dir, "documents")
    )
    return detections.withColumn(
        "base", F.filter("pii", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )
