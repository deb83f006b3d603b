"""Jobs that run the operators with production settings on the full tables in a data folder.

The folder holds `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    sha2,
    size,
    transform,
)

from intentcast.llm.decontamination import find_contamination
from intentcast.llm.jaccard_join import find_similarity_components
from intentcast.llm.licenses import BASE_NOTICES, scan_licenses, sorted_distinct
from intentcast.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from intentcast.llm.page_differencing import extract_main_text
from intentcast.llm.quality_rules import BASE_RULES, evaluate_quality
from intentcast.llm.shingles import SimilaritySettings
from intentcast.llm.text_scores import score_texts
from intentcast.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from intentcast.llm.url_reputation import filter_urls
from intentcast.llm.urls import url_path
from intentcast.llm.warc import read_archive_files, convert_to_warc
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.folders import escape_glob

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
WEIGHT_CYCLE = (3, 1, 2)
MIX = {"budget": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    A page is labelled if its last path segment is the ID of a labelled document, and is marked bad
    if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = regexp_extract(url_path("url"), r"/(\d+)(\.\w+|/)?\z", 1).try_cast(
        "long"
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(expr("max(greatest(quality = 0, toxic = 1)) AS bad"))
    labelled_urls = (
        pages.select("url", url_doc_id.alias("doc_id"))
        .distinct()
        .join(labels, "doc_id")
    )
    verdicts = filter_urls(pages, labelled_urls, URL_RULES)
    reputation_cols = "n_labelled", "bad_rate", "bad_rate_low"
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", *reputation_cols
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_components(
        docs, SimilaritySettings(shingle_words=3, percent=90)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and list the rules it fails."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_rules = lit([rule.name for rule in BASE_RULES])
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each document to sample for a 150% corpus mix, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, WEIGHT_CYCLE),
        size=col("size"),
        **MIX,
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def convert_archives(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Convert a folder of ARC files to `warc` in the work folder and report unreadable input."""
    return convert_to_warc(
        read_archive_files(spark, data_dir),
        f"{resolve_work_folder(spark, work_dir)}/warc",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_shared")


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents, predicting `junk` and then `toxic`."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", col("quality") == 0
    )
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels, ("junk", "toxic")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag those above 0.5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity_chain(spark, data_dir), rejected=["toxic"]
    )
    return scored.select("doc_id", "toxic", "p_toxic", "p_junk")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on a 90% split, selected by `doc_id` checksum."""
    is_train = crc32(col("doc_id").cast("string")) % 10 != 0
    return score_texts(read_table(spark, data_dir, "documents"), is_train).select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and base notices; `score` measures their restrictiveness."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    label_map = map_from_arrays(
        lit(list(BASE_NOTICES)), lit(list(BASE_NOTICES.values()))
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(list(BASE_NOTICES))
    )
    base_labels = sorted_distinct(
        transform(base_findings, lambda finding: label_map[finding["phrase"]])
    )
    return scanned.select(
        *("doc_id", "n_words"),
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["start"]).alias("first_word"),
        array_max(base_findings["start"]).alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join(sorted_distinct(concat(base_labels, "licenses")), ",").alias(
            "labels"
        ),
        col("restriction").alias("score"),
    )


JOBS = (
    convert_archives,
    url_verdicts,
    page_texts,
    quality_report,
    toxicity_scores,
    license_report,
    near_duplicate_groups,
    contamination_report,
    language_model_scores,
    mixing_plan,
)
