"""Jobs that run each corpus operator with its production settings on a directory of tables.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `pages.parquet`
(`page_id`, `url`, `html`) and `labels.parquet` (`doc_id`, and `quality` and `toxic` as 0 or 1).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.columns import words
from starforge.llm.exact_dedup import find_exact_duplicates
from starforge.llm.html_extraction import extract_main_text, fit_block_weights
from starforge.llm.language_id import fit_language_model, identify_languages
from starforge.llm.mixing import assign_cyclic_weights, plan_mix
from starforge.llm.near_dedup import find_near_duplicates
from starforge.llm.packing import pack_pieces
from starforge.llm.quality_classifier import (
    OrdinalModel,
    fit_ordinal_model,
    grade_documents,
)
from starforge.llm.quality_rules import (
    METRIC_NAMES,
    apply_rule_cascade,
    build_default_rules,
    build_text_metrics,
)
from starforge.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from starforge.llm.tokens import tokenize_pieces
from starforge.llm.url_filter import UrlRule, filter_urls, label_by_keywords
from starforge.runtime import new_work_dir_path
from starforge.storage.paths import literal_glob

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Keywords that flag a URL as gambling, adult content, pharmaceutical spam or advertising.
SUSPECT_URL_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Ordinal quality grades, from worst to best.
JUNK, TOXIC, CLEAN = 0, 1, 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_glob(f"{data_dir}/{name}.parquet"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials, and list their spans as `kind:start:end`.

    `base_sha256` hashes the spans matched by the three base rules, so that scans can be compared quickly.
    """
    ledger = BlobLedger(spark, new_work_dir_path(spark, "blob-ledger"))
    findings = scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ledger
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the purity of its path template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, URL_RULES, label_by_keywords(F.col("url"), SUSPECT_URL_WORDS)
    ).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "recipe", "key"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and apply the rule cascade; `base_failed` flags text that is too short or repetitive."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text, words(text).alias("words")
    )
    with_metrics = docs.withColumns(build_text_metrics(text, F.col("words"))).drop(
        "words"
    )
    rules = build_default_rules(text, {name: F.col(name) for name in METRIC_NAMES})
    reject_conditions = {rule.name: rule.rejects for rule in rules}
    base_failed = reject_conditions["few_words"] | reject_conditions["repeated_words"]
    return apply_rule_cascade(with_metrics, rules).select(
        "doc_id", *METRIC_NAMES, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum ID and the size of each document's near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit an ordinal model on the labels table, ranking junk < well-formed but toxic < clean."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(quality == 0, JUNK).when(
        quality == 1, F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_ordinal_model(read_table(spark, data_dir, "documents"), labels)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, and mark it as kept if it is more likely clean than not."""
    return grade_documents(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir), CLEAN
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SIZE_RATIO, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted mix, including repeats."""
    return plan_production_mix(read_table(spark, data_dir, "documents")).drop("key")


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's packed position, replacing its token IDs with their CRC-32 to keep shuffles small.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_pieces(docs, tokenizer_file, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few training sequences as possible."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_block_weights(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents, then predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    predictions = identify_languages(docs, fit_language_model(docs.filter(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )
