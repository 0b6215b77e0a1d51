"""Jobs that apply the text operators to whole tables of a folder.

Each takes the session and the folder and returns one row per document, with
digests of long results, so that runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevlab.llm import chat, decontaminate, licenses, line_dedup, passages, personal_data, pieces, quality, secret_scan, simhash, spelling, url_filter, vector_codes
from sevlab.session import cut_lineage, join_lookup
from sevlab.sources.tables import read_table

HOST_RULES = [
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document occur earlier in the corpus, and a digest of the rest."""
    kept = passages.remove_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    marked = simhash.add_fingerprints(_documents(spark, folder)).select("doc_id", "simhash")
    return simhash.group_fingerprints(marked).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    found = decontaminate.find_contamination(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), _digest(items).alias("items_sha256"), "contaminated"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text features of each document and whether it passes the quality rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(documents).drop("text", "lang")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled SentencePiece numbers of each document, and whether they decode to its very text."""
    model = pieces.model_bytes()
    documents = _documents(spark, folder).withColumn("digest", _digest(F.coalesce("text", F.lit(""))))
    encoded = pieces.encode_texts(documents, model).select("doc_id", "digest", "pieces")
    decoded = pieces.decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", (_digest(F.col("text")) == F.col("digest")).alias("lossless"))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line count, how many lines many documents share, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return url_filter.judge_urls(pages, HOST_RULES).drop("url", "html")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of the fixed patterns' finds, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, folder)).select("doc_id", "secrets")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), _digest(written(fixed)).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of their turns and of the text to train on."""
    formatted = chat.format_turns(chat.to_turns(conversations))
    read = formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), F.array_join(chat.trained_text(F.col("formatted"), F.col("loss_spans")), "").alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), _digest(lines).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), _digest(F.col("trained")).alias("loss_sha256"), "formatted_chars",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    found = licenses.find_licenses(_documents(spark, folder))
    return found.select("doc_id", F.array_distinct("licenses.license").alias("names"), "licenses")


def vectors_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code, its squared error, and the error of all embeddings with its label."""
    table = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(table)
    coded = cut_lineage(coded.drop("embedding"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for x in book.reshape(-1).tolist())
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return join_lookup(coded, by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each word of the documents with the commoner spellings one edit away."""
    words = spelling.count_words(_documents(spark, folder), slips=True)
    return spelling.group_spellings(words).select("word", "form", "root", "n", "n_near", "form_n")


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the fixed patterns' finds, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, folder)).select("doc_id", F.col("personal_spans").alias("all"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    fixed = F.filter("all", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *[count(kind.name) for kind in personal_data.KINDS], _digest(written(fixed)).alias("base_sha256"), written(F.col("all")).alias("spans")
    )
