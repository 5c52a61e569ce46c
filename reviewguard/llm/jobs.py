"""Named corpus jobs: each applies one operator to a whole table of ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.llm.bpe import decode_ids, encode_texts, tokenizer_json
from reviewguard.llm.decontaminate import benchmark_hits
from reviewguard.llm.exact import exact_duplicates
from reviewguard.llm.frames import shared_job_dir, table
from reviewguard.llm.language import fit_languages, identify_languages
from reviewguard.llm.licenses import CONFIDENCE, NAME, Rule, find_licenses, license_rules
from reviewguard.llm.lines import drop_repeated_lines
from reviewguard.llm.search import rank_documents
from reviewguard.llm.secrets import find_secrets, fit_formats
from reviewguard.llm.simhash import near_duplicates
from reviewguard.llm.token_files import read_token_files, write_token_files
from reviewguard.llm.warc import read_archives, write_archives

#: Word shingles of near duplicates, and the bits in which their fingerprints may differ.
NEAR = {"shingle_words": 3, "max_distance": 2}
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives raw pages with each payload stored once, and lists the records read back."""
    folder = shared_job_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), folder, id_col="page_id", uri_col="url", payload_col="html")
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(spark, folder, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents whose wording is nearly the same."""
    return near_duplicates(table(spark, data_dir, "documents"), **NEAR)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files for training, and lists the documents read back."""
    folder = write_token_files(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)

    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, for each document, the first document with the same text."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, with digests that show whether both are right."""
    definition = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = encode_texts(table(spark, data_dir, "documents"), definition)
    return decode_ids(coded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines that many documents repeat, such as menus and notices."""
    left = drop_repeated_lines(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows which documents hold passages of the benchmark."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns languages from two thirds of the labelled documents and identifies that of every one."""
    documents = table(spark, data_dir, "documents")
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = fit_languages(documents.where(~held))
    plain = documents.select("doc_id", held.alias("held_out"), "text")
    return identify_languages(plain, model).select("doc_id", "held_out", "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds credentials in documents by fixed patterns and by formats learnt from the corpus."""
    documents = table(spark, data_dir, "documents")
    found = find_secrets(documents, fit_formats(documents))
    base = F.filter("found", lambda x: x["kind"] != "format")
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks all documents for each benchmark item by the terms they share."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


#: Names that are looked for word by word, whatever else is said around them.
PLAIN_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the licenses that each document mentions, and where it names common ones."""
    named = [Rule(label, NAME, tuple(name.split()), name) for name, label in PLAIN_NAMES.items()]
    found = find_licenses(table(spark, data_dir, "documents"), named + license_rules())
    base = found.withColumn("base", F.filter("found", lambda x: x["rule"] < len(named)))
    kept = F.filter("found", lambda x: x["kept"])
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*[x["label"] for x in lists]))), ",")
    sure = F.transform(kept, lambda x: F.element_at(F.array(*map(F.lit, CONFIDENCE.values())), x["rank"]))
    return base.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.first")).cast("long").alias("first_word"),
        F.array_max(F.col("base.first")).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("base"), kept).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )
