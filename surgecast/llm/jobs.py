"""Every text job under its name, as a function of the session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgecast.llm import fingerprints as marks
from surgecast.llm.alignment import align_tokens, counted_links
from surgecast.llm.columns import let
from surgecast.llm.decontamination import contaminated, shared_words
from surgecast.llm.language import LanguageModel
from surgecast.llm.lexicon import Codec
from surgecast.llm.perplexity import KneserNey
from surgecast.llm.quality import quality_rules
from surgecast.llm.search import build_index, search
from surgecast.llm.sharding import hilbert_shards
from surgecast.llm.similarity import near_duplicates
from surgecast.llm.storage import stored
from surgecast.llm.toxicity import CUT, ToxicityModel
from surgecast.llm.url_filter import judge_urls
from surgecast.llm.warc import read_archives, write_archives
from surgecast.session import fresh_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 16 shards of equal row counts along a curve through language, source and length."""
    placed = hilbert_shards(table(spark, data_dir, "documents"), ["lang", "source", "n_chars"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by base rules and by thresholds that fit their language and source."""
    return quality_rules(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of all benchmark items in all documents and mark contaminated documents."""
    found = shared_words(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token ids and decode them again; digests of both stand for the full values."""
    docs = table(spark, data_dir, "documents")
    codec = Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digest = lambda text: F.sha2(text, 256)
    return codec.decode(codec.encode(docs)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("text")).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into WARC archives, read these back and list the records."""
    pages = table(spark, data_dir, "pages")
    folder = fresh_work_dir(spark, "archives")
    records = read_archives(stored(write_archives(pages, folder), "archive-list"), folder)
    number = lambda name: F.col(name).cast(pages.schema["page_id"].dataType)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "intact")


# Whose pages may be used, by host and start of the path.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the rules."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def fold(parts: int) -> Column:
    """A document's part of the table for learning and testing; depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from their text; a third of them is never learned from."""
    docs = table(spark, data_dir, "documents")
    return LanguageModel(docs.where(fold(3) != 1)).predict(docs).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; labels of a third of them are never learned from."""
    docs = table(spark, data_dir, "documents")
    model = ToxicityModel(docs, table(spark, data_dir, "labels").where(fold(3) != 1))
    return model.score(docs).select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose four-word shingles have a similarity of 0.85 or more."""
    return near_duplicates(table(spark, data_dir, "documents"), 4, (85, 100))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of up to three words in a row that hasn't counted a seventh of them."""
    docs = table(spark, data_dir, "documents")
    model = KneserNey(docs.where(fold(7) != 2), order=3)
    return model.score(docs).select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited version of each, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` are the shares of passages that a document has in common with these two.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digests", marks.passage_digests(F.col("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = marks.with_next(docs, "doc_id", ["text", "digests"], parts).withColumn("n_chars", F.char_length("text").cast("long"))
    sketch = lambda digests: marks.sketch(digests, F.lit(marks.WIDTH))

    def row(text: Column) -> Column:
        return let(F.struct(marks.passage_digests(text).alias("edited"), F.col("digests").alias("own"), F.col("next_digests").alias("next")), lambda d: let(
            F.struct(sketch(d["own"]).alias("own"), sketch(d["edited"]).alias("edited"), sketch(d["next"]).alias("next")), lambda s: F.struct(
                F.sha2(text, 256).alias("edited_sha256"), marks.written(s["own"]).alias("fingerprint"), marks.written(s["edited"]).alias("edited_fingerprint"),
                *[marks.likeness(marks.differing(s["own"], s[other], d["own"], d[other]), d["own"]).alias(f"near_{other}") for other in ("edited", "next")])))

    return versions.select("doc_id", "n_chars", let(edited, row).alias("row")).select("doc_id", "n_chars", "row.*")


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers over all documents and count how often each pair of ids ends together."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", packed=True)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "alignment")
    return counted_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's terms best, out of all documents."""
    return search(build_index(table(spark, data_dir, "documents")), table(spark, data_dir, "benchmark"), limit=20)
