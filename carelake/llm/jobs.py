"""Jobs over the tables of a data folder: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, collocations, decontamination, extraction, mixing, quality, repeats, simhash, tokens, toxicity, urls, warc, whitening
from carelake.session import new_run_folder
from carelake.sources.tables import read_table

URL_RULES = (
    urls.UrlRule("allow", "org/"),
    urls.UrlRule("block", "example.org/es/"),
    urls.UrlRule("block", "example.org/en/1"),
    urls.UrlRule("allow", "com/fr/"),
    urls.UrlRule("block", "com/de/"),
)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in passages of benchmark items, and which items these are."""
    found = decontamination.find_passages(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    hits = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"), "matches")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether it is kept."""
    judged = quality.judge(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that fits, and the verdict."""
    return urls.judge(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files that hold each payload once; return the records as read back."""
    path = new_run_folder(spark, "archives")
    warc.write_archive(warc.plan_records(read_table(spark, root, "pages")), path, compression="gzip")
    records = warc.resolve_revisits(warc.read_archive(spark, path, payloads=False))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the text of its article."""
    return extraction.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")


def count_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per document: its tokens by a SentencePiece model, by default the one in the folder that TOKENIZER_DIR names."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = tokens.count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), tokens.read_model(spark, model))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    mixed = mixing.with_copies(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id of the near duplicates it is connected to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, by checksum: their labels are for measuring, not for learning."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: a toxicity score learned from the labels of documents that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, read_table(spark, root, "labels").where(~held_out()))
    return toxicity.score(docs, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats of earlier text, and a checksum of what is left."""
    marked = repeats.mark_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the phrases of two or three words whose parts meet most often for how often they occur."""
    return collocations.collocations(read_table(spark, root, "documents"))


def round_trip_tokens(spark: SparkSession, root: str, definition: str | None = None) -> DataFrame:
    """Per document: its byte-level BPE tokens as a count and a checksum, and a checksum of the text decoded from them."""
    content = tokens.read_model(spark, definition or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), content)
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return bpe.decode(counted, content).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per vector and component: the whitened value, and how much of the variance the component explains."""
    whitened = whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return whitened.select("vec_id", "n", "deviation", "identity_error", parts.alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
