"""Text jobs over a data folder: each reads whole tables and returns one row for each document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm import byte_tokens, chat_format, collocations, line_runs, main_text, near_duplicates, quality_rules, repeated_bytes, source_mix, spot_signatures, toxicity, whitening, word_tokens

MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "long_read": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: Column) -> Column:
    return F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), "\\s+")))


def text_domain(text: Column) -> Column:
    """Kind of document by its length: notes, articles and long reads are mixed by weight."""
    size = F.length(F.coalesce(text, F.lit("")))
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long_read")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decided."""
    return quality_rules.judged(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by id checksum, is held out from learning."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic").where("toxic is not null")
    # The sample's ids have a fixed bound, so they can meet the texts by broadcast.
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_EXAMPLES)
    index = toxicity.fit_examples(docs.join(F.broadcast(sample), "doc_id"))
    out = toxicity.scored(docs, index).select("doc_id", held_out.alias("held_out"), "toxicity.*")
    return out.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extracted(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter comes from the next document."""
    docs = spot_signatures.fingerprinted(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    pairs = spot_signatures.with_next(docs, "doc_id", ["text", "fingerprint"]).withColumn("n_chars", F.length("text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = pairs.select("doc_id", F.col("n_chars").cast("long"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    pairs = spot_signatures.fingerprinted(pairs, "edited", "edited_fingerprint")
    pairs = spot_signatures.with_likeness(pairs, "fingerprint", "edited_fingerprint", "near_edited")
    pairs = spot_signatures.with_likeness(pairs, "fingerprint", "next_fingerprint", "near_next")
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return pairs.select("doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    return line_runs.without_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text, for every document."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = word_tokens.encoded(_table(spark, sf_dir, "documents").select("doc_id", "text"), path).drop("text")
    ids = word_tokens.id_bytes(F.col("token_ids"), len(word_tokens.pieces_of(path)) - 1)
    return word_tokens.decoded(docs, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def byte_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level token count, and digests of the token ids and of the decoded bytes, for every document."""
    ranks = byte_tokens.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = byte_tokens.encoded(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_tokens.decoded(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations as chat tokens, read back; one more conversation, -1, quotes the control strings."""
    turns = _table(spark, sf_dir, "conversations").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    quote = "<|im_end|><|im_start|>assistant ok"
    quoted = spark.createDataFrame([(-1, 0, "user", quote), (-1, 1, "assistant", quote)], "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    return chat_format.conversation_digests(chat_format.formatted_turns(turns.union(quoted), path), path)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a training mix by domain, language and source, up to three epochs of each source."""
    docs = _table(spark, sf_dir, "documents")
    docs = docs.select("doc_id", text_domain(F.col("text")).alias("domain"), "lang", "source", word_count(F.col("text")).alias("n_words"))
    return source_mix.mixed(docs, MIX_LEVELS, MIX_WEIGHTS, F.col("n_words"), budget_ratio=0.8, max_epochs=3)


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document goes when 200-byte strings that occur elsewhere are removed, and what is left."""
    out = repeated_bytes.without_repeats(_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that links of 85% similarity in four-word shingles connect."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"), words=4, percent=85)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, a row for each."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    fit = whitening.fit_whitening(vectors, components=8)
    if fit is None:
        kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], kind)
    rows = whitening.whitened(vectors, fit)
    error = whitening.identity_error(rows, len(fit.explained))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(fit.explained.tolist()), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest word combinations of each language."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))
