"""The operators applied to the tables of one folder.

Each job is a function of ``(spark, tables_dir)``, reads whole tables and returns
one row per document unless it says otherwise.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    chat,
    contamination,
    conversation_trie,
    language,
    lines,
    mixing,
    passages,
    personal,
    quality,
    simhash,
    toxicity,
    vector_codes,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _part(parts: int) -> Column:
    """A lasting random part number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict; a fifth of the documents is kept out of training."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_part(5) != 0)
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scores.select(
        "doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text without the runs of lines that stand earlier in the corpus."""
    return lines.drop_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and its group, named by the smallest id in it."""
    groups = simhash.near_duplicates(documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item found in it."""
    return contamination.find_passages(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = documents(spark, tables_dir)
    sizes = mixing.source_sizes(docs)
    targets = mixing.source_targets(sizes).withColumnRenamed("source", "name")
    taken = mixing.mix(docs, with_text=False).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (
        sizes.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each text, and whether it passes the base rules and its group's limits."""
    return quality.judge_texts(documents(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each text; a quarter of the documents is kept out of training."""
    docs = documents(spark, tables_dir)
    found = language.identify_languages(docs, language.learn_languages(docs.where(_part(4) != 2)))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each text: certain spans by kind, their digest, and all spans."""
    found = personal.find_personal_data(documents(spark, tables_dir))
    count = lambda number: F.size(F.filter("strict", lambda x: x["kind"] == number)).cast("bigint")
    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(personal.KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal.listed("strict"), 256).alias("base_sha256"),
        personal.listed("spans").alias("spans"),
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text repeats passages of earlier documents, and a digest of the rest."""
    rest = passages.drop_repeated_passages(documents(spark, tables_dir))
    return rest.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each text stand elsewhere, too, in how many stretches, and a digest of the rest."""
    rest = passages.drop_repeated_bytes(documents(spark, tables_dir))
    return rest.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of each vector, the error summed over its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = sha256(",".join(map(str, books.entries.ravel() if books else ())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, in groups of five that share up to eight first turns."""
    turns = conversation_trie.numbered_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
    conv_id = F.col("conv_id")
    shared = F.crc32(conv_id.cast("string").cast("binary")) % 9
    return conversation_trie.prefix_trie(conversation_trie.with_openings(turns, conv_id - conv_id % 5, shared))


def chat_digests(events: DataFrame) -> DataFrame:
    """Formats the chats of an event log, and describes what can be read back from the result."""
    read = chat.read_chats(chat.format_chats(chat.fold_events(events)))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
