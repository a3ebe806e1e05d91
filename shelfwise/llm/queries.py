"""The text operators applied to the tables of a data folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import chat, embeddings, exact, language, lm, manifest, mixing, packing, periods, pieces, quality, simhash, subwords, toxicity
from shelfwise.llm.textbytes import remainder

#: Shares of all words that the languages should have after mixing.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _reviewed(spark: SparkSession, sf_dir: str, label: str, per_class: int, held_out: Column) -> DataFrame:
    """Texts, languages and labels of at most `per_class` documents with label 0 and with label 1.

    They are chosen from `labels` by a hash of the id.  The chosen ids are few whatever the
    tables' size, so they are broadcast and no text is shuffled.
    """
    labels = _table(spark, sf_dir, "labels").where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", label)
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col(label) == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return documents.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint (hex) and its group of near-duplicates, which spares training from repeats."""
    found = simhash.simhash_groups(_table(spark, sf_dir, "documents"), "doc_id", "text", words_per_shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096, with a checksum of each piece."""
    pieces = packing.pack(_table(spark, sf_dir, "documents"), "doc_id", "text", subwords.tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should appear so that the languages reach their target shares.

    The reviewed documents, those in `labels`, are the labelled table of languages.
    """
    model = fitted_languages(spark, sf_dir)
    rated = mixing.mixing_rates(_table(spark, sf_dir, "documents"), "text", model, LANGUAGE_TARGETS)
    return rated.select(
        "doc_id", "source", *(F.col("mix.posteriors")[n].alias(f"p_{d}") for n, d in enumerate(model.domains)),
        "mix.tokens", "mix.rate", "mix.copies",
    )


def fitted_languages(spark: SparkSession, sf_dir: str) -> mixing.DomainModel:
    """The classifier of languages that mixing uses."""
    reviewed = _reviewed(spark, sf_dir, "quality", mixing.SAMPLE_PER_DOMAIN * len(LANGUAGE_TARGETS), F.lit(False))
    return mixing.fit_domains(reviewed, "text", "lang", list(LANGUAGE_TARGETS))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of each document under a language model trained on six sevenths of them, to find odd texts."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    documents = _table(spark, sf_dir, "documents")
    scored = lm.score_texts(documents, "doc_id", "text", ~held_out, subwords.tokenizer_path())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def chat_digests(events: DataFrame) -> DataFrame:
    """Digests of the formatted conversations of an event log, all read back from the formatted text."""
    formatted = chat.render(chat.fold_events(events))
    turns = chat.read_turns(F.col("formatted"))
    learned = chat.read_learned(F.col("formatted"), F.col("loss"))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and the one of each group that stays."""
    return exact.exact_duplicates(_table(spark, sf_dir, "documents"), "doc_id", "text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    net = toxicity.fit_word_net(_reviewed(spark, sf_dir, "toxic", toxicity.SAMPLE_PER_CLASS, held_out), "text", "toxic", "lang")
    scored = _table(spark, sf_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), net).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors of one label with cosine 0.98 or more, their groups, and the vector of each group that stays."""
    return embeddings.embedding_groups(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "label", 0.98)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    scored = _table(spark, sf_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), fitted_quality(spark, sf_dir)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fitted_quality(spark: SparkSession, sf_dir: str) -> quality.LineField:
    """The line field, learned from the labelled documents that are not held out."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    return quality.fit_line_field(_reviewed(spark, sf_dir, "quality", quality.SAMPLE_PER_CLASS, held_out), "text", "quality")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name one."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    filters = language.fit_language_filters(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to, to tell whether two copies of a corpus were encoded alike."""
    encoded = pieces.encode_and_decode(_table(spark, sf_dir, "documents"), "doc_id", "text", pieces.model_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def verified_copies(documents: DataFrame) -> DataFrame:
    """The manifest of `documents`, and whether the text that a copy has for each (`text_in_copy`) belongs to it.

    proof_sha256 is a digest of the row's proof; folded_root is what the copy's row and that proof lead to.
    """
    row, others = ["doc_id", "source", "lang", "n_chars"], ["text", "text_in_copy"]
    leaves = documents.select("doc_id", "source", *(manifest.leaf_digest(*map(F.col, [*row, t])).alias(n) for t, n in zip(others, ("leaf", "copy"))))
    proved = manifest.prove_rows(leaves, "source", ["doc_id"], "leaf")
    return proved.select(
        "doc_id",
        "leaf",
        "proof.subroot",
        "proof.root",
        F.sha2(manifest.siblings(F.col("proof.path")), 256).alias("proof_sha256"),
        manifest.folded(F.col("copy"), F.col("proof.path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all its runs and of the text without them."""
    found = periods.repeated_runs(documents, "doc_id", "text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("col1"), (-r["start"]).alias("col2"), (-r["period"]).alias("col3"))))
    size, start, period = longest["col1"], -longest["col2"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        size.alias("length"),
        period.alias("period"),
        F.floor(1000 * size / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
