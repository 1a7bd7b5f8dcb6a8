"""Production queries that run each operator on its full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from perigee.llm import chat, language_model, pieces
from perigee.llm.corpus import (
    in_fold,
    read_documents,
    read_table,
    resolve_tokenizer_file,
    with_row_ids,
)
from perigee.llm.decontamination import detect_contamination
from perigee.llm.neighbours import find_nearest_neighbours
from perigee.llm.pii import PATTERNS, pseudonymise
from perigee.llm.sharding import assign_shards
from perigee.llm.simhash import group_near_duplicates
from perigee.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from perigee.llm.urls import ALLOW, BLOCK, Rule, apply_url_rules, build_rule_table

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.perigee.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "a public key for trial runs"

SITE_RULES = (
    Rule("com/", ALLOW, priority=1),
    Rule("example.com/en/", BLOCK, priority=1),
    Rule("www.example.com/en/", ALLOW, priority=1),
    Rule("net/es/", BLOCK, priority=1),
    Rule("net/fr/", BLOCK, priority=1),
)

# Keywords that flag a host as adult content, gambling or spam. Site rules take precedence.
KEYWORD_RULES = tuple(
    Rule(f"*^{word}^*", BLOCK)
    for word in (
        "ads",
        "adult",
        "bets",
        "casino",
        "pills",
        "poker",
        "porn",
        "spam",
        "xxx",
    )
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_corpus_lexicon(spark, data_dir))
    held_out = _label_is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "hits")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site `rule` or `keyword_rule` that determined it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, build_rule_table(spark, SITE_RULES + KEYWORD_RULES)
    )
    is_site_rule = col("rule").isin([rule.pattern for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("keyword_rule"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements by type."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = [col("pii")[kind] for kind in PATTERNS]
    return pseudonymise(docs, get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        sum(counts).alias("n_replaced"),
        *(count.alias(f"n_{kind}") for kind, count in zip(PATTERNS, counts)),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(doc_sizes, 8, key=col("text_hash"), weight=col("size")).select(
        "doc_id",
        "size",
        coalesce("text_crc32", lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees, decode them and return digests of the results."""
    tokenizer_path = resolve_tokenizer_file(CHAT_TOKENIZER)
    decoded = chat.decode_conversations(
        chat.build_prefix_trees(turns, tokenizer_path), tokenizer_path
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join("loss_texts", "")
    return decoded.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds.

    Includes the exact unigram baseline to measure the model's improvement on held-out texts.
    Each row is scored once on its own text, even with a duplicate id. Rows with a null id are
    part of the training set.
    """
    docs = with_row_ids(
        read_documents(spark, data_dir).select("doc_id", "text"), "doc_id"
    )
    held_out = in_fold("doc_id", folds=7, fold=2)
    baseline = language_model.unigram_baseline(docs, ~held_out, id_column="row_id")
    scores = language_model.train(docs.filter(~held_out)).score(
        docs, id_column="row_id"
    )
    joined = docs.drop("text").join(scores, "row_id").join(baseline, "row_id")
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document as SentencePiece `ids`, with digests for downstream verification."""
    return pieces.encode(
        docs, resolve_tokenizer_file(PIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon on the corpus, holding out one fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the session config.

    Falls back to a public demo key, which makes the pseudonyms reversible.
    """
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY).encode()


def _label_is_held_out() -> Column:
    return in_fold("doc_id", folds=5, fold=0)
