"""Predefined jobs that run each operator with production settings on a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower

from reelmill.llm.corpus import load
from reelmill.llm.exact_dedup import mark_exact_duplicates
from reelmill.llm.jaccard_join import find_near_duplicate_groups
from reelmill.llm.line_dedup import dedupe_lines
from reelmill.llm.neighbours import nearest_neighbours
from reelmill.llm.packing import pack_documents
from reelmill.llm.piece_coding import encode_pieces
from reelmill.llm.piece_table import PieceTable
from reelmill.llm.pii import find_pii, train_pii_model
from reelmill.llm.pii_patterns import PATTERN_KINDS
from reelmill.llm.pretokens import vocabulary_path
from reelmill.llm.sharding import assign_shards
from reelmill.llm.token_counts import count_tokens
from reelmill.llm.toxicity import ToxicityChain, score_toxicity, train_chain

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
SHARDS = 40
TOXICITY_THRESHOLD = 0.5


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex matches."""

    def serialize_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = load(spark, data_dir, "documents")
    spans_df = find_pii(docs, train_pii_model(docs))
    return spans_df.withColumn(
        "base", expr("filter(spans, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in PATTERN_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ID as the one to keep."""
    marked_df = mark_exact_duplicates(
        load(spark, data_dir, "documents"), keep="largest"
    )
    return marked_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its junk and toxicity probabilities."""
    docs = load(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity_chain(docs, load(spark, data_dir, "labels"))
    )
    toxic_expr = f"toxic_probability > {TOXICITY_THRESHOLD} AS toxic"
    return scores.selectExpr(
        "doc_id", toxic_expr, "toxic_probability", "junk_probability"
    )


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Train a classifier chain that predicts the junk label, then the toxic label."""
    targets = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return train_chain(docs, targets, ["junk", "toxic"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    return training_pieces(load(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the pieces with token IDs and checksums."""
    pieces = pack_documents(
        docs, vocabulary_path(WORD_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    packing_cols = ["doc_tokens", "sequence_id", "offset", "ids"]
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *packing_cols
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size; identical texts share a shard."""
    docs = load(spark, data_dir, "documents")
    checksummed_df = docs.selectExpr(
        "doc_id", "text", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    sharded_df = assign_shards(checksummed_df, SHARDS, carry=["text_crc32"])
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded_df.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    return dedupe_lines(load(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding with an ID divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    ).neighbours


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, flagging those over the token limit."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 75% over 5-word shingles."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they round-trip to the original text."""
    table = PieceTable.from_model(vocabulary_path(PIECE_VOCABULARY))
    encoded_df = encode_pieces(load(spark, data_dir, "documents"), table)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "round_trip", "ids"
    )
