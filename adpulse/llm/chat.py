"""Chat formatting after collapsing cumulative snapshots.

Chat logs often store a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Every conversation gets a
hash for each of its prefixes; a conversation whose whole hash is a proper
prefix of another is left out, and of equal ones the smallest id stays. The
rest is rendered to one training text each.

Only built-in functions are used, and only hashes take part in the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tables import read_corpus, saved

# ChatML: a turn is "<|im_start|>role\ntext<|im_end|>\n".
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n`` and the 128-bit hash (``h1``, ``h2``) of its first
    ``n`` turns, for every ``n``.

    The hash is the exclusive or of one hash per turn and position, so it rolls
    from turn to turn. A row logged twice counts once.
    """
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashed = (turns.select("conv_id", "turn", F.xxhash64(*content).alias("c1"),
                           F.xxhash64(F.lit("second"), *content).alias("c2"))
              .repartition("conv_id").distinct())
    so_far = (Window.partitionBy("conv_id").orderBy("turn", "c1", "c2")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "c1", "c2")
    return (hashed.withColumn("n", F.row_number().over(in_order))
            .withColumn("p1", F.xxhash64("n", "c1")).withColumn("p2", F.xxhash64("c2", "n"))
            .select("conv_id", "n", F.bit_xor("p1").over(so_far).alias("h1"),
                    F.bit_xor("p2").over(so_far).alias("h2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that begin no longer one, with ``n_turns`` and
    ``n_copies`` (conversations with exactly the same turns)."""
    hashes = saved(prefix_hashes(turns), "chat-prefixes")
    whole = hashes.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("all")) \
        .select("conv_id", "all.*")
    distinct = whole.groupBy("n", "h1", "h2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    # A prefix is proper if its conversation goes on: it is not that one's whole.
    seen = hashes.groupBy("n", "h1", "h2").agg(F.count(F.lit(1)).alias("n_seen"))
    return (distinct.join(seen, ["n", "h1", "h2"])
            .where(F.col("n_seen") == F.col("n_copies"))
            .select("conv_id", F.col("n").alias("n_turns"), "n_copies"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``n_turns``, ``n_copies`` and ``text``.

    Turns follow their number (missing numbers first); several turns of one
    number stay, in a fixed order. A missing role is written as "unknown", a
    missing text as empty. Marks of the format inside a text are set apart with
    spaces, so that they end no turn. Rows without ``conv_id`` have nothing that
    joins them: each gives a text of its own, with one turn and one copy. An
    empty table gives an empty result.
    """
    named = turns.where("conv_id IS NOT NULL")
    kept = maximal_conversations(named)
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    said = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), safe, F.lit(f"{TURN_END}\n"))
    rendered = (named.select("conv_id", F.struct("turn", F.xxhash64(*content).alias("c1"), said.alias("said")).alias("t"))
                .join(kept, "conv_id")
                .groupBy("conv_id", "n_turns", "n_copies").agg(F.collect_set("t").alias("said")))
    single = turns.where("conv_id IS NULL").select(
        "conv_id", F.lit(1).alias("n_turns"), F.lit(1).cast("long").alias("n_copies"), said.alias("text"))
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join(
        F.transform(F.array_sort("said"), lambda t: t["said"]), "").alias("text")).unionByName(single)


def chat_training_texts(spark: SparkSession, base: str) -> DataFrame:
    """Training texts of all logged conversations, snapshots collapsed."""
    return format_chats(read_corpus(spark, base, "conversations"))
