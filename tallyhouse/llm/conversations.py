"""Convert email or forum threads into chats by inferring reply relationships from quoted text.

No step collects a whole thread, all occurrences of a sentence or all replies to a message into one task, so each can be
arbitrarily large.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    last,
    least,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import column, with_arrow_columns
from tallyhouse.llm.quotations import split_message
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.numbering import add_surrogate_key
from tallyhouse.operators.skew import HotKeys, semi_join, skew_join
from tallyhouse.sources.scratch import materialize

# ChatML control tokens.
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
# Replies that directly follow their parents are chained within blocks of this many messages.
_MESSAGES_PER_BLOCK = 256


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quoted text, add sentence hashes and a unique `row` id, and materialize the result."""

    def split_batch(texts: pa.Array) -> list[list]:
        return list(map(list, zip(*map(split_message, texts.to_pylist()), strict=True)))

    def hash_passage(passage: Column) -> Column:
        key = xxhash64("thread", passage["words"])
        n_chars = length(passage["words"])
        return struct(
            passage["depth"].alias("depth"),
            key.alias("passage"),
            n_chars.alias("chars"),
        )

    schema = "text string, passages array<struct<depth: int, words: string>>"
    parsed = with_arrow_columns(
        messages, [make_valid_utf8("text")], split_batch, schema
    )
    new_cols = {
        "passages": transform("passages", hash_passage),
        "row": monotonically_increasing_id(),
    }
    return materialize(parsed.withColumns(new_cols))


def _assign_message_ids(parsed: DataFrame) -> DataFrame:
    """Assign each `row` a `message_id` in thread order, without shuffling the message text."""
    keys = parsed.select(
        "thread", "sent", "role", xxhash64("text").alias("text_hash"), "passages", "row"
    )
    return add_surrogate_key(keys, name="message_id").drop("text_hash")


def _explode_sentences(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", inline("passages"))


def _match_quotes_to_sources(
    quotes: DataFrame, originals: DataFrame, hot_keys: HotKeys, min_chars: int
) -> DataFrame:
    """Return the `quoted` message id and the `quote_depth` for each message whose quotes match an earlier message."""
    history = originals.withColumn("latest", col("message_id"))
    quotes = quotes.withColumn("latest", col("message_id") - 1)
    matches = asof_join(
        quotes,
        history,
        ["passage"],
        "latest",
        "message_id",
        before="quoted",
        hot=hot_keys,
    )
    # One shuffle serves all three aggregations. A message's sentences already fit in one task when it was parsed.
    scores = (
        matches.repartition("message_id")
        .groupBy("message_id", "depth", "quoted")
        .agg(F.sum("chars").alias("chars"))
    )
    best_per_depth = scores.groupBy("message_id", "depth").agg(
        expr("max(if(quoted IS NULL, NULL, struct(chars, quoted))) AS best"),
        F.sum("chars").alias("all_chars"),
    )
    candidates = best_per_depth.filter(
        col("best.chars") >= least("all_chars", lit(min_chars))
    )
    return candidates.groupBy("message_id").agg(
        min_by("best.quoted", "depth").alias("quoted"),
        F.min("depth").alias("quote_depth"),
    )


def _find_quoted_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Match direct quotes to their sources, falling back to nested quotes only for unmatched messages.

    When every reply quotes the full history, the number of nested sentences is quadratic in thread length. Few of them
    affect the result, and the rest are never shuffled.
    """
    sentences = _explode_sentences(messages)
    originals = sentences.filter("depth = 0")
    hot_keys = HotKeys.find(sentences, ["passage"])
    direct_matches = materialize(
        _match_quotes_to_sources(
            sentences.filter("depth = 1"), originals, hot_keys, min_chars
        )
    )
    ids_with_nested_quotes = messages.filter("array_max(passages.depth) > 1").select(
        "message_id"
    )
    unmatched_ids = materialize(
        ids_with_nested_quotes.join(direct_matches, "message_id", "left_anti")
    )
    if unmatched_ids.isEmpty():
        return direct_matches
    nested = materialize(
        _explode_sentences(messages.join(unmatched_ids, "message_id")).filter(
            "depth > 1"
        )
    )
    return direct_matches.union(
        _match_quotes_to_sources(
            nested, semi_join(originals, nested, ["passage"]), hot_keys, min_chars
        )
    )


def _init_reply_chains(replies: DataFrame) -> DataFrame:
    """Compute each message's `position` relative to an ancestor `head`, with `is_settled` if that is the chain's root.

    Most first replies directly follow their parents, so `head` skips a whole run of them, up to the block boundary.
    """
    first_replies = (
        replies.filter("parent_id IS NOT NULL")
        .groupBy("parent_id")
        .agg(F.min("message_id"))
    )
    links = replies.selectExpr("bigint(NULL) AS follows", "message_id").union(
        first_replies
    )
    blocks = links.withColumn(
        "block", expr(f"message_id DIV {_MESSAGES_PER_BLOCK}")
    ).repartition("block")
    predecessors = blocks.groupBy("block", "message_id").agg(
        F.max("follows").alias("follows")
    )
    block_window = Window.partitionBy("block").orderBy("message_id")
    is_run_start = expr(
        f"NOT follows <=> message_id - 1 OR message_id % {_MESSAGES_PER_BLOCK} = 0"
    )
    run_start = last(
        when(is_run_start, struct("message_id", "follows")), ignorenulls=True
    ).over(block_window)
    return predecessors.withColumn("opener", run_start).selectExpr(
        "message_id",
        "coalesce(opener.follows, opener.message_id) AS head",
        "message_id - opener.message_id + int(opener.follows IS NOT NULL) AS position",
        "opener.follows IS NULL AS is_settled",
    )


def _resolve_reply_chains(replies: DataFrame) -> DataFrame:
    """Compute each message's `conversation_id` and `position`. A message's first reply continues its conversation.

    Uses pointer jumping: each pass doubles the distance covered, so a chain of n runs resolves in log n passes.
    """
    current = materialize(_init_reply_chains(replies))
    resolved = []
    while not current.filter("NOT is_settled").isEmpty():
        ancestors = reduce(DataFrame.union, resolved, current).toDF(
            "head", "next_head", "further", "ends"
        )
        resolved.append(current.filter("is_settled"))
        updated = current.filter("NOT is_settled").join(ancestors, "head")
        updated = updated.selectExpr(
            "message_id", "next_head", "position + further", "ends"
        )
        current = materialize(updated.toDF(*current.columns))
    return reduce(DataFrame.union, resolved, current).selectExpr(
        "message_id", "head AS conversation_id", "position"
    )


def link_replies(
    messages: DataFrame,
    thread_col: str = "conv_id",
    sent_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    min_chars: int = 20,
    follow_previous: bool = True,
) -> DataFrame:
    """Strip quoted text from each message and assign its `parent_id`, `conversation_id` and `position`.

    Each quoted sentence is matched to the latest earlier message in the thread that contains it unquoted. The parent is
    the message with the most matched text, at the lowest `quote_depth` where that text reaches `min_chars` or covers
    the whole quote. Ties go to the later message. An unmatched message falls back to the previous message in the thread
    if `follow_previous` is set, and otherwise has no parent. The first reply to a message takes the next `position` in
    the same conversation; other replies start a new one.

    Duplicate rows count as separate messages. Null text is treated as empty, null thread ids form one thread, null
    `sent` values sort last, and ties are broken by role and text hash. The four input columns are returned as `thread`,
    `sent`, `role` and `text`.
    """
    parsed = _parse_messages(
        messages.select(*map(column, (thread_col, sent_col, role_col, text_col))).toDF(
            "thread", "sent", "role", "text"
        )
    )
    numbered = _assign_message_ids(parsed)
    previous_threads = numbered.selectExpr(
        "message_id + 1 AS message_id", "struct(thread) AS previous"
    )
    linked = numbered.select("message_id", "thread").join(
        _find_quoted_messages(numbered, min_chars), "message_id", "left"
    )
    can_use_previous = expr("previous = struct(thread)") & lit(follow_previous)
    parent_id = coalesce("quoted", when(can_use_previous, col("message_id") - 1)).alias(
        "parent_id"
    )
    replies = materialize(
        linked.join(previous_threads, "message_id", "left").select(
            "message_id", parent_id, "quote_depth"
        )
    )
    positions = (
        numbered.select("message_id", "row")
        .join(replies, "message_id")
        .join(_resolve_reply_chains(replies), "message_id")
    )
    return materialize(parsed.drop("passages").join(positions, "row").drop("row"))


def format_chats(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Group the output of `link_replies` into `messages` (`sent`, `role`, `content`) and render a ChatML `chat` column.

    A conversation that branches off another starts with its parent message. Conversations longer than `max_messages`
    are split across rows, numbered by `part`. A null role is rendered as `unknown`. Every `<|` in a message is escaped
    as `< |` to prevent control token injection.
    """
    message = struct("sent", "role", col("text").alias("content")).alias("message")
    branches = linked.filter("position = 0 AND parent_id IS NOT NULL").select(
        "thread", "conversation_id", "parent_id"
    )
    parents = linked.select(col("message_id").alias("parent_id"), message)
    branch_parents = skew_join(materialize(branches), parents, ["parent_id"])
    turns = linked.select("thread", "conversation_id", "position", message).union(
        branch_parents.select("thread", "conversation_id", lit(-1), "message")
    )

    def render_turn(turn: Column) -> Column:
        body = concat_ws("\n", coalesce(turn["role"], lit("unknown")), turn["content"])
        return concat(
            lit(_TURN_START),
            replace(body, lit("<|"), lit("< |")),
            lit(f"{_TURN_END}\n"),
        )

    part = expr(f"greatest(position, 0) DIV {max_messages}").alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    chats = turns.groupBy("thread", "conversation_id", part).agg(
        sorted_messages.alias("messages")
    )
    return chats.withColumn("chat", array_join(transform("messages", render_turn), ""))
