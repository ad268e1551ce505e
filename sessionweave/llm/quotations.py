"""Convert email or forum messages that quote each other into chat conversations with the quotes removed.

Each message has a ``mailbox`` (such as a mailing list or forum), an integer ``sent`` that orders it within the
mailbox, a ``role`` and a ``text``. Reply relationships are inferred from quotes alone. Data is keyed by passage or
message, never by mailbox or thread, so no mailbox or thread has to fit in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.reuse import prevent_inlining, let
from sessionweave.llm.frames import id_from_key, row_key, text_or_empty
from sessionweave.llm.runtime import TableWriter, workspace
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.scans import with_previous, with_running_total
from sessionweave.scratch import materialize

DEFAULT_ROLE = "user"

# ChatML tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_QUOTE_PREFIX_PATTERN = r"\A(?:[ \t]*+>)++ ?"
_WHITE_SPACE = " \t\n\v\f\r"
_PASSAGE_BREAK_PATTERN = r"[.!?]\s|\n[ \t]*+\n"
_PASSAGE_DELIMITER = "\x1f"

# Matches the attribution line that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = r"(?m)^(?=.*(?:wrote|writes|schrieb|a écrit|escribió)).*:\s*+\z"

_MESSAGE_KEY = ["mailbox", "message"]

# Width of the range slices used to sort the messages that write or quote the same passage.
_SLICE_SIZE = 4096


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and group the messages into ordered conversations.

    Returns ``mailbox``, ``sent``, ``role``, ``text`` (without quotes and attribution lines), ``reply_to`` (the parent's
    ``sent``), ``conversation`` (a key whose ``id`` is the ``sent`` of its first message) and the zero-based
    ``position`` in the conversation.

    Quotes are matched both as whole blocks and by sentence, using only lowercased letters and digits, so matching
    tolerates rewrapping and trimming. The parent is the earlier message in the same mailbox that is quoted at the
    shallowest depth. Ties are broken by the amount of quoted text: first in passages no other message had written,
    then in passages whose nested quote matches the candidate's own quote, then in all passages. When several source
    messages are equivalent, a passage is attributed to the nearest earlier one, except that consecutive replies to
    consecutive duplicates are paired in order. The first reply to a message continues its conversation. Every other
    reply starts a new conversation, as does a message with no matching quote.

    Null text is treated as empty, a null role defaults to ``user``, a null ``sent`` sorts last, and a null mailbox is
    treated as its own mailbox. Identical rows are deduplicated. Other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(DEFAULT_ROLE))
    text = text_or_empty()
    keyed = messages.select(
        "mailbox",
        row_key("sent", role, text).alias("message"),
        role.alias("role"),
        text.alias("text"),
    )
    blocks = F.col("blocks")
    body = F.array_join(
        F.filter(blocks, lambda block: (block["depth"] == 0) & (block["text"] != ""))[
            "text"
        ],
        "\n",
    )
    with workspace(messages.sparkSession) as stage:
        parsed = keyed.withColumn(
            "blocks", prevent_inlining(quote_blocks(F.col("text")))
        )
        passages = F.flatten(F.transform(blocks, _extract_passages))
        parsed = stage(
            parsed.select(
                *_MESSAGE_KEY, "role", body.alias("text"), passages.alias("passages")
            ),
            "messages",
        )
        parents = stage(
            _find_parent_messages(_with_nested_quotes(parsed), stage), "parents"
        )
        linked = _merge_by_message(
            parsed.drop("passages"), parents, _compute_chain_positions(parents, stage)
        ).select(
            "mailbox",
            id_from_key(F.col("message")).alias("sent"),
            "role",
            "text",
            id_from_key(F.col("parent")).alias("reply_to"),
            F.coalesce("head", "message").alias("conversation"),
            F.coalesce("position", F.lit(0)).alias("position"),
        )
        return materialize(linked, "replies")


def format_chats(linked_messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Format the output of ``link_replies`` as ChatML, splitting conversations into parts of at most ``max_turns``.

    Returns ``mailbox``, the conversation's ``first_sent``, the zero-based ``part``, the ``reply_to`` of the part's
    first turn, its ``turns`` in reply order, and the ChatML string as ``chat``. In ``chat``, ChatML tokens inside a
    role or text are escaped with a space so that a message cannot inject a turn.
    """

    def format_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            F.concat_ws("\n", turn["role"], turn["text"]), r"<\|(?=im_)", "< |"
        )
        return F.concat(F.lit(TURN_START), content, F.lit(f"{TURN_END}\n"))

    turns = F.sort_array(F.collect_list(F.struct("position", "sent", "role", "text")))
    return (
        linked_messages.groupBy(
            "mailbox",
            "conversation",
            F.floor(F.col("position") / max_turns).alias("part"),
        )
        .agg(F.min_by("reply_to", "position").alias("reply_to"), turns.alias("turns"))
        .select(
            "mailbox",
            id_from_key(F.col("conversation")).alias("first_sent"),
            "part",
            "reply_to",
            "turns",
            F.array_join(F.transform("turns", format_turn), "").alias("chat"),
        )
    )


def quote_blocks(text: Column) -> Column:
    """Split text into blocks of consecutive lines with the same quote depth (number of leading ``>`` markers).

    Returns an array of ``depth`` and ``text`` structs. The text is stripped of quote markers, leading and trailing
    blank lines, and a final attribution line that introduces a deeper quote.
    """

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            depth = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            return F.struct(
                depth.alias("depth"), F.substr(line, F.length(prefix) + 1).alias("text")
            )

        return let(
            F.when(
                line.contains(">"), F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
            ).otherwise(""),
            split_prefix,
        )

    def group_lines(lines: Column) -> Column:
        def depth_at(index: Column) -> Column:
            return F.coalesce(F.get(lines, index)["depth"], F.lit(-1))

        def build_block(start: Column, end: Column) -> Column:
            joined = F.array_join(F.slice(lines, start + 1, end - start)["text"], "\n")
            return F.struct(
                depth_at(start).alias("depth"),
                _extract_block_body(joined, depth_at(end) > depth_at(start)).alias(
                    "text"
                ),
            )

        def split_at(bounds: Column) -> Column:
            return F.zip_with(
                F.slice(bounds, 1, F.size(bounds) - 1),
                F.slice(bounds, 2, F.size(bounds) - 1),
                build_block,
            )

        return let(
            F.filter(
                F.sequence(F.lit(0), F.size(lines)),
                lambda i: depth_at(i) != depth_at(i - 1),
            ),
            split_at,
        )

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), group_lines)


def _extract_block_body(block: Column, precedes_quote: Column) -> Column:
    """Strip surrounding blank lines and any attribution. The attribution regex only runs if the block ends in ``:``."""

    def trim_end(text: Column) -> Column:
        return F.rtrim(text, F.lit(_WHITE_SPACE))

    def strip_attribution(text: Column) -> Column:
        stripped = trim_end(F.regexp_replace(text, _ATTRIBUTION_PATTERN, ""))
        return F.when(precedes_quote & text.endswith(":"), stripped).otherwise(text)

    return F.regexp_replace(let(trim_end(block), strip_attribution), r"\A\s*\n", "")


def _extract_passages(block: Column) -> Column:
    """Return ``depth``, ``hash`` and ``weight`` for the whole block and each sentence, normalising the text once."""

    def build_passage(text: Column, is_whole: bool) -> Column:
        return F.struct(
            block["depth"].alias("depth"),
            F.xxhash64(text, F.lit(is_whole)).alias("hash"),
            F.length(text).alias("weight"),
            F.lit(is_whole).alias("is_whole"),
        )

    def build_passages(sentences: Column) -> Column:
        whole_block = build_passage(F.concat_ws("", sentences), True)
        return F.array_append(
            F.transform(sentences, lambda sentence: build_passage(sentence, False)),
            whole_block,
        )

    delimited = F.regexp_replace(
        block["text"], _PASSAGE_BREAK_PATTERN, _PASSAGE_DELIMITER
    )
    # Most removed characters are spaces, and a literal replace drops them faster than the regex would.
    normalised = F.lower(
        F.regexp_replace(
            F.replace(delimited, F.lit(" ")),
            rf"[^\p{{L}}\p{{N}}{_PASSAGE_DELIMITER}]++",
            "",
        )
    )
    return F.filter(
        let(F.split(normalised, _PASSAGE_DELIMITER), build_passages),
        lambda passage: passage["weight"] > 0,
    )


def _merge_by_message(*dfs: DataFrame) -> DataFrame:
    """Merge the columns of all inputs into one row per message, in a single shuffle that also deduplicates rows."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in _MESSAGE_KEY
    )
    return unioned.groupBy(*_MESSAGE_KEY).agg(*agg_exprs)


def _with_nested_quotes(parsed: DataFrame) -> DataFrame:
    """Explode to one row per passage, adding ``nested``: a hash of the message's quotes one level deeper, or null."""
    whole_blocks = F.filter("passages", lambda passage: passage["is_whole"])

    def hash_level(depth: Column) -> Column:
        return F.xxhash64(
            F.filter(whole_blocks, lambda block: block["depth"] == depth)["hash"]
        )

    depths = F.array_distinct(whole_blocks["depth"])
    hash_by_depth = F.map_from_arrays(depths, F.transform(depths, hash_level))
    passages = parsed.withColumn("levels", hash_by_depth).select(
        *_MESSAGE_KEY, "levels", F.inline("passages")
    )
    return passages.withColumn(
        "nested", F.try_element_at("levels", F.col("depth") + 1)
    ).drop("levels", "is_whole")


def _find_parent_messages(passages: DataFrame, stage: TableWriter) -> DataFrame:
    is_unquoted = F.col("depth") == 0
    is_repeated = F.col("is_repeated")
    weight = F.col("weight")
    source_aggs = F.min("message").alias("original"), (
        F.min("message") != F.max("message")
    ).alias("is_repeated")
    originals = (
        passages.filter(is_unquoted).groupBy("mailbox", "hash").agg(*source_aggs)
    )
    matched = lookup_join(passages, originals, ["mailbox", "hash"])
    matched = stage(
        matched.filter(
            F.when(is_unquoted, is_repeated).otherwise(
                F.col("original") < F.col("message")
            )
        ),
        "quotes",
    )
    votes = matched.filter(~is_repeated).select(
        *_MESSAGE_KEY, "depth", "original", weight, weight.alias("sole")
    )
    if not matched.filter(is_repeated & ~is_unquoted).isEmpty():
        votes = votes.unionByName(
            _resolve_ambiguous_quotes(matched.filter(is_repeated), stage),
            allowMissingColumns=True,
        )
    weight_cols = [
        name for name in ("sole", "confirmed", "weight") if name in votes.columns
    ]
    return (
        votes.groupBy(*_MESSAGE_KEY, "depth", "original")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max(F.struct(-F.col("depth"), *weight_cols, "original"))[
                "original"
            ].alias("parent")
        )
    )


def _resolve_ambiguous_quotes(passages: DataFrame, stage: TableWriter) -> DataFrame:
    """Find the ``original`` of each quote that has several possible source messages, using a sliced as-of join.

    Each quote is matched against all sources to produce ``weight``, and against sources with the same nested quote to
    produce ``confirmed``.
    """
    depth = F.col("depth")
    weight = F.col("weight")
    is_confirmed = F.col("is_confirmed")
    source_no = F.col("number")
    sent_slice = F.floor(F.col("message.id") / _SLICE_SIZE)
    events = (
        passages.withColumn("is_confirmed", F.explode(F.lit([False, True])))
        .filter(~is_confirmed | F.col("nested").isNotNull())
        .withColumn(
            "key", F.xxhash64("mailbox", "hash", F.when(is_confirmed, F.col("nested")))
        )
        .groupBy("key", *_MESSAGE_KEY, "depth", "is_confirmed")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "order": F.struct("message", (-depth).alias("height")),
                "writes": (depth == 0).cast("int"),
            }
        )
    )
    # Number the source messages from 1. Each quote gets the number of the nearest preceding source.
    events = with_running_total(events, ["key"], sent_slice, "order", "writes").drop(
        "group_total"
    )
    events = stage(events.withColumnRenamed("running_total", "number"), "writers")
    quotes = events.filter((depth > 0) & (source_no > 0)).withColumn(
        "answers", (depth == 1).cast("int")
    )
    quoted_sources = quotes.filter(depth == 1).select("key", "number").distinct()
    source_runs = with_previous(
        quoted_sources, ["key"], F.floor(source_no / _SLICE_SIZE), "number"
    )
    paired_source_no = F.greatest(
        "previous", source_no - F.col("group_total"), F.lit(0)
    ) + F.col("running_total")
    ranked = with_running_total(
        quotes, ["key", "number"], sent_slice, "order", "answers"
    )
    votes = lookup_join(ranked, source_runs, ["key", "number"], "left").select(
        *_MESSAGE_KEY,
        "depth",
        "key",
        F.least(source_no, F.when(depth == 1, paired_source_no)).alias("number"),
        F.when(~is_confirmed & (source_no == 1), weight).alias("sole"),
        F.when(is_confirmed, weight).alias("confirmed"),
        F.when(~is_confirmed, weight).alias("weight"),
    )
    sources = events.filter(depth == 0).select(
        "key", "number", F.col("message").alias("original")
    )
    return lookup_join(votes, sources, ["key", "number"]).drop("key", "number")


def _compute_chain_positions(parents: DataFrame, stage: TableWriter) -> DataFrame:
    """Compute each first reply's ``head`` and ``position`` in its chain of first replies, using pointer doubling."""
    first_replies = parents.groupBy("mailbox", F.col("parent").alias("head")).agg(
        F.min("message").alias("message")
    )
    chains = stage(
        first_replies.withColumn("position", F.lit(1).cast("long")), "chains"
    )
    max_hops = 1
    while not chains.filter(F.col("position") == max_hops).isEmpty():
        ancestors = chains.select(
            "mailbox",
            F.col("message").alias("head"),
            F.struct("head", "position").alias("ahead"),
        )
        extended_chains = lookup_join(
            chains, ancestors, ["mailbox", "head"], "left"
        ).select(
            *_MESSAGE_KEY,
            F.coalesce("ahead.head", "head").alias("head"),
            (F.col("position") + F.coalesce("ahead.position", F.lit(0))).alias(
                "position"
            ),
        )
        chains = stage(extended_chains, "chains")
        max_hops = 2 * max_hops
    return chains
