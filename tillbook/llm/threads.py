"""Reconstruct conversation threads from quoted text, using only DataFrame functions.

Mail archives and forums often lose their reply headers, but replies quote their parents with ``>``
prefixes. The quoted passages are hashed and joined to their source messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import deduplicate_by_id, materialise
from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.operators.running import with_position, with_previous

MIN_MATCHED_SHARE = 0.5
TURN_FORMAT = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKS = r"^[ \t]*>[ \t>]*"
_ATTRIBUTION = r"(?iu)\b(wrote|writes|said|schrieb|a écrit|escribió)\s?:\s*$"
_PASSAGE_END = r"(?<=[.!?])\s|[。！？]|\n[ \t]*\n"
_QUOTE_KEY = ["message_id", "level"]


def thread_messages(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Link each message to its parent and number each conversation's messages in reply order.

    A passage is a sentence or paragraph, normalised to lowercase letters and digits, so a quote
    still matches if it is rewrapped or trimmed to a few sentences. The parent is the earlier
    message whose unquoted text matches the largest share of a quote level, and at least
    ``MIN_MATCHED_SHARE`` of it. The shallowest level with a match is used, and ties go to the later
    message. A reply whose parent is missing is therefore linked to its grandparent.

    Null text is treated as empty, and a message with no matched quote starts a conversation. Null
    ``sent_at`` values sort first, and ties are broken by id. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest text. A null role is formatted as ``unknown``.

    Args:
        messages: An integer ``message_id``, an orderable ``sent_at``, a ``role`` and a ``text``.
        scope: A column, such as the mailing list, on which a reply and its parent must match.
            Nulls match each other.

    Returns:
        One row per message: ``conversation_id`` (the id of the root message), ``position``
        (1-based, parents before replies), ``message_id``, ``parent_id``, reply ``depth``, ``role``,
        ``text`` without quotes and their attribution lines, and that text ``formatted`` as a turn.
    """
    messages = deduplicate_by_id(messages, "message_id").select(
        F.col("message_id").cast("long").alias("message_id"),
        "sent_at",
        F.col("role").cast("string").alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        (F.xxhash64(scope) if scope else F.lit(0)).alias("scope"),
    )
    blocks = materialise(_split_quote_blocks(messages))
    parents = materialise(_find_parents(blocks))

    unquoted = F.when(F.col("level") == 0, F.struct("block", "text"))
    turns = blocks.groupBy("message_id", "role").agg(
        _concat_sorted_lines(unquoted).alias("text")
    )
    threaded = (
        blocks.filter("block = 0")
        .select("message_id", "sent_at")
        .join(_find_roots(parents), "message_id", "left")
        .withColumn("conversation_id", F.coalesce("ancestor", "message_id"))
    )
    threaded = with_position(threaded, ["sent_at", "message_id"], ["conversation_id"])
    text = F.btrim("text", F.lit(" \t\r\n"))
    return threaded.join(turns, "message_id").select(
        "conversation_id",
        "position",
        "message_id",
        "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "role",
        text.alias("text"),
        F.format_string(TURN_FORMAT, F.coalesce("role", F.lit("unknown")), text).alias(
            "formatted"
        ),
    )


def _split_quote_blocks(messages: DataFrame) -> DataFrame:
    """Split messages into runs of lines at the same quote ``level``, with a 0-based ``block``."""
    message_cols = ["message_id", "sent_at", "role", "scope"]
    exploded_lines = F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "text")
    lines = messages.select(*message_cols, exploded_lines)
    level = F.regexp_count(F.regexp_extract("text", _QUOTE_MARKS, 0), F.lit(">"))
    lines = lines.withColumns(
        {"level": level, "text": F.regexp_replace("text", _QUOTE_MARKS, "")}
    )

    line_window = Window.partitionBy("message_id").orderBy("line_no")
    next_is_blank = F.trim(F.lead("text").over(line_window)) == ""
    next_level, level_after_next = (
        F.lead("level", offset).over(line_window) for offset in (1, 2)
    )
    lookahead_level = F.when(next_is_blank, level_after_next).otherwise(next_level)
    is_attribution = (lookahead_level > F.col("level")) & F.col("text").rlike(
        _ATTRIBUTION
    )
    starts_block = F.col("level") != F.lag("level").over(line_window)
    lines = lines.withColumns(
        {"introduces": F.coalesce(is_attribution, F.lit(False)), "opens": starts_block}
    )

    content = F.when(~F.col("introduces"), F.struct("line_no", "text"))
    numbered = lines.withColumn("block", F.count_if("opens").over(line_window))
    return numbered.groupBy(*message_cols, "block", "level").agg(
        _concat_sorted_lines(content).alias("text")
    )


def _concat_sorted_lines(indexed_line: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_list(indexed_line))["text"], "\n")


def _find_parents(blocks: DataFrame) -> DataFrame:
    """Return ``message_id`` and ``parent_id`` for messages whose quotes match an earlier one."""
    normalised_text = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", "")
    passages = (
        blocks.withColumn("text", F.explode(F.split("text", _PASSAGE_END)))
        .withColumn("text", normalised_text)
        .select(
            "message_id",
            "sent_at",
            "level",
            F.xxhash64("scope", "text").alias("passage"),
            F.length("text").alias("letters"),
        )
    )
    passages = materialise(passages.distinct()).filter("letters > 0")

    # An as-of join finds each passage's latest source without fanning out on repeated passages.
    message_key = F.struct("sent_at", "message_id")
    source = F.when(F.col("level") == 0, message_key)
    order = ["sent_at", "message_id", F.desc("level")]
    quotes = with_previous(passages, order, source, "source", ["passage"]).filter(
        "level > 0"
    )

    window = Window.partitionBy(*_QUOTE_KEY)
    is_ambiguous = F.min("source.message_id").over(window) < F.max(
        "source.message_id"
    ).over(window)
    quotes = quotes.withColumns(
        {"quoted": F.sum("letters").over(window), "disputed": is_ambiguous}
    )
    quotes = materialise(quotes.filter(F.isnotnull("source")))

    # If all matched passages of a quote share the same latest source, no other can rank higher.
    votes = _aggregate_votes(quotes.filter("NOT disputed"))
    if not (ambiguous := quotes.filter("disputed")).isEmpty():
        sources = passages.filter("level = 0").select(
            "passage", message_key.alias("source")
        )
        votes = votes.unionByName(_score_quote_sources(ambiguous, sources))
    rank_key = F.struct(-F.col("level"), "letters", "source")
    return (
        votes.filter(F.col("letters") / F.col("quoted") >= MIN_MATCHED_SHARE)
        .groupBy("message_id")
        .agg(F.max(rank_key)["source"]["message_id"].alias("parent_id"))
    )


def _aggregate_votes(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_QUOTE_KEY, "quoted", "source").agg(
        F.sum("letters").alias("letters")
    )


def _score_quote_sources(quotes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return votes that include each quote's best source, if any meets ``MIN_MATCHED_SHARE``.

    Candidates are pruned by prefix filtering: a source's score is bounded by the cumulative length
    (``rest``) at the rarest passage it contains. The latest sources are scored first. A passage's
    earlier sources are only joined if its bound could beat them, so common text such as a signature
    causes no fan-out once a source also matches the surrounding text.
    """
    source_counts = sources.groupBy("passage").agg(F.count("*").alias("sayers"))
    freq_window = Window.partitionBy(*_QUOTE_KEY).orderBy(F.desc("sayers"), "passage")
    ranked = count_and_salt_join(
        quotes, source_counts, ["passage"], spread_by=_QUOTE_KEY
    ).withColumns(
        {
            "rest": F.sum("letters").over(freq_window),
            "latest": F.min("source").over(freq_window),
        }
    )
    prefix = materialise(
        ranked.filter(F.col("rest") / F.col("quoted") >= MIN_MATCHED_SHARE)
    )
    votes = materialise(_score_candidates(prefix, quotes, sources))

    best_votes = votes.groupBy(*_QUOTE_KEY).agg(
        F.max(F.struct("letters", "source")).alias("best")
    )
    upper_bound = F.struct(
        F.col("rest").alias("letters"), F.col("latest").alias("source")
    )
    unresolved = prefix.join(best_votes, _QUOTE_KEY).filter(upper_bound > F.col("best"))
    unresolved = materialise(
        unresolved.select(*_QUOTE_KEY, "passage", F.col("source").alias("scored"))
    )
    if unresolved.isEmpty():
        return votes
    candidates = count_and_salt_join(
        unresolved, sources, ["passage"], spread_by=_QUOTE_KEY
    ).filter("source < scored")
    return votes.unionByName(_score_candidates(candidates, quotes, sources))


def _score_candidates(
    candidates: DataFrame, quotes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Score each candidate ``source`` by the total length of the quoted passages it contains."""
    pairs = candidates.select(*_QUOTE_KEY, "source").distinct()
    probes = materialise(
        pairs.join(
            quotes.select(*_QUOTE_KEY, "quoted", "passage", "letters"), _QUOTE_KEY
        )
    )
    join_keys = ["passage", "source"]
    return _aggregate_votes(
        count_and_salt_join(
            probes, sources, join_keys, spread_by=_QUOTE_KEY, how="left_semi"
        )
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's root ``ancestor`` and its ``depth`` by pointer doubling.

    A parent is always earlier than its reply, so there are no cycles.
    """
    replies = parents.selectExpr(
        "*", "parent_id AS ancestor", "1L AS depth", "false AS done"
    )
    while not (pending := replies.filter("NOT done")).isEmpty():
        lookup = replies.selectExpr(
            "message_id AS ancestor", "struct(ancestor AS id, depth, done) AS above"
        )
        lookup = materialise(
            pending.groupBy("ancestor").count().join(lookup, "ancestor", "left")
        )
        joined = salted_join(
            pending, lookup, ["ancestor"], weight="count", spread_by=["message_id"]
        )
        updated = joined.selectExpr(
            "message_id",
            "parent_id",
            "coalesce(above.id, ancestor) AS ancestor",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.done, true) AS done",
        )
        replies = materialise(updated.unionByName(replies.filter("done")))
    return replies.drop("done")
