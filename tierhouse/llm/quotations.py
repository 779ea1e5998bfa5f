"""Reconstruct conversations from messages that quote each other, as in mailing lists, using only Spark SQL.

A line's quote level is its number of leading `>` markers. The lines of each level are joined, split into
sentences, normalised and hashed, so a quotation still matches if it was trimmed or rewrapped. Whole passages,
and then single sentences, are matched to their latest earlier source in sorted ranges, so very common text
causes no join explosion. Only a trimmed quotation whose sentences match different messages is compared with
every source of its rarest sentence. Each reply is then resolved to its conversation root by pointer doubling.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import evaluate_once
from tierhouse.operators.changes import get_latest_per_key
from tierhouse.operators.joins import filter_matched, lookup_join
from tierhouse.operators.ordering import SkewSafeWindow, with_row_numbers
from tierhouse.sources.scratch import StagingArea, materialize, releasing_shuffles

_QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"

# Lines that introduce a quotation, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = r"^\s*+(?:On\b.*\bwrote|Le\b.*\ba écrit|Am\b(?>.*\bschrieb\b)[^:]*+|El\b.*\bescribió) ?:\s*+$"

# Columns that uniquely identify a row returned by `_extract_passages`.
_PASSAGE_KEY_COLUMNS = ["id", "level", "in_context"]


def link_quotations(
    messages: DataFrame,
    *,
    message_id: str = "message_id",
    author: str = "author",
    text: str = "text"
) -> DataFrame:
    """Thread messages into conversations, returning one row per message: `conversation_id`, `turn`, `message_id`,
    `parent_id`, `depth`, `author`, and `text` with quotations and attribution lines removed.

    Ids must increase over time. A message's parent is an earlier message that wrote one of its quoted sentences,
    at the lowest quote level with a match, so a reply to an empty or missing message links to its nearest known
    ancestor. Candidates are ranked by whether they wrote all of the level's sentences, then whether they quote
    the next level themselves, then whether they wrote exactly that passage, then by recency. If none wrote all
    the sentences, sentence rarity takes priority over recency. A conversation's id is that of its first message.
    Turns are numbered from 0 by depth and then id, so replies follow their parents.

    A line such as "On Monday, Ada wrote:" is treated as an attribution only if the next non-blank line is
    quoted more deeply. Otherwise it is part of the message's own text, regardless of its length.

    A message with no quotations, or only unmatched ones, starts a conversation. Null text is treated as empty,
    and long texts are not truncated. Rows with a null id are dropped, and rows sharing an id are deduplicated by
    keeping the greatest by unquoted text and author. Empty input gives empty output; other columns are ignored.
    """
    projected = messages.select(
        column(message_id), column(author), F.coalesce(column(text), F.lit(""))
    )
    with releasing_shuffles(messages.sparkSession), StagingArea(
        messages.sparkSession
    ) as staging:
        parsed = materialize(
            _parse_messages(
                projected.toDF("id", "author", "text").filter(F.isnotnull("id"))
            )
        )
        if not parsed.groupBy("id").count().filter(F.col("count") > 1).isEmpty():
            parsed = materialize(
                get_latest_per_key(parsed, ["id"], ["text", "author", "checksum"])
            )
        links = staging.store(_find_parents(parsed, staging))
        replies = _with_roots(links, staging)
        tree = parsed.select("id").join(replies, "id", "left")
        tree = tree.withColumns(
            {"root": F.coalesce("root", "id"), "depth": F.coalesce("depth", F.lit(0))}
        )
        ordered = with_row_numbers(
            staging.store(tree),
            [F.col("root"), F.col("depth"), F.col("id")],
            "position",
        )

    root_positions = ordered.filter(F.col("depth") == 0).select(
        "root", F.col("position").alias("start")
    )
    return (
        lookup_join(ordered, root_positions, ["root"], "inner")
        .join(parsed.select("id", "author", "text"), "id")
        .select(
            F.col("root").alias("conversation_id"),
            (F.col("position") - F.col("start")).alias("turn"),
            F.col("id").alias("message_id"),
            F.col("parent").alias("parent_id"),
            "depth",
            "author",
            "text",
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its unquoted `text` and `levels`, a map from quote level to sentence hashes."""

    def parse_line(line: Column, index: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.regexp_count(prefix, F.lit(">"))
        return F.struct(
            level.alias("level"),
            F.substr(line, F.length(prefix) + 1).alias("body"),
            index.alias("place"),
        )

    def build_level_entry(level: Column) -> Column:
        # Replace lines of other levels with blank lines, so that sentences cannot span them.
        bodies = F.transform(
            "lines", lambda line: F.when(line.level == level, line.body).otherwise("")
        )
        return F.struct(level, _hash_sentences(F.array_join(bodies, "\n")))

    lines = evaluate_once(
        F.transform(F.split("text", r"\r?\n"), parse_line), _drop_attribution_lines
    )
    unquoted_text = F.array_join(
        F.filter("lines", lambda line: line.level == 0)["body"], "\n"
    )
    levels = F.map_from_entries(
        F.transform(F.array_distinct("lines.level"), build_level_entry)
    )
    return messages.withColumn("lines", lines).select(
        "id",
        "author",
        F.btrim(unquoted_text, F.lit(" \t\r\n")).alias("text"),
        F.map_filter(levels, lambda _, sentences: F.size(sentences) > 0).alias(
            "levels"
        ),
        F.xxhash64("text").alias("checksum"),
    )


def _drop_attribution_lines(lines: Column) -> Column:
    def is_significant(line: Column) -> Column:
        """Ignore a blank line unless it opens a quotation, as when an empty message is quoted."""
        return line.body.rlike(r"\S") | (
            line.level > F.get(lines, line.place - 1).level
        )

    def find_attribution_indices(significant_lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            return (
                F.get(significant_lines, index + 1).level > line.level
            ) & line.body.rlike(_ATTRIBUTION_PATTERN)

        return F.filter(significant_lines, is_attribution)["place"]

    retained_indices = F.array_except(
        lines["place"],
        evaluate_once(F.filter(lines, is_significant), find_attribution_indices),
    )
    return F.transform(retained_indices, lambda index: lines[index])


def _hash_sentences(passage: Column) -> Column:
    """Return the distinct sentence hashes of a passage, ignoring case, punctuation and whitespace."""
    sentences = F.split(F.lower(passage), r"[.!?](?:\s|$)|\n[ \t]*+\n")
    normalised = F.transform(
        sentences, lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")
    )
    return F.array_distinct(
        F.transform(F.filter(normalised, lambda s: s != ""), lambda s: F.xxhash64(s))
    )


def _extract_passages(parsed: DataFrame) -> DataFrame:
    """Return each level's sentence hashes as `keys`: once alone, and once `in_context`, hashed with the next level."""

    def attach_context(level: Column, sentences: Column) -> Column:
        next_level = F.try_element_at("levels", level + 1)
        return F.struct(
            sentences.alias("alone"),
            F.when(next_level.isNotNull(), F.xxhash64(next_level)).alias("context"),
        )

    passages = parsed.select(
        "id",
        F.explode(F.transform_values("levels", attach_context)).alias(
            "level", "passage"
        ),
    )
    plain_keys = F.col("passage.alone")
    context = F.col("passage.context")
    context_keys = F.when(
        context.isNotNull(),
        F.transform(plain_keys, lambda sentence: F.xxhash64(sentence, context)),
    )
    variants = passages.select(
        "id",
        "level",
        F.posexplode(F.array(plain_keys, context_keys)).alias("in_context", "keys"),
    )
    return variants.filter(F.isnotnull("keys"))


def _find_parents(parsed: DataFrame, staging: StagingArea) -> DataFrame:
    """Return `id` and `parent`. Match by sentence only where that could outrank the message's best verbatim match."""
    passages = _extract_passages(parsed)
    sources = passages.filter(F.col("level") == 0)
    quotations = passages.filter(F.col("level") > 0)
    passage_hashes = sources.union(quotations).select(
        *_PASSAGE_KEY_COLUMNS, F.xxhash64("keys").alias("key")
    )
    matches = _find_latest_sources(passage_hashes).select(
        "id", _score_parent_match(F.lit(True), verbatim=True).alias("evidence")
    )
    matches = staging.store(
        matches.groupBy("id").agg(F.max("evidence").alias("evidence"))
    )

    score_upper_bound = _score_parent_match(F.lit(True), parent=F.col("id"))
    unresolved = quotations.join(matches, "id", "left").filter(
        F.isnull("evidence") | (score_upper_bound > F.col("evidence"))
    )
    unresolved = staging.store(unresolved.drop("evidence"))
    if not unresolved.isEmpty():
        matches = matches.union(_match_by_sentence(sources, unresolved, staging))
    return matches.groupBy("id").agg(F.max("evidence")["parent"].alias("parent"))


def _score_parent_match(
    contains_all: Column,
    *,
    verbatim: bool = False,
    writers: Column | None = None,
    parent: Column | None = None
) -> Column:
    """Build a sortable struct that scores how well `parent` matches a quotation. Higher is better."""
    return F.struct(
        (-F.col("level")).alias("nearness"),
        contains_all.alias("holds_all"),
        "in_context",
        F.lit(verbatim).alias("verbatim"),
        F.when(~contains_all, -(F.lit(0) if writers is None else writers))
        .otherwise(0)
        .cast("bigint")
        .alias("rarity"),
        (F.col("parent") if parent is None else parent).alias("parent"),
    )


def _find_latest_sources(df: DataFrame) -> DataFrame:
    """Return quoted rows whose `key` occurs at level 0 in an earlier message, with the latest one as `parent`."""
    # Sort a message's quotations before its unquoted text, so that it cannot become its own parent.
    window = SkewSafeWindow(
        df.withColumn("time", F.struct("id", -F.col("level"))), "key", "time"
    )
    with_parents = window.with_preceding(
        window.rows, F.when(F.col("level") == 0, F.col("id")), "parent"
    )
    return with_parents.filter((F.col("level") > 0) & F.isnotnull("parent")).select(
        *df.columns, "parent"
    )


def _match_by_sentence(
    sources: DataFrame, quotations: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return `id` and `evidence` for the latest sources of each quotation's rarest sentence and of all its sentences."""
    quoted_sentences, source_sentences = (
        df.select(*_PASSAGE_KEY_COLUMNS, F.explode("keys").alias("key"))
        for df in (quotations, sources)
    )
    source_sentences = staging.store(
        filter_matched(source_sentences, quoted_sentences, ["key"])
    )
    source_counts = staging.store(
        source_sentences.groupBy("key").agg(F.count("*").alias("writers"))
    )
    latest_sources = lookup_join(
        staging.store(_find_latest_sources(source_sentences.union(quoted_sentences))),
        source_counts,
        ["key"],
        "inner",
    )
    match_stats = latest_sources.groupBy(_PASSAGE_KEY_COLUMNS).agg(
        F.count("*").alias("known"),
        (F.min("parent") == F.max("parent")).alias("agreed"),
        F.max_by("parent", F.struct(-F.col("writers"), "parent")).alias("parent"),
        F.min("writers").alias("writers"),
        F.min_by("key", F.struct("writers", "key")).alias("key"),
    )
    match_stats = staging.store(match_stats.join(quotations, _PASSAGE_KEY_COLUMNS))

    all_matched = F.col("known") == F.size("keys")
    matches = match_stats.select(
        "id",
        _score_parent_match(all_matched & F.col("agreed"), writers=F.col("writers")),
    )
    containing_sources = _find_latest_containing_sources(
        match_stats.filter(all_matched & ~F.col("agreed")),
        source_sentences,
        sources,
        staging,
    )
    return matches.union(
        containing_sources.select("id", _score_parent_match(F.lit(True)))
    )


def _find_latest_containing_sources(
    quotations: DataFrame,
    source_sentences: DataFrame,
    sources: DataFrame,
    staging: StagingArea,
) -> DataFrame:
    """Find the latest earlier source containing all of a quotation's `keys`, among the sources of its rarest `key`.

    Identical quotations are deduplicated for the containment check, then matched to their latest source on a single key.
    """
    distinct_quotations = staging.store(
        quotations.select("key", F.col("keys").alias("wanted")).distinct()
    )
    candidates = staging.store(
        lookup_join(source_sentences, distinct_quotations, ["key"], "inner")
    )
    containing_sources = lookup_join(
        candidates, sources, _PASSAGE_KEY_COLUMNS, "inner"
    ).filter(F.size(F.array_except("wanted", "keys")) == 0)
    keyed_sources = containing_sources.select(
        *_PASSAGE_KEY_COLUMNS, F.xxhash64("wanted").alias("key")
    )
    return _find_latest_sources(
        keyed_sources.union(
            quotations.select(*_PASSAGE_KEY_COLUMNS, F.xxhash64("keys"))
        )
    )


def _with_roots(links: DataFrame, staging: StagingArea) -> DataFrame:
    """Add `root` and `depth` by pointer doubling. Only unresolved rows continue to the next iteration."""
    unresolved = links.select(
        "id",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("done"),
    )
    resolved = unresolved.limit(0)
    while True:
        ancestors = resolved.union(unresolved).select(
            F.col("id").alias("root"), F.struct("root", "depth", "done").alias("above")
        )
        updated = lookup_join(unresolved, ancestors, ["root"], "left").select(
            "id",
            "parent",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.done", F.lit(True)).alias("done"),
        )
        progress = Observation()
        updated = staging.store(
            updated.observe(progress, F.count_if(~F.col("done")).alias("open"))
        )
        resolved = resolved.union(updated.filter("done"))
        unresolved = updated.filter(~F.col("done"))
        if not progress.get["open"]:
            return resolved.drop("done")
