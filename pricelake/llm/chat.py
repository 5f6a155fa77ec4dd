r"""Format conversations for training and parse them back into turns.

A turn is serialized as `<|im_start|>role\ntext<|im_end|>\n`. Within the text, a `<` followed by
zero or more backslashes and a `|` is escaped with one extra backslash. This keeps control tokens
out of the text, leaves all other text unchanged, and is reversible. Roles are URL-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from pricelake.llm.columns import let, null_to_empty
from pricelake.llm.reply_trees import ReplyTrees, select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_PAGE_CHARS = 4096


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_trees(
    trees: ReplyTrees,
    paths_per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each reply tree path returned by `select_best_paths` as one conversation.

    Returns `tree_id`, `branch`, `leaf_id`, `path_score`, `formatted` and `loss_mask`. The mask has
    a `start` (zero-based, in code points) and a `length` for the text of each turn whose role is
    in `loss_roles`. A null role or text is written as an empty string.
    """
    header = concat(lit(TURN_START), url_encode(null_to_empty("role")), lit("\n"))
    body = escape(null_to_empty("text"))
    conversation_cols = ["tree_id", "branch", "leaf_id", "path_score"]
    turns = select_best_paths(trees, paths_per_tree).select(
        *conversation_cols,
        "turn",
        col("role").isin(*loss_roles).alias("trained"),
        F.length(body).cast("bigint").alias("length"),
        concat(header, body, lit(TURN_END)).alias("written"),
    )
    end = F.sum(F.length("written")).over(
        Window.partitionBy("tree_id", "branch").orderBy("turn")
    )
    with_offsets = turns.withColumn("start", end - len(TURN_END) - col("length"))
    sorted_turns = sort_array(collect_list(struct("turn", "written")))
    spans = collect_list(when(col("trained"), struct("start", "length")))
    return with_offsets.groupBy(*conversation_cols).agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(spans).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        body = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    turns = F.filter(split(formatted, re.escape(TURN_START)), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask, in order.

    Seeking to a code point scans the string from the start, so a long conversation is split into
    pages once and each span is read only from the pages it covers.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        length = span["length"].cast("int")
        page_index = (start / _PAGE_CHARS).cast("int")
        offset = start % _PAGE_CHARS
        span_pages = F.slice(
            pages, page_index + 1, ((offset + length) / _PAGE_CHARS).cast("int") + 1
        )
        return unescape(array_join(span_pages, "").substr(offset + 1, length))

    chunks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    paged = when(octet_length(formatted) > _PAGE_CHARS, chunks).otherwise(
        array(formatted)
    )
    return let(
        paged,
        lambda pages: transform(loss_mask, lambda span: extract_span(pages, span)),
    )
