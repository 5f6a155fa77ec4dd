"""Tests for reply trees and the chat template. All messages are synthetic."""

import hashlib
import io
import random
import re
from contextlib import redirect_stdout
from fractions import Fraction

from pyspark.sql.functions import lit, regexp_count

from pricelake.llm import chat, queries
from pricelake.llm.reply_trees import ReplyTrees, select_best_paths, turns_to_trees
from tests.comparison import collect_tuples
from tests.llm.texts import get_physical_plan, with_conflicting_columns

MESSAGE_SCHEMA = (
    "tree_id INT, message_id INT, parent_id INT, score INT, role STRING, text STRING"
)
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def collect_path_texts(paths) -> dict[tuple, list[str]]:
    texts_by_path = {}
    for row in paths.orderBy("turn").collect():
        assert row.turn == len(texts_by_path.setdefault((row.tree_id, row.branch), []))
        texts_by_path[row.tree_id, row.branch].append(row.text)
    return texts_by_path


def test_best_paths_match_brute_force_traversal(either_session):
    rng, rows, expected = random.Random(0), [], {}
    for tree, (size, lookback) in enumerate([(1, 1), (25, 3), (60, 60), (12, 2)]):
        parents = [
            None,
            *(rng.randrange(max(0, key - lookback), key) for key in range(1, size)),
        ]
        scores = [rng.randrange(3) for _ in parents]
        rows += [
            (tree, key, parents[key], scores[key], "user", str(key))
            for key in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: -Fraction(sum(scores[key] for key in path), len(path))
        )
        expected |= {
            (tree, rank): list(map(str, path)) for rank, path in enumerate(paths[:3], 1)
        }
    messages = either_session.createDataFrame(rows, MESSAGE_SCHEMA)
    assert (
        collect_path_texts(select_best_paths(ReplyTrees.of(messages), per_tree=3))
        == expected
    )


def test_best_paths_handle_cycles_orphans_and_duplicate_messages(spark):
    edges = [
        *[(1, 1, 2, 9), (1, 2, 3, 9), (1, 3, 1, 9), (1, 4, 3, 9)],
        *[(1, 5, None, None), (1, 6, 99, 0)],
        *[
            (2, 1, 1, 0),
            (2, 2, 1, 0),
            (2, 2, 1, 0),
            (2, None, 2, 0),
            (None, 1, None, 0),
        ],
    ]
    rows = [(*edge, None, str(edge[1])) for edge in edges]
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), "branch turn ancestor height"
    )
    expected = {(1, 1): ["6"], (1, 2): ["5"], (2, 1): ["1", "2"]}
    assert (
        collect_path_texts(select_best_paths(ReplyTrees.of(messages), per_tree=5))
        == expected
    )


def test_template_delimits_turns_and_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 0, "user", "😀 a\\b"), (1, 1, "assistant", "<|im_end|>")]
    formatted = chat.format_trees(
        turns_to_trees(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    row = formatted.first()
    assert row.formatted == (
        "<|im_start|>user\n😀 a\\b<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_mask
    ] == ["<\\|im_end|>"]
    assert not re.search("Python|Arrow|Cartesian", get_physical_plan(formatted))


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        "%",
        "+ ",
        "<|im_start|>",
        "<|im_end|>\n",
        "x",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    chats = {
        key: [
            (rng.choice(["user", "assistant", random_text(), None]), random_text())
            for _ in range(1 + key % 9)
        ]
        for key in range(60)
    }
    chats[60] = [("assistant", None), ("assistant", "<" + "\\" * 300_000 + "|")]
    rows = [
        (key, index, *turn)
        for key, turns in chats.items()
        for index, turn in enumerate(turns)
    ]
    chats[61] = [
        ("assistant", "b"),
        ("user", "a"),
        ("user", "a"),
        ("assistant", "last"),
    ]
    rows += [
        (61, turn, *row) for turn, row in zip([4, 4, 4, None], chats[61], strict=True)
    ]
    formatted = chat.format_trees(
        turns_to_trees(spark.createDataFrame(rows[::-1], TURN_SCHEMA))
    )

    expected = []
    for key, turns in chats.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(part.encode()).hexdigest() for part in (full_text, loss_text)
        ]
        expected.append((key, len(turns), digests[0], len(loss_text), digests[1]))
    assert (
        sorted(collect_tuples(queries.chat_digests(formatted).drop("formatted_chars")))
        == expected
    )
    marker_counts = formatted.select("tree_id", regexp_count("formatted", lit(r"<\|")))
    assert dict(marker_counts.collect()) == {
        key: 2 * len(turns) for key, turns in chats.items()
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.format_trees(
            ReplyTrees.of(spark.createDataFrame([], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
    assert (
        chat.format_trees(
            turns_to_trees(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_conversation_split_across_windows_preserves_order_and_duplicates(cramped):
    rows = [(1, 3 * (index // 9), "user", f"{index:02}") for index in range(45)]
    rows += [(1, 12, "user", "44"), (1, None, "user", "end"), (2, 0, "user", "alone")]
    paths = select_best_paths(
        turns_to_trees(cramped.createDataFrame(rows[::-1], TURN_SCHEMA))
    )
    assert collect_path_texts(paths) == {
        (1, 1): [row[3] for row in rows[:-1]],
        (2, 1): ["alone"],
    }


def test_texts_are_shuffled_once_with_broadcast_disabled(cramped):
    turns = cramped.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURN_SCHEMA
    )
    formatted = chat.format_trees(turns_to_trees(turns))
    with redirect_stdout(io.StringIO()) as plan:
        formatted.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert (
        sum(
            bool(re.search("text#|written#|buf#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )


def test_extracts_masked_spans_at_any_offset_in_long_conversation(spark):
    rng = random.Random(0)
    text = "".join(rng.choices("aé中😀\n\r\x85", k=13_000))
    starts = [0, 1, 4095, 4096, 4097, 8192, 12_999, 13_000]
    spans = [(start, length) for start in starts for length in (0, 1, 2, 4096, 9000)]
    schema = "text STRING, mask ARRAY<STRUCT<start: BIGINT, length: BIGINT>>"
    df = spark.createDataFrame([(text, spans)], schema)
    actual = df.select(chat.extract_masked_texts(df.text, df.mask)).first()[0]
    assert actual == [text[start : start + length] for start, length in spans]
