"""Quotation linking: parents found again from what messages quote. All messages are made up for the test."""

import random

from tickflow.llm.quotations import link_quotations, parse_message

SCHEMA = "message_id long, role string, text string, parent_id string, level int"


def linked(spark, rows, **options):
    return link_quotations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA), **options).collect()


def test_nested_levels():
    parsed = parse_message("Hi\nOn Monday Ann wrote:\n> > oldest\n> Older  text\n>goes on\n\nmy answer\n")
    assert parsed["own_text"] == "Hi\nmy answer"
    assert [passage["level"] for passage in parsed["passages"]] == [0, 2, 1, 0]


def test_random_threads_are_rebuilt(spark):
    random.seed(2)
    own, parents, roots, rows = {}, {}, {}, []
    for number in range(600):
        parent = random.choice([None, *range(max(0, number - 40), number)]) if number else None
        own[number], parents[number], roots[number] = f"Message {number} says so", parent, number if parent is None else roots[parent]
        quoted = "" if parent is None else f"Bob wrote:\n> {own[parent].upper()}  \n"
        if parent is not None and parents[parent] is not None:
            quoted = f"> > {own[parents[parent]]}\n" + quoted.removeprefix("Bob wrote:\n")
        rows.append((number, "user", quoted + own[number]))
    for row in linked(spark, rows, stretch=50):
        number = row["message_id"]
        assert (row["conversation_id"], row["parent_id"], row["text"]) == (roots[number], parents[number], own[number])


def test_common_passages_link_to_the_latest(spark):
    rows = [(2 * n + step, "user", "> thanks\nwelcome" if step else "Thanks") for n in range(500) for step in (0, 1)]
    assert all(row["parent_id"] == (row["message_id"] - 1 if row["message_id"] % 2 else None) for row in linked(spark, rows, stretch=30))


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "user", ""), (3, "user", "> never written\nhello"), (None, "user", "> hello"), (4, "user", "> hello"), (4, "user", "> hello"), (5, "user", "> " * 40 + "deep"), (6, "user", "x\n" * 100_000)]
    found = {(row["message_id"], row["conversation_id"], row["parent_id"]) for row in linked(spark, rows)}
    assert found == {(1, 1, None), (2, 2, None), (3, 3, None), (None, None, None), (4, 3, 3), (5, 5, None), (6, 6, None)}
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0
