"""Linking, checking and ordering of tool calls.  All chats are made up for the test."""

from feedlens.llm.tool_calls import link_tool_calls

TOOLS = [("search", "query", "string", True), ("search", "limit", "integer", False), ("now", None, None, None)]
CALLS = [
    (1, 1, "a", "search", '{"query": "x",  "limit": 1.0}'),
    (1, 3, "b", "search", '{"limit": 3, "query": {"$result": "a"}}'),
    (1, 5, "c", "search", '{"query": {"$result": "b"}}'),
    (1, 6, "a", "search", '{"query": "again"}'),
    (2, 1, "a", "search", '{"limit": 3}'),
    (2, 2, "b", "search", '{"query": 5}'),
    (2, 3, "c", "fly", "{}"),
    (2, 4, "d", "now", "{}"),
    (2, 5, "e", "now", "not json"),
    (2, 6, "f", "search", '{"query": {"$result": "f"}}'),
    (2, 8, "g", "now", "{}"),
    (2, 9, None, "now", "{}"),
    (None, 9, "h", None, None),
]
RESULTS = [(1, 2, "a", '{"z": 1, "a": [1, 2]}'), (1, 4, "b", "plain text é"), (1, 6, "c", "null"), (1, 9, "a", "late copy"),
           (2, 7, "g", "1"), (2, 9, "x", "1"), (2, 3, "a", "1"), (2, 3, "b", "1"), (2, 4, "c", "1"), (2, 9, "f", None), (None, None, None, None)]


def tables(spark):
    return (spark.createDataFrame(CALLS, "conv_id long, turn long, call_id string, name string, arguments string"),
            spark.createDataFrame(RESULTS, "conv_id long, turn long, call_id string, content string"),
            spark.createDataFrame(TOOLS, "tool string, parameter string, type string, required boolean"))


def test_links(spark):
    rows = link_tool_calls(*tables(spark)).collect()
    got = {(r.conv_id, r.call_id, r.turn): r for r in rows}
    assert len(rows) == len(got) == len(CALLS) + 3
    assert [got[1, i, t].level for i, t in (("a", 1), ("b", 3), ("c", 5))] == [0, 1, 2]
    assert got[1, "b", 3].json == '{"arguments":{"limit":3,"query":{"$result":"a"}},"call_id":"b","name":"search","result":"plain text é"}'
    assert got[1, "a", 1].json.endswith('"result":{"a":[1,2],"z":1}}')
    assert {key: r.problem for key, r in got.items() if r.problem} == {
        (1, "a", 6): "repeated id", (1, "a", 9): "repeated result", (2, "a", 1): "missing argument", (2, "b", 2): "wrong argument", (2, "c", 3): "unknown tool",
        (2, "d", 4): "no result", (2, "e", 5): "arguments are no object", (2, "f", 6): "uses a result that never comes",
        (2, "g", 8): "result before call", (2, "x", 9): "result without call", (2, None, 9): "no id", (None, "h", 9): "no id",
        (None, None, None): "result without call"}


def test_every_result_is_kept(spark):
    calls, _, tools = tables(spark)
    rows = [(1, 2, "a", "first"), (1, 2, "a", "second"), (1, 2, "a", "second"), (7, 1, None, "p"), (7, 1, None, "q"), (None, 1, "a", "r"),
            (None, 1, "a", "s"), (8, 1, "a", "t"), (8, 2, "a", "u")]
    results = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, content string")
    got = link_tool_calls(calls.where("conv_id = 1 AND turn = 1"), results, tools).selectExpr("get_json_object(json, '$.result') AS result", "problem")
    assert sorted((r.result, r.problem) for r in got.collect() if r.problem) == [
        *((x, "result without call") for x in "pqrs"), ("second", "repeated result"), ("second", "repeated result"),
        ("t", "result without call"), ("u", "repeated result")]


def test_no_calls(spark):
    calls, results, tools = tables(spark)
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0
