"""Link tool calls of chats to their results, check and order them, and write canonical JSON.

Everything is SQL expressions and joins.  Calls and results meet by
conversation and call id.  Arguments are checked against the tools' parameters.
A call may use an earlier result by naming it, ``{"$result": "<call id>"}``, so
calls are ordered by how many results they build on.  Each call becomes one JSON
object with sorted keys, no spaces and one way to write every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

REFERENCE = r'"\$result"\s*:\s*"([^"\\]+)"'
# Types of parameters and how values of them look to schema_of_variant.
TYPES = {"string": "STRING", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
         "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _checked(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds ``arguments`` as a variant and ``problem``, NULL if they fit the tool."""
    parameters = tools.where("parameter IS NOT NULL").groupBy(F.col("tool").alias("of_tool")).agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"))
    known = tools.select(F.col("tool").alias("of_tool")).where("of_tool IS NOT NULL").distinct().join(parameters, "of_tool", "left")
    given = F.from_json("arguments", "map<string,variant>")
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def wrong(name, value):
        # A named result may stand for a value of any type.
        expected = F.try_element_at(pattern, F.try_element_at(F.col("types"), name))
        fits = F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), expected, F.lit(")$")))
        return ~F.coalesce(fits | F.to_json(value).rlike(f"^\\{{{REFERENCE}\\}}$"), F.lit(False))

    missing = F.size(F.array_except(F.col("required"), F.map_keys("given"))) > 0
    return (
        calls.join(known, F.col("name") == F.col("of_tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.when(F.schema_of_variant("parsed").startswith("OBJECT"), given))
        .withColumn("problem", F.when(F.col("of_tool").isNull(), "unknown tool").when(F.col("given").isNull(), "arguments are no object")
                    .when(missing, "missing argument").when(F.size(F.map_filter("given", wrong)) > 0, "wrong argument"))
        .drop("of_tool", "types", "required", "given")
    )


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that use no result, else one more than the highest call used.

    One round for each level.  Calls that use themselves, directly or through
    others, or a call that does not exist, get no row.
    """
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))
    calls = stored(calls.select("conv_id", "call_id", F.coalesce(uses, F.array().cast("array<string>")).alias("uses")), "call-uses")
    done = calls.where("size(uses) = 0").select("conv_id", "call_id", F.lit(0).alias("level"))
    needed = stored(calls.where("size(uses) > 0").select("conv_id", "call_id", F.size("uses").alias("n"), F.explode("uses").alias("used")), "call-uses")
    level, newest = 0, needed.count()
    while newest:
        level += 1
        ready = (needed.join(done.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"])
                 .groupBy("conv_id", "call_id").agg(F.count("*").alias("found"), F.max("n").alias("n")).where("found = n")
                 .join(done, ["conv_id", "call_id"], "left_anti"))
        ready = stored(ready.select("conv_id", "call_id", F.lit(level).alias("level")), "call-levels")
        newest = ready.count()
        done = done.unionByName(ready)
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result that is linked with no call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content; ``tools`` has one row
    per parameter: tool, parameter, type and required.  A tool without
    parameters has one row with NULL in them.

    Returns conv_id, call_id, turn, level, problem and ``json``.  ``level``
    orders a conversation's calls: each comes after those whose results it uses.
    ``problem`` is NULL for good calls.  Of several calls or results with one id,
    the earliest counts; other calls have the problem "repeated id" and other
    results are rows of their own with the problem "repeated result".  Rows
    without conv_id or call_id are linked with nothing.  ``json`` has the call
    and its result; results that are no JSON are strings.
    """
    earliest = Window.partitionBy("conv_id", "call_id").orderBy(F.col("turn").asc_nulls_last(), "name", "arguments")
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", F.row_number().over(earliest).alias("copy"))
    calls = stored(_checked(calls, tools), "tool-calls")
    levels = _levels(calls.where("copy = 1 AND conv_id IS NOT NULL AND call_id IS NOT NULL"))
    results = results.select(F.col("conv_id").alias("result_conv"), F.col("call_id").alias("result_call"), F.col("turn").alias("result_turn"), "content")
    has_id = F.col("result_conv").isNotNull() & F.col("result_call").isNotNull()
    numbered = results.where(has_id).withColumn(
        "result_copy", F.row_number().over(Window.partitionBy("result_conv", "result_call").orderBy("result_turn", "content")))
    # All copies of a call meet the first result.  As a key, the number keeps many calls and results of one id from meeting in pairs.
    linked = (
        calls.join(levels, ["conv_id", "call_id"], "left")
        .join(numbered, (F.col("conv_id") == F.col("result_conv")) & (F.col("call_id") == F.col("result_call"))
              & (F.least("copy", F.lit(1)) == F.col("result_copy")), "full")
        .unionByName(results.where(~has_id), allowMissingColumns=True))
    problem = (
        F.when(F.col("result_copy") > 1, "repeated result").when(F.col("copy").isNull(), "result without call").when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no id")
        .when(F.col("copy") > 1, "repeated id").when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("level").isNull(), "uses a result that never comes").when(F.col("result_call").isNull(), "no result")
        .when(F.col("result_turn") <= F.col("turn"), "result before call"))
    content = F.coalesce(F.try_parse_json("content"), F.col("content").cast("variant"))
    call_id, conv_id = F.coalesce("call_id", "result_call"), F.coalesce("conv_id", "result_conv")
    # Fields stand in alphabetical order; a variant writes its own keys sorted.
    record = F.to_json(F.struct(F.coalesce("parsed", F.col("arguments").cast("variant")).alias("arguments"),
                                call_id.alias("call_id"), F.col("name").alias("name"), content.alias("result")))
    return linked.select(conv_id.alias("conv_id"), call_id.alias("call_id"), F.coalesce("turn", "result_turn").alias("turn"),
                         "level", problem.alias("problem"), record.alias("json"))
