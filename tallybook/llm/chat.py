"""Chat formatting in budgeted windows.

A conversation is cut into windows of whole turns by the running sum of its turns' tokens: a window takes turns for as long
as they fit beside the conversation's system turn and some history. Each window repeats that system turn and the last turns of
the window before it, up to a limit, so that replies keep their context; what is repeated is masked, so every assistant text is
a training target exactly once.

The template writes a turn as ``### role: text</turn>`` and a line feed. Inside roles and texts the characters
``\\``, ``#``, ``<`` and ``:`` (roles only) are escaped, so no text can form a control string, and reading back is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, word_count

END = "</turn>\n"
#: Character -> escape; the escape character itself comes first when writing and last when reading.
ESCAPES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}
#: Running sums are taken within so many turn numbers and then over these groups, so a huge conversation is spread.
GROUP = 256


def _escaped(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(ESCAPES[c]))
    return text


def unescaped(text: str) -> str:
    for c, escape in reversed(ESCAPES.items()):
        text = text.replace(escape, c)
    return text


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row per window of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id``, ``window``, ``formatted``,
    ``repeated`` (how many leading turns are context only) and ``loss`` (start and length, in characters, of each target).

    A window holds at most ``budget`` tokens, a token being a word or half a turn's frame, and at most ``history`` of them are
    repeated turns besides the system turn. Only a turn that does not fit together with the system turn makes a longer window,
    in which nothing else is new or repeated. Null roles and texts are empty; turns with equal numbers follow by role and text,
    repeated rows included; other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"tokens": word_count(F.col("text")) + 2, "part": F.floor(F.col("turn") / GROUP)})
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"upto": F.sum("tokens").over(inside), "place": F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))})
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    system_tokens = F.max(F.when((F.col("place") == 1) & (F.col("role") == "system"), F.col("tokens")))
    parts = rows.groupBy("conv_id", "part").agg(F.sum("tokens").alias("sum"), F.count("*").alias("n"), system_tokens.alias("system")).select(
        F.struct("conv_id", "part").alias("key"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("turns_before"), F.coalesce(F.first("system").over(until), F.lit(0)).alias("system_tokens"))
    placed = rows.join(parts, F.struct("conv_id", "part").eqNullSafe(F.col("key"))).select(
        "conv_id", (F.col("place") + F.col("turns_before")).alias("place"), "role", "text", "tokens", "system_tokens",
        (F.col("upto") + F.col("tokens_before") - F.col("tokens")).alias("start")).withColumn("stretch", F.floor(F.col("place") / GROUP))
    # A window is named by the running sum at its start. Starts are chosen for one stretch of turns at a time.
    room = F.greatest(budget - history - F.col("system_tokens"), F.lit(0))
    stretches = placed.groupBy("conv_id", "stretch", "system_tokens").agg(F.sort_array(F.collect_list(F.struct("start", "tokens"))).alias("turns"))

    def chosen(starts: Column, turn: Column) -> Column:
        last = F.element_at(starts, -1)
        full = (turn["start"] > last) & (turn["start"] + turn["tokens"] - last > room)
        return F.when(full, F.array_append(starts, turn["start"])).otherwise(starts)

    starts = F.aggregate("turns", F.array(F.col("turns")[0]["start"]), chosen)
    end = F.element_at("turns", -1)["start"] + F.element_at("turns", -1)["tokens"]
    bounds = stretches.select(F.struct("conv_id", "stretch").alias("key"), F.array_append(starts, end).alias("bounds"))
    placed = placed.join(bounds, F.struct("conv_id", "stretch").eqNullSafe(F.col("key"))).withColumns({
        "window": F.array_max(F.filter("bounds", lambda x: x <= F.col("start"))), "next": F.array_min(F.filter("bounds", lambda x: x > F.col("start")))})
    windows = F.when(F.col("next") - F.col("start") <= history, F.array("window", "next")).otherwise(F.array("window"))
    spread = placed.select("conv_id", "system_tokens", F.explode(windows).alias("in"),
                           F.struct("place", "role", "text", "start", "tokens", "window").alias("turn"))
    grouped = spread.groupBy("conv_id", F.col("in").alias("window")).agg(
        F.max("system_tokens").alias("system_tokens"), F.sum(F.when(F.col("turn.window") == F.col("in"), F.col("turn.tokens"))).alias("new_tokens"),
        F.sort_array(F.collect_list("turn")).alias("turns")).where("new_tokens IS NOT NULL")
    # A long turn leaves less room for history.
    fits = F.col("window") - F.least(F.lit(history), budget - F.col("system_tokens") - F.col("new_tokens"))
    kept = F.filter("turns", lambda t: (t["window"] == F.col("window")) | (t["start"] >= fits))
    grouped = grouped.select("conv_id", "window", F.transform(kept, lambda t: F.struct(
        t["place"].alias("place"), t["role"].alias("role"), t["text"].alias("text"), (t["window"] == F.col("window")).alias("new"))).alias("turns"))
    system = placed.where((F.col("place") == 1) & (F.col("role") == "system")).select(
        F.struct("conv_id").alias("key"), F.array(F.struct("place", "role", "text", F.lit(False).alias("new"))).alias("system"))
    grouped = grouped.join(system, F.struct("conv_id").eqNullSafe(F.col("key")), "left")
    whole = F.when(F.col("system").isNotNull() & (F.col("turns")[0]["place"] > 1), F.concat("system", "turns")).otherwise(F.col("turns"))
    pieces = F.transform(whole, lambda t: F.struct(
        F.concat(F.lit("### "), _escaped(t["role"], "\\#<:"), F.lit(": ")).alias("head"), _escaped(t["text"], "\\#<").alias("body"),
        (t["new"] & (t["role"] == "assistant")).alias("learn"), t["new"].alias("new")))
    ready = grouped.select("conv_id", "window", pieces.alias("pieces"))
    loss = F.expr(f"""aggregate(pieces, struct(0 AS at, cast(array() AS array<struct<start:int,length:int>>) AS spans), (s, p) -> struct(
        s.at + length(p.head) + length(p.body) + {len(END)} AS at, IF(p.learn, concat(s.spans, array(struct(
        s.at + length(p.head) AS start, length(p.body) AS length))), s.spans) AS spans), s -> s.spans)""")
    return ready.select("conv_id", "window", F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
                        F.size(F.filter("pieces", lambda p: ~p["new"])).alias("repeated"), loss.alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of what the formatted windows say, one row per conversation: ``n_turns``, ``turns_sha256`` of every turn's
    role and text, ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, ``formatted_chars``.

    Windows stream through in order, so a conversation of any length takes the memory of one window.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, out = None, False, [[] for _ in names]
        counts, turns, loss = [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def close() -> None:
            for held, value in zip(out, (current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])):
                held.append(value)

        for batch in batches:
            for conv, text, repeated, spans in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if not started or conv != current:
                    if started:
                        close()
                    current, started = conv, True
                    counts, turns, loss = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for turn in text.split(END)[repeated:-1]:
                    role, body = turn.removeprefix("### ").split(": ", 1)
                    turns.update(f"{unescaped(role)}\n{unescaped(body)}\n".encode())
                    counts[0] += 1
                for span in spans:
                    target = unescaped(text[span["start"]:span["start"] + span["length"]])
                    loss.update(target.encode())
                    counts[1] += len(target)
                counts[2] += len(text)
        if started:
            close()
        kinds = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()) if started else None
        if kinds:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)], names)

    kind = windows.schema["conv_id"].dataType.simpleString()
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").select("conv_id", "formatted", "repeated", "loss")
    return map_batches(ordered, digested, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
