"""Repair the structure of conversations with the cheapest edits.

A sound conversation has a system message or none, then user and assistant messages in turn, ending with
the assistant.  Blank and repeated messages must go; others may be kept, given another role or deleted,
and empty messages may be inserted.  The cheapest edits are found from the end to the start: for each
place and each role that may precede it, what does the rest cost?  Then a walk forward takes, of the edits
that keep to that cost, the one whose letter comes first.

The costs are not kept for every place.  A conversation is cut into blocks, which lie in several tasks
if it is long, and costs are kept at the ends of blocks only.  Within a block they are kept at every
n-th of its n * n messages, and the stretch between two of these is worked out again as the walk
reaches it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType
from pyspark.sql.window import Window

from cohortcast._shipping import ship_with_tasks
from cohortcast.session import ensure_checkpoint_dir

ship_with_tasks(__name__)

SIGN = r"[^\x20\x09-\x0D]"
#: A last sign that ends a sentence.
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5

#: What a conversation's last message was: nothing yet, system, user or assistant.
STATES = "^sua"
#: The role that an inserted or rerolled message takes after each of them.
NEXT = (2, 2, 3, 2)
#: What is left to pay at a conversation's end: an answer, or a question and an answer, may be missing.
AT_END = (0.0, 2.0 * INSERT, 1.0 * INSERT, 0.0)

# An edit of the plan: K keeps and D deletes a message, 1 and 2 insert an empty one of the user or the assistant,
# 3 and 4 give the message that role.
INSERTED, REROLED = "  12", "  34"


class Walker:
    """Cheapest edits of messages, each written as its role's initial and its fault.

    Costs are taken relative to the least of the four states, so that few different steps occur; each
    is worked out once.
    """

    def __init__(self):
        self.known: dict = {}

    def step(self, message: str, after: tuple) -> tuple[tuple, float, list[tuple[str, int]]]:
        """From the costs after a message: those before it, their least, and each state's edits and next state."""
        found = self.known.get((message, after))
        if found is None:
            found = self.known[message, after] = self._step(message, after)
        return found

    def _step(self, message: str, after: tuple) -> tuple[tuple, float, list[tuple[str, int]]]:
        initial, fault = message
        extra = CUT_SHORT if fault == "t" else 0
        edits = []
        for state in range(4):
            own = [("D", DELETE + after[state], state)]
            if fault not in "bd":
                to = NEXT[state]
                if STATES[to] == initial or (state == 0 and initial == "s"):
                    kept = STATES.index(initial)
                    own.append(("K", KEEP + extra + after[kept], kept))
                own.append((REROLED[to], REROLE + extra + after[to], to))
            edits.append(own)
        costs = [min(cost for _, cost, _ in own) for own in edits]
        for _ in range(2):
            costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        walks = []
        for state in range(4):
            letters, at, to = "", state, None
            while to is None:
                tight = {letter: goal for letter, cost, goal in edits[at] if cost == costs[at]}
                if "D" not in tight and INSERT + costs[NEXT[at]] == costs[at]:
                    at = NEXT[at]
                    letters += INSERTED[at]
                else:
                    letter = next(x for x in "DK34" if x in tight)
                    letters, to = letters + letter, tight[letter]
            walks.append((letters, to))
        least = min(costs)
        return tuple(c - least for c in costs), least, walks

    def costs(self, messages: list[str], after: tuple) -> tuple[tuple, float]:
        """The costs before ``messages``, relative to their least, and that least."""
        least = min(after)
        after = tuple(c - least for c in after)
        for message in reversed(messages):
            after, more, _ = self.step(message, after)
            least += more
        return after, least

    def walks(self, messages: list[str], after: tuple, states: list[int]) -> Iterator[list[tuple[str, int]]]:
        """For each message, the edits and the next state of walks that began in ``states``."""
        size = math.isqrt(len(messages)) + 1
        starts = range(0, len(messages), size)
        checkpoints = [self.costs([], after)[0]]
        for start in reversed(starts[1:]):
            checkpoints.append(self.costs(messages[start:start + size], checkpoints[-1])[0])
        for start in starts:
            block, after = messages[start:start + size], checkpoints.pop()
            ahead = [after]
            for message in reversed(block[1:]):
                ahead.append(self.step(message, ahead[-1])[0])
            for message in block:
                edits = self.step(message, ahead.pop())[2]
                taken = [edits[s] for s in states]
                states = [to for _, to in taken]
                yield taken


def _pairs(messages: str) -> list[str]:
    return [messages[i:i + 2] for i in range(0, len(messages), 2)]


@F.arrow_udf(ArrayType(DoubleType()))
def _crossing(messages: pa.Array) -> pa.Array:
    """What a block costs from each state before it to each state after it, row by row."""
    walker, out = Walker(), []
    for text in messages.to_pylist():
        own = _pairs(text)
        columns = [walker.costs(own, tuple(0.0 if s == end else math.inf for s in range(4))) for end in range(4)]
        out.append([after[state] + least for state in range(4) for after, least in columns])
    return pa.array(out, pa.list_(pa.float64()))


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def _costs_after(crossings: pa.Array) -> pa.Array:
    """For the blocks of a conversation in order, the costs after each."""
    out = []
    for blocks in crossings.to_pylist():
        ends = [AT_END]
        for block in reversed(blocks[1:]):
            ends.append(tuple(min(c + e for c, e in zip(block[4 * s:4 * s + 4], ends[-1], strict=True)) for s in range(4)))
        out.append(ends[::-1])
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


@F.arrow_udf(ArrayType(IntegerType()))
def _exits(messages: pa.Array, after: pa.Array) -> pa.Array:
    """The state in which a walk leaves a block, for each in which it may enter."""
    walker, out = Walker(), []
    for text, end in zip(messages.to_pylist(), after.to_pylist(), strict=True):
        taken = [("", s) for s in range(4)]
        for taken in walker.walks(_pairs(text), tuple(end), [0, 1, 2, 3]):
            pass
        out.append([to for _, to in taken])
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _entries(exits: pa.Array) -> pa.Array:
    """For the blocks of a conversation in order, the state in which the walk enters each."""
    out = []
    for blocks in exits.to_pylist():
        states = [0]
        for block in blocks[:-1]:
            states.append(block[states[-1]])
        out.append(states)
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(StringType()))
def _edits(messages: pa.Array, after: pa.Array, entry: pa.Array, last: pa.Array) -> pa.Array:
    """The edits at each message of a block, and those at the conversation's end."""
    walker, out = Walker(), []
    for text, end, state, closes in zip(*(x.to_pylist() for x in (messages, after, entry, last)), strict=True):
        words = []
        for [(letters, state)] in walker.walks(_pairs(text), tuple(end), [state]):
            words.append(letters)
        out.append([*words, {1: "12", 2: "2"}.get(state, "") if closes else ""])
    return pa.array(out, pa.list_(pa.string()))


def _along(blocks: DataFrame, column: str, work) -> DataFrame:
    """``conv_id, block, value, last`` for what ``work`` makes of a column of each conversation's blocks in order."""
    lists = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", F.col(column).alias("x")))).alias("own"))
    lists = lists.select("conv_id", F.col("own.block").alias("block"), work(F.col("own.x")).alias("value"))
    return lists.select("conv_id", F.array_max("block").alias("_end"), F.inline(F.arrays_zip("block", "value"))).select(
        "conv_id", "block", "value", (F.col("block") == F.col("_end")).alias("last"))


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages without nulls; ``at`` orders them by turn, and ``digest`` stands for the text."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        "conv_id", "turn", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest edits, as blocks: long conversations have several.

    Messages are taken by turn, those without one first, equal turns by role and a hash of the text.  Nulls in role and
    text count as one space.  Returns conv_id, block (in order), last (whether it is the last one),
    messages (a struct for each distinct message: at, role, digest, copies, initial, fault), edits (a
    string for each of these and one for the end) and cost (of the whole conversation).  Repeated rows are
    one message with copies.  Faults are b (blank), d (has been said before), t (does not end a sentence)
    and - (none); the further copies of a message are repeats.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = _messages(conversations)
    flaw = F.when(~F.col("text").rlike(SIGN), "b").when(~F.col("text").rlike(ENDED), "t").otherwise("-")
    rows = rows.withColumn("flaw", flaw).groupBy("conv_id", "at", "role", "digest", "flaw").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.checkpoint()
    # What is said more than once; all else is its own first.
    repeated = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, ["conv_id", "role", "digest"], "left")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    fault = F.when((F.col("flaw") != "b") & (F.col("at") > F.col("first")), "d").otherwise(F.col("flaw"))
    rows = rows.select("conv_id", "at", "role", "digest", "copies", initial.alias("initial"), fault.alias("fault"))
    rows = rows.checkpoint().repartitionByRange("conv_id", "at", "role", "digest").withColumn("block", F.spark_partition_id())
    blocks = rows.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "digest", "copies", "initial", "fault"))).alias("messages"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m.initial, m.fault)), "")
    blocks = blocks.withColumn("_text", text).withColumn("_crossing", _crossing("_text")).checkpoint()
    ends = _along(blocks, "_crossing", _costs_after).select("conv_id", "block", F.col("value").alias("_after"))
    blocks = blocks.join(ends, ["conv_id", "block"]).withColumn("_exits", _exits("_text", "_after")).checkpoint()
    entries = _along(blocks, "_exits", _entries)
    blocks = blocks.join(entries, ["conv_id", "block"])
    return blocks.select("conv_id", "block", "last", "messages", _edits("_text", "_after", "value", "last").alias("edits")).checkpoint()


def _letters(edits: Column) -> Column:
    """Edits by their initials: keep, rerole, delete, insert."""
    return F.translate(edits, "1234", "IIRR")


def repair_report(plan: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of a plan: what is wrong with it, and what its repair does and costs.

    Returns conv_id, gaps (turns missing between the first and the last), the numbers of blank, duplicate
    and truncated messages, illegal (neighbours whose roles can't follow each other), cost, and audit: the
    initials of the edits in order.  The conversations must be those of the plan.
    """
    turns = conversations.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    initials = F.array_join(F.col("messages.initial"), "")
    before = F.lag(F.right(initials, F.lit(1))).over(Window.partitionBy("conv_id").orderBy("block"))
    n = F.aggregate("messages", F.lit(0).cast("long"), lambda total, m: total + m.copies)

    def faults(fault: str) -> Column:
        return F.aggregate("messages", F.lit(0).cast("long"), lambda total, m: total + F.when(m.fault == fault, m.copies).otherwise(0))

    firsts = F.size(F.filter("messages", lambda m: m.fault.isin("t", "-"))).cast("long")
    cut = F.size(F.filter("messages", lambda m: m.fault == "t")).cast("long")
    # The further copies of a message are deleted after it.
    more = F.transform("messages", lambda m: F.repeat(F.lit("D"), (m.copies - 1).cast("int")))
    audit = F.array_join(F.zip_with("edits", F.concat(more, F.array(F.lit(""))), lambda e, d: F.concat(_letters(e), d)), "")
    paid = F.aggregate(F.zip_with("edits", F.concat("messages.fault", F.array(F.lit("-"))), lambda e, f: F.when(
        (f == "t") & ~e.contains("D"), CUT_SHORT).otherwise(0)), F.lit(0).cast("long"), lambda total, x: total + x)
    rows = plan.select(
        "conv_id", "block", n.alias("n"), faults("b").alias("blank"), (n - faults("b") - firsts).alias("duplicate"), cut.alias("truncated"),
        F.regexp_count(F.concat(F.coalesce(before, F.lit("")), initials), F.lit("(?=su|ua|au)")).alias("legal"),
        paid.alias("paid"), audit.alias("audit"))
    for letter in "RDI":
        rows = rows.withColumn(letter, F.length("audit") - F.length(F.replace("audit", F.lit(letter), F.lit(""))))
    cost = F.sum(F.col("paid") + REROLE * F.col("R") + DELETE * F.col("D") + INSERT * F.col("I"))
    report = rows.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        (F.sum("n") - 1 - F.sum("legal")).alias("illegal"), cost.cast("long").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit"))).audit, "").alias("audit"))
    return turns.join(report, "conv_id")


def repaired_messages(plan: DataFrame, conversations: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, step (orders them, with gaps), edit, role and text.

    Edits are K (kept), R (another role) and I (inserted, with an empty text).
    """
    texts = _messages(conversations).groupBy("conv_id", "role", "digest").agg(F.any_value("text").alias("text"))
    rows = plan.select("conv_id", "block", F.posexplode(F.arrays_zip("edits", "messages")).alias("place", "own"))
    rows = rows.select("conv_id", "block", "place", "own.messages.role", "own.messages.digest",
                       F.posexplode(F.split("own.edits", "")).alias("nth", "edit")).where("edit NOT IN ('D', '')")
    added = F.col("edit").isin("1", "2")
    given = F.when(F.col("edit").isin("1", "3"), "user").when(F.col("edit").isin("2", "4"), "assistant")
    step = F.shiftleft(F.col("block").cast("long"), 40) + F.col("place") * 4 + F.col("nth")
    rows = rows.select("conv_id", step.alias("step"), "edit", given.alias("given"), F.when(~added, F.col("role")).alias("role"),
                       F.when(~added, F.col("digest")).alias("digest"))
    # A message that stays is the first of its kind, so its role and text name it.
    return rows.join(texts, ["conv_id", "role", "digest"], "left").select(
        "conv_id", "step", _letters(F.col("edit")).alias("edit"), F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of step.

    A task reads its conversations message by message, so a long one is never held in memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if sha is None or conversation != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conversation, hashlib.sha256()
                else:
                    sha.update(b"\n")
                sha.update(f"{role}:{text}".encode())
            yield _digests(done, batch.schema.field("conv_id").type)
        if sha is not None:
            yield _digests([(current, sha.hexdigest())], batch.schema.field("conv_id").type)

    kind = messages.schema["conv_id"].dataType.simpleString()
    ordered = messages.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(digest, f"conv_id {kind}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The report on each conversation's repair, with the digest of its repaired messages.

    Columns as in :func:`repair_report`, and repaired_sha256 (that of an empty text where nothing is left).
    Rows without a conv_id are one conversation; other columns than conv_id, turn, role and text are not
    read; an empty table gives an empty result.  A conversation is one row, so its audit must fit in one.
    """
    conversations = conversations.withColumn("conv_id", F.struct("conv_id"))
    plan = plan_repairs(conversations)
    digests = conversation_digests(repaired_messages(plan, conversations))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    report = repair_report(plan, conversations).join(digests, "conv_id", "left")
    return report.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256").withColumn("conv_id", F.col("conv_id.conv_id"))
