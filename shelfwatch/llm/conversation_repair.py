"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or a system turn if any and then user and
assistant turns in alternation, ending with an assistant turn.  Turns are kept,
given another role, deleted, or preceded by new empty ones.  The cheapest edits
come from a backward pass of dynamic programming over four states (what the
turns so far end with).  Its cost vectors are stored at checkpoints only, about
as many as there are turns between two of them; the vectors between are
computed again while a forward pass reads off the edits.  Stretches between
checkpoints are worked on apart from each other, so that neither time nor
memory of a task follows the length of the longest conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from shelfwatch.functions.keys import with_sequential_keys
from shelfwatch.llm.sides import stored
from shelfwatch.llm.workers import prepare_workers

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# What the turns so far end with: nothing yet, system, user, assistant.
STATES = range(4)
START = 0
# The state that a user or assistant turn leads to, whichever may follow.
NEXT = (2, 2, 3, 2)
# The same for a turn that keeps its role, by the role's initial; others cannot stay.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Cost of ending a conversation: new turns until it ends with an assistant's, or is empty.
END = [0, 2 * INSERT, INSERT, 0]
ROLES = {"u": "user", "a": "assistant"}

BLANKS = r"\x20\x09-\x0D"
VECTOR = ArrayType(DoubleType())


def costs_before(turn: str, after: list[float]) -> list[float]:
    """Least cost to finish from each state before a turn, given those after it.

    ``turn`` is its role's initial, in upper case if the text is truncated, or
    ``x`` if the turn has to go.
    """
    least = [DELETE + cost for cost in after]
    if turn != "x":
        more = TRUNCATED * turn.isupper()
        least = [min(least[q], more + REROLE + after[NEXT[q]]) for q in STATES]
        for q, then in KEPT.get(turn.lower(), {}).items():
            least[q] = min(least[q], more + after[then])
    for _ in range(2):  # three new turns in a row would only repeat a state
        least = [min(least[q], INSERT + least[NEXT[q]]) for q in STATES]
    return least


def stretch_costs(turns: str) -> list[float]:
    """Least costs from every state before a stretch of turns to every state after it, row by row."""
    columns = []
    for end in STATES:
        costs = [0.0 if q == end else math.inf for q in STATES]
        for turn in reversed(turns):
            costs = costs_before(turn, costs)
        columns.append(costs)
    return [columns[end][q] for q in STATES for end in STATES]


def checkpoint_costs(stretches: list[list[float]]) -> list[list[float]]:
    """Backward pass over a conversation's stretches: the cost vector after each of them."""
    costs, found = [float(c) for c in END], []
    for through in reversed(stretches):
        found.append(costs)
        costs = [min(through[4 * q + end] + costs[end] for end in STATES) for q in STATES]
    return found[::-1]


def cheapest_edits(turns: str, after: list[float], last: bool) -> tuple[list[str], list[int]]:
    """The edits of a stretch from each state before it, and the state they lead to.

    Edits are written turn by turn with commas between: D, K or R with the new
    role's initial, after I with a role's initial for every new turn before it.
    Of equally cheap edits the first in the order D, I, K, R is taken each time,
    which makes the letters of the whole conversation the least in ASCII order.
    ``last`` says that the conversation ends here, where new turns may follow.
    """
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    costs.reverse()
    texts, ends = [], []
    for q in STATES:
        found = []
        for k, turn in enumerate(turns):
            here, then, more = costs[k], costs[k + 1], TRUNCATED * turn.isupper()
            edit = ""
            while here[q] < math.inf:
                role = "u" if NEXT[q] == 2 else "a"
                kept = KEPT.get(turn.lower(), {}).get(q)
                if here[q] == DELETE + then[q]:
                    edit += "D"
                elif here[q] == INSERT + here[NEXT[q]]:
                    edit, q = edit + "I" + role, NEXT[q]
                    continue
                elif kept is not None and here[q] == more + then[kept]:
                    edit, q = edit + "K", kept
                else:
                    edit, q = edit + "R" + role, NEXT[q]
                break
            found.append(edit)
        while last and costs[-1][q] > 0:
            found[-1] += "Iu" if NEXT[q] == 2 else "Ia"
            q = NEXT[q]
        texts.append(",".join(found))
        ends.append(q)
    return texts, ends


@F.pandas_udf(VECTOR)
def _through(turns: pd.Series) -> pd.Series:
    return turns.map(stretch_costs)


@F.pandas_udf(ArrayType(VECTOR))
def _after(stretches: pd.Series) -> pd.Series:
    return stretches.map(lambda each: checkpoint_costs(list(each)))


@F.pandas_udf(StructType([StructField("edits", ArrayType(StringType())), StructField("ends", ArrayType(IntegerType()))]))
def _edits(turns: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(t, list(a), z) for t, a, z in zip(turns, after, last)], columns=["edits", "ends"])


@F.pandas_udf(ArrayType(IntegerType()))
def _begins(ends: pd.Series) -> pd.Series:
    def follow(stretches) -> list[int]:
        states = [START]
        for each in stretches:
            states.append(int(each[states[-1]]))
        return states[:-1]

    return ends.map(follow)


def _along(stretches: DataFrame, value: str, result: str, walk) -> DataFrame:
    """Apply ``walk`` to a value of all stretches of each conversation, in order; a row for each stretch."""
    listed = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", value))).alias("all"))
    walked = listed.select(F.col("all.stretch").alias("stretches"), walk(F.col(f"all.{value}")).alias("found"))
    return walked.select(F.explode(F.arrays_zip("stretches", "found")).alias("each")).select(
        F.col("each.stretches").alias("stretch"), F.col("each.found").alias(result))


def find_faults(turns: DataFrame) -> DataFrame:
    """Number all turns by conversation and turn, and name each one's first fault.

    ``blank``: nothing visible in the text; ``duplicate``: role and text as in
    an earlier turn of the conversation; ``truncated``: the text does not end
    with a mark that ends a sentence.
    """
    # Equal rows differ by an id, so that any number of them spreads over tasks.
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("copy", F.monotonically_increasing_id())
    rows = with_sequential_keys(rows, "place", 0, ["conv_id", "turn", "role", "text", "copy"]).drop("copy")
    digest = F.sha2(F.col("text").cast("binary"), 256)
    firsts = rows.groupBy("conv_id", "role", digest.alias("digest")).agg(F.min("place").alias("place"))
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(f"[^{BLANKS}]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~text.rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))
    return rows.join(firsts.select("place", F.lit(True).alias("first")), "place", "left").select(
        "conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame, interval: int | None = None) -> DataFrame:
    """The cheapest edits that make every conversation of ``conv_id, turn, role, text`` sound.

    One row per edit, ``place`` and ``step`` giving the order: ``edit`` (D
    delete, I insert, K keep, R another role), ``new_role`` and ``new_text``
    (null if deleted), and of the turn itself ``turn, role, text, fault``; an
    inserted turn repeats those of the turn it was put beside.  Deleting costs
    4, inserting and changing a role 3 each, and a truncated turn that stays 3
    more; blank and duplicate turns have to go.  Of equally cheap edits those
    whose letters are the least in ASCII order are taken.

    ``interval`` is the number of turns between checkpoints, by default the
    square root of the longest conversation's length, and at least 64.

    Turns are taken by ``turn``, nulls first, equal ones by role and text.  A
    null text is blank.  A role other than system, user and assistant goes by
    its first letter, and has to change if that is none of theirs; so has a null
    one.  A null ``conv_id`` is a conversation like any other.  Extra columns
    are left out.  An empty table gives no rows.
    """
    prepare_workers(turns.sparkSession)
    found = stored(find_faults(turns), "turn-faults")
    if interval is None:
        longest = found.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        interval = max(64, math.isqrt(longest))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    initial = F.when(initial.isin(*KEPT), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    # A stretch is named by its first turn's place.
    coded = found.select("conv_id", "place", F.floor(F.col("place") / interval).alias("part"), code.alias("code"))
    stretches = stored(coded.groupBy("conv_id", "part").agg(
        F.min("place").alias("stretch"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes")).select(
        "conv_id", "stretch", F.array_join("codes.code", "").alias("turns")), "turn-stretches")

    lasts = stretches.groupBy("conv_id").agg(F.max("stretch").alias("stretch")).select("stretch", F.lit(True).alias("last"))
    after = _along(stretches.select("conv_id", "stretch", _through("turns").alias("through")), "through", "after", _after)
    walked = stretches.join(after, "stretch").join(lasts, "stretch", "left").select(
        "conv_id", "stretch", _edits("turns", "after", F.coalesce("last", F.lit(False))).alias("walk"))
    walked = stored(walked.select("conv_id", "stretch", "walk.*"), "turn-edits")
    begins = _along(walked, "ends", "begin", _begins)

    chosen = walked.join(begins, "stretch").select("stretch", F.posexplode(F.split(F.get("edits", F.col("begin")), ",")).alias("nth", "edits"))
    edits = chosen.select((F.col("stretch") + F.col("nth")).alias("place"), F.posexplode(
        F.regexp_extract_all("edits", F.lit("[DIKR][ua]?"), F.lit(0))).alias("step", "made"))
    edit = F.substring("made", 1, 1)
    role = F.substring("made", 2, 1)
    return edits.join(found, "place").select(
        "conv_id", "place", "step", edit.alias("edit"),
        F.when(edit == "K", F.col("role")).when(role == "u", ROLES["u"]).when(role == "a", ROLES["a"]).alias("new_role"),
        F.when(edit == "I", "").when(edit != "D", F.col("text")).alias("new_text"), "turn", "role", "text", "fault")


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters and digest of each conversation, from edits in order; holds one turn's text at a time."""
    names = ["first_place", "illegal", "audit", "repaired_sha256"]

    def row() -> pa.RecordBatch:
        values = [first, illegal, "".join(letters), digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    current, started = (), False
    for batch in batches:
        for conv, place, edit, new_role, new_text, role in zip(*(column.to_pylist() for column in batch.columns)):
            if (conv,) != current:
                if current:
                    yield row()
                current, started, first, illegal, letters, digest, before = (conv,), False, place, 0, [], hashlib.sha256(), None
            letters.append(edit)
            if edit != "I":
                initial = (role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            if edit != "D":
                digest.update(f"{chr(10) * started}{new_role}:{new_text}".encode())
                started = True
    if current:
        yield row()


def repair_report(edits: DataFrame) -> DataFrame:
    """Faults, cost and digest of every conversation, from the rows of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated`` (turns by first fault), ``illegal`` (adjacent
    turns whose roles may not follow each other), ``cost``, ``audit`` (the
    edits' letters) and ``repaired_sha256`` of the repaired turns, written
    ``role:text`` with a newline between.  A digest has to read a conversation's
    text in order, so one task streams it; nothing else goes through one task.
    """
    own = F.col("edit") != "I"
    stays = own & (F.col("edit") != "D") & F.coalesce(F.col("fault") == "truncated", F.lit(False))
    cost = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE).when(F.col("edit") == "I", INSERT).otherwise(0)

    def faulty(name: str) -> Column:
        return F.count_if(own & (F.col("fault") == name)).alias(name)

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = edits.groupBy("conv_id").agg(
        F.min("place").alias("first_place"), gaps.cast("bigint").alias("gaps"), *(faulty(x) for x in ("blank", "duplicate", "truncated")),
        F.sum(cost + F.when(stays, TRUNCATED).otherwise(0)).cast("bigint").alias("cost"))
    ordered = edits.select("conv_id", "place", "step", "edit", "new_role", "new_text", "role").repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step").drop("step")
    spelled = ordered.mapInArrow(_spelled, "first_place bigint, illegal bigint, audit string, repaired_sha256 string")
    return counts.join(spelled, "first_place").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
