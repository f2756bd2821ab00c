"""Repair the turn structure of conversations with the fewest edits.

A repaired conversation may open with a system turn, and then user and
assistant turns take strict turns, the assistant last.  What a repair costs
depends only on the sequence of roles and faults, its signature.  Signatures
are read from the end: suffixes that leave the same choices at the same extra
cost share one node of a word graph, and for every node and every state of the
grammar the cost to the end and the best edits are worked out once, for all
conversations.  Turns then travel in order through two streams, one from the
end that finds their nodes and one from the start that applies the edits, so
memory doesn't grow with the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may be added in each state, and the state it leads to.
ADDED = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
#: Where a turn that stays leads, by state and initial of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs, and what a truncated turn adds unless it is deleted.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: Signs of a signature: a turn that has to go, or the initial of a role (o: another one), marked if truncated.
SIGNS = ("x", *(initial + mark for initial in "suao" for mark in ("", "!")))

Node = tuple[tuple[int, ...], tuple[int, ...]]
EDITS = "conv_id long, place long, turn long, edit string, role string, text string, fault string, old_role string"


def extend(sign: str, after: Node) -> tuple[Node, tuple[tuple[str, int], ...]]:
    """The node of a suffix that starts with ``sign`` and goes on as ``after``, and the best (edits, next state) of each state.

    A node holds, for each state, what the cheapest repair of the suffix costs
    beyond the cheapest state's, and the place of its edits in ASCII order.
    """
    costs, order = after
    extra = TRUNCATED_COST * sign.endswith("!")
    best = []
    for state in range(4):
        options = [(COST[DELETE] + costs[state], (DELETE, order[state]), DELETE, state)]
        if sign != "x":
            moved = ADDED[state][1]
            options.append((COST[REROLE] + extra + costs[moved], (REROLE, order[moved]), REROLE, moved))
            moved = KEPT.get((state, sign[0]))
            if moved is not None:
                options.append((extra + costs[moved], (KEEP, order[moved]), KEEP, moved))
        best.append(min(options))
    for _ in range(3):  # turns inserted before this one
        inserted = [best[moved] for _, moved in ADDED]
        best = [min(now, (COST[INSERT] + c, (INSERT, *key), INSERT + edits, end)) for now, (c, key, edits, end) in zip(best, inserted, strict=True)]
    low = min(b[0] for b in best)
    keys = sorted({b[1] for b in best})
    return (tuple(b[0] - low for b in best), tuple(keys.index(b[1]) for b in best)), tuple((b[2], b[3]) for b in best)


#: The edits after the last turn, by state, and the node of the empty suffix.
AT_END = ("", INSERT * 2, INSERT, "")
END: Node = (tuple(COST[INSERT] * len(e) for e in AT_END), tuple(sorted(set(AT_END)).index(e) for e in AT_END))


@lru_cache(maxsize=1)
def word_graph() -> dict[tuple[str, int], tuple[int, tuple[tuple[str, int], ...]]]:
    """For each sign and node of what follows: the node of both together and the best edits of each state."""
    numbers, found, graph = {END: 0}, [END], {}
    for node in found:
        for sign in SIGNS:
            longer, edits = extend(sign, node)
            if longer not in numbers:
                numbers[longer] = len(found)
                found.append(longer)
            graph[sign, numbers[node]] = numbers[longer], edits
    return graph


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to turns, each conversation from its end, the node of what follows them."""
    graph, conversation, node = word_graph(), None, 0
    for batch in batches:
        nodes = []
        for conv, sign in zip(batch["conversation"].to_pylist(), batch["sign"].to_pylist(), strict=True):
            if conv != conversation:
                conversation, node = conv, 0
            nodes.append(node)
            node = graph[sign, node][0]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.int32())], [*batch.schema.names, "node"])


def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of turns in order, as rows of EDITS."""
    graph, names = word_graph(), [part.split()[0] for part in EDITS.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.string()] * 5
    last, state, place = None, START, 0  # last: (conversation, its id)

    def insert(rows: list[tuple], count: int) -> None:
        nonlocal state, place
        for _ in range(count):
            role, state = ADDED[state]
            rows.append((last[1], place, None, INSERT, role, "", None, None))
            place += 1

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        rows: list[tuple] = []
        for turn in batch.to_pylist():
            if last is None or last[0] != turn["conversation"]:
                if last:
                    insert(rows, len(AT_END[state]))
                last, state, place = (turn["conversation"], turn["conv_id"]), START, 0
            edits, end = graph[turn["sign"], turn["node"]][1][state]
            insert(rows, len(edits) - 1)
            role = ADDED[state][0] if edits[-1] == REROLE else turn["role"]
            rows.append((turn["conv_id"], place, turn["turn"], edits[-1], role, turn["text"], turn["fault"], turn["role"]))
            state, place = end, place + 1
        yield as_batch(rows)
    if last:
        rows = []
        insert(rows, len(AT_END[state]))
        yield as_batch(rows)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Cheapest edits of every conversation of ``turns`` (conv_id, turn, role, text), as rows of EDITS.

    ``place`` numbers a conversation's edits from 0.  A turn is kept (K), gets
    the role user or assistant (R) or is deleted (D); inserted turns (I) have
    an empty text and no turn number.  Equally cheap repairs are settled by
    the edits' letters in ASCII order.  Turns are read by number, NULL first,
    then by role and text.  Blank turns and those that repeat an earlier role
    and text must go; a turn that doesn't end in ``.``, ``!`` or ``?`` counts
    as truncated.  NULL text is blank, a NULL role is none, and turns without
    a conversation id form one conversation.  No turns give no rows.
    """
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    alike = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).repartition("conversation")
    rows = rows.withColumn("copy", F.row_number().over(alike)).withColumn(
        "fault",
        F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"),
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    truncated = F.when(F.col("fault") == "truncated", "!").otherwise("")
    signed = rows.withColumn("sign", F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(F.concat(known, truncated)))
    columns = "conversation string, conv_id long, turn long, role string, text string, copy int, fault string, sign string"
    order = ["turn", "role", "text", "copy"]
    from_end = signed.sortWithinPartitions("conversation", *[F.col(c).desc_nulls_last() for c in order])
    placed = from_end.mapInArrow(follow, columns + ", node int")
    # Both sorts stay within the partitions of the one shuffle above.
    return placed.sortWithinPartitions("conversation", *[F.col(c).asc_nulls_first() for c in order]).mapInArrow(edit, EDITS)


SUMMARY = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of SUMMARY for each conversation of edits that come in order."""
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    now: dict = {}

    def finished() -> dict:
        gaps = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
        return {**{n: now.get(n) for n in names}, "gaps": gaps, "audit": "".join(now["edits"]), "repaired_sha256": now["digest"].hexdigest()}

    kind = pa.schema([(n, pa.string() if n in ("conversation", "audit", "repaired_sha256") else pa.int64()) for n in names])
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if not now or now["conversation"] != row["conversation"]:
                if now:
                    done.append(finished())
                now = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
                now |= {"conversation": row["conversation"], "edits": [], "digest": hashlib.sha256(), "high": None, "before": None, "any": False}
            action, fault = row["edit"], row["fault"]
            now["edits"].append(action)
            now["cost"] += COST[action] + (TRUNCATED_COST if fault == "truncated" and action != DELETE else 0)
            if fault:
                now[fault] += 1
            if action != INSERT:
                initial = (row["old_role"] or "")[:1]
                if now["before"] is not None and now["before"] + initial not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["before"] = initial
                if row["turn"] is not None and row["turn"] != now["high"]:
                    now["low"] = row["turn"] if now["high"] is None else now["low"]
                    now["high"] = row["turn"]
                    now["turns"] += 1
            if action != DELETE:
                now["digest"].update(f"{chr(10) if now['any'] else ''}{row['role']}:{row['text']}".encode())
                now["any"] = True
        yield pa.RecordBatch.from_pylist(done, kind)
    if now:
        yield pa.RecordBatch.from_pylist([finished()], kind)


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and digest of each of ``conversations`` (conv_id) from the rows of ``repair_conversations``.

    ``gaps`` counts turn numbers that are missing between the first and the
    last, ``illegal`` neighbours that can't follow each other, ``audit`` lists
    the edits' letters, and the digest covers the repaired ``role:text``
    lines.  Conversations without turns get zeros, no edits and the digest of
    an empty text.
    """
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation")
    ordered = edits.select(name, "place", "turn", "edit", "role", "text", "fault", "old_role").repartition("conversation").sortWithinPartitions("conversation", "place")
    found = ordered.mapInArrow(summaries, SUMMARY)
    wanted = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), name).distinct()
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return wanted.join(found, "conversation", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
