"""Repair of damaged conversations by the cheapest edits.

Every turn is judged first: blank, a repetition of an earlier turn, or cut off in
mid-sentence.  The edits that turn a conversation into an optional system turn
followed by pairs of user and assistant are paths through a lattice of (turns read,
role written last); a search from both ends finds the cheapest one.

A conversation's plan and digest are each one value, so one task reads its turns in
order.  It holds the plan, a letter per turn; sorting spills to disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
ROLES = {"u": "user", "a": "assistant"}  # roles that edits give
STATES = ("", "s", "u", "a")  # initial of the role written last
COMPLETE = ("", "a")
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
WINDOW = 256  # turns searched at a time
BATCH = 1000  # rows given back at a time

Node = tuple[int, str]
Path = tuple[int, str]  # cost and edits


def due(state: str) -> str:
    """Initial of the role that has to follow ``state``; a system turn may only open a conversation."""
    return "a" if state == "u" else "u"


def lattice(marks: str) -> Iterator[tuple[Node, Node, int, str]]:
    """All edits (from, to, cost, letter) of turns given as pairs of role initial and fault."""
    turns = len(marks) // 2
    for i in range(turns + 1):
        for state in STATES:
            yield (i, state), (i, due(state)), 2, INSERT
            if i == turns:
                continue
            initial, fault = marks[2 * i:2 * i + 2]
            yield (i, state), (i + 1, state), 3, DELETE
            if fault not in (BLANK, DUPLICATE):
                cut = int(fault == TRUNCATED)
                yield (i, state), (i + 1, due(state)), 2 + cut, REROLE
                if initial == due(state) or (initial, state) == ("s", ""):
                    yield (i, state), (i + 1, initial), cut, KEEP


@lru_cache(100_000)
def cheapest(marks: str, entry: str, exits: tuple[str, ...]) -> Path | None:
    """The cheapest edits from role ``entry`` to one of ``exits``, of equal ones the least; None if there are none.

    Nodes are settled by cost and then by turn, as only edits that move to another
    turn are free; so a node's edits are the least of its cost once it is settled.
    """
    turns = len(marks) // 2
    edges: tuple[dict, dict] = {}, {}
    for a, b, cost, letter in lattice(marks):
        edges[0].setdefault(a, []).append((b, cost, letter))
        edges[1].setdefault(b, []).append((a, cost, letter))
    settled: tuple[dict[Node, Path], dict[Node, Path]] = {}, {}
    heaps = [(0, 0, "", (0, entry))], [(0, 0, "", (turns, state)) for state in exits]
    best: Path | None = None
    # Beyond the first meeting, until no crossing of the same cost can be left.
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0] < heaps[0][0])
        cost, _, edits, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, edits
        for other, step, letter in edges[side].get(node, ()):
            path = letter + edits if side else edits + letter
            if other in settled[1 - side]:
                rest, far = settled[1 - side][other]
                whole = cost + step + rest, far + path if side else path + far
                best = whole if best is None else min(best, whole)
            if other not in settled[side]:
                heappush(heaps[side], (cost + step, turns - other[0] if side else other[0], path, other))
    return best


def repair_plan(marks: str) -> Path:
    """Cost and edits of the cheapest repair of a whole conversation, window by window."""
    reached: dict[str, Path] = {"": (0, "")}
    for start in range(0, len(marks), 2 * WINDOW):
        window, after = marks[start:start + 2 * WINDOW], {}
        last = start + 2 * WINDOW >= len(marks)
        for exits in [COMPLETE] if last else [(state,) for state in STATES]:
            paths = [(cost + found[0], edits + found[1]) for entry, (cost, edits) in reached.items()
                     if (found := cheapest(window, entry, exits))]
            if paths:
                after[exits[0]] = min(paths)
        reached = after
    return reached[""]


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    return turns.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"),
                        filled(text).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _fault(text: Column, times_seen: Column) -> Column:
    last = F.right(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return (F.when(last == "", BLANK).when(times_seen > 1, DUPLICATE)
            .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(part.to_pylist() for batch in batches
                               for part in (batch.slice(i, BATCH) for i in range(0, len(batch), BATCH)))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == BATCH:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept = []
    yield pa.RecordBatch.from_pylist(kept, schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _plans(rows: DataFrame) -> DataFrame:
    """One row per conversation: id, the counts, audit."""
    seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    # The last character decides about blank and truncated turns, so texts stay behind.
    tail = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    marks = (rows.select("id", "turn", "role", "digest", tail.alias("text")).repartition("id")
             .withColumn("mark", F.concat(F.rpad(F.left("role", F.lit(1)), 1, " "), _fault(F.col("text"), seen)))
             .sortWithinPartitions("id", "turn", "role", "digest").select("id", "turn", "mark"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def plans(rows: Iterator[dict]) -> Iterator[dict]:
            for key, group in groupby(rows, lambda row: row["id"]):
                letters, numbers, first, last = [], 0, None, None
                for row in group:
                    letters.append(row["mark"])
                    if row["turn"] is not None and row["turn"] != last:
                        last, numbers = row["turn"], numbers + 1
                        first = last if first is None else first
                marks = "".join(letters)
                faults, initials = marks[1::2], marks[::2]
                cost, audit = repair_plan(marks)
                yield {"id": key, "gaps": last - first + 1 - numbers if numbers else 0, "blank": faults.count(BLANK),
                       "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                       "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                       "cost": cost, "audit": audit}

        for first in batches:
            schema = pa.schema([("id", first.schema.field("id").type), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])
            yield from _batches(plans(_rows(chain([first], batches))), schema)

    id_type = rows.schema["id"].dataType.simpleString()
    return marks.mapInArrow(run, f"id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def _edited(rows: Iterable[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn of the repaired conversation."""
    state, rows = "", iter(rows)
    for edit in audit:
        row = {"role": ROLES[due(state)], "text": ""} if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        role = ROLES[due(state)] if edit == REROLE else row["role"]
        state = role[0]
        yield role, row["text"], edit


def _with_plans(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """The turns in order, each conversation led by its plan."""
    rows = _turns(turns, *names)
    led = rows.withColumn("body", F.lit(1)).unionByName(_plans(rows).withColumn("body", F.lit(0)), allowMissingColumns=True)
    return led.repartition("id").sortWithinPartitions("id", "body", "turn", "role", "digest").drop("digest", "turn", "body")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired turns: ``conversation``, position (from 0), ``role``, ``text``, edit (K kept, R other role, I inserted).

    Turns go by number, null ones first; equal numbers by role and then by the text's
    digest.  A null role or text counts as one space.  Blank and repeated turns always
    go.  Of equally cheap repairs the one with the least string of edits is taken.
    Inserted turns are empty, to be filled by whoever uses them.
    """
    names = conversation, turn, role, text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([(conversation, first.schema.field("id").type), ("position", pa.int64()), (role, pa.string()),
                                (text, pa.string()), ("edit", pa.string())])
            groups = groupby(_rows(chain([first], batches)), lambda row: row["id"])
            yield from _batches(
                (dict(zip(schema.names, (key, i, *edited))) for key, group in groups
                 for i, edited in enumerate(_edited(group, next(group)["audit"]))), schema)

    id_type = turns.schema[conversation].dataType.simpleString()
    return _with_plans(turns, names).mapInArrow(
        run, f"`{conversation}` {id_type}, position long, `{role}` string, `{text}` string, edit string")


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    Columns: ``conversation``, gaps (numbers missing between the first and last turn),
    blank, duplicate, truncated, illegal (neighbours whose roles cannot follow each
    other), cost, audit (the edits' letters, D for deleted turns too), repaired_sha256
    (of the turns as ``role:text`` lines).  See ``repair_conversations`` for odd rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports(rows: Iterator[dict]) -> Iterator[dict]:
            for key, group in groupby(rows, lambda row: row["id"]):
                plan, digest, mark = next(group), hashlib.sha256(), b""
                for role, text, _ in _edited(group, plan["audit"]):
                    digest.update(mark + f"{role}:{text}".encode())
                    mark = b"\n"
                yield {conversation: key, **{c: plan[c] for c in [*COUNTS, "audit"]}, "repaired_sha256": digest.hexdigest()}

        for first in batches:
            schema = pa.schema([(conversation, first.schema.field("id").type), *[(c, pa.int64()) for c in COUNTS],
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            yield from _batches(reports(_rows(chain([first], batches))), schema)

    id_type = turns.schema[conversation].dataType.simpleString()
    return _with_plans(turns, (conversation, turn, role, text)).mapInArrow(
        run, f"`{conversation}` {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
