"""Recover who speaks in raw transcripts, and render canonical turns.

A hidden Markov model reads one observation a line: which speaker marker it
opens with, whether it opens a message, asks a question, or is long. Its states say
whose turn a line belongs to and whether it opens the turn; Viterbi's
algorithm finds the likeliest states, so lines without a marker get a role from
their surroundings. Long transcripts are decoded in pieces: each piece first
tells the best score from every state before it to every state at its end, a
pass over these finds the states at the seams, and then each piece is decoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskforge.session import scratch_path

ROLES = ["system", "user", "assistant"]
#: Words that name a speaker of each role at the start of a line.
MARKERS = {
    "system": ["system", "instructions", "instruction", "context"],
    "user": ["user", "human", "customer", "question", "q", "prompt", "me"],
    "assistant": ["assistant", "ai", "bot", "answer", "a", "model", "response"],
}
_MARKER = r"(?i)^\s*[#*<\[|]*\s*({})\s*[|\]>*]*\s*[:>\]]\s*"
#: Messages of a transcript that are decoded together.
PIECE = 256
_STATES = 2 * len(ROLES)  # role * 2, plus 1 where a turn goes on
_CODES = 8 * (len(ROLES) + 1)


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, of the next state, and of an observation in a state."""
    first: np.ndarray
    moves: np.ndarray
    seen: np.ndarray


def _lines(messages: DataFrame, conversation: str, order: str, text: str, *more: Column) -> DataFrame:
    """Lines with their observation code."""
    lines = messages.select(
        F.col(conversation).alias("conversation"), F.col(order).cast("long").alias("message"),
        F.floor(F.coalesce(F.col(order), F.lit(0)) / PIECE).cast("long").alias("piece"), *more,
        F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("line", "body"))
    marker = F.lit(0)
    for i, role in enumerate(ROLES):
        marker = F.when(F.col("body").rlike(_MARKER.format("|".join(MARKERS[role]))), i + 1).otherwise(marker)
    asks = F.col("body").rlike(r"\?\s*$").cast("int")
    return lines.withColumn("code", (
        marker * 8 + (F.col("line") == 0).cast("int") * 4 + asks * 2 + (F.length("body") > 200).cast("int")).cast("int"))


def fit_speakers(messages: DataFrame, conversation: str = "conv_id", order: str = "turn",
                 text: str = "text", role: str = "role") -> SpeakerModel:
    """Count states, moves and observations in messages of known role, one turn each.

    Rows of another role or none are left out. Each count starts at one, so
    what was never seen stays possible.
    """
    index = F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.col(role))) - 1
    lines = _lines(messages, conversation, order, text, index.alias("role")).filter("role >= 0")
    lines = lines.withColumn("state", F.col("role") * 2 + (F.col("line") > 0).cast("int"))
    before = Window.partitionBy("conversation", "piece").orderBy("message", "line")
    pairs = lines.withColumn("last", F.lag("state").over(before)) \
        .groupBy(F.col("piece") == 0, "last", "state", "code").count().collect()
    first, moves = np.ones(_STATES), np.ones((_STATES, _STATES))
    seen = np.ones((_STATES, _CODES))
    for opening, last, state, code, n in pairs:
        seen[state, code] += n
        if last is not None:
            moves[last, state] += n
        elif opening:
            first[state] += n
    first[1::2] = 1e-9  # a transcript opens with the start of a turn
    for i in range(_STATES):  # a turn goes on only in its own role
        moves[i, [j for j in range(1, _STATES, 2) if j != i | 1]] = 1e-9
    log = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return SpeakerModel(log(first), log(moves), log(seen))


def _advance(codes: np.ndarray, model: SpeakerModel, opening: bool) -> tuple[np.ndarray, np.ndarray]:
    """Best scores from each state before the lines to each state at their end, and the way back."""
    score = np.where(np.eye(_STATES, dtype=bool), 0.0, -np.inf)
    back = np.zeros((len(codes), _STATES, _STATES), dtype=np.int8)
    for i, code in enumerate(codes):
        if opening and i == 0:
            score = np.tile(model.first + model.seen[:, code], (_STATES, 1))
            continue
        ways = score[:, :, None] + model.moves
        back[i] = ways.argmax(axis=1)
        score = ways.max(axis=1) + model.seen[:, code]
    return score, back


def best_states(codes: np.ndarray, model: SpeakerModel, opening: bool = True, before: int = 0,
                end: int | None = None) -> np.ndarray:
    """Likeliest states of consecutive lines, given those before and at the end where known."""
    score, back = _advance(codes, model, opening)
    states = np.zeros(len(codes), dtype=np.int64)
    states[-1] = score[before].argmax() if end is None else end
    for i in range(len(codes) - 1, 0, -1):
        states[i - 1] = back[i, before, states[i]]
    return states


def _groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Runs of rows that agree in the first ``keys`` columns."""
    key, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != key:
                if held:
                    yield key, held
                key, held = row[:keys], []
            held.append(row[keys:])
    if held:
        yield key, held


def parse_transcripts(messages: DataFrame, model: SpeakerModel, conversation: str = "conv_id",
                      order: str = "turn", text: str = "text") -> DataFrame:
    """One row per recovered turn: ``conversation``, first_message, first_line, role, text and rendered.

    ``messages`` are the raw pieces of each transcript in ``order`` (whole
    numbers); a piece may hold several turns, and a turn several pieces. Speaker
    markers are taken off, and ``rendered`` frames the turn as
    ``<|role|>``, text and ``<|end|>``. Null texts are empty lines. Rows of one
    place in a transcript follow each other in text order; null places come first.
    """
    spark = messages.sparkSession
    kind = messages.schema[conversation].dataType.simpleString()
    name_type = to_arrow_type(messages.schema[conversation].dataType)
    path = scratch_path(spark, "transcript-lines")
    _lines(messages, conversation, order, text).withColumn(
        "message", F.coalesce("message", F.lit(-1))).write.parquet(path)
    lines = spark.read.parquet(path)
    place = ["conversation", "piece", "message", "line", "body"]
    dealt = lines.repartition("conversation", "piece").sortWithinPartitions(*place)

    def measure(batches):
        for (name, piece), rows in _groups(batches, 2):
            codes = np.array([r[-1] for r in rows])
            yield pa.RecordBatch.from_pydict({
                "conversation": pa.array([name], name_type), "piece": [piece],
                "first": [_advance(codes, model, True)[0].tobytes()],
                "later": [_advance(codes, model, False)[0].tobytes()]})

    def seams(batches):
        for (name,), rows in _groups(batches, 1):
            scores, ways = np.frombuffer(rows[0][1]).reshape(_STATES, -1)[0], []
            for _, _, later in rows[1:]:
                both = scores[:, None] + np.frombuffer(later).reshape(_STATES, -1)
                ways.append(both.argmax(axis=0))
                scores = both.max(axis=0) - both.max()
            ends = [int(scores.argmax())]
            for way in reversed(ways):
                ends.append(int(way[ends[-1]]))
            ends.reverse()
            yield pa.RecordBatch.from_pydict({
                "conversation": pa.array([name] * len(rows), name_type), "piece": [r[0] for r in rows],
                "before": [-1, *ends[:-1]], "end": ends})

    def decode(batches):
        for (name, piece), rows in _groups(batches, 2):
            before, end = rows[0][-2:]
            states = best_states(np.array([r[3] for r in rows]), model, before < 0, max(before, 0), end)
            start = None
            out = []
            for (message, line, body, *_), state in zip(rows, states.tolist()):
                start = start if state % 2 else (message, line)
                out.append((message, line, body, ROLES[state // 2], *(start or (None, None))))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(out), name_type), pa.array([piece] * len(out), pa.int64()),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.string(),
                                                            pa.int64(), pa.int32())))],
                names=["conversation", "piece", "message", "line", "body", "role", "first_message", "first_line"])

    ends = (dealt.select("conversation", "piece", "code")
            .mapInArrow(measure, f"conversation {kind}, piece long, first binary, later binary")
            .repartition("conversation").sortWithinPartitions("conversation", "piece")
            .mapInArrow(seams, f"conversation {kind}, piece long, before long, end long"))
    path = scratch_path(spark, "speakers")
    (lines.join(ends, lines["conversation"].eqNullSafe(ends["conversation"]) & (lines["piece"] == ends["piece"]))
     .select(lines["conversation"], lines["piece"], "message", "line", "body", "code", "before", "end")
     .repartition("conversation", "piece").sortWithinPartitions(*place)
     .mapInArrow(decode, f"conversation {kind}, piece long, message long, line int, body string, role string, "
                         "first_message long, first_line int").write.parquet(path))
    spoken = spark.read.parquet(path)

    # Lines at the top of a piece may go on with a turn that an earlier piece opened.
    start = F.when(F.col("first_message").isNotNull(), F.struct("first_message", "first_line"))
    latest = spoken.groupBy("conversation", "piece").agg(F.max(start).alias("latest"))
    earlier = Window.partitionBy("conversation").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select(F.col("conversation").alias("c"), F.col("piece").alias("p"),
                           F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    marker = _MARKER.format("|".join(sum(MARKERS.values(), [])))
    opens = (F.col("message") == F.col("first_message")) & (F.col("line") == F.col("first_line"))
    body = F.when(opens, F.regexp_replace("body", marker, "")).otherwise(F.col("body"))
    turns = (spoken.join(latest, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("piece") == F.col("p")))
             .select("conversation", "role", F.coalesce(start, "carried").alias("start"),
                     F.struct("message", "line", body.alias("body")).alias("said"))
             .groupBy("conversation", "start", "role").agg(F.sort_array(F.collect_list("said")).alias("said")))
    whole = F.array_join(F.transform("said", lambda x: x["body"]), "\n")
    return turns.select(
        F.col("conversation").alias(conversation), "start.first_message", "start.first_line", "role",
        whole.alias("text"), F.concat(F.lit("<|"), "role", F.lit("|>\n"), whole, F.lit("\n<|end|>")).alias("rendered"))

