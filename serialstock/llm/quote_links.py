"""Chat formatting of threads in which messages quote each other.

Quoted passages (``>``, nested ``> >``) are parsed with their level, normalised and hashed,
and joined to the latest earlier message of the conversation that wrote the passage, or if
there is none, one of the quoted sentences. A message replies to the latest message that it quotes at the lowest level, or else to the
message before it. The result is the conversation in reply order, without quotes.
"""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstock.functions.ordinals import prefix_scan
from serialstock.llm.texts import ROW, map_texts, stored

QUOTE = re.compile(r"\s*(>[\s>]*)")
ATTRIBUTION = re.compile(r"^[^\n]*\bwrote:\s*\n(?=\s*>)", re.M)  # "... wrote:" above a quotation
CONVERSATION = 0  # stands for a passage that every message writes, and quotes at the deepest level
DEEPEST = 2**31 - 1
SENTENCE_END = re.compile(r"(?<=[.!?]) ")
PASSAGE = pa.struct([("place", pa.int32()), ("level", pa.int32()), ("whole", pa.bool_()), ("passage", pa.int64())])


def read_message(text: str) -> tuple[str, list[dict[str, int]]]:
    """A message's own text, and the hashes of its passages and of their sentences.

    A passage is a run of lines of one level (0: the message's own) without a blank line.
    Case and white space, line breaks included, make no difference to a hash.
    """
    own, lines = [], []
    for line in ATTRIBUTION.sub("", text).split("\n"):
        mark = QUOTE.match(line)
        if not mark:
            own.append(line)
        lines.append((mark[1].count(">") if mark else 0, line[mark.end() if mark else 0:].split()))
    passages = []
    runs = groupby(lines, lambda line: (line[0], bool(line[1])))
    for place, ((level, filled), run) in enumerate(runs):
        passage = " ".join(word for _, words in run for word in words).lower()
        sentences = SENTENCE_END.split(passage) if filled else []
        for part in {passage, *sentences} if filled else ():
            passages.append({"place": place, "level": level, "whole": part == passage,
                             "passage": xxhash.xxh64_intdigest(part.encode()) >> 1 or 1})
    return "\n".join(own).strip(), passages


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, with each message's own text only.

    ``messages`` needs conv_id, turn, role and text; other columns are ignored.
    Returns per row: conv_id, turn, role, reply_to (turn of the message it
    answers; null for a first message), n_quotes (quoted passages found in earlier
    messages), text (without quotes and their attribution lines; empty for null).
    A parent's turn always comes before its replies', so a conversation's turns
    are its reply order. Repeated rows are each returned and never answer each other.
    Quotes whose source is missing are removed all the same. Rows without a conv_id or
    turn answer nothing. An empty table gives an empty result.
    """
    def run(texts: list[bytes]) -> list[pa.Array]:
        read = [read_message(text.decode(errors="replace")) for text in texts]
        return [pa.array([own for own, _ in read], pa.string()),
                pa.array([passages for _, passages in read], pa.list_(PASSAGE))]

    numbered = messages.select("conv_id", "turn", "role", "text").withColumn(
        ROW, F.monotonically_increasing_id())
    types = dict(numbered.dtypes)
    rows = stored(map_texts(
        numbered, [ROW, "conv_id", "turn", "role"], "text", run,
        f"{ROW} long, conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, "
        "passages array<struct<place:int,level:int,whole:boolean,passage:bigint>>"), "messages")
    any_message = F.array(*(
        F.struct(F.lit(-1).alias("place"), F.lit(level).alias("level"), F.lit(True).alias("whole"),
                 F.lit(CONVERSATION).cast("bigint").alias("passage")) for level in (0, DEEPEST)))
    marks = (rows.where("conv_id is not null and turn is not null")
             .select(ROW, "conv_id", "turn", F.explode(F.concat("passages", any_message)).alias("mark"))
             .select(ROW, "conv_id", "turn", "mark.*"))
    # Within a turn, quotes come before what is written, so they only see earlier turns.
    linked = prefix_scan(
        marks, [F.col("conv_id").asc(), F.col("passage").asc(), F.col("turn").asc(),
                F.col("level").desc(), F.col(ROW).asc(), F.col("place").asc()],
        fills={"source": F.when(F.col("level") == 0, F.struct("conv_id", "passage", "turn"))})
    answers = (linked.where("level > 0 and source.conv_id = conv_id and source.passage = passage")
               .groupBy(ROW, "place", "level")
               .agg(F.max_by("source.turn", F.struct("whole", "source.turn")).alias("turn"))
               .groupBy(ROW).agg(
                   F.max_by("turn", F.struct(-F.col("level"), "turn")).alias("reply_to"),
                   F.count_if(F.col("level") < DEEPEST).alias("n_quotes")))
    return rows.join(answers, ROW, "left").select(
        "conv_id", "turn", "role", "reply_to", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), "text")
