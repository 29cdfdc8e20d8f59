"""Chat rendering from every speaker's point of view.

A dialogue between several parties trains a model on each of them: for every
participant the turns are rendered with that speaker as the assistant and all
others as named users, and only the assistant's words are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.prefix import running_totals

START, END = "<|im_start|>", "<|im_end|>"
PART_CHARS = 1_000_000
TURN_CHARS = 64  # what a turn counts for besides its text, so that empty turns fill a part as well


def _plain(text: Column) -> Column:
    """Text in which the two markers cannot be mistaken for turns."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def perspectives(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` once for each participant.

    Returns ``conv_id, speaker, part, n_turns, text, learn``. ``learn`` lists
    the character ranges ``(start, length)`` of ``text`` that the speaker said,
    each with its closing marker. A turn of role ``system`` stays a system
    message in every rendering; a conversation of system messages alone has no
    participants and gives no rows.

    Turns are ordered by number, then role, then text; repeated turns are all
    kept. A null role is the speaker ``unknown``, a null text is empty, and
    turns with a null conversation id form one conversation. Dialogues longer
    than ``part_chars`` characters continue in further parts, cut between
    turns, so that no task has to hold a whole dialogue of any length.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"key": F.xxhash64("text"), "size": F.length("text").cast("bigint") + TURN_CHARS, "one": F.lit(1)})
    order = ["turn", "role", "key"]
    placed = running_totals(said, order, {"before": "size", "nth": "one"}, key="conv_id").select(
        "conv_id", "role", "text", "nth", F.expr(f"before div {part_chars}").alias("part")
    )
    speakers = said.where("role <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    own, name = F.col("role") == F.col("speaker"), F.regexp_replace("role", r"[\s<>|]+", "_")
    header = F.when(F.col("role") == "system", "system").when(own, "assistant").otherwise(F.concat(F.lit("user name="), name))
    seen = placed.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id",
        "speaker",
        "part",
        F.struct(
            "nth",
            F.concat(F.lit(START), header, F.lit("\n")).alias("head"),
            F.concat(_plain(F.col("text")), F.lit(END)).alias("body"),
            own.alias("own"),
        ).alias("t"),
    )
    parts = seen.groupBy("conv_id", "speaker", "part").agg(F.array_sort(F.collect_list("t")).alias("t"))
    ranges = F.aggregate(
        "t",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("learn")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["head"]) + F.length(t["body"]) + 1).alias("at"),
            F.when(
                t["own"],
                F.concat(s["learn"], F.array(F.struct((s["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))),
            ).otherwise(s["learn"]).alias("learn"),
        ),
    )
    text = F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    return parts.select("conv_id", "speaker", "part", F.size("t").alias("n_turns"), text.alias("text"), ranges["learn"].alias("learn"))
