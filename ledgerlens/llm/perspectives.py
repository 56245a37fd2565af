"""Chat formatting by perspective rotation: every participant of a dialogue becomes the assistant once.

For each participant the whole dialogue is rendered anew: that speaker's turns as
``assistant``, everyone else's as ``user`` turns under their own names, and a mask
that leaves only the assistant's words to be learned. System turns set the scene for
everybody and are nobody's perspective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate(turns: DataFrame) -> DataFrame:
    """One row for each participant's view of each turn, in pieces that join to the rendered dialogue.

    ``turns`` has conv_id, turn, role (the speaker) and text. Columns of the result:
    conv_id, perspective, turn, speaker, nth (above 1 for rows that repeat another), role,
    name, rendered, and the mask: characters from
    ``learn_from`` to before ``learn_to`` of ``rendered`` are to be learned, none where both
    are null. A null speaker is called ``unknown``, a null text is empty, and a null turn
    comes first. Neither texts nor names can open or close a turn: marks inside are spaced out.
    A dialogue of system turns only has no perspective and gives no rows.
    """
    said = turns.select(
        "conv_id", "turn", F.regexp_replace(F.coalesce("role", F.lit("unknown")), "[<|>\\s]+", " ").alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    # Equal rows of a turn are counted first, so that numbering them never gathers a long dialogue.
    repeats = said.groupBy("conv_id", "turn", "speaker", "text").agg(F.count(F.lit(1)).alias("times"))
    speakers = repeats.where("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    views = repeats.alias("t").join(speakers.alias("s"), F.col("t.conv_id").eqNullSafe(F.col("s.conv_id"))).select("t.*", "perspective")
    mine = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == "system", "system").when(mine, "assistant").otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    opening = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    return views.select("*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth")).select(
        "conv_id", "perspective", "turn", "speaker", "nth", role.alias("role"), name.alias("name"),
        F.concat(opening, "text", F.lit(CLOSE + "\n")).alias("rendered"),
        F.when(mine, F.length(opening)).alias("learn_from"),
        # The end mark is learned too: it is how the assistant stops.
        F.when(mine, F.length(opening) + F.length("text") + len(CLOSE)).alias("learn_to"),
    )


def dialogues(views: DataFrame) -> DataFrame:
    """(conv_id, perspective, text, learn): whole dialogues, with the spans to learn as (start, end) characters.

    This brings a dialogue's turns together in one row, as a training example needs
    them; a dialogue longer than a row can be stays in the pieces of :func:`rotate`.
    """
    part = F.struct("turn", "speaker", "rendered", "nth", "learn_from", "learn_to")
    joined = views.groupBy("conv_id", "perspective").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    learn = F.aggregate("parts", start, lambda done, p: F.struct(
        (done["at"] + F.length(p["rendered"])).alias("at"),
        F.when(p["learn_from"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            (done["at"] + p["learn_from"]).alias("start"), (done["at"] + p["learn_to"]).alias("end")
        )))).alias("spans"),
    ), lambda done: done["spans"])
    return joined.select("conv_id", "perspective", F.array_join("parts.rendered", "").alias("text"), learn.alias("learn"))
