"""Chat training texts from logs of conversation events.

A log holds one row per event: conv_id, seq (its order), message (the message it
belongs to), kind, role and text. `message` starts a message, `delta` appends to it
as an answer streams in, `edit` replaces its text, `regenerate` discards its text so
that later deltas build it anew, and `delete` removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a text could be read as a control string, of this template or another common one.
CONTROL = r"([<\[])(?=\||/?s>|/?<?SYS>|/?INST\])"
TURN_PATTERN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"


def escape(text: Column) -> Column:
    """text with a backslash inside every control string; existing backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def message_log(turns: DataFrame) -> DataFrame:
    """The log of finished conversations: one `message` event per row of conv_id, turn, role, text.

    Rows of one conversation follow `turn`, nulls first. Rows of the same turn all
    count, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    seq = F.row_number().over(order).cast("long")
    return turns.select("conv_id", seq.alias("seq"), seq.alias("message"), F.lit("message").alias("kind"), "role", "text")


def final_messages(log: DataFrame) -> DataFrame:
    """Fold a log into the messages as they finally stood: conv_id, seq (of the first event), role, text.

    A message takes the last role that its events name. Null texts and roles count
    as empty, and unknown kinds as `delta`.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("delta")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    restarts = F.col("kind").isin("message", "edit", "regenerate", "delete")
    folded = log.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(restarts, F.struct("seq", "kind"))).alias("restart"),
        F.array_sort(F.collect_list(event)).alias("events"),
    )
    standing = F.filter("events", lambda e: (F.col("restart").isNull() | (e.seq >= F.col("restart.seq"))) & (e.kind != "regenerate"))
    return folded.where(F.col("restart").isNull() | (F.col("restart.kind") != "delete")).select(
        "conv_id", F.col("first").alias("seq"), F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(standing, lambda e: e.text), "").alias("text")
    )


def format_conversations(log: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render every conversation of a log as one training text with its loss mask.

    Returns conv_id and segments, an array of (text, loss): the texts joined are the
    formatted conversation, and the loss covers the segments marked so, which are
    the texts of `trained_role`. Control strings inside texts are escaped. A
    conversation whose messages were all deleted gives no row, nor does an empty log.
    Other columns are ignored.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    messages = final_messages(log).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("seq", "role", "text"))).alias("messages"))
    turn = lambda m: F.array(
        segment(F.concat(F.lit(TURN), escape(m.role), F.lit(BODY)), F.lit(False)),
        segment(escape(m.text), m.role == trained_role),
        segment(F.lit(END), F.lit(False)),
    )
    return messages.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of the unescaped text under the loss mask) and
    formatted_chars.
    """
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    read = formatted.select("conv_id", text.alias("formatted"), loss.alias("loss"))
    roles, texts = (F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(group)) for group in (1, 2))
    turns = F.zip_with(roles, texts, lambda role, said: F.concat(unescape(role), F.lit("\n"), unescape(said), F.lit("\n")))
    return read.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
