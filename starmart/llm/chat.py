"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its text is trainable.  Turns are marked with control strings;
where a text itself holds such a string, a backslash between ``<`` and ``|``
keeps it apart, and unescaping restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


def escape(text: Column) -> Column:
    """The text without control strings: each ``<|``, also after backslashes, gains a backslash."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def chat_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", reply_role: str = "assistant") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end, is_last), one row per assistant turn.

    ``text`` is the formatted example, and the characters from loss_start to
    before loss_end are trainable.  is_last marks the example that holds the
    whole conversation.  Where a conversation does not end with an assistant
    turn, its last example has all turns and an empty loss, so nothing of the
    input is missing from the output.

    Null texts and roles count as empty.  Turns are ordered by number, then role
    and text; repeated turns are kept, and null numbers come first.  Rows with a
    null conversation id form one conversation.  An empty table gives an empty
    result, and other columns are not looked at.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    ordered = (
        turns.select(F.col(conv_col).alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    marked = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == reply_role).alias("replies"),
        F.transform("turns", lambda t: F.concat(F.lit(TURN_START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))).alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("bodies"),
    )
    targets = F.filter(F.sequence(F.lit(1), F.size("replies")), lambda k: F.element_at("replies", k) | (k == F.size("replies")))
    target = F.col("target")
    whole = F.transform(F.arrays_zip("heads", "bodies"), lambda t: F.concat(t["heads"], t["bodies"], F.lit(TURN_END + "\n")))
    expanded = marked.withColumn("parts", whole).select("*", F.posexplode(targets).alias("example", "target"))
    start = F.length("before") + F.length(F.element_at("heads", target))
    return (
        expanded.withColumn("before", F.array_join(F.slice("parts", F.lit(1), target - 1), ""))
        .select(
            "conv_id", "example", F.concat("before", F.element_at("parts", target)).alias("text"), start.alias("loss_start"),
            (start + F.when(F.element_at("replies", target), F.length(F.element_at("bodies", target))).otherwise(0)).alias("loss_end"),
            (target == F.size("parts")).alias("is_last"),
        )
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted example."""
    marked = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(1), head - 1), F.lit(LINE_BREAK), F.lit("\n"))
        body = F.substring(part, head + 1, F.length(part) - head - len(TURN_END) - 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(marked, turn)


def chat_digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    turns_sha256 covers role, line break, text, line break of every turn, and
    loss_sha256 the unescaped trainable text of all examples in order.
    """
    span = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.withColumn("turns", turns).select(
        "conv_id", F.length("text").alias("chars"), F.struct("example", unescape(span).alias("reply")).alias("loss"),
        F.size("turns").alias("n_turns"), F.when(F.col("is_last"), F.sha2(lines, 256)).alias("turns_sha256"),
    )
    joined = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["reply"]), "")
    return (
        read.groupBy("conv_id").agg(
            F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list("loss").alias("losses"), F.sum("chars").alias("formatted_chars"),
        )
        .withColumn("all_loss", joined)
        .select("conv_id", "n_turns", "turns_sha256", F.length("all_loss").cast("long").alias("loss_chars"), F.sha2("all_loss", 256).alias("loss_sha256"), "formatted_chars")
    )
