"""Conversations from reply trees, formatted for training.

Messages name the message they reply to. Every path from a first message to an unanswered
one is a possible conversation. Self-joins that double their reach find each message's
first message, depth and total score in a number of rounds that grows with the logarithm
of the longest thread; the same steps taken back from the chosen last messages collect the
paths. The best-scored paths of each tree are formatted, one conversation each.

A formatted turn is ``<turn:ROLE>`` and a line break, the text, and ``</turn>`` and a line
break. Where a text itself holds the beginning of such a mark, a backslash after its ``<``
makes it plain text; reading the conversation takes it out again. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

BEGIN, END = "<turn:", "</turn>\n"


def escape_text(text: Column) -> Column:
    """The text with everything that could be read as a turn mark made plain."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape_text(text: Column) -> Column:
    """Undo :func:`escape_text`."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def _escape_role(role: Column) -> Column:
    for mark, code in (("%", "%25"), ("<", "%3C"), (">", "%3E")):
        role = F.replace(role, F.lit(mark), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for mark, code in ((">", "%3E"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(mark))
    return role


def chosen_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The messages of the best paths: ``tree``, ``path`` (its last message), ``depth``, ``id``.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``. A path's score is the mean
    over its messages, a null score counting as 0; ties go to the smaller last id. A parent
    that does not exist in the tree makes a first message. Rows without an id, and messages
    that only reply to each other in a circle, are on no path. Ids must not repeat.
    """
    nodes = messages.where("id is not null").select(
        "tree", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")
    )
    known = nodes.select(F.col("id").alias("parent"), F.col("tree").alias("of"))
    # Each row reaches from a message to the one ``up`` above it, which is not yet counted.
    step = materialize(
        nodes.join(known, "parent", "left")
        .withColumn("up", F.when(F.col("of").eqNullSafe(F.col("tree")), F.col("parent")))
        .select("tree", "id", "up", F.lit(1).cast("long").alias("depth"), F.col("score").alias("total"))
    )
    total = step.count()
    # Messages that have reached the top take no part in later joins but to be looked up.
    waiting, done = step.where("up is not null"), step.where("up is null")
    steps = [waiting.select("id", "up")]
    # Only a circle of replies still reaches upwards after as many steps as there are rows.
    while not waiting.isEmpty() and 2 ** len(steps) <= 2 * total:
        above = waiting.union(done).select(
            F.col("id").alias("up"),
            F.col("up").alias("next"),
            F.col("depth").alias("more"),
            F.col("total").alias("gain"),
        )
        step = materialize(
            waiting.join(above, "up").select(
                "tree",
                "id",
                F.col("next").alias("up"),
                (F.col("depth") + F.col("more")).alias("depth"),
                (F.col("total") + F.col("gain")).alias("total"),
            )
        )
        waiting, done = step.where("up is not null"), done.union(step.where("up is null"))
        steps.append(waiting.select("id", "up"))
    answered = steps[0].select(F.col("up").alias("id")).distinct()
    last = done.join(answered, "id", "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "id")
    found = (
        last.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= paths_per_tree)
        .select("tree", F.col("id").alias("path"), "depth", "id")
    )
    # From the longest step to the shortest, each adds the messages that far above.
    for back in range(len(steps) - 1, -1, -1):
        higher = found.join(steps[back], "id").select(
            "tree", "path", (F.col("depth") - 2**back).alias("depth"), F.col("up").alias("id")
        )
        found = materialize(found.union(higher))
    return found


def format_conversations(
    messages: DataFrame, paths_per_tree: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """``tree``, ``path``, ``formatted`` and ``loss_spans``, one row for each chosen path.

    ``messages`` has ``tree``, ``id``, ``parent``, ``score``, ``role`` and ``text``.
    ``loss_spans`` are the start and length, in code points from 0, of the texts written by
    ``trained_role``, the only ones a model should learn from. A null text or role counts
    as empty.
    """
    turns = messages.select(
        "id",
        F.coalesce("role", F.lit("")).alias("role"),
        escape_text(F.coalesce("text", F.lit(""))).alias("text"),
    )
    head = F.concat(F.lit(BEGIN), _escape_role(F.col("role")), F.lit(">\n"))
    paths = (
        chosen_paths(messages, paths_per_tree)
        .join(turns, "id")
        .groupBy("tree", "path")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "depth",
                        head.alias("head"),
                        "text",
                        (F.col("role") == trained_role).alias("trained"),
                    )
                )
            ).alias("turns")
        )
    )
    # A running total over the turns places every text; it reads each turn once.
    spans = F.expr(f"""aggregate(turns,
        struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
        (a, t) -> struct(
            a.at + length(t.head) + length(t.text) + {len(END)} as at,
            if(t.trained, array_append(a.spans, struct(a.at + length(t.head) as start, length(t.text) as length)),
               a.spans) as spans),
        a -> a.spans)""")
    end = END.replace("\n", "\\n")
    return paths.select(
        "tree",
        "path",
        F.expr(f"concat_ws('', transform(turns, t -> concat(t.head, t.text, '{end}')))").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(formatted, BEGIN), 2, F.size(F.split(formatted, BEGIN)))
    return F.transform(
        parts,
        lambda part: F.struct(
            _unescape_role(F.substring_index(part, ">\n", 1)).alias("role"),
            unescape_text(
                F.substr(
                    part,
                    F.instr(part, ">\n") + 2,
                    F.length(part) - F.instr(part, ">\n") - 1 - len(END),
                )
            ).alias("text"),
        ),
    )


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(
        loss_spans, lambda s: unescape_text(F.substr(formatted, s["start"] + 1, s["length"]))
    )
