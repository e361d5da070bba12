"""Chat conversations as training text that parses back to exactly the same turns.

A turn is written as ``### role: text</turn>`` and a line feed.  Each text is first written as it is and read back;
where the reading differs, control strings inside it are escaped by a backslash after their first
character (one more if there are some already), which is undone on reading.  A loss mask marks the assistants' texts.

Turns are ordered by ``turn``, ties by role and text, null first.  Null roles and texts count as empty; repeated rows are
turns of their own.  Rows with a null ``conv_id`` form one conversation.  No rows give no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>"
LEARNED = "assistant"


def _pattern(mark: str, escaped: bool) -> str:
    """A control string with any backslashes after its first character; ``escaped``: with at least one."""
    return mark[0] + ("\\\\" if escaped else "") + r"(\\*)" + mark[1:]


def escape(text: Column, *marks: str) -> Column:
    """Break up every control string by one more backslash."""
    for mark in marks:
        text = F.regexp_replace(text, _pattern(mark, False), f"{mark[0]}$1\\\\{mark[1:]}")
    return text


def unescape(text: Column, *marks: str) -> Column:
    """Undo :func:`escape`."""
    for mark in marks:
        text = F.regexp_replace(text, _pattern(mark, True), f"{mark[0]}$1{mark[1:]}")
    return text


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    ended = F.split(formatted, f"{CLOSE}\n", -1)
    turns = F.slice(ended, 1, F.size(ended) - 1)

    def turn(written: Column) -> Column:
        role = F.substring_index(F.substr(written, F.lit(len(OPEN) + 1)), AFTER_ROLE, 1)
        text = F.substr(written, F.length(role) + len(OPEN + AFTER_ROLE) + 1)
        return F.struct(unescape(role, AFTER_ROLE, OPEN, CLOSE).alias("role"), unescape(text, OPEN, CLOSE).alias("text"))

    return F.transform(turns, turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length), OPEN, CLOSE)), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans`` (``start`` from 0 and ``length`` in characters).

    A conversation that doesn't parse back to its source stops the job.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def written(role: Column, text: Column) -> Column:
        return F.concat(F.lit(OPEN), role, F.lit(AFTER_ROLE), text, F.lit(f"{CLOSE}\n"))

    def same(form: Column) -> Column:
        """Whether a turn reads back as it was, and no second opening mark could be taken for one."""
        return (parse(form) == F.array(F.struct("role", "text"))) & (F.size(F.split(form, OPEN, -1)) == 2)

    plain = written(F.col("role"), F.col("text"))
    rows = rows.withColumn("as_is", same(plain))
    body = F.when(F.col("as_is"), F.col("text")).otherwise(escape(F.col("text"), OPEN, CLOSE))
    name = F.when(F.col("as_is"), F.col("role")).otherwise(escape(F.col("role"), OPEN, CLOSE, AFTER_ROLE))
    rows = rows.withColumns({"body": body, "name": name}).withColumn("piece", written(F.col("name"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("at"), "role", "text", "piece",
        F.when(F.col("role") == LEARNED, F.struct(
            (before + F.length("name") + len(OPEN + AFTER_ROLE)).alias("start"), F.length("body").cast("long").alias("length")
        )).alias("span"),
    )
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "span", "role", "text"))).alias("all"))
    whole = whole.select(
        "conv_id", F.array_join("all.piece", "").alias("formatted"), F.array_compact("all.span").alias("loss_spans"),
        F.transform("all", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("source"),
    )
    checked = F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation doesn't parse back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    )
    return whole.select("conv_id", checked.alias("formatted"), "loss_spans")
