"""Chat turns as one training text per conversation, with a loss mask.

A conversation becomes ``<|start|>role<|message|>text<|end|>`` per run of
adjacent turns of one role; the texts within a run are parted by
``<|next|>``. Backslashes make control strings inside texts harmless and
are undone by :func:`parse_formatted`. Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
# Control strings of other common templates, which tokenizers may treat as special.
FOREIGN_CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escape(text: Column, controls: Sequence[str] = FOREIGN_CONTROLS) -> Column:
    """Double backslashes, then break every control string with one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in (START, MESSAGE, NEXT, END, *controls):
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the (start, length) code points of each text of
    ``loss_role``, without anything the template adds. Turns are ordered by
    ``turn``, ties by role and text, so repeated rows all stay; null roles
    and texts are empty, and rows without ``conv_id`` form one conversation.
    An empty table gives no rows. A conversation is one training example and
    must fit in one row, however many conversations there are.
    """
    struct = F.struct(
        "turn",
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(struct)).alias("turns"))

    # Where the role changes a run starts; it reaches to the next start.
    role = lambda i: F.get(F.col("turns"), i)["role"]
    starts = turns.withColumn(
        "starts",
        F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1))),
    )
    runs = starts.withColumn(
        "runs",
        F.transform(
            "starts",
            lambda s, k: F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - s),
        ),
    )

    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: F.array(piece(text, F.lit(False)))
    merged = lambda run: F.concat(
        fixed(F.concat(F.lit(START), F.get(run, F.lit(0))["role"], F.lit(MESSAGE))),
        F.flatten(
            F.transform(
                run,
                lambda t, i: F.array(
                    piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)),
                    piece(t["text"], t["role"] == F.lit(loss_role)),
                ),
            )
        ),
        fixed(F.lit(END)),
    )
    pieces = runs.select("conv_id", F.flatten(F.transform("runs", merged)).alias("pieces"))

    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["text"])).alias("at"),
            F.when(
                p["loss"],
                F.concat(acc["spans"], F.array(F.struct(acc["at"].alias("start"), F.length(p["text"]).alias("length")))),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    quoted = lambda control: control.replace("|", r"\|")
    runs = F.split(formatted, quoted(END))
    runs = F.slice(runs, 1, F.size(runs) - 1)  # nothing follows the last end
    return F.flatten(
        F.transform(
            runs,
            lambda run: F.transform(
                F.split(F.get(F.split(run, quoted(MESSAGE)), F.lit(1)), quoted(NEXT)),
                lambda text: F.struct(
                    unescape(F.substr(F.get(F.split(run, quoted(MESSAGE)), F.lit(0)), F.lit(len(START) + 1))).alias("role"),
                    unescape(text).alias("text"),
                ),
            ),
        )
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """Everything under the loss mask, unescaped."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), ""
    )


def formatting_report(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation."""
    read = format_conversations(turns).select(
        "conv_id",
        parse_formatted(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
