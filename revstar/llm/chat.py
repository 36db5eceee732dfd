"""Format conversations as training texts of a limited size, with a loss mask.

Each turn is marked as ``<|role|>`` + line feed + text + ``<|end|>`` + line feed.  Strings that
steer a model are broken up with a backslash inside texts, so a text can't pose as a turn;
``unescaped`` restores it.  A conversation that fits the budget is one window, a longer one
becomes several.  Prefix sums of the turns' tokens say where they end, always between turns.  Every window after the first
begins with the conversation's system turn again, and with as many of the turns before it as
the budget leaves room for.  Only texts of assistant turns that the window doesn't repeat count for
the loss, so each is learned once.

DataFrame functions do all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
# Strings with a meaning to chat models: the marks used here, and those of other templates.
CONTROL = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def most_tokens(text: Column) -> Column:
    """At least as many tokens as byte-level tokenizers of 50,000 ids or more make of prose: one for two ASCII
    characters and one for every other byte, so text without spaces counts in full."""
    other = F.octet_length(F.regexp_replace(text, r"[\x00-\x7F]+", ""))
    return F.ceil((F.octet_length(text) - other) / 2) + other


def broken(control: str) -> str:
    return control[0] + "\\" + control[1:]


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(broken(control)))
    return text


def unescaped(text: Column) -> Column:
    for control in reversed(CONTROL):
        text = F.replace(text, F.lit(broken(control)), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", budget: int = 1024, history: int = 256,
                         tokens: Column | None = None) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (rising along the conversation), ``formatted``,
    ``n_repeated`` (turns at its start that an earlier window has) and ``mask`` (``start`` and
    ``length`` in characters of each text that counts for the loss).

    ``tokens`` says how many tokens a turn of ``turns`` has with its marks; where it is null or not given,
    ``most_tokens`` is used.  A window has at most ``budget`` of them, unless a single turn and the system
    turn are longer: turns are never cut.  When a conversation is cut, ``history`` tokens of a
    window are left to repeated turns, the system turn included, unless a single turn needs them.  Rows with equal turn
    numbers are ordered by role and text, repeated rows are turns of their own, a null role
    or text is empty, and rows with a null conversation id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    throughout = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    head = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"))
    rows = turns.select(F.col(conv).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        (F.lit(None) if tokens is None else tokens).cast("long").alias("tokens"))
    rows = (rows.withColumn("head", head).withColumn("body", escaped(F.col("text")))
            .withColumn("marked", F.concat("head", "body", F.lit(END)))
            .withColumn("tokens", F.coalesce("tokens", most_tokens(F.col("marked"))))
            .withColumn("place", F.row_number().over(order)))
    # Only conversations over the budget are cut.  Their turns over half the room stand alone.  The
    # others go where their end falls when the room is cut into halves, so a window has half the
    # room and the rest of its first turn at most.  A system turn over the history's share takes
    # from the room, unless it exceeds the budget by itself.
    told = F.struct("place", "marked", "tokens")
    lead_tokens = F.coalesce("system.tokens", F.lit(0))
    kept_free = F.when(lead_tokens < budget, F.greatest(lead_tokens, F.lit(history))).otherwise(history)
    half = F.greatest(F.floor((budget - kept_free) / 2), F.lit(1))
    alone = F.col("tokens") > half
    rows = (rows.withColumn("total", F.sum("tokens").over(throughout))
            .withColumn("until", F.sum("tokens").over(so_far))
            .withColumn("chars", F.sum(F.length("marked")).over(so_far) - F.length("marked"))
            .withColumn("system", F.first(F.when((F.col("place") == 1) & (F.col("role") == "system"), told),
                                          ignorenulls=True).over(so_far))
            .withColumn("long_ones", F.sum(alone.cast("long")).over(so_far))
            .withColumn("short_sum", F.sum(F.when(alone, 0).otherwise(F.col("tokens"))).over(so_far)))
    none = F.lit(0).cast("long")
    spot = (F.when(F.col("total") <= budget, F.struct(none.alias("a"), none.alias("b")))
            .when(alone, F.struct((2 * F.col("long_ones") - 1).alias("a"), none.alias("b")))
            .otherwise(F.struct((2 * F.col("long_ones")).alias("a"), F.floor((F.col("short_sum") - 1) / half).alias("b"))))
    own = F.struct("place", "marked", "chars", (F.col("role") == "assistant").alias("learned"),
                   F.length("head").alias("skip"), F.length("body").alias("size"), "tokens", "until")
    near = Window.partitionBy("conv_id").orderBy("until").rangeBetween(-budget, -1)
    spans = (rows.withColumn("spot", spot).groupBy("conv_id", "spot")
             .agg(F.sort_array(F.collect_list(own)).alias("own"), F.max("until").alias("until"),
                  F.min_by("system", "place").alias("system"))
             .withColumn("past", F.flatten(F.collect_list("own").over(near))))
    # The system turn is repeated unless it is in the window; then the latest turns from which on
    # all fits the budget.
    lead = F.filter(F.array(F.col("system")), lambda t: t.isNotNull() & (t["place"] < F.col("own")[0]["place"]))
    recent = F.filter("past", lambda t: ~t["place"].eqNullSafe(F.col("system.place"))
                      & (F.col("until") - t["until"] + t["tokens"] + lead_tokens <= budget))
    spans = spans.withColumn("again", F.concat(F.transform(lead, lambda t: t["marked"]),
                                               F.transform(recent, lambda t: t["marked"])))
    spans = spans.withColumn("prefix", F.array_join("again", ""))
    shift = F.length("prefix") - F.col("own")[0]["chars"]
    mask = F.transform(F.filter("own", lambda t: t["learned"]),
                       lambda t: F.struct((t["chars"] + t["skip"] + F.col("shift")).alias("start"), t["size"].alias("length")))
    return spans.withColumn("shift", shift).select(
        "conv_id", F.col("own")[0]["place"].alias("window"),
        F.concat("prefix", F.array_join(F.transform("own", lambda t: t["marked"]), "")).alias("formatted"),
        F.size("again").alias("n_repeated"), mask.alias("mask"))


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and learned texts of each window, taken from its formatted text and mask alone.

    ``turns`` are those the window doesn't repeat, ``learned`` the texts under the mask.
    """
    marked = F.split("formatted", r"<\|end\|>\n")
    turns = F.slice(marked, F.col("n_repeated") + 1, F.size(marked) - 1 - F.col("n_repeated"))
    return windows.select(
        "conv_id", "window", F.length("formatted").alias("n_chars"),
        F.transform(turns, lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, 3, 1 << 30), "|>\n", 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, F.lit("|>\n")) + 3)).alias("text"))).alias("turns"),
        F.transform("mask", lambda m: unescaped(F.substr("formatted", (m["start"] + 1).cast("int"), m["length"].cast("int")))).alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and digest, per conversation, what the result holds."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(format_conversations(turns)).select(
        "conv_id", "n_chars", F.size("turns").alias("n"), F.struct("window", said.alias("said"),
                                                                  F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list("part")).alias("parts"))
    said = F.array_join(F.transform("parts", lambda p: p["said"]), "")
    learned = F.array_join(F.transform("parts", lambda p: p["learned"]), "")
    return whole.select("conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
