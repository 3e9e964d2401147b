"""Conversations put in reply order, linked through the passages that messages quote from each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.ordering import positioned
from driftwood.llm.tables import kept

#: Marks of quotation at the start of a line, one for each level, with or without blanks between.
QUOTED = r"^(?=[ \t]*>)[> \t]*"


def lines_of(text: Column) -> Column:
    """array<struct(level, line)>: each line without its quotation marks, and how many it had."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTED, 0)
        return F.struct((F.length(marks) - F.length(F.translate(marks, ">", ""))).alias("level"),
                        F.regexp_replace(line, QUOTED, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)


def own_text(lines: Column) -> Column:
    """What the message itself says, without quoted lines and blank lines at its ends."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def passages_of(lines: Column) -> Column:
    """array<struct(level, passage)>: each run of lines of one level, and each line of a longer run by itself.

    Case and white space don't count in a passage, so that rewrapped quotations still match.
    """
    last = F.size(lines)
    starts = F.filter(F.sequence(F.lit(1), last), lambda k: (k == 1) | (
        F.element_at(lines, k)["level"] != F.element_at(lines, F.greatest(k - 1, F.lit(1)))["level"]))

    def run(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get(starts, number + 1), last + 1)
        return F.struct(F.element_at(lines, start)["level"].alias("level"),
                        F.array_join(F.transform(F.slice(lines, start, end - start), lambda x: x["line"]), " ").alias("line"))

    plain = F.transform(F.concat(F.transform(starts, run), lines), lambda x: F.struct(
        x["level"].alias("level"), F.trim(F.regexp_replace(F.lower(x["line"]), r"\s+", " ")).alias("passage")))
    return F.array_distinct(F.filter(plain, lambda x: x["passage"] != ""))


def roots(parents: DataFrame) -> DataFrame:
    """(thread, message, root, depth) from (thread, message, parent): where each chain of replies began.

    Each round doubles the steps that a message has gone up, so a chain of n replies takes log2(n) rounds.  Only
    messages that may not have reached their root yet are looked up again.
    """
    at = kept(parents.select("thread", "message", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"),
                             F.lit(True).alias("open")), "replies")
    while not at.where("open").isEmpty():
        above = at.select("thread", F.col("message").alias("root"), F.col("root").alias("top"), F.col("depth").alias("more"),
                          F.col("open").alias("on"))
        up = at.where("open").join(above, ["thread", "root"], "left").select(
            "thread", "message", F.coalesce("top", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("on", F.lit(False)).alias("open"))
        at = kept(up.unionByName(at.where("not open")), "replies")
    return at.drop("open")


def numbered(messages: DataFrame) -> DataFrame:
    """(thread, message, root) with reply_no, each message's place in its thread by root and number.

    Places are found over all threads together, so that a very long thread is spread over many tasks.
    """
    placed = positioned(messages, [F.col("thread"), F.col("root"), F.col("message")], job="reply_order")
    firsts = placed.groupBy("thread").agg(F.min("position").alias("first"))
    return placed.join(firsts, "thread").withColumn("reply_no", F.col("position") - F.col("first")).drop("position", "first")


def reply_order(messages: DataFrame, *, thread: str = "conv_id", number: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` with own_text, parent, root, depth and reply_no.

    Quoted passages are hashed and looked up among the passages that earlier messages of the same thread say
    themselves; where several say the same, the first counts.  ``parent`` is the message that most of a
    quotation comes from, ties to the latest, at the outermost level that comes from any; null if the message quotes none.  ``root`` is the
    message where the chain of replies began and ``depth`` the replies since.  ``reply_no`` numbers a thread's
    messages from 0 so that each chain stands together, every reply after what it answers.

    Messages without text link to nothing; those without thread or number have no place either.  Rows that repeat
    a thread and number are one message, and each gets the same links and place.  Columns of ``messages`` named like added ones are replaced.
    """
    added = ("own_text", "parent", "root", "depth", "reply_no")
    rest = [c for c in messages.columns if c.lower() not in added]
    lines = messages.select(F.struct(*rest).alias("given"), F.col(thread).alias("thread"), F.col(number).alias("message"),
                            lines_of(F.col(text)).alias("lines"))
    said = kept(lines.where("thread is not null and message is not null")
                .select("thread", "message", F.explode(passages_of(F.col("lines"))).alias("p"))
                .select("thread", "message", "p.level", F.length("p.passage").alias("size"),
                        F.xxhash64("p.passage").alias("hash")), "passages")
    first = said.where("level = 0").groupBy("thread", "hash").agg(F.min("message").alias("source"))
    links = (said.where("level > 0").distinct().join(first, ["thread", "hash"]).where("source < message")
             .groupBy("thread", "message", "level", "source").agg(F.sum("size").alias("shared")))
    outermost = F.max(F.struct(-F.col("level"), "shared", "source"))["source"]
    parents = links.groupBy("thread", "message").agg(outermost.alias("parent"))
    parents = kept(parents, "parents")
    all_messages = lines.where("thread is not null and message is not null").select("thread", "message").distinct()
    placed = numbered(all_messages.join(parents.join(roots(parents), ["thread", "message"]), ["thread", "message"], "left")
                      .withColumn("root", F.coalesce("root", "message")).withColumn("depth", F.coalesce("depth", F.lit(0))))
    return lines.join(placed, ["thread", "message"], "left").select(
        "given.*", own_text(F.col("lines")).alias("own_text"), "parent", "root", "depth", "reply_no")
