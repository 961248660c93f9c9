"""Drop lines that recur across documents, found with a tree of log templates.

A line is parsed down a tree of fixed depth: first by its number of words, then by its leading words.
In a leaf, lines of one template differ in variable fields only.  Words with digits are variable.  A
longer line is cut into four runs of words, and any one of them may hold other variable fields: its
templates are the leaf and the three other runs.

A line that an earlier document has word for word goes.  One that differs in variable fields goes only if
many documents share its template, because two sentences that differ in their numbers state two facts,
while a notice with a date in it recurs again and again.  Short lines also recur by chance and have to be
in as many documents.  Each template stays in the document with the smallest id.

Where a leaf holds several different lines, fields may also be anywhere in them.  Each line is compared
word by word with the first line of its leaf, and with the first one that shares a run of words or all
numbers with it.  It is a copy if nine tenths of its words are the same; if its numbers differ, there have
to be copies in many documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

#: Leading words that lead to a leaf.
DEPTH = 3

#: Constant words a template with variable fields needs.
LEAST_WORDS = 4

#: Bytes from which a line with fewer constant words is long enough not to recur by chance.
LONG_BYTES = 48

#: Documents that must have a short line, or a template with variable fields, before it goes.
MANY = 10

#: Words from which a line may have variable fields without digits, a quarter of its words at most.
LONG = 16

#: Share of its words that a line has in common with an earlier one, in the same places, to be a copy of it.
SAME = 0.9

#: Runs of words by which a line finds earlier ones to be compared with.
RUNS = 6

#: Leaves with several lines are marked in so many cells, which every task gets; other lines are not compared.
CELLS = 1 << 20


def _document() -> Column:
    """Number that orders documents: doc_id, or without one a hash of the text that comes after all ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("text"), F.lit(1 << 62)) + (1 << 62))


def _without_fields(words: Column) -> Column:
    """Words with each one that holds a digit replaced by a mark."""
    # A match begins with the space before a word, so no word is searched once for each of its letters.
    marked = F.regexp_replace(F.concat(F.lit(" "), words), r" [^ \d]*+\d[^ ]*+", " \u0000")
    return F.when(words.rlike(r"\d"), F.substring(marked, 2, (1 << 31) - 1)).otherwise(words)


def _lines(documents: DataFrame) -> DataFrame:
    """(document, line, raw, n): every line that is not blank, and its number of words."""
    spaced = F.replace(F.replace("text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    lines = documents.select(_document().alias("document"), F.posexplode(F.split(spaced, "\n")).alias("line", "raw"))
    lines = lines.select("document", "line", F.trim("raw").alias("raw")).where("raw <> ''")
    return lines.withColumn("n", F.octet_length("raw") - F.octet_length(F.replace("raw", F.lit(" "), F.lit(""))) + 1)


def line_templates(documents: DataFrame) -> DataFrame:
    """(document, line, short, templates): the hashed templates of every line, the line as it is written first.

    ``short`` marks lines that may recur by chance.  Those without letters, such as brackets and numbers, have no
    templates; a filter here would make Spark look for the words with digits once more.
    """
    lines = _lines(documents).withColumn("masked", _without_fields(F.col("raw")))
    constant = F.col("n") - F.octet_length("masked") + F.octet_length(F.replace("masked", F.lit("\u0000"), F.lit("")))
    lines = lines.withColumns({"constant": constant, "leaf": F.xxhash64("n", F.substring_index("masked", " ", DEPTH))})
    lines = lines.withColumn("short", (F.col("constant") < LEAST_WORDS) & (F.octet_length("raw") < LONG_BYTES))
    # The runs keep enough constant words whichever is left out.
    runs = (F.col("n") >= LONG) & (F.col("constant") >= LEAST_WORDS + F.ceil(F.col("n") / 4))
    # The four runs of a long line end at these bytes; the last one takes the words that are left over.
    end = lambda i: F.when(runs, F.octet_length(F.expr(f"substring_index(masked, ' ', cast(n * {i} / 4 as int))")))
    lines = lines.withColumns({"a": end(1), "b": end(2), "c": end(3), "end": F.octet_length("masked"), "bytes": F.col("masked").cast("binary")})
    run = lambda start, stop: F.substring("bytes", start + 1, stop - start)
    a, b, c, last, zero = F.col("a"), F.col("b"), F.col("c"), F.col("end"), F.lit(0)
    # Null where a line has no such template.  A plain array is compiled, and nothing in it is computed twice.
    templates = F.array(
        F.when(~F.col("short") | F.col("raw").rlike(r"\p{L}"), F.xxhash64(F.lit(0), "raw")),
        F.when(a.isNotNull(), F.xxhash64("leaf", F.lit(1), run(a, last))),
        F.when(a.isNotNull(), F.xxhash64("leaf", F.lit(2), run(zero, a), run(b, last))),
        F.when(a.isNotNull(), F.xxhash64("leaf", F.lit(3), run(zero, b), run(c, last))),
        F.when(a.isNotNull(), F.xxhash64("leaf", F.lit(4), run(zero, c))),
        F.when(a.isNull() & (F.col("constant") >= LEAST_WORDS) & (F.col("constant") < F.col("n")), F.xxhash64("leaf", "masked")),
    )
    return lines.select("document", "line", "short", templates.alias("templates"))


def similar_lines(documents: DataFrame) -> DataFrame:
    """(document, line): lines that have nine tenths of their words in common with a line of an earlier document.

    Different lines are compared once, however many documents have them, and each with a few others only.
    """
    leaf = F.xxhash64("n", _without_fields(F.substring_index("raw", " ", DEPTH)))
    lines = _lines(documents).where(F.col("n") * (1 - SAME) >= 0.999).withColumn("leaf", leaf).withColumn("cell", F.pmod("leaf", F.lit(CELLS)))
    several = lines.groupBy("leaf", "cell").agg(F.min(F.xxhash64("raw")).alias("a"), F.max(F.xxhash64("raw")).alias("b")).where("a != b")
    lines = lines.join(F.broadcast(several.select("cell").distinct()), "cell", "left_semi")
    lines = lines.select("document", "line", "leaf", "raw", _without_fields(F.col("raw")).alias("words"))
    numbers = F.when(F.contains("words", F.lit("\u0000")), F.xxhash64(F.regexp_replace("raw", r"\D++", " "))).otherwise(0)
    lines = lines.withColumn("numbers", numbers).drop("raw")
    lines = lines.withColumn("written", F.xxhash64("words", "numbers")).checkpoint()
    different = lines.groupBy("leaf", "written", "numbers").agg(F.min("document").alias("first"), F.first("words").alias("words"))
    # The words stay one string until two lines are compared: a list of them takes twice the space.
    different = different.checkpoint()

    cut = lambda i: F.floor(F.size("words") * i / RUNS).cast("int")
    runs = [F.xxhash64("leaf", F.lit(i), F.slice("words", cut(i) + 1, cut(i + 1) - cut(i))) for i in range(RUNS)]
    members = different.select("leaf", "written", "numbers", "first", F.split("words", " ").alias("words"))
    members = members.select("leaf", "written", "first", F.explode(F.array("leaf", F.xxhash64("leaf", "numbers"), *runs)).alias("group"))
    leaders = members.groupBy("group").agg(F.min(F.struct("first", "written")).alias("leader"), F.max("written").alias("a"), F.min("written").alias("b"))
    leaders = leaders.where("a != b").select("group", F.col("leader.first").alias("origin"), F.col("leader.written").alias("other"))
    pairs = members.join(leaders, "group").where("written != other").select("leaf", "written", "other", "origin").distinct()

    pairs = pairs.join(different, ["leaf", "written"])
    others = different.select("leaf", F.col("written").alias("other"), F.col("words").alias("others"), F.col("numbers").alias("other_numbers"))
    pairs = pairs.join(others, ["leaf", "other"]).withColumns({"words": F.split("words", " "), "others": F.split("others", " ")})
    same = F.filter(F.zip_with("words", "others", lambda a, b: F.when(a == b, a)), lambda x: x.isNotNull())
    pairs = pairs.withColumn("same", same).where(F.size("same") >= SAME * F.size("words"))
    pairs = pairs.where(F.size(F.filter("same", lambda x: x != "\u0000")) >= LEAST_WORDS)
    copies = pairs.select("leaf", "written", "other", "origin", "first", (F.col("numbers") != F.col("other_numbers")).alias("varied")).checkpoint()
    # The first line itself is in one more document.
    many = copies.where("first != origin").groupBy("leaf", "other").agg(F.count_distinct("first").alias("n")).where(F.col("n") >= MANY - 1)
    copies = copies.where("not varied").unionByName(copies.where("varied").join(many.select("leaf", "other"), ["leaf", "other"], "left_semi"))
    copies = copies.groupBy("leaf", "written").agg(F.min("origin").alias("origin"))
    return lines.select("document", "line", "leaf", "written").join(copies, ["leaf", "written"]).where("document > origin").select("document", "line")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """(document, lines): positions of the lines that an earlier document has, by template or nearly word by word."""
    ensure_checkpoint_dir(documents.sparkSession)
    lines = line_templates(documents).checkpoint().select("document", "line", "short", F.posexplode("templates").alias("kind", "template"))
    lines = lines.where("template is not null").select("document", "line", "template", (F.col("short") | (F.col("kind") > 0)).alias("by_chance"))
    shared = lines.groupBy("template").agg(F.min("document").alias("origin"), F.max("document").alias("last")).where("origin != last")
    repeated = lines.join(shared.select("template", "origin"), "template").checkpoint()
    by_chance = repeated.where("by_chance")
    many = by_chance.select("template", "document").distinct().groupBy("template").count().where(F.col("count") >= MANY)
    repeated = repeated.where("not by_chance").unionByName(by_chance.join(many.select("template"), "template", "left_semi"))
    repeated = repeated.where("document != origin").select("document", "line").union(similar_lines(documents))
    return repeated.groupBy("document").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that an earlier document already has.

    Short lines, and lines that differ from earlier ones in their numbers or other fields, go only if ``MANY``
    documents have them.  Lines repeated within one document only are never dropped.
    Rows with the same doc_id count as one document; those without one come after all others.  A document that loses all its lines has an empty
    text; null texts stay null.  Other columns, and n_chars with them, stay as they are, except that
    n_chars follows the text where the table has it.
    """
    found = recurring_lines(documents).select(F.col("document").alias("_document"), F.col("lines").alias("_lines"))
    joined = documents.join(found, _document() == F.col("_document"), "left")
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("written")))
    left = F.filter(numbered, lambda x: ~F.array_contains("_lines", x.line)).written
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = joined.withColumn("_left", text)
    columns = {"text": F.col("_left")} | ({"n_chars": F.length("_left").cast("long")} if "n_chars" in documents.columns else {})
    return changed.select(*(F.coalesce(columns[c], F.col(c)).alias(c) if c == "n_chars" else columns.get(c, F.col(c)).alias(c) for c in documents.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its recurring lines dropped, and how many lines it had before and has now."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    rows = drop_recurring_lines(documents)
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return rows.select("doc_id", "text", "n_lines", left.alias("n_lines_left"))
