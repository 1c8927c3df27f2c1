"""Removal of boilerplate lines, recognised by a tree of line templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.session import new_run_dir

#: Contexts that a template must occur in: documents that are no copies of each other.
MIN_DOCS = 5
#: A text's sketch: the least hashes of its phrases, and how many of them lead to possible copies.
SKETCH, LEADS = 24, 6
#: Bytes of the shortest phrase that counts.
LEAST_PHRASE = 16
#: Share of their sketches that copies have in common at least.
COPY_SHARE = 0.5
#: Tokens of a line that are levels of the tree, and the slots that the others form.
LEADING, SLOTS = 2, 4
#: Fewest fixed tokens of a template when a slot varies.
MIN_FIXED = 6
#: Most templates whose table is sent to every task; more are joined by a shuffle.
FEW_TEMPLATES = 1_000_000


def _with_templates(lines: DataFrame) -> DataFrame:
    """The lines that are not blank with `_fits`, the templates that they fit: all tokens fixed, or one slot varying.

    Tokens with a digit are variable in lines of three tokens or more; shorter
    lines fit only as they are, as a number may be all they say.  Blank lines
    fit no template.  The path through the tree is the number of tokens and the
    leading tokens; the rest forms slots of equal length.
    """
    numbered = F.col("_line").rlike("[0-9]") & F.col("_line").rlike(r"[^ \t\r]++[ \t\r]++[^ \t\r]++[ \t\r]++[^ \t\r]")
    line = F.trim(F.when(numbered, _open("_line")).otherwise(F.col("_line")), F.lit(" \t\r"))
    # Few lines need their white space made single blanks, and splitting at a single character is much faster.
    uneven = F.col("_line").contains("\t") | F.col("_line").contains("\r") | F.col("_line").contains("  ")
    line = F.when(uneven, F.regexp_replace(line, "[ \t\r]+", " ")).otherwise(line)
    tokens = lines.withColumn("_tokens", F.split(line, " ")).withColumn("_size", F.size("_tokens"))
    width = F.greatest(F.ceil((F.col("_size") - LEADING) / SLOTS), F.lit(1)).cast("int")
    placed = tokens.where(F.trim("_line", F.lit(" \t\r")) != "").withColumn("_width", width)
    hashed = placed.select(
        *(c for c in lines.columns if c != "_line"),
        F.xxhash64("_size", F.slice("_tokens", 1, LEADING)).alias("_path"),
        *(F.xxhash64(F.slice("_tokens", F.lit(LEADING + 1) + F.col("_width") * i, F.col("_width"))).alias(f"_slot{i}") for i in range(SLOTS)),
        (F.col("_size") - F.col("_width") >= MIN_FIXED).alias("_long"),
    )
    slots = [f"_slot{i}" for i in range(SLOTS)]
    whole = F.xxhash64("_path", *slots)
    varied = [F.xxhash64("_path", F.lit(i), *(c for j, c in enumerate(slots) if j != i)) for i in range(SLOTS)]
    fits = F.when(F.col("_long"), F.array(whole, *varied)).otherwise(F.array(whole))
    return hashed.select(*(c for c in lines.columns if c != "_line"), fits.alias("_fits"))


def _open(text: str) -> Column:
    """The text with 0 for every token that holds a digit."""
    return F.regexp_replace(text, "(?<![^ \t\r\n])[^ \t\r\n0-9]*+[0-9][^ \t\r\n]*", "0")


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _has_several_lines(text: str) -> Column:
    """Whether the text has two different lines that are not blank."""
    bare = lambda line: F.trim(line, F.lit(" \t\r"))
    first = bare(F.substring_index(F.ltrim(text, F.lit(" \t\r\n")), "\n", 1))
    # As the element of an array, the first line is taken once and not for every other one.
    return F.exists(F.array(first), lambda f: F.exists(_lines(text), lambda line: ~bare(line).isin("", f)))


def sketch(text: str) -> Column:
    """The least SKETCH hashes of the text's phrases, which end at full stops and line ends.

    Texts that share most of their phrases share most of their sketches.  Phrases
    of a word or two say little and are left out, unless there are no others.
    """
    phrases = F.split(F.replace(text, F.lit("\n"), F.lit(".")), r"\.")
    long = F.transform(F.filter(phrases, lambda phrase: F.octet_length(phrase) >= LEAST_PHRASE), lambda phrase: F.xxhash64(phrase))
    least = F.slice(F.sort_array(F.array_distinct(long)), 1, SKETCH)
    high = F.transform(least, lambda h: F.shiftright(h, 32).cast("int"))
    return F.when(F.size(high) > 0, high).when(F.col(text).isNotNull(), F.array(F.hash(text)))


def contexts(sketches: DataFrame) -> DataFrame:
    """(_text, _context) of texts with their `_sketch`: copies, also edited ones, have one context.

    Texts with an equal value among their first LEADS are compared with the least
    of them only, so a family of any size takes one comparison per text and value.
    """
    led = sketches.select("_text", "_sketch", F.explode(F.slice("_sketch", 1, LEADS)).alias("_value"))
    first = led.groupBy("_value").agg(F.min(F.struct("_text", "_sketch")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    shared = F.size(F.array_intersect("_sketch", F.col("_first._sketch")))
    alike = shared >= COPY_SHARE * F.greatest(F.size("_sketch"), F.size(F.col("_first._sketch")))
    found = led.join(first, "_value").where(alike).groupBy("_text").agg(F.min("_first._text").alias("_context"))
    # The least text of a family may be missed directly, but hardly by the text found instead.
    onward = found.select(F.col("_text").alias("_context"), F.col("_context").alias("_next"))
    found = found.join(onward, "_context", "left").select("_text", F.coalesce("_next", "_context").alias("_context"))
    return sketches.select("_text").join(found, "_text", "left").select("_text", F.coalesce("_context", "_text").alias("_context"))


def drop_boilerplate(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents without the lines whose template recurs across documents.

    A template recurs if documents of at least `min_docs` contexts hold it.
    All exact and edited copies of a document are one context, so their lines
    stay however many there are, and a line that recurs elsewhere goes however
    often one of its documents was copied.  Copies are told by small sketches
    (see `contexts`).  Documents with a single line show no other lines, so they
    count for no template.  All rows and columns are kept; text loses the lines,
    and n_chars, if there is one, follows.  Null texts stay null, blank lines
    stay, rows that are equal in doc_id and text are treated alike, and an empty
    table stays empty.  The templates of all lines are written once, below the
    session's shared folder.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "line_templates")
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("_key"), F.xxhash64("text").alias("_text"), "text")
    lines = keyed.select("_key", "_text", _has_several_lines("text").alias("_several"), F.posexplode(_lines("text")).alias("_number", "_line"))
    _with_templates(lines).write.parquet(f"{folder}/lines")
    rows = spark.read.parquet(f"{folder}/lines").withColumn("_template", F.explode("_fits")).drop("_fits")
    # Only templates of enough different texts can have enough contexts, so only their texts are compared.
    held = rows.where("_several").select("_template", "_text").distinct()
    usual = _table(held.groupBy("_template").count().where(F.col("count") >= min_docs).select("_template"))
    held = held.join(usual, "_template", "left_semi").checkpoint()
    keyed.select("_text", sketch("text").alias("_sketch")).where("_sketch IS NOT NULL").write.parquet(f"{folder}/sketches")
    compared = spark.read.parquet(f"{folder}/sketches").groupBy("_text").agg(F.first("_sketch").alias("_sketch"))
    compared = compared.join(held.select("_text").distinct(), "_text", "left_semi")
    seen = held.join(contexts(compared), "_text").select("_template", "_context").distinct()
    frequent = _table(seen.groupBy("_template").count().where(F.col("count") >= min_docs).select("_template"))
    gone = rows.join(frequent, "_template", "left_semi").groupBy("_key").agg(F.collect_set("_number").alias("_gone"))
    # The documents travel as one column each, so that names of theirs cannot clash with those used here.
    marked = docs.select(key.alias("_key"), F.struct("*").alias("_doc")).join(gone, "_key", "left")
    left = F.filter(_lines("_doc.text"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("_doc.text")).otherwise(F.array_join(left, "\n"))
    out = {c: F.col("_doc").getField(c) for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        changed = F.when(F.col("_gone").isNull(), F.col("_doc.n_chars")).otherwise(F.char_length(text))
        out["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return marked.select(*[column.alias(name) for name, column in out.items()])


def _table(templates: DataFrame) -> DataFrame:
    """The templates, stored, and sent to every task if they are few."""
    templates = templates.checkpoint()
    return F.broadcast(templates) if templates.count() <= FEW_TEMPLATES else templates


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents after recurring lines were dropped."""
    return drop_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
