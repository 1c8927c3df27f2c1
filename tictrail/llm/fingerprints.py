"""Fingerprints of documents: trees of hashes over sections, paragraphs and pieces of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tictrail.session import shared_dir

#: A leaf is a piece of a paragraph that ends at a mark of punctuation after 16 to 64 characters, or there at the latest.
_PIECES = r"(?s).{16,63}?[.,;:!?|]\s*|.{1,64}"


def fingerprint(text: Column) -> Column:
    """The tree of a text as {root, sections: [{hash, paragraphs: [{hash, pieces}]}]}.

    Paragraphs are lines, and empty lines part sections.  A paragraph's hash
    covers its pieces' hashes, a section's covers its paragraphs', so two trees
    are compared from the top and only differing branches need a look.  The
    root covers the whole text and is equal only for equal texts.
    """
    pieces = lambda p: F.transform(F.regexp_extract_all(p, F.lit(_PIECES), F.lit(0)), lambda piece: F.xxhash64(piece))
    node = lambda name: lambda children: F.struct(F.xxhash64(children).alias("hash"), children.alias(name))
    hashes = lambda nodes: F.transform(nodes, lambda n: n["hash"])
    paragraphs = lambda s: F.transform(F.transform(F.split(s, "\n", -1), pieces), node("pieces"))
    sections = F.transform(
        F.transform(F.split(text, "\n\n", -1), paragraphs),
        lambda ps: F.struct(F.xxhash64(hashes(ps)).alias("hash"), ps.alias("paragraphs")),
    )
    return F.struct(F.md5(F.encode(text, "UTF-8")).alias("root"), sections.alias("sections"))


def leaves(tree: Column) -> Column:
    """All pieces' hashes of a tree, in order."""
    return F.flatten(F.flatten(F.transform(tree["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def written(tree: Column) -> Column:
    """The tree as text: the root, then pieces in hexadecimal, with , between pieces, ; paragraphs and / sections."""
    pieces = lambda p: F.array_join(F.transform(p["pieces"], lambda x: F.hex(x)), ",")
    section = lambda s: F.array_join(F.transform(s["paragraphs"], pieces), ";")
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(tree["sections"], section), "/"))


def likeness(a: Column, b: Column, a_root: Column, b_root: Column) -> Column:
    """Twice the number of common distinct leaves over their sum: 1 for equal roots, 0 without a common leaf."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(a_root == b_root, 1.0).when(total == 0, 0.0).otherwise(2.0 * common / total)


def edits(a: Column, b: Column) -> Column:
    """Where tree `b` differs from `a`: {section, paragraph} numbers (from 0) of its paragraphs that are not in `a`.

    Sections that `a` holds are skipped whole.  Equal trees differ nowhere.
    """
    known = F.transform(a["sections"], lambda s: s["hash"])
    inner = F.flatten(F.transform(a["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["hash"])))
    place = lambda i: lambda p, j: F.struct(
        i.alias("section"), F.when(~F.array_contains(inner, p["hash"]), j).alias("paragraph")
    )
    found = F.transform(
        b["sections"],
        lambda s, i: F.when(
            ~F.array_contains(known, s["hash"]), F.filter(F.transform(s["paragraphs"], place(i)), lambda x: x["paragraph"].isNotNull())
        ).otherwise(F.array().cast("array<struct<section:int,paragraph:int>>")),
    )
    return F.flatten(found)


def successors(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id) for distinct ids in ascending order, the first following the last.

    Ids are dealt into ranges; each range finds its own successors, and the
    last id of a range is followed by the first one of the next range.
    """
    shared_dir(ids.sparkSession)
    ranged = ids.where("doc_id is not null").distinct().repartitionByRange("doc_id")
    placed = ranged.select("doc_id", F.spark_partition_id().alias("_range")).checkpoint()
    inside = placed.withColumn("_next", F.lead("doc_id").over(Window.partitionBy("_range").orderBy("doc_id")))
    firsts = placed.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    order = Window.orderBy("_range")
    follow = firsts.select(
        "_range", F.coalesce(F.lead("_first").over(order), F.min("_first").over(Window.partitionBy())).alias("_follow")
    )
    return inside.join(F.broadcast(follow), "_range").select("doc_id", F.coalesce("_next", "_follow").alias("next_id"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, of its text with the end taken from the next document, and their likeness."""
    return compare_with_edit(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit, per document.

    The edited text has its last quarter replaced by the beginning of the next
    document, by ascending doc_id.  near_edited and near_next tell how alike the
    fingerprint is to the edited text's and to the next document's.  Null texts
    count as empty.  Among rows that share a doc_id, the least text is the next
    document; rows without doc_id follow nothing and have an empty next text.
    """
    # One key that is never null, and one set of columns, let both uses of the texts read one shuffle.
    place = lambda i: F.coalesce(F.concat(F.lit("="), F.col(i).cast("string")), F.lit(""))
    texts = docs.select(place("doc_id").alias("_at"), F.coalesce("text", F.lit("")).alias("text")).repartition("_at")
    before = docs.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("_size"))
    before = successors(docs.select("doc_id")).join(before, "doc_id").select(
        place("doc_id").alias("_before"), place("next_id").alias("_next_at"), "_size"
    )
    first = texts.groupBy("_at").agg(F.min("text").alias("text"))
    sent = first.join(before, first["_at"] == before["_next_at"]).select(
        "_before",
        F.substring("text", F.lit(1), F.floor(F.coalesce("_size", F.lit(0)) / 4).cast("int")).alias("_start"),
        fingerprint(F.col("text")).alias("_tree"),
    )
    sent = sent.select("_before", "_start", leaves(F.col("_tree")).alias("_next"), F.col("_tree.root").alias("_root"))
    both = texts.join(sent, texts["_at"] == sent["_before"], "left").withColumn("n_chars", F.char_length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    start = F.substring(F.coalesce("_start", F.lit("")), F.lit(1), quarter)
    edited = both.withColumn("_edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), start))
    trees = edited.withColumn("_own", fingerprint(F.col("text"))).withColumn("_new", fingerprint(F.col("_edited")))
    flat = trees.withColumn("_a", leaves(F.col("_own"))).withColumn("_b", leaves(F.col("_new")))
    own_id = F.when(F.col("_at") != "", F.expr("substring(_at, 2)")).cast(docs.schema["doc_id"].dataType)
    return flat.select(
        own_id.alias("doc_id"),
        "n_chars",
        F.sha2(F.encode("_edited", "UTF-8"), 256).alias("edited_sha256"),
        written(F.col("_own")).alias("fingerprint"),
        written(F.col("_new")).alias("edited_fingerprint"),
        likeness(F.col("_a"), F.col("_b"), F.col("_own.root"), F.col("_new.root")).alias("near_edited"),
        F.coalesce(
            likeness(F.col("_a"), F.col("_next"), F.col("_own.root"), F.col("_root")), F.lit(0.0)
        ).alias("near_next"),
    )
