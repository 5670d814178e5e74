"""Merkle fingerprints of texts: sections over paragraphs over phrases.

Sections end at blank lines, paragraphs at line breaks. A phrase ends at a space that follows a
punctuation mark or one of a few letters, or after certain signs of scripts without spaces. So where it
ends depends on nothing but the text beside it, and an insertion changes only the phrase that it falls into.
Each level's digest covers the digests below it, so equal roots mean equal texts, and going down where
digests differ leads to the edited phrases. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import without

#: Letters before a space that end a phrase: some of the Latin, Greek, Cyrillic, Arabic, Indic and Korean ones.
WORD_ENDS = "denst\u03b1-\u03b7\u0430-\u0438\u0627-\u062f\u0915-\u0924\uac00-\ub0ff"
#: Signs of scripts without spaces that end a phrase by themselves: their punctuation and some frequent characters.
SIGNS = "\u3001\u3002\uff01\uff0c\uff1f\u306b-\u306f\u4e00-\u4eff\u0e01-\u0e07"
SECTION_END, LINE_END = r"(?<=\n\n)(?!\n)", r"(?<=\n)"
PHRASE_END = rf"(?<= )(?<=[^\p{{L}}\p{{N}}\s] |[{WORD_ENDS}] )|(?<=[{SIGNS}])"  # most places fail at the first look back


def merkle_tree(text: Column) -> Column:
    """struct(root, sections: array of (digest, paragraphs: array of (digest, phrases: array of digest)))."""
    def paragraph(line: Column) -> Column:
        phrases = F.transform(F.split(line, PHRASE_END), F.md5)
        return F.transform(F.array(phrases), lambda c: F.struct(F.md5(F.array_join(c, "")).alias("digest"), c.alias("phrases")))[0]

    def section(part: Column) -> Column:
        below = F.transform(F.split(part, LINE_END), paragraph)
        return F.transform(F.array(below), lambda p: F.struct(F.md5(F.array_join(p["digest"], "")).alias("digest"), p.alias("paragraphs")))[0]

    sections = F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), SECTION_END), section)
    return F.transform(F.array(sections), lambda s: F.struct(F.sha2(F.array_join(s["digest"], ""), 256).alias("root"), s.alias("sections")))[0]


def fingerprint(tree: Column) -> Column:
    """The root and the first six digits of each phrase's digest, as one text."""
    phrases = F.flatten(F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["phrases"])))
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(phrases, lambda c: F.left(c, F.lit(6))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprints have in common, or have at the same places if that is more: 1 for equal roots."""
    def phrases(x: Column) -> Column:
        return F.regexp_extract_all(F.substring_index(x, ":", -1), F.lit("[0-9a-f]{6}"), F.lit(0))

    def share(both: Column) -> Column:
        a, b = both["a"], both["b"]
        shared = F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
        placed = F.size(F.filter(a, lambda x, i: x == F.get(b, i))) / F.greatest(F.size(a), F.size(b))
        return F.greatest(shared, placed)

    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(
        F.transform(F.array(F.struct(phrases(a).alias("a"), phrases(b).alias("b"))), share)[0])


def add_merkle_trees(docs: DataFrame) -> DataFrame:
    """Add merkle (the tree) and fingerprint, replacing columns of those names.

    A null text counts as empty; an empty text has one empty phrase. Equal texts have equal trees."""
    docs = without(docs, "merkle", "fingerprint")
    return docs.withColumn("merkle", merkle_tree(F.col("text"))).withColumn("fingerprint", fingerprint(F.col("merkle")))


def changed_phrases(before: DataFrame, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, section, paragraph, phrase) positions whose digests differ between two versions.

    Both frames come from :func:`add_merkle_trees`. Branches with equal digests are not entered."""
    def opened(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(F.col(key).alias(f"{name}_key"), F.col("merkle").alias(name))

    pairs = opened(before, "old").join(opened(after, "new"), F.col("old_key") == F.col("new_key")).where("old.root <> new.root")
    level = pairs.select(F.col("old_key").alias(key), F.col("old.sections").alias("o"), F.col("new.sections").alias("n"))
    for name, below in (("section", "paragraphs"), ("paragraph", "phrases")):
        places = F.sequence(F.lit(0), F.greatest(F.size("o"), F.size("n")) - 1)
        keep = [c for c in level.columns if c not in ("o", "n")]
        level = (level.withColumn(name, F.explode(places))
                 .withColumn("o", F.get("o", name)).withColumn("n", F.get("n", name))
                 .where(~F.col("o.digest").eqNullSafe(F.col("n.digest")))
                 .select(*keep, name, F.coalesce(f"o.{below}", F.array()).alias("o"), F.coalesce(f"n.{below}", F.array()).alias("n")))
    places = F.sequence(F.lit(0), F.greatest(F.size("o"), F.size("n")) - 1)
    return (level.withColumn("phrase", F.explode(places)).where(~F.get("o", "phrase").eqNullSafe(F.get("n", "phrase")))
            .drop("o", "n"))
