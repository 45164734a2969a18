"""License notices in texts, found by diagonal voting.

Every run of two words in a text is joined to the same two words of the
license templates.  A hit votes for a diagonal, the distance between its place
in the text and its place in the template.  A copy of a template piles its
votes on one diagonal, or on neighbouring ones where words were added or left
out; these are merged, and the span is kept if enough of the template's words
stand in it in order.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admart.session import stored

# Words in a run.
GRAM = 2
# Words added to a loose template's copy, or left out, shift its diagonal by at most this much.
MAX_SHIFT = 3
MIN_SHARE = 0.8
# ASCII characters that part words; letters are in lower case by then.
BREAKS = "".join(c for c in map(chr, range(128)) if c not in string.ascii_letters + string.digits)
PLAIN = BREAKS + string.ascii_uppercase, " " * len(BREAKS) + string.ascii_lowercase


@dataclass(frozen=True)
class Template:
    """A phrase or notice, and the license that it stands for; ``loose`` ones may differ in some words."""

    label: str
    text: str
    loose: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.translate(str.maketrans(*PLAIN)).split(" ")


# Sentences by which works name their license; each one is public wording.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0"),
    Template("apache", "you may not use this file except in compliance with the license", loose=True),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", loose=True),
    Template("cc-by", "licensed under cc by 4 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", loose=True),
    Template("gpl", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", loose=True),
    Template("mit", "released under the mit license"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0"),
]


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of digits, letters and characters beyond ASCII; one empty word if there are none."""
    return F.split(F.trim(F.translate(F.coalesce(text, F.lit("")), *PLAIN)), " +")


def template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """``(gram, template_words, template, place)`` of every run of ``GRAM`` words in the templates.

    The gram 0 belongs to no template.  Every text has it once, so that texts
    without a license stay in the result.
    """
    rows = []
    for i, template in enumerate(templates):
        if len(template.words) < GRAM:
            raise ValueError(f"a template needs {GRAM} words at least: {template.text!r}")
        for at in range(len(template.words) - GRAM + 1):
            words = [F.lit(w) for w in template.words[at : at + GRAM]]
            rows.append(F.struct(F.xxhash64(*words).alias("gram"), F.array(*words).alias("template_words"), F.lit(i).alias("template"), F.lit(at).alias("place")))
    one = spark.range(1)
    none = one.select(F.lit(0).cast("long").alias("gram"), *[F.lit(None).cast(t).alias(c) for c, t in (("template_words", "array<string>"), ("template", "int"), ("place", "int"))])
    return one.select(F.inline(F.array(*rows))).unionByName(none) if rows else none


def license_spans(docs: DataFrame, templates: Sequence[Template] = NOTICES, text: str = "text") -> DataFrame:
    """One row per span of a text that holds a template, and one row for each text without any.

    Adds ``text_id`` (numbers the rows of ``docs``), ``n_words``, ``template``
    (its place in the list), ``label``, ``start`` and ``end`` (words from 0, the
    end excluded) and ``share``, the part of the template's words found there in
    order: all of them, or ``MIN_SHARE`` at least for a loose template.

    Whole texts are searched.  NULL texts count as empty, repeated rows are each
    searched, and columns named like a result are replaced.
    """
    results = ["text_id", "n_words", "template", "label", "start", "end", "share"]
    own = [c for c in docs.columns if c not in (text, *results)]
    words = words_of(F.col(text))
    split = docs.select(F.monotonically_increasing_id().alias("text_id"), F.struct(*[F.col(f"`{c}`") for c in own], F.lit(0).alias("_")).alias("own"), words.alias("words"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, GRAM)]))
    placed = split.select("*", F.posexplode(F.concat(F.array(F.lit(0).cast("long")), runs)).alias("at", "gram"))
    grams = F.broadcast(template_grams(docs.sparkSession, templates))
    alike = F.when(F.col("at") == 0, F.col("template").isNull()).otherwise(F.slice("words", F.greatest("at", F.lit(1)), GRAM) == F.col("template_words"))
    n_words = F.when(F.element_at("words", 1) != "", F.size("words")).otherwise(0).cast("long")
    hits = stored(
        placed.join(grams, "gram").filter(alike).select(
            "text_id", F.when(F.col("template").isNull(), F.struct("own", n_words.alias("n_words"))).alias("row"), "template", "place", (F.col("at") - 1 - F.col("place")).alias("diagonal")
        ),
        "licenses",
    )
    found = _spans(hits.filter("template IS NOT NULL"), templates)
    return hits.filter("template IS NULL").select("text_id", "row").join(found, "text_id", "left").select(
        *[F.col(f"row.own.`{c}`") for c in own], "text_id", "row.n_words", *results[2:]
    )


def _spans(hits: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Merge the votes of neighbouring diagonals, and keep the spans that hold enough of their template.

    A diagonal has at most one vote for each word of the template, so the lists
    of places are short however long the text is.
    """
    of = lambda values: F.get(F.lit(values), F.col("template"))
    size, loose = of([len(t.words) for t in templates]), of([t.loose for t in templates])
    votes = hits.groupBy("text_id", "template", "diagonal").agg(F.collect_set("place").alias("places"))
    # The diagonals of templates that must match word for word are spread out, so that none are neighbours.
    order = F.col("diagonal").cast("long") * F.when(loose, 1).otherwise(MAX_SHIFT + 1)
    near = Window.partitionBy("text_id", "template").orderBy("order").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    strength = F.struct(F.size("places").alias("votes"), (-F.col("diagonal")).alias("first"))
    merged = votes.withColumn("order", order).select(
        "text_id", "template", "diagonal", size.alias("size"), loose.alias("loose"), strength.alias("own"), F.max(strength).over(near).alias("best"), F.flatten(F.collect_list("places").over(near)).alias("all")
    )
    covered = F.array_distinct(F.flatten(F.transform("all", lambda p: F.sequence(p, p + GRAM - 1))))
    spans = merged.filter(F.col("own") == F.col("best")).withColumn("covered", covered)
    share = F.size("covered") / F.col("size")
    enough = F.when(F.col("loose"), share >= MIN_SHARE).otherwise(F.size("all") == F.col("size") - GRAM + 1)
    start = F.col("diagonal").cast("long")
    return spans.filter(enough).select(
        "text_id", "template", of([t.label for t in templates]).alias("label"), (start + F.array_min("covered")).alias("start"), (start + F.array_max("covered") + 1).alias("end"), share.alias("share")
    )
