"""Find licence notices and phrases in documents by diagonal voting.

Every run of ``k`` words of every document is joined with the places where the
templates have the same run. A match votes for a diagonal: the document position
minus the template position. A copied passage collects its votes on one diagonal,
and an inserted or missing word moves the rest to a neighbouring one, so
neighbouring diagonals are merged before a passage is judged.

Templates are the only broadcast table; their number and texts are fixed here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasegrid.llm import words

#: Phrases that name a licence, with their labels. All their words must be there.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Passages of widespread licence notices, with their labels.
NOTICES = {
    "mit-notice": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache-notice": """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl-notice": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "bsd-notice": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
}

PHRASE_WORDS, NOTICE_WORDS = 2, 4
#: Diagonals up to this far apart belong to one passage.
NEIGHBOURS = 3
#: Share of a notice's word runs that a passage must have.
COVERED = 0.6
#: Template that matches where a document ends; its diagonal is the length in words.
END = "end"
_END_MARK = 1


def _grams(text: str, k: int) -> list[int]:
    (chunk,) = words.chunks(pa.array([text]))
    return words.grams(words.words(chunk, words.ALPHANUMERIC), k)[0].view(np.int64).tolist()


def _templates() -> tuple[list[tuple], list[tuple]]:
    """Places of word runs in templates, and each template's label, kind and number of runs."""
    places, kinds = [(_END_MARK, END, 0)], [(END, None, END, 1)]
    for kind, k, texts in (("phrase", PHRASE_WORDS, PHRASES), ("notice", NOTICE_WORDS, {t: n for n, t in NOTICES.items()})):
        for text, label in texts.items():
            runs = _grams(text, k)
            places += [(run, label, at) for at, run in enumerate(runs)]
            kinds.append((label, label, kind, len(runs)))
    return places, kinds


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words.chunks(batch["text"]):
            found = words.words(chunk, words.ALPHANUMERIC)
            ids = batch["doc_id"].slice(chunk.first, len(chunk.offsets) - 1)
            ends = np.diff(found.offsets)
            parts = [(np.arange(len(ids)), ends, np.full(len(ids), _END_MARK))]
            for k in (PHRASE_WORDS, NOTICE_WORDS):
                runs, starts = words.grams(found, k)
                row = np.repeat(np.arange(len(ids)), np.diff(starts))
                parts.append((row, np.arange(len(runs)) - starts[row], runs.view(np.int64)))
            for row, at, run in parts:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(at), pa.array(run)], ["doc_id", "at", "run"])


def license_passages(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices with their places.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``kind`` (phrase or notice), ``label``, ``start`` and ``stop``
    (words, the latter exclusive) and ``covered`` (share of the template's word
    runs). Each document also has a row of kind ``end`` whose ``start`` is its
    length in words. Rows that share an id count as one document.
    """
    spark = docs.sparkSession
    places, kinds = _templates()
    places = spark.createDataFrame(places, "run long, template string, place long")
    kinds = spark.createDataFrame(kinds, "template string, label string, kind string, runs long")
    templates = places.join(kinds, "template")
    votes = docs.select("doc_id", "text").mapInArrow(_word_runs, "doc_id long, at long, run long").join(
        F.broadcast(templates), "run").groupBy("doc_id", "kind", "label", "runs", (F.col("at") - F.col("place")).alias("start")).agg(
        F.count_distinct("at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))

    exact = votes.where("kind <> 'notice' AND votes >= runs").select(
        "doc_id", "kind", "label", "start", (F.col("last") + PHRASE_WORDS).alias("stop"), F.lit(1.0).alias("covered"))
    order = Window.partitionBy("doc_id", "label").orderBy("start")
    new = F.coalesce(F.col("start") - F.lag("start").over(order) > NEIGHBOURS, F.lit(True))
    merged = votes.where("kind = 'notice'").withColumn("_new", new.cast("int")).withColumn("passage", F.sum("_new").over(order))
    notices = merged.groupBy("doc_id", "kind", "label", "runs", "passage").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"))
    # Verify the span: its runs must lie about as close together as in the template.
    notices = notices.select(
        "doc_id", "kind", "label", "start", (F.col("last") + NOTICE_WORDS).alias("stop"),
        F.least(F.lit(1.0), F.col("votes") / F.greatest(F.col("runs"), F.col("last") - F.col("start") + 1)).alias("covered")).where(
        F.col("covered") >= COVERED)
    return exact.unionByName(notices)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, licence phrases and all labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about phrases;
    ``labels`` has the notices too; ``score`` is the share of the best-covered
    template, 1 for any phrase and 0 where nothing was found.
    """
    phrase, found = F.col("kind") == "phrase", F.col("kind") != END
    labels = lambda which: F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return license_passages(docs).groupBy("doc_id").agg(
        F.max(F.when(~found, F.col("start"))).alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"), F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        labels(phrase).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("covered"))), F.lit(0.0)).alias("score"))


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in the ``documents`` table."""
    return license_report(spark.read.parquet(f"{root}/documents.parquet"))
