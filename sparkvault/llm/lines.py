"""Removal of lines that many documents share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkvault.session import materialize

_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


class LineRuns:
    """Number of documents seen per line, as sorted runs in levels.

    ``add`` takes a batch's (line, docs) counts.  Lines that earlier runs
    already have at ``enough`` documents are settled and left out; the others'
    new totals become a run of level 0.  When a level holds ``fanout`` runs,
    they are merged into one run of the next level, so a line is rewritten
    once per level and a batch is joined with few runs.
    """

    def __init__(self, spark: SparkSession, enough: int, fanout: int = 3):
        self.spark, self.enough, self.fanout = spark, enough, fanout
        self.levels: list[list[DataFrame]] = []

    def totals(self) -> DataFrame | None:
        """(line, docs) over all runs; a newer run's total is the larger one."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.unionByName(run)
        return union.groupBy("line").agg(F.max("docs").alias("docs"))

    def _write(self, counts: DataFrame) -> DataFrame:
        return materialize(counts.repartitionByRange("line").sortWithinPartitions("line"), "line_run")

    def add(self, batch: DataFrame) -> None:
        known = self.totals()
        if known is not None:
            settled = known.where(F.col("docs") >= self.enough)
            batch = (batch.join(settled, "line", "left_anti")
                     .join(known.withColumnRenamed("docs", "before"), "line", "left")
                     .select("line", (F.col("docs") + F.coalesce("before", F.lit(0))).alias("docs")))
        run, level = self._write(batch), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level] = self._write(self._merged(self.levels[level])), []
            level += 1


@F.arrow_udf(StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines at the given positions."""
    out = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        gone = set(gone or ())
        out.append("\n".join(x for i, x in enumerate((text or "").split("\n")) if i not in gone) if gone else text or "")
    return pa.array(out, pa.string())


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", enough: int = 10,
                      shortest: int = 1, batches: int = 4) -> DataFrame:
    """Remove every line whose key occurs in at least ``enough`` documents.

    Returns the columns of ``docs`` with the remaining text, n_lines before
    and n_dropped.  Keys shorter than ``shortest`` characters are always
    kept.  Documents are counted in ``batches``, each added to the
    ``LineRuns`` of those before.  Rows with equal key and text count as one
    document.  NULL and empty texts have one empty line and come back empty.
    """
    row = [F.col(key).alias("_key"), F.xxhash64(text).alias("_text")]
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    found = (docs.select(*row, F.posexplode(lines).alias("position", "text")).withColumn("text", line_key(F.col("text")))
             .where(F.char_length("text") >= shortest)
             .select("_key", "_text", "position", F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b")).alias("line")))
    found = materialize(found, "lines")
    runs = LineRuns(docs.sparkSession, enough)
    for batch in range(batches):
        own = found.where(F.pmod(F.xxhash64("_key", "_text"), F.lit(batches)) == batch)
        runs.add(own.select("_key", "_text", "line").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("docs")))
    # Stored, so that the join can split a line that very many documents share.
    common = materialize(runs.totals().where(F.col("docs") >= enough).select("line"), "common_lines")
    dropped = (found.join(common, "line").groupBy("_key", "_text").agg(F.collect_set("position").alias("_dropped"))
               .withColumnsRenamed({"_key": "_of_key", "_text": "_of_text"}))
    kept = (docs.select("*", *row).join(dropped, F.col("_key").eqNullSafe(F.col("_of_key")) & (F.col("_text") == F.col("_of_text")), "left")
            .withColumn("n_lines", F.size(lines).cast("long")).withColumn("n_dropped", F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"))
            .withColumn(text, _without(F.col(text), F.col("_dropped"))))
    return kept.select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
