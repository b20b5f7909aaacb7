"""A writable posting store layered over a read-only snapshot.

Each table is the union of an optional base Parquet file (for example a published snapshot)
and an append-only Parquet folder under the store root.  Jobs only ever append to the root,
so a snapshot can be shared by many stores and a rerun never rewrites history.

Two small tables of the store's own let each load work on new rows only: ``version_keys`` has the
content hash and URL of every stored version, and ``progress`` the highest id that each step has
dealt with.  Ids grow as rows arrive, so later rows have higher ones.  Progress is noted after a
step's rows are written; a step that stopped in between starts again from the older mark and finds
its rows stored.

A store can have its own job and skill tables instead of the snapshot's.  They are cut into ranges of job
ids, and a correction writes a new version of only the ranges that hold a corrected job.  Readers see the newest
version of each range; older ones stay on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hirescope.sources.tables import SCHEMAS, conform, table_path

OWN_TABLES = ("version_keys", "progress")  # never part of a snapshot
STORE_TABLES = ("posting_versions", "posting_jobs", "posting_skills", "run_events", *OWN_TABLES)
#: Tables that a store can have to itself, with the job id that cuts them into ranges of so many ids.
JOB_TABLES = {"posting_jobs": "id", "posting_skills": "job_id"}
RANGE_IDS = 100_000


def range_of(job_id: Column) -> Column:
    return F.coalesce(F.floor(job_id / RANGE_IDS), F.lit(-1)).cast("long")


@dataclass
class Store:
    spark: SparkSession
    root: str
    base_dir: str | None = None
    own_jobs: bool = False
    part: str = ""  # the folder of this store inside each table's folder, where several stores share a root

    @classmethod
    def open(cls, spark: SparkSession, root: str, base_dir: str | None = None, own_jobs: bool = False,
             part: str = "") -> "Store":
        """Open (creating empty tables where needed) a store at ``root`` over ``base_dir``.

        With ``own_jobs`` the job and skill tables of ``base_dir`` do not count.
        """
        store = cls(spark, root.rstrip("/"), base_dir, own_jobs, part)
        for name in STORE_TABLES:
            # A range needs a file to be seen, so tables cut into ranges start with a row without id, which is never read.
            empty = spark.createDataFrame([(None,) * len(SCHEMAS[name])] if store.in_ranges(name) else [], SCHEMAS[name])
            if store.in_ranges(name):
                empty = empty.withColumns({"range": F.lit(-1).cast("long"), "version": F.lit(0)})
                empty.write.mode("append").partitionBy("range", "version").parquet(store.path(name))
            else:
                store.append(name, empty)
        return store

    def in_ranges(self, name: str) -> bool:
        return self.own_jobs and name in JOB_TABLES

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.part}"

    def read(self, name: str) -> DataFrame:
        if self.in_ranges(name):
            return self.read_appended(name)
        paths = [self.path(name)]
        if self.base_dir is not None and name not in OWN_TABLES:
            paths.insert(0, table_path(self.base_dir, name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def read_appended(self, name: str) -> DataFrame:
        """Only the rows this store appended, not the base snapshot."""
        if self.in_ranges(name):
            return self._newest(name).where(F.col(JOB_TABLES[name]).isNotNull()).drop("range", "version")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        rows = conform(df, SCHEMAS[name])
        if self.in_ranges(name):
            self._write_ranges(name, rows.join(self._versions(name), range_of(F.col(JOB_TABLES[name])) == F.col("range"), "left")
                               .withColumn("version", F.coalesce("version", F.lit(0))))
        else:
            rows.write.mode("append").parquet(self.path(name))

    def _write_ranges(self, name: str, rows: DataFrame) -> None:
        rows = rows.withColumn("range", F.coalesce("range", range_of(F.col(JOB_TABLES[name]))))
        rows.write.mode("append").partitionBy("range", "version").parquet(self.path(name))

    def _files(self, name: str) -> DataFrame:
        schema = StructType([*SCHEMAS[name].fields, StructField("range", LongType()), StructField("version", IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _versions(self, name: str) -> DataFrame:
        """The newest version of each range."""
        return self._files(name).groupBy("range").agg(F.max("version").alias("version"))

    def _newest(self, name: str) -> DataFrame:
        return self._files(name).join(self._versions(name), ["range", "version"], "left_semi")

    def correct(self, name: str, jobs: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in place of all that an own table holds on these ``jobs`` (id); other ranges stay as they are."""
        if not self.in_ranges(name):
            raise ValueError(f"{name} is part of a snapshot, which is never changed; open the store with own_jobs")
        key = JOB_TABLES[name]
        corrected = jobs.select(F.col("id").alias(key))
        touched = self._versions(name).join(corrected.select(range_of(F.col(key)).alias("range")).distinct(), "range")
        old = self._newest(name).join(touched, ["range", "version"], "left_semi").join(corrected, key, "left_anti")
        kept = old.select(*SCHEMAS[name].names).unionByName(conform(rows, SCHEMAS[name])).withColumn("range", range_of(F.col(key)))
        # A row without id stands for a range that has lost all its rows.
        merged = kept.unionByName(touched.select("range"), allowMissingColumns=True)
        self._write_ranges(name, merged.join(touched.withColumn("version", F.col("version") + 1), "range"))

    def unseen(self, name: str, step: str) -> tuple[DataFrame, int]:
        """The rows of a table that ``step`` has not dealt with yet, and the mark to note once it has."""
        rows = self.read(name)
        seen = self.read("progress").where(F.col("step") == step).agg(F.max("upto")).first()[0]
        newest = rows.agg(F.max("id")).first()[0]
        if newest is None:
            return rows.limit(0), 0
        rows = rows.where(F.col("id") <= newest)
        return (rows if seen is None else rows.where(F.col("id") > seen)), newest

    def note(self, step: str, upto: int) -> None:
        """Note that ``step`` has dealt with all rows up to this id."""
        self.append("progress", self.spark.createDataFrame([(step, upto)], SCHEMAS["progress"]))
