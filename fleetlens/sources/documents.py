"""Readers of source checkouts on a shared file system, and the dates of stored coverage snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fleetlens.functions.labels import json_object

class _Folder(InputPartition):
    """A top-level folder of a checkout, or with an empty ``folder`` the files beside those folders."""

    def __init__(self, revision: str, root: str, folder: str):
        self.revision, self.root, self.folder = revision, root, folder


class CheckoutFilesReader(DataSourceReader):
    """Reads the files of checkouts, one partition per top-level folder of each."""

    def __init__(self, options):
        self.root = options["path"]
        self.revision = options.get("revision")
        self.suffixes = tuple(options.get("suffixes", ".toml,.yml,.yaml,.py").split(","))

    def partitions(self):
        checkouts = ([(self.revision, self.root)] if self.revision is not None
                     else [(e.name, e.path) for e in os.scandir(self.root) if e.is_dir()])
        return [_Folder(revision, root, folder) for revision, root in sorted(checkouts)
                for folder in ["", *sorted(e.name for e in os.scandir(root) if e.is_dir())]]

    def read(self, partition):
        root = partition.root
        walk = (os.walk(os.path.join(root, partition.folder)) if partition.folder
                else [(root, [], [e.name for e in os.scandir(root) if e.is_file()])])
        for folder, _, names in walk:
            for name in sorted(names):
                full = os.path.join(folder, name)
                if name.endswith(self.suffixes) and os.path.isfile(full):
                    with open(full, "rb") as handle:
                        text = handle.read().decode("utf-8", errors="replace")
                    yield partition.revision, os.path.relpath(full, root).replace(os.sep, "/"), text


class CheckoutFiles(DataSource):
    """``spark.read.format("checkout_files")``: the files of a source checkout as
    ``(revision, path, content)``, hidden files and folders included.

    Spark's own text readers skip names starting with ``_`` or ``.``, which hold
    test manifests too. Undecodable bytes are replaced, never fatal. The root
    must be on storage every executor can read.
    """

    @classmethod
    def name(cls):
        return "checkout_files"

    def schema(self):
        return "revision string, path string, content string"

    def reader(self, schema):
        return CheckoutFilesReader(self.options)


def read_checkout(spark: SparkSession, root: str, revision: str | None = None,
                  suffixes: str = ".toml,.yml,.yaml,.py") -> DataFrame:
    """The files of a checkout folder as a ``source_files`` table for one revision.

    Without ``revision``, ``root`` holds one checkout per revision, each in a
    folder named for it.
    """
    spark.dataSource.register(CheckoutFiles)
    reader = spark.read.format("checkout_files").option("path", root).option("suffixes", suffixes)
    return (reader if revision is None else reader.option("revision", revision)).load()


def read_manifests(spark: SparkSession, root: str, revision: str | None = None) -> DataFrame:
    """The test manifests (``.toml``) of checkouts, without installed packages and version-control folders."""
    files = read_checkout(spark, root, revision, ".toml")
    return files.where(~F.contains("path", F.lit("node_modules")) & ~F.contains("path", F.lit(".git")))


def snapshot_dates(documents: DataFrame) -> DataFrame:
    """``folder, tier_date, skip_date`` of stored coverage snapshots (``folder, name, content``).

    Each date is the text of ``snapshot_date`` in the tier matrix or the skip
    cross-reference: ``unknown`` if the document has no such field, NULL if the
    document is missing or damaged or the field is null.
    """
    parsed = json_object("content")
    field = F.try_variant_get(parsed, "$.snapshot_date", "variant")
    date = F.when(parsed.isNull(), None).when(field.isNull(), "unknown").otherwise(
        F.try_variant_get(parsed, "$.snapshot_date", "string"))
    named = lambda name: F.max(F.when(F.col("name") == name, F.col("date")))
    return (documents.select("folder", "name", date.alias("date")).groupBy("folder")
            .agg(named("tier_matrix.json").alias("tier_date"), named("tier_skip_crossref.json").alias("skip_date")))
