"""A versioned Parquet table store for the warehouse.

Tables are folders of Parquet under one root, on any Hadoop file system.
Nothing is ever deleted or overwritten in place:

* a release-stamped table holds ``release_num=<r>/version=<k>/`` folders;
  writing release r adds version k+1 of that release only, and readers take
  the highest committed version of each release.  Replacing a release with
  zero rows writes an empty version, which clears it; rolling a release back
  is the same;
* any other table holds ``version=<k>/`` folders and is replaced whole.

A version counts once Spark's job commit has written its ``_SUCCESS``
marker, so a write stopped half-way is invisible and simply redone.  Because
a new version never shares a path with the data it was computed from, a job
can read a table and write its next version in the same plan.  Old versions
stay until an operator prunes them; they are the audit trail and make any
earlier state readable again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RELEASE_DIR = re.compile(r"^release_num=(-?\d+)$")
_VERSION_DIR = re.compile(r"^version=(\d+)$")


class TableStore:
    """Versioned tables under ``root``.

    ``base_root`` optionally names a read-only folder of ``<name>.parquet``
    tables that the store starts from: a release-stamped table then reads
    the base rows of every release the store has not written, plus the
    store's own versions, so a warehouse is extended or rolled back without
    copying it first.
    """

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None, base_tables: set[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root.rstrip("/") if base_root else None
        self.base_tables = set(base_tables or ())
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # --- file system helpers ------------------------------------------------------

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _list_dirs(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._Path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def _committed(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --- versions -----------------------------------------------------------------

    def _versions(self, folder: str, committed_only: bool = True) -> list[int]:
        out = []
        for d in self._list_dirs(folder):
            m = _VERSION_DIR.match(d)
            if m and (not committed_only or self._committed(f"{folder}/{d}")):
                out.append(int(m.group(1)))
        return sorted(out)

    def releases(self, name: str) -> list[int]:
        """Releases with a committed version; one whose first write was stopped does not count."""
        out = []
        for d in self._list_dirs(self.table_path(name)):
            m = _RELEASE_DIR.match(d)
            if m and self._versions(f"{self.table_path(name)}/{d}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def has_table(self, name: str) -> bool:
        own = bool(self.releases(name) or self._versions(self.table_path(name)))
        return own or (self.base_root is not None and name in self.base_tables)

    def _next_version(self, folder: str) -> int:
        existing = self._versions(folder, committed_only=False)
        return (existing[-1] + 1) if existing else 1

    # --- reads --------------------------------------------------------------------

    def _base(self, name: str) -> DataFrame | None:
        if self.base_root is None or name not in self.base_tables:
            return None
        return self.spark.read.parquet(f"{self.base_root}/{name}.parquet")

    def read(self, name: str) -> DataFrame | None:
        """The current rows of a table, or None if it was never written."""
        base = self.table_path(name)
        rels = self.releases(name)
        base_df = self._base(name)
        if rels:
            paths = []
            for r in rels:
                versions = self._versions(f"{base}/release_num={r}")
                if versions:
                    paths.append(f"{base}/release_num={r}/version={versions[-1]}")
            own = None
            if paths:
                own = self.spark.read.option("basePath", base).parquet(*paths).drop("version")
                own = own.withColumn("release_num", F.col("release_num").cast("int"))
            if base_df is None:
                return own
            kept = base_df.filter(~F.col("release_num").isin(*rels))
            return kept if own is None else kept.unionByName(own.select(*kept.columns))
        versions = self._versions(base)
        if versions:
            return self.spark.read.parquet(f"{base}/version={versions[-1]}")
        return base_df

    # --- writes -------------------------------------------------------------------

    def _mark(self, folder: str) -> None:
        fs = self._fs(folder)
        marker = self._Path(f"{folder}/_SUCCESS")
        if not fs.exists(marker):
            fs.create(marker, False).close()

    def write_release(self, name: str, df: DataFrame, release: int) -> int:
        """Make ``df`` (rows of one release) the current content of that release.

        An empty frame clears the release.  Returns the version written.
        """
        folder = f"{self.table_path(name)}/release_num={release}"
        version = self._next_version(folder)
        rows = df.filter(F.col("release_num") == release).drop("release_num") if "release_num" in df.columns else df
        rows.write.mode("errorifexists").parquet(f"{folder}/version={version}")
        return version

    def write_releases(self, name: str, df: DataFrame, releases: list[int]) -> None:
        """Make the rows of ``df`` the current content of each of the given releases, in one job."""
        base = self.table_path(name)
        versions = {r: self._next_version(f"{base}/release_num={r}") for r in releases}
        version = F.element_at(F.create_map(*[F.lit(x) for pair in versions.items() for x in pair]), F.col("release_num"))
        rows = df.filter(F.col("release_num").isin(releases)).withColumn("version", version)
        rows.write.mode("append").partitionBy("release_num", "version").parquet(base)
        for r, v in versions.items():
            folder = f"{base}/release_num={r}/version={v}"
            if self.exists(folder):
                self._mark(folder)
            else:
                self.write_release(name, df.filter(F.lit(False)), r)

    def release_version(self, name: str, release: int) -> int:
        """The current version of a release, 0 if the store has not written it."""
        return max(self._versions(f"{self.table_path(name)}/release_num={release}"), default=0)

    def append_release(self, name: str, new_rows: DataFrame, release: int, version: int | None = None) -> int:
        """Add rows to one release: those of ``version`` (the current one if None) plus ``new_rows``.

        With the version from before a run, the append can be repeated without
        storing the rows twice.
        """
        current = self.read_release(name, release, version)
        rows = new_rows if current is None else current.unionByName(new_rows.select(*current.columns))
        return self.write_release(name, rows, release)

    def read_release(self, name: str, release: int, version: int | None = None) -> DataFrame | None:
        """Rows of one release, at a version (0: before the store wrote it) or as they are now."""
        folder = f"{self.table_path(name)}/release_num={release}"
        version = self.release_version(name, release) if version is None else version
        if not version:
            base_df = self._base(name)
            return None if base_df is None else base_df.filter(F.col("release_num") == release)
        df = self.spark.read.parquet(f"{folder}/version={version}")
        return df.withColumn("release_num", F.lit(release).cast("int"))

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace a whole (not release-stamped) table with a new version."""
        base = self.table_path(name)
        version = self._next_version(base)
        df.write.mode("errorifexists").parquet(f"{base}/version={version}")
        return version

    # --- step markers for restartable runs ---------------------------------------

    def step_done(self, run: str, step: str) -> bool:
        return self._committed(f"{self.root}/_steps/{run}/{step}")

    def mark_step(self, run: str, step: str) -> None:
        self._mark(f"{self.root}/_steps/{run}/{step}")


def replace_release(store: TableStore, name: str, df: DataFrame, release: int) -> int:
    """Replace one release's rows of a per-release result table; reruns are
    idempotent and an empty frame clears the release."""
    return store.write_release(name, df, release)


def rollback_release(store: TableStore, tables: list[str], release: int, load_counts: str | None = "load_counts") -> DataFrame:
    """Undo the raw load of ``release`` in the chosen tables.

    Each table gets an empty version of that release; when ``load_counts``
    is given (a rollback of all tables), its rows for the release go too.
    Returns (table_name, release_num, rows_removed, rows_left) per table.
    """
    spark = store.spark
    results = []
    for name in tables:
        current = store.read(name)
        if current is None:
            results.append((name, release, 0, 0))
            continue
        counts = current.agg(
            F.count_if(F.col("release_num") == release).alias("removed"),
            F.count_if(F.col("release_num") != release).alias("left"),
        ).first()
        if counts["removed"] or release in store.releases(name):
            store.write_release(name, current.filter(F.lit(False)), release)
        results.append((name, release, int(counts["removed"]), int(counts["left"])))
    if load_counts and store.has_table(load_counts) and release in store.releases(load_counts):
        existing = store.read(load_counts)
        store.write_release(load_counts, existing.filter(F.lit(False)), release)
    return spark.createDataFrame(
        results, "table_name string, release_num int, rows_removed bigint, rows_left bigint"
    )
