"""A Parquet table kept in versions.

The rows lie in parts, such as one for each sector and period. A version is a small
manifest that names, for each part, the folder with its rows. Writing adds a folder with
new contents for some parts, and then a manifest that names it for these parts and the
former folders for all others. Folders never change, so every version stays readable,
parts that a write does not touch keep their files, and readers see either all of a
write or nothing. What a stopped write leaves is named by no manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PART = "_part"


@dataclass(frozen=True)
class VersionedTable:
    """The table under ``path``; ``schema`` is that of its rows, as DDL."""

    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[int]:
        """Numbers of all versions, from 1."""
        folder = self._hadoop("versions")
        files = self._fs(folder)
        return sorted(int(f.getPath().getName().removesuffix(".json")) for f in files.listStatus(folder) if f.getPath().getName().endswith(".json")) if files.exists(folder) else []

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Folder of each part in a version, the latest by default; none before the first."""
        version = version or max(self.versions(), default=0)
        if not version:
            return {}
        return json.loads(self.spark.read.text(f"{self.path}/versions/{version}.json", wholetext=True).first()[0])

    def read(self, version: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows of a version, or those of some parts."""
        found = self.parts(version)
        wanted = [f"{self.path}/data/{found[p]}/{_PART}={p}" for p in (found if parts is None else parts) if p in found]
        # The schema is given, so that no file is opened before the rows are needed.
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, part: Column, emptied: Iterable[str] = ()) -> int:
        """Adds a version in which ``rows`` are the whole contents of the parts they belong to.

        ``part`` gives the name of a row's part (letters, digits, '-' and '.'). The parts in ``emptied`` have no rows any more, unless ``rows`` has some.
        Returns the version's number. Fails if another write has added a version meanwhile.
        """
        before = max(self.versions(), default=0)
        folder = uuid.uuid4().hex
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.withColumn(_PART, part).select(*columns, _PART).write.partitionBy(_PART).parquet(f"{self.path}/data/{folder}")
        written = self._hadoop(f"data/{folder}")
        new = [f.getPath().getName().partition("=")[2] for f in self._fs(written).listStatus(written) if f.isDirectory()]
        kept = {p: f for p, f in self.parts(before).items() if p not in set(emptied)} if before else {}
        return self._publish(before + 1, kept | dict.fromkeys(new, folder))

    def restore(self, version: int) -> int:
        """Adds a version with the rows of an earlier one."""
        return self._publish(max(self.versions()) + 1, self.parts(version))

    def _publish(self, version: int, parts: dict[str, str]) -> int:
        draft, final = self._hadoop(f"versions/_{uuid.uuid4().hex}"), self._hadoop(f"versions/{version}.json")
        files = self._fs(draft)
        out = files.create(draft)
        out.write(bytearray(json.dumps(parts, sort_keys=True).encode()))
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise FileExistsError(f"version {version} of {self.path} was written meanwhile")
        return version

    def _hadoop(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def part_name(*columns: str) -> Column:
    """Name of the part for rows with equal values in these columns."""
    return F.concat_ws(".", *[F.col(c).cast("string") for c in columns])
