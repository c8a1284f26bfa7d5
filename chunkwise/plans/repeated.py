"""Export again and again into the same folder, as a nightly backup does.

A ``RepeatedExport`` belongs to one running application, which exports whenever
the data should be backed up. It remembers the files that it has itself put
into the folder, and replaces or removes only those. A folder that holds files
of the same tables from elsewhere, such as from an earlier application, is
refused: what others wrote stays theirs to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwise.plans.export import export_tables
from chunkwise.sinks.sqlfiles import DumpOptions, dumped_files
from chunkwise.sources.catalog import ServerCatalog
from chunkwise.spec import TableSpec
from chunkwise.storage import HadoopFS, new_scratch_dir


class RepeatedExport:
    """Keeps ``dest`` equal to the latest export."""

    def __init__(self, spark: SparkSession, dest: str):
        self.spark, self.dest = spark, dest.rstrip("/")
        self._fs = HadoopFS(spark)
        self._own: set[str] = set()

    def run(self, source, specs: list[TableSpec], options: DumpOptions | None = None, catalog: ServerCatalog | None = None) -> DataFrame:
        """Export the tables; afterwards the folder holds this export's files and none of an earlier one's.

        Everything is written next to the old files first. They are replaced
        only when the new export is complete, each in one step. If that stops
        halfway, the next run finishes it. Files that do not belong to a dump of
        these tables are left alone.
        """
        strangers = [n for n in dumped_files(self.spark, self.dest, specs) if n not in self._own]
        if strangers:
            raise FileExistsError(f"{self.dest} holds {strangers[0]}, which this export did not write; name a new folder")
        self._fs.mkdirs(self.dest)
        staging = new_scratch_dir(self.spark, "next", self.dest)
        try:
            summary = export_tables(self.spark, source, specs, staging, options, catalog=catalog)
            new = {path.rsplit("/", 1)[-1]: path for path, _ in self._fs.list_files(staging)}
            for name, path in new.items():
                self._own.add(name)
                self._fs.replace(path, f"{self.dest}/{name}")
            for name in sorted(self._own - new.keys()):
                self._fs.delete_own_file(f"{self.dest}/{name}")
                self._own.remove(name)
        finally:
            self._fs.delete_own_dir(staging)
        return summary
